"""Reusable DataFrame transformations.

The data may be heavily skewed towards one device, product or id. Every operator here either reduces
hot keys before the shuffle or distributes them across many tasks.
"""
