"""Operators that turn documents and web pages into training data for language models.

The package builds on the library's general helpers. Nothing else in the library depends on it.
"""
