"""Viewmart: a clickstream warehouse on Apache Spark.

Loads e-commerce click events into a star schema of product views, maintains its tables and
runs analytics on them.
"""

__version__ = "0.1.0"
