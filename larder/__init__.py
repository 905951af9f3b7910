"""Larder: a recipe and nutrition warehouse on PySpark.

Landed search responses are ingested into a raw bronze table, cleaned into a silver star schema, and
aggregated into gold marts. See the README for an overview of the packages.
"""

__version__ = "0.1.0"
