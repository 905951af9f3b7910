"""Warehouse transformations as lazy DataFrames, shared by jobs, streams and reports."""
