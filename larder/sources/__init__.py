"""Data sources and sinks: the landing zone, the warehouse, scratch storage and databases."""
