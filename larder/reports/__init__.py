"""Read-only questions about a warehouse.

Every report takes a session and a folder, which may be a live warehouse or a snapshot of
``<table>.parquet`` entries, and returns a DataFrame. The files in ``sql`` state the same results for DuckDB.
"""
