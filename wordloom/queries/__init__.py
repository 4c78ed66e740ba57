"""Predefined queries that use the default settings.

Each takes a session and a directory containing the input tables as ``<name>.parquet``, and returns
a DataFrame. Anything a query writes goes to a new directory under ``spark.checkpoint.dir``.

Where a result can be expressed in SQL, the ``<QUERY>_SQL`` constant next to the query is a DuckDB
reference implementation, written for clarity rather than speed. The tests compare the two.
"""
