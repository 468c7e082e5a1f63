"""Predefined queries over a snapshot. Each takes a SparkSession and the snapshot folder and returns a DataFrame.

Queries that write use a working copy in the shared checkpoint folder, so the snapshot is never modified.

Where a query can be expressed in plain SQL, a DuckDB reference implementation is defined next to it as `<NAME>_SQL`.
The SQL favours clarity over performance, and the tests verify the query's result against it.
"""
