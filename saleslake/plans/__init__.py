"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir`` and never modify their inputs.
If a query can be expressed in plain SQL, a DuckDB ``.sql`` file of the same name next to it is the test reference.
"""
