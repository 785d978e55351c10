"""Predefined queries. Each takes a SparkSession and the folder containing the input tables.

Queries that write also take an ``output`` folder, by default a new one in the shared work folder.
The ``*_sql`` modules hold DuckDB reference SQL for some queries, which the tests compare against.
"""
