"""Predefined queries. Each takes a SparkSession and the input data folder and returns a DataFrame.

Queries that write data take an optional ``output`` folder. By default they write to a new folder under
the shared checkpoint folder, which exists for the lifetime of the application.

Where a query can be expressed in plain SQL, its reference SQL is in the matching ``_sql`` module. That SQL
runs on DuckDB against views named after the tables, and the tests compare the two results.
"""
