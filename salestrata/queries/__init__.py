"""Predefined jobs over an extract. Each takes ``(spark, folder)`` and returns a DataFrame.

Jobs that write tables use a scratch warehouse under ``spark.checkpoint.dir``. Each job module has
a matching ``_sql`` module with equivalent DuckDB queries for the tests.
"""
