"""Predefined jobs with default settings that run on a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that can be expressed in
SQL have an equivalent DuckDB ``*_SQL`` constant, and the tests compare the two results.
"""
