"""Predefined jobs over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Jobs that write output use a new directory in the shared workspace. Where a job can be expressed in
SQL, a constant next to it holds the equivalent DuckDB query, and the tests compare the two results.
"""
