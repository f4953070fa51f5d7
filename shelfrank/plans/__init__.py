"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, sf_dir)``, the session and that directory, and returns a DataFrame.
Each module has a companion ``<module>_sql`` with DuckDB reference queries that define the exact
results expected by the tests.
"""
