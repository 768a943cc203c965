"""Predefined jobs that take ``(spark, data_dir)`` and read a directory of Parquet tables.

``tickerloom.schemas.TABLE_SCHEMAS`` lists the tables. Where a module's results can be expressed in
SQL, a sibling ``*_sql`` module provides an independent DuckDB reference implementation for tests.
"""
