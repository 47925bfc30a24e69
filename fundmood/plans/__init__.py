"""Named queries over the standard tables in a data directory.

Each query takes ``(spark, data_dir)`` and applies operators to the input tables. Each
``<topic>_sql`` module holds the DuckDB reference queries used to test ``<topic>``.
"""
