"""Predefined queries over a directory of the plant's Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The ``<topic>_sql`` modules contain
equivalent DuckDB SQL, which the tests use as a reference.
"""
