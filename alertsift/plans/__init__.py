"""Prebuilt pipelines over a directory of tables. Each plan takes ``(spark, data_dir)`` and returns a DataFrame.

Plans never write to ``data_dir``. Output goes to a new directory under ``spark.checkpoint.dir``, or to ``out`` if the
plan accepts it. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
