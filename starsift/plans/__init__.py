"""Predefined jobs that run against a data directory.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write results also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``<name>_sql`` module holds DuckDB reference queries for the jobs in ``<name>``.
The tests compare the results of the two implementations.
"""
