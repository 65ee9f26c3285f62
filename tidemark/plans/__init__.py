"""Predefined queries and jobs over a directory of monitoring tables.

Outside ``external``, every public function takes ``(spark, data_dir)`` and returns a DataFrame.
Functions that write output also take ``out``, the directory for their tables, logs and outboxes.
Pass the same directory again to resume from the last run; if omitted, a new directory is created
under ``spark.checkpoint.dir``.

Each ``*_sql`` module defines equivalent DuckDB reference queries for the tests.
"""
