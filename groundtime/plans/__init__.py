"""Batch jobs.

Each job is a function that takes ``(spark, data_dir)``, reads its input tables from that directory
and returns a DataFrame. Other options are keyword arguments. Jobs that save tables write them under
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules hold equivalent DuckDB reference queries, which the tests compare against the jobs.
"""
