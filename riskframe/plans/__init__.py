"""Predefined jobs that run on a directory of tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Scoring jobs also
take ``model_dir``, which defaults to the model deployed in ``data_dir``.

The ``*_sql`` modules contain equivalent DuckDB queries, which the tests compare with the jobs.
"""
