"""Runnable batch jobs and analyses.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write results also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
