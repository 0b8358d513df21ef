"""Batch jobs, grouped by domain.

A job takes `(spark, data_dir)` and returns its main result. Jobs that also publish tables and files
take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. The `.sql` files
are DuckDB reference queries that the tests compare with each job's result.
"""
