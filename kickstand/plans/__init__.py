"""Batch jobs and reports, one module per subject area.

Each module first defines its logic in terms of DataFrames and explicit output targets, followed
by the named queries: functions of `(spark, data_dir)` that run this logic on the tables in a data
directory and write any stored data under `spark.checkpoint.dir`. The `sql` directory contains
equivalent plain SQL queries, which the tests use as the reference for their results.
"""
