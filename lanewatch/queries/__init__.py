"""Predefined reports and job runs over a folder that stores each table as `NAME.parquet`.

Every query is a function of `(spark, data_dir)` that returns a DataFrame. A query that runs a job
writes to a new folder under `spark.checkpoint.dir` and returns the job's output from that folder.

Where a result can be expressed in SQL, a `NAME_SQL` constant next to the function holds a simple reference
query in DuckDB's dialect. It documents the semantics, and the tests compare the function's result against it.
"""
