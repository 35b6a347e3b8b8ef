"""The jobs, and named queries that run them over a folder of tables.

Every query is a function ``(spark, data_dir) -> DataFrame``: it reads the
tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``), runs
its job into a new folder under the session's checkpoint root and returns
the job's main output, read back from where the job wrote it.
"""
