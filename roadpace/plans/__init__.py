"""Named queries: functions of `(spark, data_dir)` that run one job or report on a dataset directory.

See `dataset` for the directory layout. Queries that write output use a new directory under
`spark.checkpoint.dir`. The files in `sql/` are DuckDB reference implementations used for testing.
"""
