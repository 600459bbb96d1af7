"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

A data directory holds the tables in `schemas.INPUT_TABLE_SCHEMAS` as `<table>.parquet`. Queries write
intermediate output to a new directory under `spark.checkpoint.dir`; call the functions in `jobs` and
`streaming` directly to use custom paths.

In each subpackage, `queries` contains end-to-end jobs and analyses, and `steps` contains individual
stages for inspecting intermediate results. An accompanying `.sql` file gives the equivalent SQL query.
"""
