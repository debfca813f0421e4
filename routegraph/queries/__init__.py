"""Predefined queries over a directory of Parquet tables, each with the signature ``(spark, data_dir)``.

The matching ``_sql`` modules define the DuckDB reference SQL that the tests compare results against.
Queries that run a job write to a new directory under ``spark.checkpoint.dir`` and return the published output.
"""
