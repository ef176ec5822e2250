"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The data directory holds the Parquet tables listed in ``wristflow.sources.tables`` and is never
modified. A query that runs a job gives it a new output directory under ``spark.checkpoint.dir`` and
returns the job's output. The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use
as a reference implementation.
"""
