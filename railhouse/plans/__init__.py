"""Predefined queries, each taking a SparkSession and a folder of ``<table>.parquet`` inputs.

A plan binds a report or job to its input tables and default parameters. Job plans write to a new
folder under ``spark.checkpoint.dir`` and return the output read back from it. Any ``TableSource``
can replace the input folder, unless the plan streams or registers the files directly.

The ``*_SQL`` constant next to a plan is its reference implementation in DuckDB SQL, written for
clarity rather than scale. The tests compare each plan's output with its reference query.
"""
