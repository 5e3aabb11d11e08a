"""Batch jobs. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

Jobs that write tables also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each job's companion ``*_sql`` module defines its expected result in
DuckDB SQL, which the tests use as a reference.
"""
