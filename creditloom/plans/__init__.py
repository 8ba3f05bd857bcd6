"""Batch jobs. Each takes a SparkSession and a data directory, and returns its main table.

Jobs that write files also take ``output_dir``. If it is omitted, they write to a new directory
under the session's ``spark.checkpoint.dir``.

Each ``*_sql`` module reimplements the corresponding job module in DuckDB SQL. The queries serve as
executable specifications: the tests compare every job's output with that of its reference query.
"""
