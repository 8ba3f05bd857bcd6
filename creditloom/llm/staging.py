"""Staging of intermediate results that survive executor loss without filling local disks.

Spark retains a query's shuffle files until garbage collection, so a multi-step job would need disk
space for all of them at once. These helpers release the shuffle files as soon as the result is
written to shared storage.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from creditloom.execution import checkpoint_to_storage
from creditloom.sources.storage import join_path, scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_stage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage with shuffle file cleanup enabled."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return checkpoint_to_storage(rows.select("*"))


@contextmanager
def settled_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as temporary Parquet in shared storage until the context exits."""
    spark = rows.sparkSession
    with scratch_folder(spark, "corpus") as scratch_dir:
        path = join_path(scratch_dir, "table")
        with _shuffle_cleanup_enabled(spark):
            rows.select("*").write.parquet(path, compression="zstd")
        yield spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for DataFrames created inside the context."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        # If it was already enabled, possibly by another thread, that caller is the one to reset it.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
