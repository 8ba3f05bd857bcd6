"""Write a job's tables and reports to its output directory."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from creditloom.execution import run_concurrently
from creditloom.sources import storage, tables

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputFolder:
    """A job's output directory, laid out like a data directory so downstream jobs can read it."""

    spark: SparkSession
    root: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, output_dir: str | None
    ) -> "OutputFolder":
        """Use ``output_dir`` if provided, otherwise a new directory in shared storage."""
        root = str(output_dir or storage.new_shared_dir(spark, job_name))
        logger.info("%s writes to %s", job_name, root)
        return cls(spark, root)

    def path(self, *parts: str) -> str:
        """Return a path under the output directory."""
        return storage.join_path(self.root, *parts)

    def parquet(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``NAME.parquet`` and return a DataFrame backed by the written files."""
        return tables.write_parquet(df, self.path(f"{name}.parquet"))

    def with_quarantine(
        self, name: str, df: DataFrame, rejected_df: DataFrame
    ) -> DataFrame:
        """Write ``NAME.parquet`` and a quarantine table of rejected rows; return the former."""
        writes = [
            partial(self.parquet, name, df),
            partial(self.parquet, "quarantine", rejected_df),
        ]
        return run_concurrently(self.spark, writes)[0]

    def csv(self, **dfs_by_name: DataFrame) -> None:
        """Write each DataFrame to ``NAME.csv``."""
        run_concurrently(
            self.spark,
            [
                partial(tables.write_csv, df, self.path(f"{name}.csv"))
                for name, df in dfs_by_name.items()
            ],
        )

    def name_list(self, name: str, entries: Iterable[str]) -> None:
        """Write ``NAME.txt`` with one entry per line, preserving order."""
        text = "".join(f"{entry}\n" for entry in entries)
        storage.write_text(self.spark, self.path(f"{name}.txt"), text)

    def report(self, name: str, **metrics: Any) -> None:
        """Log run metrics and write them to ``NAME.json``."""
        logger.info("%s: %s", name, metrics)
        storage.write_json(self.spark, self.path(f"{name}.json"), metrics)
