"""A persisted table with one row per key, updated incrementally by upserting numbered loads."""

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources import storage
from creditloom.sources.schemas import TableSpec
from creditloom.sources.tables import write_parquet

_VERSION_NAME_PATTERN = re.compile(r"(\d+)-(state|changes)")


class _Version(NamedTuple):
    load_no: int
    path: str


@dataclass(frozen=True)
class SummaryTable:
    """A merge-on-read Parquet table: a full snapshot (``state``) plus later deltas (``changes``).

    ``combine`` reduces partial summaries to one row per key. A load normally writes only its own
    rows; every ``rewrite_every``-th load compacts the deltas into a new snapshot. A version becomes
    visible only once its write completes and is then immutable, so a failure at any point leaves
    the table as of the last committed load. Assumes a single writer.
    """

    spark: SparkSession
    folder: str
    table: TableSpec
    combine: Callable[[DataFrame], DataFrame]
    rewrite_every: int = 1
    # Current versions as of this writer's last merge, cached to avoid listing the full history.
    _written: list[_Version] = field(
        default_factory=list, init=False, compare=False, repr=False
    )

    @property
    def path(self) -> str:
        """The directory containing the table's snapshots and deltas."""
        return storage.join_path(self.folder, self.table.name)

    def last_load(self) -> int | None:
        """Return the latest merged load number, or None if nothing has been merged."""
        versions = self._current_versions()
        return versions[0].load_no if versions else None

    def read(self) -> DataFrame:
        """Read the table with all merged loads applied."""
        versions = self._current_versions()
        stored_df = self._scan(versions)
        return self.combine(stored_df) if len(versions) > 1 else stored_df

    def merge(self, load_no: int, summary_df: DataFrame) -> None:
        """Upsert a load's summary rows. Replaying an already merged load is a no-op."""
        use_cache = self._written and load_no > self._written[0].load_no
        versions = self._written if use_cache else self._current_versions()
        if versions and load_no <= versions[0].load_no:
            return
        version_type = "changes" if 0 < len(versions) < self.rewrite_every else "state"
        if versions and version_type == "state":
            summary_df = self.combine(self._scan(versions).unionByName(summary_df))
        path = storage.join_path(self.path, f"{load_no:012d}-{version_type}")
        write_parquet(summary_df, path)
        self._written[:] = [
            _Version(load_no, path),
            *(versions if version_type == "changes" else ()),
        ]

    def superseded_folders(self) -> list[str]:
        """Return directories older than the latest snapshot, which a retention policy may expire."""
        versions = self._current_versions()
        return [
            version.path
            for version in self._all_versions()
            if versions and version.load_no < versions[-1].load_no
        ]

    def _all_versions(self) -> list[_Version]:
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, storage.list_names(self.spark, self.path)
        )
        versions = (
            _Version(int(m[1]), storage.join_path(self.path, m[0]))
            for m in matches
            if m
        )
        return sorted(versions, reverse=True)

    def _current_versions(self) -> list[_Version]:
        """Return committed versions, newest first, back to and including the latest snapshot."""
        committed = []
        for version in self._all_versions():
            if storage.is_write_complete(self.spark, version.path):
                committed.append(version)
                if version.path.endswith("state"):
                    break
        return committed

    def _scan(self, versions: list[_Version]) -> DataFrame:
        return self.spark.read.schema(self.table.ddl).parquet(
            *(version.path for version in versions)
        )
