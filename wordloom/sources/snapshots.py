"""Versioned Parquet tables with atomic multi-table commits.

Data is written to new part directories, ``<root>/<table>/save=<version>-<random>``. A version
becomes visible once its commit record, ``<root>/_commits/<version>.json``, lists those parts, so a
job that stops before committing leaves the previous version readable. Only one writer per root is
supported at a time.

After every transaction, successful or not, parts written by this process that the current version
does not reference are deleted, so a table's directory holds each row once and can be read as plain
Parquet. Parts written by other processes are never deleted; ``Snapshot.obsolete_folders`` lists
the unreferenced ones.
"""

from __future__ import annotations

import logging
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wordloom.errors import StorageError
from wordloom.filesystem import (
    ManagedFolder,
    exists,
    list_folders,
    publish_record,
    qualify_path,
    read_record,
)
from wordloom.plans.scratch import shuffle_cleanup

PARTS_PER_MERGE = 8

log = logging.getLogger(__name__)

_PART = "save="
_own_parts: defaultdict[str, list[ManagedFolder]] = defaultdict(list)


@dataclass
class Snapshot:
    """One version of the tables under ``root``. Version 0 is the empty snapshot."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read a table as of this version."""
        if name not in self.tables:
            raise StorageError(
                f"no complete table {name} has been saved in {self.root}"
            )
        return self._read_parts(name, self.tables[name]["parts"])

    @contextmanager
    def revise(self, **notes: Any) -> Iterator[SnapshotTransaction]:
        """Open a transaction for the next version, and commit it if the block exits without error.

        Unmodified tables and ``notes`` metadata are carried over. DataFrames previously read from
        a table that the transaction replaces cannot be used afterwards.
        """
        txn = SnapshotTransaction(
            self.spark, self.root, self.version + 1, {**self.tables}, self.notes | notes
        )
        try:
            yield txn
            commit_record = {"tables": txn.tables, "notes": txn.notes}
            if not publish_record(
                self.spark, _commit_path(self.root, txn.version), commit_record
            ):
                raise StorageError(
                    f"another job wrote version {txn.version} of {self.root}"
                )
        finally:
            latest_snapshot(self.spark, self.root)._tidy_up_after(self)

    def obsolete_folders(self) -> list[str]:
        """List part directories that this version does not reference, for a retention policy."""
        return [
            f"{self.root}/{table}/{part}"
            for table in list_folders(self.spark, self.root)
            for part in list_folders(self.spark, f"{self.root}/{table}")
            if part.startswith(_PART) and part not in self._parts()
        ]

    def _parts(self) -> set[str]:
        return {part for table in self.tables.values() for part in table["parts"]}

    def _tidy_up_after(self, previous: Snapshot) -> None:
        owned = _own_parts[qualify_path(self.spark, self.root)]
        referenced = self._parts()
        if (
            orphaned := previous._parts()
            - referenced
            - {folder.name for folder in owned}
        ):
            log.warning(
                "%s no longer needs these saves of another job: %s", self.root, orphaned
            )
        for folder in [folder for folder in owned if folder.name not in referenced]:
            folder.remove()
            owned.remove(folder)

    def _read_parts(self, name: str, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.tables[name]["schema"])
        return reader.parquet(*(f"{self.root}/{name}/{part}" for part in parts))


class SnapshotTransaction(Snapshot):
    """An uncommitted version. Reads include the transaction's own writes."""

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the data read back from storage."""
        self._write(name, df, [], partition_by)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows without compaction, for tables that consumers read incrementally."""
        self._write(name, df, self.tables[name]["parts"] if name in self.tables else [])

    def add(
        self,
        name: str,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows with tiered compaction instead of rewriting the whole table.

        Every 8th version compacts the parts of the last 8 versions into one, every 64th those of
        the last 64, and so on, applying ``merge_fn`` if given. This keeps the part count low and
        write amplification logarithmic, however long a stream runs.
        """
        compaction_span = 1
        while self.version % (compaction_span * PARTS_PER_MERGE) == 0:
            compaction_span *= PARTS_PER_MERGE
        parts = self.tables[name]["parts"] if name in self.tables else []
        retained_parts = [
            part
            for part in parts
            if _parse_part_version(part) <= self.version - compaction_span
        ]
        if parts_to_compact := parts[len(retained_parts) :]:
            df = self._read_parts(name, parts_to_compact).unionByName(df)
            df = merge_fn(df) if merge_fn else df
        self._write(name, df, retained_parts)

    def _write(
        self,
        name: str,
        df: DataFrame,
        retained_parts: list[str],
        partition_by: str | None = None,
    ) -> None:
        part = ManagedFolder(
            self.spark, f"{self.root}/{name}", f"{_PART}{self.version:06d}"
        )
        _own_parts[qualify_path(self.spark, self.root)].append(part)
        with shuffle_cleanup(df.sparkSession):
            df.write.parquet(part.path, partitionBy=partition_by, compression="zstd")
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
        self.tables[name] = {"schema": schema, "parts": [*retained_parts, part.name]}


def latest_snapshot(spark: SparkSession, root: str) -> Snapshot:
    """Return the latest committed snapshot, using exponential search to avoid listing commits."""

    def is_missing(version: int) -> bool:
        return not exists(spark, _commit_path(root, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    version = (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
    if version == 0:
        return Snapshot(spark, root)
    return Snapshot(
        spark, root, version, **read_record(spark, _commit_path(root, version))
    )


def _parse_part_version(part: str) -> int:
    return int(part.removeprefix(_PART).partition("-")[0])


def _commit_path(root: str, version: int) -> str:
    return f"{root}/_commits/{version:06d}.json"
