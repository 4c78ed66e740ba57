"""Intermediate results, written to the cluster's shared directory to survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.errors import StorageError
from wordloom.filesystem import ManagedCheckpoint, ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()
_active_writes: Counter[SparkSession] = Counter()
_previous_cleanup_settings: dict[SparkSession, str] = {}
_current_scratch: ContextVar[Scratch | None] = ContextVar("step", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    with _setup_lock:
        current_dir = context.getCheckpointDir()
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
        if shared_dir is None:
            if not context.master.startswith("local"):
                raise StorageError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            shared_dir = _get_local_temp_dir().name
        if current_dir is None:
            context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving the partitioning and the order within each partition."""
    if scratch := _current_scratch.get():
        return scratch.materialize(rows)
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the result with the values of the given aggregates."""
    materialized = materialize(rows)
    agg_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialized, materialized.select(*agg_cols).first().asDict()


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    materialized, metrics = materialize_with_metrics(rows, count=F.expr("count(*)"))
    return materialized, metrics["count"]


class Scratch:
    """Manages a job's temporary tables, stored as compressed Parquet in the shared directory.

    Unlike a checkpoint, such a table is compact, columnar and has accurate size statistics; a
    checkpoint inherits its plan's size estimate, which a loop of self-joins squares on every
    iteration. When used as a context manager, the tables are deleted on exit.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ManagedFolder | ManagedCheckpoint] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a scratch table and clean up the upstream shuffle files."""
        spark = rows.sparkSession
        folder = ManagedFolder(spark, get_shared_dir(spark), "rows")
        with shuffle_cleanup(spark):
            rows.write.parquet(folder.path, compression="zstd")
        stored = spark.read.schema(rows.schema).parquet(folder.path)
        self._own(stored, folder)
        return stored

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` and clean up the upstream shuffle files.

        Otherwise both stay on disk until a later garbage collection, by which time a loop may
        have filled the disk. The lineage search for shuffles stops at checkpoints and cached tables.
        """
        get_shared_dir(rows.sparkSession)
        checkpoint = ManagedCheckpoint(rows)
        self._own(checkpoint.rows, checkpoint)
        rows.rdd.cleanShuffleDependencies()
        return checkpoint.rows

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables owned by this instance. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as a table that is not deleted when the context exits."""
        stored = self.store(rows)
        del self._folders[stored]
        return stored

    def _own(self, table: DataFrame, folder: ManagedFolder | ManagedCheckpoint) -> None:
        for owner in (self, _current_scratch.get() or self):
            owner._folders[table] = folder


@contextmanager
def tidy_step() -> Iterator[Scratch]:
    """Scope a job step so that all scratch tables and checkpoints it creates are deleted on exit.

    This includes those created by operators called in the same thread, so any result needed
    afterwards must be saved as a dataset or stored with ``keep``.
    """
    with Scratch() as scratch:
        reset_token = _current_scratch.set(scratch)
        try:
            yield scratch
        finally:
            _current_scratch.reset(reset_token)


def store(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table that is retained because the job's result depends on it."""
    return Scratch().store(rows)


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it ends, instead of at garbage collection."""
    with _setup_lock:
        if not _active_writes[spark]:
            _previous_cleanup_settings[spark] = spark.conf.get(SHUFFLE_CLEANUP_KEY)
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _setup_lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                spark.conf.set(
                    SHUFFLE_CLEANUP_KEY, _previous_cleanup_settings.pop(spark)
                )


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="wordloom-", ignore_cleanup_errors=True)
