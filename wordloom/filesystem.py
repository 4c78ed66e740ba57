"""Hadoop FileSystem helpers for small JSON records and managed directories."""

from __future__ import annotations

import json
import uuid
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class ManagedFolder:
    """A uniquely named directory. Only managed folders and checkpoints are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        """Delete the directory recursively."""
        filesystem, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        filesystem.delete(hadoop_path, True)


class ManagedCheckpoint:
    """A DataFrame checkpoint that can be deleted as soon as it is no longer needed."""

    def __init__(self, df: DataFrame):
        self.rows = df.checkpoint()
        self._path = (
            self.rows._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )

    def remove(self) -> None:
        """Delete this checkpoint's directory."""
        filesystem, hadoop_path = _resolve_hadoop_path(
            self.rows.sparkSession, self._path
        )
        filesystem.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves a path to."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def get_path_depth(spark: SparkSession, path: str) -> int:
    """Return the depth of a path below its file system root."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).depth()


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its percent-encoded URI as listed by Spark."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return filesystem.getFileStatus(hadoop_path).getLen()


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted subdirectory names, or an empty list if the path does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def read_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON record written by ``publish_record``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_record(spark: SparkSession, path: str, record: dict[str, Any]) -> bool:
    """Atomically write a single-line JSON record. Return False if the path already exists."""
    filesystem, target_path = _resolve_hadoop_path(spark, path)
    if filesystem.exists(target_path):
        return False
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(f"{json.dumps(record)}\n".encode())
    finally:
        stream.close()
    return filesystem.rename(temp_path, target_path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
