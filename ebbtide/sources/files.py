"""Helpers for marker files and small JSON documents on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def require_replaceable(spark: SparkSession, path: str) -> str:
    """Return the path if it is safe to overwrite; raise ``FileExistsError`` if it contains non-Spark output."""
    unexpected = [
        name
        for name in list_folder(spark, path)
        if not name.startswith(("part-", "_", ".")) and "=" not in name
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not an earlier output of this job: it has {unexpected[0]}"
        )
    return path


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a temporary folder. Use only on folders that the current run named and created."""
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of segments in the absolute path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> str:
    """Write a small file and return its fully qualified URI."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(data)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toUri().toString()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
