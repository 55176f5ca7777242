"""Helpers for small metadata files and directory listings on any Hadoop-compatible file system."""

import json
import uuid
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, so that it resolves the same way on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    names = (path.getName() for path in paths)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file atomically by renaming a temporary file. Raise `FileExistsError` if `path` exists."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = spark._jvm.org.apache.hadoop.fs.Path(
        hadoop_path.getParent(), f"_{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def move(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Move this application's own output to `target_path`, which must be on the same file system and not exist."""
    fs, source = _locate(spark, source_path)
    _, target = _locate(spark, target_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(target_path)


def copy(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Copy a small file to `target_path` on the same file system, overwriting any existing file."""
    fs, source = _locate(spark, source_path)
    with closing(fs.open(source)) as stream:
        content = stream.readAllBytes()
    with closing(fs.create(_locate(spark, target_path)[1], True)) as stream:
        stream.write(content)


def delete_on_exit(spark: SparkSession, directory: str) -> None:
    """Register a scratch directory created by this application for deletion on exit."""
    fs, hadoop_path = _locate(spark, directory)
    fs.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only on directories this application created that are no longer needed."""
    fs, hadoop_path = _locate(spark, directory)
    fs.delete(hadoop_path, True)
