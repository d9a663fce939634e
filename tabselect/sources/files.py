"""File utilities for any Hadoop-compatible file system that Spark can write to."""

import json
import posixpath
import re
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

join = posixpath.join


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_path(parent: str, prefix: str) -> str:
    """Generate a unique path under ``parent``."""
    return join(parent, f"{prefix}-{uuid.uuid4().hex}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path exists, so jobs fail before doing any computation."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists; choose another output")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths under ``directory`` that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, join(escape_glob(directory), pattern))
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


class ManagedFolder:
    """A uniquely named temporary directory under ``parent``, deleted on release or application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = unique_path(parent, prefix)
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def release(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


class ManagedCheckpoint:
    """A DataFrame checkpoint whose files are deleted on release."""

    def __init__(self, df: DataFrame):
        self.rows = df.checkpoint()
        checkpoint_dir = (
            self.rows._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        self._system, self._location = _get_fs_and_path(df.sparkSession, checkpoint_dir)

    def release(self) -> None:
        self._system.delete(self._location, True)


class StagingFolder:
    """Context manager for a hidden directory under ``parent`` that holds uncommitted files and is deleted on exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self._path = unique_path(parent, "_staging")
        self._system, self._location = _get_fs_and_path(spark, self._path)

    def __enter__(self) -> str:
        return self._path

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._location, True)


def atomic_replace(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename ``source`` to ``target``, overwriting it, so readers never see a partial write."""
    fs, target_path = _get_fs_and_path(spark, target)
    hadoop = spark._jvm.org.apache.hadoop.fs
    source_path = hadoop.Path(source)
    if fs.exists(target_path):
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            source_path, target_path, options
        )
    elif not (
        fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
    ):
        raise OSError(f"could not move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically."""
    temp_path = unique_path(posixpath.dirname(path), "_draft")
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    atomic_replace(spark, temp_path, path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write a small value, such as a list of names, to a single JSON file."""
    write_bytes(spark, path, json.dumps(value, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and deserialize a JSON file written by ``write_json``."""
    return json.loads(read_bytes(spark, path))
