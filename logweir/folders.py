"""Hadoop FileSystem helpers that work on any file system Spark is configured for."""

from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class File(NamedTuple):
    path: str
    size: int
    modified_ms: int


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so libraries other than Spark can resolve it."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    fs, hadoop_path = _locate(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def list_data_files(spark: SparkSession, path: str) -> Iterator[File]:
    """Recursively list the files at ``path``, skipping those Spark's readers treat as hidden."""
    fs, hadoop_path = _locate(spark, path)
    for status in fs.listStatus(hadoop_path):
        child = status.getPath().toString()
        if child.rpartition("/")[2].startswith(("_", ".")) or child.endswith(
            "._COPYING_"
        ):
            continue
        if status.isDirectory():
            yield from list_data_files(spark, child)
        else:
            yield File(child, status.getLen(), status.getModificationTime())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, which must not exist yet."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a directory to ``target``, which must not exist yet."""
    fs, source_path = _locate(spark, path)
    _, target_path = _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {path} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created in this run."""
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)
