"""Hadoop file system helpers that work on any storage Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI, for libraries that do not use Spark's defaults."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def read_first_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read a file's first ``max_bytes`` bytes, decompressing if its extension indicates a codec."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    with closing(
        stream if codec is None else codec.createInputStream(stream)
    ) as input_stream:
        return bytes(input_stream.readNBytes(max_bytes))


@contextmanager
def staging_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a hidden staging folder next to ``path``, yield its path and delete it on exit."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    parent = fs.makeQualified(hadoop_path).getParent()
    staging_path = parent.suffix(f"/_staging-{uuid.uuid4().hex}")
    fs.mkdirs(staging_path)
    try:
        yield staging_path.toString()
    finally:
        fs.delete(staging_path, True)


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Move data files and partitions from ``source`` into ``target``, keeping existing files."""
    fs, source_path = _get_fs_and_path(spark, source)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path

    def move_recursively(source_dir: JavaObject, target_dir: JavaObject) -> None:
        for status in fs.listStatus(source_dir):
            entry = status.getPath()
            if (name := entry.getName()).startswith(("_", ".")):
                continue
            if fs.exists(destination := path_cls(target_dir, name)):
                move_recursively(entry, destination)
            elif not fs.rename(entry, destination):
                raise OSError(
                    f"could not move {entry.toString()} to {destination.toString()}"
                )

    move_recursively(source_path, path_cls(target))
    spark.catalog.refreshByPath(target)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, unless they exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches at least one file or folder."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_paths_by_mtime(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by modification time, oldest first."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = sorted(
        fs.globStatus(hadoop_path) or (), key=lambda s: s.getModificationTime()
    )
    return [status.getPath().toString() for status in statuses]
