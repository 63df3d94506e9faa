"""Folders on whatever file system their path names, through Hadoop's file system API."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


def on_file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as its API takes it."""
    sc = spark.sparkContext
    where = sc._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(sc._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = on_file_system(spark, path)
    return fs.exists(where)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, making the target's parent folder where it is missing."""
    fs, old = on_file_system(spark, source)
    _, new = on_file_system(spark, target)
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


# Marks a folder whose files are all there. Spark does not read files with such names.
COMPLETE = "_complete"


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, where = on_file_system(spark, path)
    fs.create(where, True).close()


def _files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of all files under ``folder``, relative to it."""
    fs, where = on_file_system(spark, folder)
    root, found, listed = fs.makeQualified(where).toString() + "/", [], fs.listFiles(where, True)
    while listed.hasNext():
        found.append(listed.next().getPath().toString().removeprefix(root))
    return found


def write_once(spark: SparkSession, base: str, name: str, write: Callable[[str], None]) -> None:
    """Fill the folder ``base/name`` by ``write(path)``, unless it is complete already.

    The output is written beside the visible folders and then moved file by file, a mark
    of completeness last. Where moving a folder copies its files one by one, as in object
    stores, a run that is cut off leaves the rest in place, and the next one moves it on.
    No file appears twice or changes: a stream that watches ``base`` takes each once.
    """
    target, staged = f"{base.rstrip('/')}/{name}", f"{base.rstrip('/')}/_staging/{name.rpartition('=')[2]}"
    if exists(spark, f"{target}/{COMPLETE}"):
        return
    if not exists(spark, f"{staged}/{COMPLETE}"):
        write(staged)
        touch(spark, f"{staged}/{COMPLETE}")
    for path in sorted(_files(spark, staged), key=lambda f: f == COMPLETE):
        if not exists(spark, f"{target}/{path}"):
            move(spark, f"{staged}/{path}", f"{target}/{path}")
