"""Compaction of the archive that a stream appends to: few large files instead of many small ones.

The stream's own files stay where its log lists them. Each run of the compaction writes
the rows of the files that no earlier run has covered to a folder of its own beside the archive, with the
names of these files, and enters itself in a numbered log as its last step. Readers
take the folders in the log and those files of the stream that none of them covers, so
they see a file's rows once: before the entry from the old file, after it from the new.
A run that is cut off has no entry and changes nothing. Of two runs at once, only one
gets the next number. Covered files are no longer read; a retention job may delete them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fluxguard import schemas as S
from fluxguard.sources.folders import exists, move, on_file_system
from fluxguard.sources.tables import scan_bytes

TARGET_BYTES = 256 << 20


def _base(archive: str) -> str:
    return f"{archive.rstrip('/')}-compacted"


def _runs(spark: SparkSession, archive: str) -> list[str]:
    """The folders of all finished runs, in order."""
    log = f"{_base(archive)}/log"
    if not exists(spark, log):
        return []
    fs, where = on_file_system(spark, log)
    read = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString
    entries = sorted((e.getPath() for e in fs.listStatus(where)), key=lambda e: e.getName())
    return [f"{_base(archive)}/{read(fs.open(e), 'UTF-8')}" for e in entries]


def _name(path: str) -> str:
    return path.rpartition("/")[2]


def _fresh_files(spark: SparkSession, archive: str, runs: list[str]) -> list[str]:
    """Files of the stream that no run covers. Only file names reach the driver, as for any listing."""
    covered = {r.file for r in spark.read.schema("file string").parquet(*[f"{r}/covered" for r in runs]).collect()} if runs else set()
    return [f for f in spark.read.schema(S.READING).parquet(archive).inputFiles() if _name(f) not in covered]


def read_compacted(spark: SparkSession, archive: str) -> DataFrame:
    """All archived readings, from compacted files where there are some."""
    runs = _runs(spark, archive)
    paths = [f"{r}/data" for r in runs] + _fresh_files(spark, archive, runs)
    read = spark.read.schema(S.READING)
    return read.parquet(*paths) if paths else spark.createDataFrame([], S.READING)


def compact_archive(spark: SparkSession, archive: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge the files that the stream has added since the last run; returns how many there were."""
    runs = _runs(spark, archive)
    fresh = _fresh_files(spark, archive, runs)
    if len(fresh) < 2:
        return 0
    rows = spark.read.schema(S.READING).parquet(*fresh)
    folder = uuid.uuid4().hex
    rows.coalesce(max(1, -(-scan_bytes(rows) // target_bytes))).write.parquet(f"{_base(archive)}/{folder}/data")
    spark.createDataFrame([(_name(f),) for f in fresh], "file string").coalesce(1).write.parquet(f"{_base(archive)}/{folder}/covered")
    _enter(spark, archive, len(runs), folder)
    return len(fresh)


def _enter(spark: SparkSession, archive: str, number: int, folder: str) -> None:
    """Enter a run in the log under the next number, unless another run has taken it."""
    entry = f"{_base(archive)}/log/{number:09d}"
    if exists(spark, entry):
        raise RuntimeError("another compaction of this archive has finished meanwhile; run this one again")
    fs, draft = on_file_system(spark, f"{_base(archive)}/{folder}/entry")
    out = fs.create(draft, True)
    out.write(bytearray(folder.encode()))
    out.close()
    move(spark, draft.toString(), entry)
