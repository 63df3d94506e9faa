"""WARC archives in Zstandard files with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; after it, every
record is one frame, so a record can be read alone. Tasks write their archives to the
shared work folder and report the files they finished; files of lost or repeated
attempts are never read. Reading checks each record's version line, headers,
length, closing line breaks and payload digest and fails on the first damaged one.

Payloads of at least ``REVISIT_BYTES`` that occur more than once are stored once, in
the record of the smallest page id; the others are revisit records that refer to it.
Null is an empty payload. Repeated rows of the smallest id are all full records.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxguard.session import fresh_path

REVISIT_BYTES = 100
# Size at which a task closes an archive and begins another.
ARCHIVE_BYTES = 16_000_000
# Pages from which the dictionary is trained, chosen by a hash of their content.
DICTIONARY_PAGES = 500
DICTIONARY_BYTES = 64_000

_DICTIONARY_FRAME = 0x184D2A5D
_READ_BYTES = 1 << 16
_END = b"\r\n\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class DamagedArchive(ValueError):
    """An archive does not follow the format or a record does not match its headers."""


def _place(uri: str) -> tuple[pa.fs.FileSystem, str]:
    if "://" not in uri:
        uri = "file://" + uri.removeprefix("file:")
    return pa.fs.FileSystem.from_uri(uri)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def encode_record(page: dict, date: str) -> bytes:
    """One WARC record of a page: page_id, url, payload (bytes), size, digest, refers_to (for revisits)."""
    again = page["refers_to"] is not None
    block = _HTTP + (b"" if again else page["payload"])
    headers = {"WARC-Type": "revisit" if again else "response", "WARC-Record-ID": _record_id(page["page_id"], page["digest"]), "WARC-Date": date}
    if page["url"] is not None:
        headers["WARC-Target-URI"] = "".join(f"%{ord(c):02X}" if ord(c) < 33 or ord(c) == 127 else c for c in page["url"])
    if again:
        headers |= {"WARC-Refers-To": _record_id(page["refers_to"], page["digest"]), "WARC-Profile": _SAME_PAYLOAD, "Refers-To-Page": page["refers_to"]}
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    headers |= {"WARC-Payload-Digest": "sha256:" + page["digest"], "Payload-Length": page["size"],
                "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + _END


def decode_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record, after all checks."""
    head, found, rest = record.partition(_END)
    lines = head.decode().split("\r\n")
    if not found or not lines[0].startswith("WARC/1."):
        raise DamagedArchive("no WARC header")
    headers = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
    missing = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length", "WARC-Payload-Digest"} - headers.keys()
    if missing or len(headers) != len(lines) - 1:
        raise DamagedArchive(f"headers missing or malformed: {sorted(missing)}")
    if len(rest) != int(headers["Content-Length"]) + len(_END) or not rest.endswith(_END):
        raise DamagedArchive(f"{headers['WARC-Record-ID']}: wrong length")
    payload = rest[:-len(_END)].partition(_END)[2]
    if headers["WARC-Type"] == "response" and headers["WARC-Payload-Digest"] != "sha256:" + hashlib.sha256(payload).hexdigest():
        raise DamagedArchive(f"{headers['WARC-Record-ID']}: wrong payload digest")
    return headers, payload


def archive_start(dictionary: bytes) -> bytes:
    """The leading skippable frame."""
    return struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary


def records(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one frame at a time."""
    if len(archive) < 8 or struct.unpack_from("<I", archive)[0] != _DICTIONARY_FRAME:
        raise DamagedArchive("no dictionary frame")
    at = 8 + struct.unpack_from("<I", archive, 4)[0]
    dictionary = archive[8:at]
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    while at < len(archive):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise DamagedArchive("the last frame is cut off")
            piece = archive[at:at + _READ_BYTES]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def train_dictionary(pages: DataFrame, page: str = "html") -> bytes:
    """A dictionary from a bounded sample of pages; empty where there are too few to train one."""
    share = DICTIONARY_PAGES / max(pages.count(), 1)
    rows = pages.where(F.col(page).isNotNull() & (F.pmod(F.xxhash64(page), F.lit(1 << 20)) < share * (1 << 20))).select(page).limit(2 * DICTIONARY_PAGES).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sorted(r[0].encode() for r in rows)).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", page: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write every page as a record to archives in ``folder``; returns the finished files (name, records)."""
    payload = F.coalesce(F.col(page), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), payload.alias("payload")) \
        .select("*", F.octet_length("payload").cast("long").alias("size"), F.sha2("payload", 256).alias("digest"))
    first = rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    rows = rows.join(first, "digest", "left").withColumn("refers_to", F.when(again, F.col("first"))).drop("first")
    dictionary, date = train_dictionary(pages, page), dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _place(folder)
        files.create_dir(root)
        squeeze = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None).compress
        out, name, held = None, "", 0
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    name, held = f"{uuid.uuid4().hex}.warc.zst", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(archive_start(dictionary))
                out.write(squeeze(encode_record({c: batch.column(c)[i].as_py() for c in batch.schema.names}, date)))
                held += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"name": [name], "records": [held]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name], "records": [held]})

    return rows.mapInArrow(write, "name string, records long")


def read_archives(spark: SparkSession, folder: str, finished: DataFrame) -> DataFrame:
    """The records of the ``finished`` files: page_id, url, record_type, payload, payload_bytes, payload_digest, refers_to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for record in records(archive.as_py()):
                    headers, payload = decode_record(record)
                    number = lambda k: int(headers[k]) if k in headers else None
                    kind = headers["WARC-Type"]
                    rows.append((number("Page-ID"), headers.get("WARC-Target-URI"), kind, payload if kind == "response" else None,
                                 number("Payload-Length"), headers["WARC-Payload-Digest"].removeprefix("sha256:"), number("Refers-To-Page")))
                    if len(rows) == 1000:
                        yield _table(rows)
                        rows = []
                yield _table(rows)

    # One short row per archive file, however many pages the files hold.
    names = F.broadcast(finished.select("name"))
    return spark.read.format("binaryFile").load(folder).withColumn("name", F.element_at(F.split("path", "/"), -1)) \
        .join(names, "name", "left_semi").select("content").mapInArrow(
            read, "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload": pa.binary(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.int64()}
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def archive(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Write all pages to new archives in the shared work folder and read them back."""
    spark = pages.sparkSession
    folder = fresh_path(spark, "warc")
    write_archives(pages, folder, page_id, url, page).write.parquet(folder + "-files")
    finished = spark.read.parquet(folder + "-files")
    if finished.isEmpty():
        return spark.createDataFrame([], "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")
    return read_archives(spark, folder, finished)
