"""Web archives (WARC 1.1) of pages, with a capture index in two levels.

Tasks write their pages as gzip-compressed records into archive files of
their own.  The captures, keyed by the page's address with its host reversed
(``com,example,www)/path``), are sorted and packed into compressed blocks of
lines; a small directory holds the first and last key of each block.  To find
a page, a task searches the part of the directory that it needs, reads one
block by its byte range, searches that, and reads one record by its byte range.

Every folder may be a local path or an address that Arrow can open
(``file://``, ``hdfs://``, ``s3://``).  A task that is run again writes new
files; only those of the attempt that finished are named in the index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.dataset
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.joins import counted_keys

ARCHIVE_BYTES = 1_000_000_000
BLOCK_LINES = 1_000
CAPTURED = "2000-01-01T00:00:00Z"
_BATCH_BYTES = 8_000_000
_ADDRESS = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(:[0-9]*)?([^#]*)", re.IGNORECASE | re.DOTALL)
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Archive:
    """Where an archive's captures table, directory table, and files lie."""

    folder: str

    @property
    def captures(self) -> str:
        return f"{self.folder}/captures"

    @property
    def directory(self) -> str:
        return f"{self.folder}/directory"


def _header(value: str) -> str:
    """The value without characters that would end a header line or a field of the index."""
    return quote(value, safe="".join(map(chr, range(0x21, 0x7F))))


def url_key(url: str | None) -> str:
    """The address with its host reversed and without scheme, user and fragment, so that a site's pages sort together."""
    found = _ADDRESS.match(url or "")
    if not found:
        return _header(url or "") or "-"
    host, port, path = found.groups()
    return _header(",".join(reversed(host.lower().split("."))) + (port or "") + ")" + (path or "/"))


def _capture_key(url: str | None, date: str, record: str) -> str:
    return f"{url_key(url)} {re.sub('[^0-9]', '', date)} {record}"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


class _Files:
    """Writes byte strings to files of limited size and tells where each one went."""

    def __init__(self, folder: str, name: str, most: int, opening: bytes = b""):
        self.system, self.folder = FileSystem.from_uri(folder)
        self.system.create_dir(self.folder, recursive=True)
        self.name, self.most, self.opening, self.out = name, most, opening, None

    def add(self, data: bytes) -> tuple[str, int, int]:
        if self.out is None or self.at >= self.most:
            self.close()
            self.file = self.name.format(uuid.uuid4().hex)
            self.out = self.system.open_output_stream(f"{self.folder}/{self.file}", compression=None)
            self.out.write(self.opening)
            self.at = len(self.opening)
        self.out.write(data)
        self.at += len(data)
        return self.file, self.at - len(data), len(data)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.out = None


_CAPTURES = pa.schema([("key", pa.string()), ("line", pa.string()), ("file", pa.string()), ("offset", pa.int64())])


def _write_records(folder: str, date: str, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        info = {"WARC-Type": "warcinfo", "WARC-Date": date, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "Content-Type": "application/warc-fields"}
        files = _Files(folder, "pages-{}.warc.gz", most, _record(info, b"format: WARC File Format 1.1\r\n"))
        for batch in batches:
            rows = []
            for row in zip(*batch.columns):
                page, url, payload, first, first_url = (x.as_py() for x in row)
                payload = payload or b""
                # A page without id gets a name that nothing refers to.
                name = f"urn:uuid:{uuid.uuid4()}" if page is None else f"urn:page:{quote(page, safe='')}"
                digest = _digest(payload)
                fields = {
                    "WARC-Type": "response" if first is None else "revisit",
                    "WARC-Record-ID": f"<{name}>",
                    "WARC-Date": date,
                    "WARC-Payload-Digest": f"sha1:{digest}",
                    "Content-Type": "application/http; msgtype=response",
                }
                if url is not None:
                    fields["WARC-Target-URI"] = _header(url)
                block = _HTTP % len(payload)
                if first is None:
                    block += payload
                else:
                    fields |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{quote(first, safe='')}>", "WARC-Refers-To-Date": date}
                    if first_url is not None:
                        fields["WARC-Refers-To-Target-URI"] = _header(first_url)
                file, offset, length = files.add(_record(fields, block))
                own = {"type": fields["WARC-Type"], "digest": digest, "file": file, "offset": offset, "length": length}
                rows.append((_capture_key(fields.get("WARC-Target-URI"), date, name), json.dumps(own), file, offset))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _CAPTURES)], schema=_CAPTURES)
        files.close()

    return run


_DIRECTORY = pa.schema([("first", pa.string()), ("last", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def _write_index(folder: str, most: int, block_lines: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, lines = _Files(folder, "index-{}.cdxj.gz", most), []

        def pack() -> pa.RecordBatch:
            where = files.add(gzip.compress("".join(f"{key} {line}\n" for key, line in lines).encode(), 6, mtime=0))
            row = f"{lines[0][0]} ", f"{lines[-1][0]} ", *where
            lines.clear()
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _DIRECTORY)], schema=_DIRECTORY)

        for batch in batches:
            for entry in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lines.append(entry)
                if len(lines) == block_lines:
                    yield pack()
        if lines:
            yield pack()
        files.close()

    return run


def write_archive(
    spark: SparkSession,
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    revisit_bytes: int = 0,
    date: str = CAPTURED,
    archive_bytes: int = ARCHIVE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> Archive:
    """Write one record for each page, and the index, into a new folder.

    Of pages with equal payloads of at least `revisit_bytes`, the one with the
    smallest id is written whole as a response and the others as revisits
    that name it; all shorter ones are responses.  Text payloads are stored in
    UTF-8, NULL as empty.  Pages without id are always responses, as are
    repeated rows of the smallest id.  Other columns are not archived.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    same = F.unhex(F.sha2("payload", 256))
    repeated = (
        rows.where(F.col("id").isNotNull() & (F.octet_length("payload") >= revisit_bytes))
        .select(same.alias("same"), "id", "url")
        .groupBy("same")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.min_by("url", "id").alias("first_url"))
        .where("first < last")
        .select("same", "first", "first_url")
    )
    again = F.col("first") < F.col("id")
    named = (
        rows.withColumn("same", same)
        .join(counted_keys(spark, repeated), "same", "left")
        .select(F.col("id").cast("string"), "url", "payload", F.when(again, F.col("first").cast("string")), F.when(again, F.col("first_url")))
    )
    archive = Archive(folder)
    named.mapInArrow(_write_records(folder, date, archive_bytes), "key string, line string, file string, offset long").write.parquet(archive.captures)
    captures = spark.read.parquet(archive.captures).select("key", "line")
    captures.repartitionByRange("key", "line").sortWithinPartitions("key", "line").mapInArrow(
        _write_index(folder, archive_bytes, block_lines), "first string, last string, file string, offset long, length long"
    ).write.parquet(archive.directory)
    return archive


def _read_record(stream) -> tuple[dict[str, str], bytes] | None:
    """Header fields and HTTP payload of the next record; None at the end."""
    if not stream.readline():
        return None
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    block = stream.read(int(fields["Content-Length"]))
    stream.read(4)
    payload = block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else b""
    if fields["WARC-Type"] == "response" and fields["WARC-Payload-Digest"] != f"sha1:{_digest(payload)}":
        raise ValueError(f"{fields['WARC-Record-ID']} does not match its digest")
    return fields, payload


def _page(name: str | None) -> str | None:
    return unquote(name[len("<urn:page:") : -1]) if name and name.startswith("<urn:page:") else None


_RECORDS = pa.schema(
    [(n, pa.string()) for n in ("id", "url", "record_type", "payload_digest", "refers_to", "refers_key")] + [("payload", pa.binary())]
)


def _read_files(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows, size = [], 0
                pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORDS)], schema=_RECORDS)
                with io.BufferedReader(system.open_input_stream(f"{base}/{file}", compression="gzip"), 1 << 20) as stream:
                    while record := _read_record(stream):
                        fields, payload = record
                        kind = fields["WARC-Type"]
                        if kind == "warcinfo":
                            continue
                        first = fields.get("WARC-Refers-To")
                        key = first and _capture_key(fields.get("WARC-Refers-To-Target-URI"), fields["WARC-Refers-To-Date"], first[1:-1]) + " "
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        rows.append((_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, digest, _page(first), key, None if first else payload))
                        size += len(payload) + 200
                        if size >= _BATCH_BYTES:
                            yield pack()
                            rows, size = [], 0
                if rows:
                    yield pack()

    return run


def read_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """One row for each archived page: id (as text), url, record_type, payload_digest, refers_to, refers_key and payload.

    payload is NULL for revisits; `refers_key` finds it with :func:`look_up`.
    Every payload is checked against its digest.
    """
    files = spark.read.parquet(archive.captures).select("file").distinct()
    fields = ", ".join(f"{f.name} {'binary' if f.name == 'payload' else 'string'}" for f in _RECORDS)
    # One file for each task.  A stated number of partitions keeps short rows that mean long files from being put together.
    return files.repartition(max(files.count(), 1)).mapInArrow(_read_files(archive.folder), fields)


class _Index:
    """Searches directory, blocks and records of an archive; keeps the last block, as keys arrive in order."""

    def __init__(self, archive: Archive):
        self.system, self.base = FileSystem.from_uri(archive.folder)
        self.directory = pa.dataset.dataset(FileSystem.from_uri(archive.directory)[1], filesystem=self.system, schema=_DIRECTORY, format="parquet")
        self.block: tuple[tuple[str, int] | None, list[bytes]] = None, []

    def blocks(self, low: str, high: str) -> list[tuple[bytes, bytes, str, int, int]]:
        """Directory rows of the blocks that can hold keys from `low` on up to those that begin with `high`."""
        field = pa.dataset.field
        found = self.directory.to_table(filter=(field("last") >= low) & (field("first") <= high + "\U0010ffff"))
        return sorted((r["first"].encode(), r["last"].encode(), r["file"], r["offset"], r["length"]) for r in found.to_pylist())

    def fetch(self, file: str, offset: int, length: int) -> bytes:
        with self.system.open_input_file(f"{self.base}/{file}") as f:
            return gzip.decompress(f.read_at(length, offset))

    def lines(self, file: str, offset: int, length: int) -> list[bytes]:
        if self.block[0] != (file, offset):
            self.block = (file, offset), self.fetch(file, offset, length).splitlines()
        return self.block[1]

    def captures(self, blocks: list, lasts: list[bytes], prefix: bytes) -> Iterator[tuple[str, dict]]:
        """Key and description of every capture whose key begins with the prefix."""
        for first, _, *where in blocks[bisect_left(lasts, prefix) :]:
            if first > prefix and not first.startswith(prefix):
                return
            lines = self.lines(*where)
            for line in lines[bisect_left(lines, prefix) :]:
                if not line.startswith(prefix):
                    return
                key, _, own = line.decode().partition(" {")
                yield key, json.loads("{" + own)


_FOUND = pa.schema([("prefix", pa.string()), ("key", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _look_up(archive: Archive):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(archive)
        for batch in batches:
            wanted = [p for p in batch.column(0).to_pylist() if p]
            if not wanted:
                continue
            blocks = index.blocks(wanted[0], wanted[-1])
            lasts, rows, size = [b[1] for b in blocks], [], 0
            pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FOUND)], schema=_FOUND)
            for prefix in wanted:
                for key, own in index.captures(blocks, lasts, prefix.encode()):
                    payload = None
                    if own["type"] == "response":
                        payload = _read_record(io.BytesIO(index.fetch(own["file"], own["offset"], own["length"])))[1]
                        size += len(payload)
                    rows.append((prefix, key, own["type"], own["digest"], payload))
                    if size >= _BATCH_BYTES:
                        yield pack()
                        rows, size = [], 0
            if rows:
                yield pack()

    return run


def look_up(archive: Archive, prefixes: DataFrame, column: str = "prefix") -> DataFrame:
    """Every capture whose key begins with one of the prefixes: prefix, key, record_type, payload_digest, payload.

    A prefix is a whole key or an address from :func:`url_key`, followed by a
    blank, or the reversed host of a site.  NULL, empty and repeated prefixes
    are left out.  Prefixes are sorted over the tasks, so each task reads its own
    part of the directory and every block once.
    """
    wanted = prefixes.select(F.col(column).alias("prefix")).where("prefix <> ''").distinct()
    tasks = int(prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return wanted.repartitionByRange(tasks, "prefix").sortWithinPartitions("prefix").mapInArrow(
        _look_up(archive), "prefix string, key string, record_type string, payload_digest string, payload binary"
    )


def archived_payloads(spark: SparkSession, archive: Archive) -> DataFrame:
    """The rows of :func:`read_archive` with payload_bytes, those of revisits looked up in the record that they refer to."""
    records = read_archive(spark, archive).withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload")
    path = f"{archive.folder}/records"
    records.write.parquet(path)
    records = spark.read.schema(records.schema).parquet(path)
    found = look_up(archive, records, "refers_key").where("record_type = 'response'")
    found = found.groupBy(F.col("prefix").alias("refers_key"), "payload_digest").agg(F.first(F.octet_length("payload").cast("long")).alias("full_bytes"))
    return (
        records.join(counted_keys(spark, found), ["refers_key", "payload_digest"], "left")
        .withColumn("payload_bytes", F.coalesce("payload_bytes", "full_bytes"))
        .drop("full_bytes")
    )
