"""Web pages in WARC archives with a two-level capture index.

Tasks write gzipped records into archives of their own. The index has a line for
each capture, sorted by its key: the URL with its host reversed, so that pages of one
site lie together, and the page's id. Lines are compressed in blocks, and a small
directory beside each index file has every block's first key and place. To read a
capture, a binary search finds the index file, another one the block; then two range
reads fetch the block and the record.

All files are reached through the folder's address, so it may be any store that
Arrow reads: local or shared disks, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
from base64 import b32encode
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import lru_cache
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, functions as F

from spendcast.llm.storage import kept, measured, parted

#: Lines in a compressed block of the index.
BLOCK_LINES = 1000
#: Compressed for speed: archives are read more often than they are moved.
LEVEL = 4

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)"


def store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address, and the folder's path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _in_key_order(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` in ranges of keys. The rows are small but stand for whole records, so their
    number of partitions is given and adaptive execution doesn't merge them."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)


def capture_key(url: Column, page_id: Column) -> Column:
    """``org,example,www)/path 000000000000002A``: keys of one site sort together.

    A null URL counts as an empty one, a null id comes first.
    """
    url = F.coalesce(url, F.lit(""))
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, _AUTHORITY, 1)), r"\.")), ",")
    number = F.lpad(F.hex(page_id), 16, "0")
    return F.concat(host, F.lit(")"), F.regexp_replace(url, _AUTHORITY, ""), F.lit(" "), F.coalesce(number, F.lit("-")))


def _record(page_id: int | None, url: str, payload: bytes, digest: bytes, original: int | None, date: str) -> bytes:
    """A response, or a revisit of the page ``original``."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer if original is not None else answer + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}", "WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url),
        f"WARC-Payload-Digest: sha1:{b32encode(digest).decode()}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if original is not None:
        lines += [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def parse(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The headers of a record, those of its HTTP answer, and the payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = lambda head: dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    headers = fields(head)
    answer, _, payload = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, fields(answer), payload


@dataclass
class Archive:
    """A written archive: its folder, and the first key and name of each index file in order."""

    folder: str
    firsts: list[bytes]
    names: list[str]


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0) -> Archive:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) and the index.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest id is stored and the others refer to it. A null payload is an empty one;
    equal rows get a record each, and so does a row with a null id, which nothing refers
    to; other columns are ignored; an empty table gives an archive without index files.

    Files get names of their own for each attempt of a task, and only those of finished
    tasks are in the index, so a lost executor leaves no trace in it. ``archive.json`` is
    written last.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    where, path = store(folder)
    where.create_dir(path, recursive=True)

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, path = store(folder)
        name, at = f"captures-{uuid.uuid4().hex}.warc.gz", 0
        with where.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                places = []
                for page in batch.to_pylist():
                    original = page["original"] if page["original"] != page["page_id"] else None
                    record = gzip.compress(_record(page["page_id"], page["url"] or "", page["payload"], bytes.fromhex(page["digest"]), original, date), LEVEL, mtime=0)
                    out.write(record)
                    places.append((at, len(record)))
                    at += len(record)
                offsets, lengths = zip(*places) if places else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array([name] * len(places)), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                    ["key", "name", "offset", "length"],
                )

    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("key", capture_key(F.col("url"), F.col("page_id")))
    repeated = measured(
        rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    # Only pages that may share their payload with others are joined with the list of such payloads.
    hashed = F.xxhash64("digest").alias("hash")
    alone, shared = parted(rows.select("*", hashed), "hash", repeated.select(hashed))
    found = alone.withColumn("original", F.lit(None).cast("long")).unionByName(shared.join(repeated, "digest", "left"))
    captures = kept(found.mapInArrow(write_records, "key string, name string, offset long, length long"))

    def write_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, path = store(folder)
        name, directory, lines, at = f"index-{uuid.uuid4().hex}", [], [], 0
        with where.open_output_stream(f"{path}/{name}.gz", compression=None) as out:

            def end_block() -> int:
                block = gzip.compress("\n".join(map(json.dumps, lines)).encode(), LEVEL, mtime=0)
                directory.append((lines[0][0], at, len(block)))
                lines.clear()
                return out.write(block)

            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    lines.append(row)
                    if len(lines) == BLOCK_LINES:
                        at += end_block()
            if lines:
                at += end_block()
        if directory:
            with where.open_output_stream(f"{path}/{name}.json", compression=None) as out:
                out.write(json.dumps(directory).encode())
            yield pa.RecordBatch.from_arrays([pa.array([directory[0][0]]), pa.array([name])], ["first", "name"])

    ordered = _in_key_order(captures, "key", "name", "offset")
    found = sorted((row["first"].encode(), row["name"]) for row in ordered.mapInArrow(write_index, "first string, name string").collect())
    archive = Archive(folder, [first for first, _ in found], [name for _, name in found])
    with where.open_output_stream(f"{path}/archive.json", compression=None) as out:
        out.write(json.dumps([[first.decode(), name] for first, name in found]).encode())
    return archive


def open_archive(folder: str) -> Archive:
    """An archive that was written before."""
    where, path = store(folder)
    with where.open_input_stream(f"{path}/archive.json", compression=None) as file:
        found = json.loads(file.read())
    return Archive(folder, [first.encode() for first, _ in found], [name for _, name in found])


class Reader:
    """Finds captures in the files of an archive; a task reads keys in order, so few files and blocks are kept open."""

    def __init__(self, archive: Archive):
        self.archive = archive
        self.store, self.path = store(archive.folder)
        self.file = lru_cache(32)(lambda name: self.store.open_input_file(f"{self.path}/{name}"))
        self.directory = lru_cache(4)(self._directory)
        self.block = lru_cache(4)(self._block)

    def _range(self, name: str, offset: int, length: int) -> bytes:
        return gzip.decompress(self.file(name).read_at(length, offset))

    def _directory(self, name: str) -> tuple[list[bytes], list[tuple[int, int]]]:
        with self.store.open_input_stream(f"{self.path}/{name}.json", compression=None) as file:
            found = json.loads(file.read())
        return [first.encode() for first, _, _ in found], [(offset, length) for _, offset, length in found]

    def _block(self, name: str, offset: int, length: int) -> dict[str, list[tuple[str, int, int]]]:
        lines: dict[str, list[tuple[str, int, int]]] = {}
        for line in self._range(f"{name}.gz", offset, length).splitlines():
            key, *place = json.loads(line)
            lines.setdefault(key, []).append(tuple(place))
        return lines

    def _before(self, firsts: list[bytes], key: bytes) -> Iterator[int]:
        """What may hold ``key``: the last that begins before it, and all that begin with it."""
        at = bisect_right(firsts, key) - 1
        while at >= 0:
            yield at
            if firsts[at] != key:
                return
            at -= 1

    def find(self, key: str) -> Iterator[bytes]:
        """The records of one capture key."""
        for file in self._before(self.archive.firsts, key.encode()):
            firsts, places = self.directory(self.archive.names[file])
            for block in self._before(firsts, key.encode()):
                for place in self.block(self.archive.names[file], *places[block]).get(key, []):
                    yield self._range(*place)


def read_captures(archive: Archive, pages: DataFrame) -> DataFrame:
    """The records of the given pages (``page_id``, ``url``): ``page_id``, ``payload_bytes``,
    ``payload_digest`` in base32, ``record_type``, ``refers_to`` and the ``payload``, null for a revisit.

    Equal requests are one; a page without a record gives no row. A payload that doesn't
    fit its digest is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(archive)
        for batch in batches:
            rows, waiting = [], 0
            for key in batch.column(0).to_pylist():
                for record in reader.find(key):
                    headers, answer, payload = parse(record)
                    digest, response = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"] == "response"
                    if response and b32encode(sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged record of {headers['WARC-Record-ID']}")
                    page = lambda name: None if (x := headers.get(name, "None>")[10:-1]) in ("", "None") else int(x)
                    rows.append((
                        page("WARC-Record-ID"), int(answer["Content-Length"]), digest, headers["WARC-Type"],
                        page("WARC-Refers-To"), payload if response else None,
                    ))
                    waiting += len(payload)
                if waiting > 8 << 20:
                    yield _batch(rows)
                    rows, waiting = [], 0
            yield _batch(rows)

    keys = pages.select(capture_key(F.col("url").cast("string"), F.col("page_id").cast("long")).alias("key")).distinct()
    return _in_key_order(keys, "key").mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names)
