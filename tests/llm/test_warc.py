"""Archives that are written and read back through the capture index."""

from __future__ import annotations

import gzip
import re
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from spendcast.llm import warc

SCHEMA = "page_id long, url string, html string, key string, digest string, name string"


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)


def pages(spark):
    hot = [(k, "http://Busy.example.org/", f"visit {k // 2}") for k in range(60)]
    rest = [(100 + k, f"https://site{k % 5}.example.com:8080/p/{k}?q=a b\n{k}", "é" * k) for k in range(40)]
    odd = [(200, None, None), (201, "", ""), (202, "not a url", "x" * 300_000), (203, "http://a.b/\r\nX: y", "\r\n\r\nWARC/1.1\r\n"), (204, "http://a.b/", "same"), (204, "http://a.b/", "same"), (None, "http://a.b/", "same"), (-5, "http://a.b/", "same")]
    return [*hot, *rest, *odd], spark.createDataFrame([(*row, None, None, None) for row in [*hot, *rest, *odd]], SCHEMA).repartition(5)


def expected(rows, least):
    largest = {}
    for page_id, _, html in rows:
        if page_id is not None:
            largest[html or ""] = max(page_id, largest.get(html or "", page_id))
    out = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        original = largest.get(html or "") if len(data) >= least else page_id
        again = original != page_id
        out.append((page_id, len(data), b32encode(sha1(data).digest()).decode(), "revisit" if again else "response", original if again else None, None if again else data))
    return sorted(out, key=str)


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, scratch, least):
    rows, frame = pages(spark)
    archive = warc.write_archive(frame, f"file://{scratch}/archive", least)
    read = warc.read_captures(warc.open_archive(f"{scratch}/archive"), frame)
    got = sorted(((*row[:5], row[5] if row[5] is None else bytes(row[5])) for row in read.collect()), key=str)
    assert got == expected(rows, least)
    assert archive.firsts == sorted(archive.firsts) and len(archive.names) > 1


def test_records_follow_the_format(spark, scratch):
    _, frame = pages(spark)
    warc.write_archive(frame, scratch)
    store, path = warc.store(scratch)
    names = [x.path for x in store.get_file_info(warc.fs.FileSelector(path)) if x.path.endswith(".warc.gz")]
    data = b"".join(gzip.decompress(open(name, "rb").read()) for name in names)
    assert len(re.findall(rb"WARC/1\.1\r\nWARC-Type: (?:response|revisit)\r\n", data)) == 108


def test_reads_only_what_is_asked(spark, scratch):
    _, frame = pages(spark)
    archive = warc.write_archive(frame, scratch)
    asked = spark.createDataFrame([(110, "https://site0.example.com:8080/p/10?q=a b\n10"), (1, "http://nowhere/"), (999, None)], "page_id long, url string")
    assert [r.page_id for r in warc.read_captures(archive, asked).collect()] == [110]


def test_keys_sort_by_site(spark):
    urls = spark.createDataFrame([("http://www.Example.org/a?b",), ("HTTPS://user@example.org:81/",), (None,)], "url string")
    keys = [r[0] for r in urls.select(warc.capture_key(F.col("url"), F.lit(42))).collect()]
    assert keys == ["org,example,www)/a?b 000000000000002A", "org:81,example)/ 000000000000002A", ") 000000000000002A"]


def test_no_pages(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    assert warc.read_captures(warc.write_archive(empty, scratch), empty).count() == 0
