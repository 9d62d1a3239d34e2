"""Credentials in documents. All of them are made up."""

from __future__ import annotations

import re
from hashlib import sha256

from odd_rows import PROSE, no_documents, odd_documents
from pyspark.sql import functions as F

from spendcast.llm import secret_scan

LIVE, COPIED = "q7Xk29LmPz0RtVb84NcYw1Hs", "EXAMPLEkey000111222333aaabbb"
TEXTS = [
    'é password = "hunter2hunter2" and API-KEY, api_key:abcdefgh', "token=secret:abcdefgh", "Secret: short", "passwd='12345678'Password=Passw0rd",
    f"AKIA{'Q' * 12} AKIA{'Q' * 11} AKIAAKIA{'9' * 30}", f"{'a0' * 16} {'a0' * 15} token = {'0f' * 20}", f"live {LIVE} {PROSE}",
    "token=" * 5, "x" + "deadbeef" * 5000, "password=" + "y" * 100_000, *[f"see {COPIED}"] * 7,
]


def expected(text):
    """Counts and the digest for one text, by Python's expressions."""
    text, spans = text or "", []
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for place, (kind, pattern, group, least) in enumerate([("assign", assign, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]):
        spans += [(m.start(), place, m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
    return (*(sum(s[3] == kind for s in spans) for kind in ("assign", "access", "hex")), sha256(joined.encode()).hexdigest())


def documents(spark):
    frame = odd_documents(spark, [(100 + k, text) for k, text in enumerate(TEXTS)])
    return frame.withColumn("source", F.col("doc_id").cast("string"))


def scan(spark, frame):
    return secret_scan.summarise(*secret_scan.find_secrets(frame, repository=F.col("doc_id"), owner=F.col("source")))


def test_matches_what_the_patterns_say(spark):
    frame = documents(spark)
    want = sorted(((r.doc_id, *expected(r.text)) for r in frame.select("doc_id", "text").collect()), key=str)
    assert sorted((tuple(r)[:5] for r in scan(spark, frame).collect()), key=str) == want


def test_spread_tells_live_strings_from_examples(spark):
    spans = {r.doc_id: r.spans for r in scan(spark, documents(spark)).collect()}
    assert spans[106] == f"opaque:5:{5 + len(LIVE)}"
    assert all(spans[110 + k] == "" for k in range(7))


def test_owners_and_repositories_decide_together(spark):
    # Strings made up for the test, by owners and by repositories of each.
    spread = {"q7Xk29LmPz0RtVb84NcYw1Aa": (1, 30), "q7Xk29LmPz0RtVb84NcYw1Bb": (2, 15), "q7Xk29LmPz0RtVb84NcYw1Cc": (2, 3), "q7Xk29LmPz0RtVb84NcYw1Dd": (5, 1)}
    rows = [(k, f"see {secret}", f"{owner}", f"{owner}/{k}") for secret, (owners, each) in spread.items() for owner in range(owners) for k in range(each)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, owner string, repository string")
    _, found = secret_scan.find_secrets(frame, repository=F.col("repository"), owner=F.col("owner"))
    got = {tuple(r) for r in found.select("secret", "owners", "repositories", "reported").collect()}
    assert got == {(secret, owners, owners * each, live) for (secret, (owners, each)), live in zip(spread.items(), [True, False, True, False])}


def test_redacts_reported_secrets_only(spark):
    frame = documents(spark)
    masked = secret_scan.redact(frame, repository=F.col("doc_id"), owner=F.col("source"))
    assert masked.schema == frame.schema
    rows = masked.collect()
    text, before = {r.doc_id: r.text for r in rows}, {r.doc_id: r.text for r in frame.collect()}
    mask = secret_scan.MASK
    assert len(rows) == frame.count()
    assert text[100] == f'é password = "{mask}" and API-KEY, api_key:{mask}'
    assert text[103] == f"passwd='{mask}'Password={mask}"
    assert text[105] == f"{mask} {'a0' * 15} token = {mask}"
    assert text[106] == f"live {mask} {PROSE}"
    assert all(text[i] == before[i] for i in [1, 2, 3, 4, 7, 8, 101 + 1, *range(110, 117)])


def test_no_documents(spark):
    assert scan(spark, no_documents(spark)).count() == 0
    assert secret_scan.redact(no_documents(spark), F.col("doc_id"), F.col("source")).count() == 0
