"""Near duplicates by SimHash: fingerprints of 64 bits that differ in a few bits at most.

An inverted index over the fingerprints' eight bytes finds the candidates. If two
fingerprints differ in ``k`` bits, at most ``k`` of their bytes differ, so they
share ``8 - k`` bytes in place. A posting list for one byte would hold every 256th
fingerprint; a list here is for ``8 - k`` bytes together, the least number that a
pair must share. What meets in a list therefore has reached that count.

A list may still hold thousands of members, when a text has that many variants, and
their pairs would be millions. Members of a list are linked through the values half
way between them instead: fingerprints within ``k / 2`` bits of one value are within
``k`` bits of each other, and all are linked to the smallest of them. This loses no
connection. Each link is checked by its common bytes and its differing bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from xxhash import xxh64_intdigest

from spendcast.llm.components import components
from spendcast.llm.storage import kept

#: The seed of the shingles' hashes.
SEED = 42
#: Shingles that are counted at once.
BLOCK = 1 << 16


def text_fingerprint(text: str | None, width: int) -> int:
    """Bit by bit what more than half of the text's shingles have; 0 for a text without words.

    Small letters stand for A to Z, white space parts words, and a shingle is
    ``width`` words in a row, or all words of a shorter text.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined, ends = b" ".join(found), np.cumsum([len(word) + 1 for word in found])
    starts = (ends - [len(word) + 1 for word in found]).tolist()
    ends = (ends - 1).tolist()[min(width, len(found)) - 1 :]
    counts = np.zeros(64, np.int64)
    for k in range(0, len(ends), BLOCK):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[k : k + BLOCK], ends[k : k + BLOCK])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, width: int) -> Column:
    """The fingerprint of each whole text, as a signed number."""
    signed = lambda texts: pa.array(np.array([text_fingerprint(text.as_py(), width) for text in texts], np.uint64).view(np.int64))
    return F.arrow_udf(signed, "long")(text.cast("string"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _shared_bytes(a: Column, b: Column) -> Column:
    differing = a.bitwiseXOR(b)
    return sum(((differing.bitwiseAND(F.lit(_signed(0xFF << 8 * k)))) == 0).cast("int") for k in range(8))


def near_links(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints of at most ``bits`` differing bits, 0 or 2.

    ``fingerprints`` has one column of distinct numbers.
    """
    if bits not in (0, 2):
        raise ValueError("bits must be 0 or 2")
    free = list(combinations(range(8), bits))  # the bytes in which a list's members may differ
    masks = [_signed((1 << 64) - 1 - sum(0xFF << 8 * k for k in places)) for places in free]
    halves = [
        [_signed(sum(1 << bit for bit in flipped)) for n in range(bits // 2 + 1) for flipped in combinations([8 * k + j for k in places for j in range(8)], n)]
        for places in free
    ]
    value = F.col(fingerprints.columns[0])
    postings = fingerprints.select(value.alias("a"), F.posexplode(F.array(*(value.bitwiseAND(F.lit(mask)) for mask in masks))).alias("list", "bytes"))
    together = F.count("*").over(Window.partitionBy("list", "bytes"))
    half_way = F.array(*(F.array(*(F.lit(x) for x in flips)) for flips in halves))
    near = (
        postings.withColumn("members", together).where("members > 1")
        .select("a", F.explode(half_way[F.col("list")]).alias("flips"))
        .select("a", F.col("a").bitwiseXOR(F.col("flips")).alias("between"))
        .distinct()
    )
    least = F.min("a").over(Window.partitionBy("between"))
    return (
        near.select("a", least.alias("b")).where("a != b").distinct()
        .where((_shared_bytes(F.col("a"), F.col("b")) >= 8 - bits) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits))
    )


def near_duplicates(documents: DataFrame, width: int, bits: int, key: Column | None = None) -> DataFrame:
    """One row per document: ``doc_id``, its ``fingerprint`` (a signed number) and
    ``component_id``, the smallest ``doc_id`` reached over links of at most ``bits`` bits.

    Shingles have ``width`` words. A null text is an empty one, and all texts without
    words are linked; equal rows stay; a null ``doc_id`` is linked by its text but is
    never the smallest; other columns are ignored; an empty table gives no rows.
    A ``key`` of any type that has an order takes the place of ``doc_id``.
    """
    key = F.col("doc_id").cast("long") if key is None else key
    rows = kept(documents.select(key.alias("doc_id"), fingerprint(F.col("text"), width).alias("fingerprint")))
    texts = kept(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = texts.join(components(near_links(texts.select("fingerprint"), bits)), F.col("fingerprint") == F.col("node"), "left")
    roots = roots.select("fingerprint", "first", F.coalesce("least", "fingerprint").alias("root"))
    ids = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(roots.join(ids, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
