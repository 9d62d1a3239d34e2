"""Fingerprints, near duplicates and connected components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from odd_rows import PROSE, no_documents, odd_documents

from spendcast.llm.components import components
from spendcast.llm.simhash import near_duplicates, near_links, text_fingerprint


def expected_groups(values, near):
    """The smallest member of each member's group, by trying all pairs."""
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            least = min(group[b] for b in values if near(a, b))
            if least < group[a]:
                group[a], changed = least, True
    return group


def expected_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t", "One", "One TWO", "a b c", PROSE, "É é\x0b\x1c x\x85y   z", PROSE * 9])
def test_fingerprint(text):
    assert text_fingerprint(text, 3) == expected_fingerprint(text)


def test_links_connect_what_brute_force_connects(spark):
    draw = random.Random(5)
    values = set()
    for _ in range(12):  # families that spread bit by bit, one of them large
        value = draw.getrandbits(64)
        for _ in range(40):
            values.add(value)
            for _ in range(draw.choice([1, 2, 3])):
                value ^= 1 << draw.randrange(64)
    base = draw.getrandbits(64)
    values |= {base ^ (a << 8) ^ (b << 40) for a in range(16) for b in range(16)}
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
    links = near_links(spark.createDataFrame([(v,) for v in signed], "f long"), 2)
    assert all(near(r.a, r.b) for r in links.collect())
    least = {r.node: r.least for r in components(links).collect()}
    assert {v: least.get(v, v) for v in signed} == expected_groups(signed, near)


def test_components_of_long_paths_stars_and_rings(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, 100 + k) for k in range(1, 50)] + [(200, 201), (201, 202), (202, 200), (5, 5), (300, 300), (201, 200)]
    found = {r.node: r.least for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 61)} | {100 + k: 100 for k in range(1, 50)} | {201: 200, 202: 200}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_odd_documents(spark):
    rows = near_duplicates(odd_documents(spark), 3, 2).collect()
    group = {r.doc_id: r.component_id for r in rows if r.doc_id is not None}
    assert len(rows) == 13
    assert group[1] == group[2] == 1 and group[3] == group[4] == group[5] == 3 and group[9] == 9
    assert {r.component_id for r in rows if r.doc_id is None} == {1, 3}
    assert near_duplicates(no_documents(spark), 3, 2).count() == 0
