"""Shards of nearly equal bytes."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

from odd_rows import no_documents, odd_documents

from spendcast.llm.sharding import minimax_cuts, shard_documents


def largest(sizes, cuts):
    bounds = [0, *cuts, len(sizes)]
    return max(sum(sizes[a:b]) for a, b in zip(bounds, bounds[1:]))


def test_cuts_are_as_good_as_the_best_of_all():
    draw = random.Random(8)
    for _ in range(200):
        sizes = [draw.choice([0, 1, 3, draw.randrange(50)]) for _ in range(draw.randrange(1, 10))]
        shards = draw.randrange(1, 5)
        best = min(largest(sizes, cuts) for cuts in combinations([k for k in range(len(sizes) + 1) for _ in range(shards)], shards - 1) if list(cuts) == sorted(cuts))
        cuts = minimax_cuts(sizes, shards)
        assert cuts == sorted(cuts) and len(cuts) == shards - 1
        assert largest(sizes, cuts) == best


def test_one_large_group_leaves_the_other_shards_even():
    cuts = [0, *minimax_cuts([1] * 500 + [1000] + [1] * 500, 5), 1001]
    assert [b - a for a, b in zip(cuts, cuts[1:])].count(1) <= 1
    assert max(b - a for a, b in zip(cuts, cuts[1:])) < 500


def test_shards_hold_equal_texts_together_and_number_their_rows(spark):
    draw = random.Random(9)
    more = [(1000 + k, f"text {k % 700} " * draw.randrange(1, 40) if k % 700 else "copied") for k in range(1500)]
    more += [(5000 + k, "hot") for k in range(300)]
    documents = odd_documents(spark, more).where("length(text) < 1000 or text is null")
    rows = shard_documents(documents, 4).collect()
    assert len(rows) == documents.count()
    slots, sizes, texts = defaultdict(list), defaultdict(int), defaultdict(set)
    by_id = {r.doc_id: r.text or "" for r in documents.collect() if r.doc_id is not None}
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        if r.doc_id is not None:
            assert r.size == len(by_id[r.doc_id].encode()) + 1
            texts[by_id[r.doc_id]].add(r.shard)
    assert set(slots) == {0, 1, 2, 3} and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(len(shards) == 1 for shards in texts.values())
    assert max(sizes.values()) < 1.05 * min(sizes.values())


def test_no_documents(spark):
    assert shard_documents(no_documents(spark)).count() == 0
