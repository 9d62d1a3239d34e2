"""Targets of sources, and rounding that meets them."""

from __future__ import annotations

import numpy as np
import pytest
from odd_rows import no_documents, odd_documents

from spendcast.llm import mixing


def targets_by_hand(sizes: dict, weights: tuple[int, ...], most: int) -> dict:
    weight = {name: weights[k % len(weights)] for k, name in enumerate(sorted(sizes, key=lambda name: (name is None, name or "")))}
    capped = {}
    while True:
        left = sum(sizes.values()) - sum(capped.values())
        free = sum(weight[name] for name in sizes if name not in capped)
        share = {name: left * weight[name] / free for name in sizes if name not in capped}
        above = {name: most * sizes[name] for name in share if share[name] > most * sizes[name]}
        if not above:
            return share | capped
        capped |= above


def test_targets_share_what_small_sources_cannot_take(spark):
    sizes = {"a": 10, "b": 5000, "c": 40, "d": 700, None: 1, "é": 300, "f": 0}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {row.source: row.target for row in mixing.source_targets(rows, (1, 2, 3), 3).collect()}
    assert found == pytest.approx(targets_by_hand(sizes, (1, 2, 3), 3))
    assert sum(found.values()) == pytest.approx(sum(sizes.values()))


def test_rounding_keeps_every_chance_and_the_expected_words():
    size = np.array([900, 700] + [90 - k for k in range(60)])
    chance = np.full(len(size), 0.3)
    drawn = np.array([mixing.settle(size, chance, np.random.default_rng(k), True) for k in range(3000)])
    assert set(np.unique(drawn)) == {0, 1}
    assert np.abs(drawn.mean(axis=0) - 0.3)[:-4].max() < 0.05  # the last one open, a short one, goes to the nearer side
    assert np.abs(drawn @ size - 0.3 * size.sum()).max() <= 45  # half of a short document


def test_one_document_stays_open_until_the_last_group():
    for size in ([5, 4, 3], [7], [100, 1]):
        chance = mixing.settle(np.array(size), np.full(len(size), 0.4), np.random.default_rng(1), False)
        assert ((chance > 0) & (chance < 1)).sum() <= 1
        assert chance @ size == pytest.approx(0.4 * sum(size))


@pytest.mark.parametrize("group", [8, 1 << 14])
def test_sources_meet_their_targets(spark, monkeypatch, group):
    monkeypatch.setattr(mixing, "GROUP", group)  # small groups: several levels
    documents = odd_documents(spark, [(100 + k, "word " * (1 + k * 7 % 50)) for k in range(600)])
    rows = mixing.mix_sources(documents).collect()
    assert len(rows) == documents.count()
    taken = {}
    for row in rows:
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        taken[row.target] = taken.get(row.target, 0) + row.taken
    longest = max(row.size for row in rows)
    assert all(abs(words - target) <= longest / 2 for target, words in taken.items())
    key = lambda row: tuple((value is not None, value or 0) for value in row)
    assert sorted(map(key, rows)) == sorted(map(key, mixing.mix_sources(documents.repartition(5)).collect()))


def test_no_documents(spark):
    assert mixing.mix_sources(no_documents(spark)).count() == 0
