"""Manifests against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from odd_rows import no_documents, odd_documents
from pyspark.sql import functions as F

from spendcast.llm import merkle


def joined_hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a list of hashes, and each one's siblings before and after it on every level."""
    own, steps = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for step, at in zip(steps, own):
            first = at - at % 2
            step.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 2])))
        own, nodes = [at // 2 for at in own], [joined_hash(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], steps


def leaves_of(documents):
    digest = merkle.record_hash([F.col("doc_id"), F.col("source"), F.col("text")])
    return documents.select(F.col("source").alias("part"), F.col("doc_id").alias("key"), digest.alias("digest"), F.col("doc_id").alias("row"))


@pytest.mark.parametrize("levels", [2, 12])
def test_every_row_leads_to_the_root_of_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)  # few levels: blocks over blocks
    leaves = leaves_of(odd_documents(spark, [(100 + k, f"text {k % 40}") for k in range(70)]))
    parts = {}
    for row in leaves.collect():
        parts.setdefault(row.part, []).append(((row.key is not None, row.key or 0, row.digest), row.row, row.digest))
    order = sorted(parts, key=lambda part: (part is not None, (part or "").encode()))
    trees = [tree([digest for *_, digest in sorted(parts[part], key=lambda x: x[0])]) for part in order]
    root, last = tree([subroot for subroot, _ in trees])
    expected = [
        (str(row), subroot, root, digest, "".join(a + b for a, b in steps + end))
        for part, (subroot, every), end in zip(order, trees, last)
        for (_, row, digest), steps in zip(sorted(parts[part], key=lambda x: x[0]), every)
    ]
    proved = merkle.manifest(leaves.withColumn("row", F.struct("row", "digest")))
    found = proved.select("row.row", "subroot", "root", "row.digest", merkle.proof(F.col("steps")).alias("proof"), merkle.folded(F.col("row.digest"), F.col("steps")).alias("folded")).collect()
    assert sorted((str(r.row), r.subroot, r.root, r.digest, r.proof) for r in found) == sorted(expected)
    assert all(r.folded == root for r in found)


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    leaves = leaves_of(spark.createDataFrame([(k, "a", f"text {k}") for k in range(9)], "doc_id long, source string, text string"))
    changed = F.sha2(F.lit("another"), 256)
    assert merkle.manifest(leaves).where(merkle.folded(changed, F.col("steps")) == F.col("root")).count() == 0


def test_fields_cannot_run_into_each_other(spark):
    row = spark.range(1).select(*(merkle.record_hash([F.lit(a), F.lit(b)]) for a, b in (("ab", "c"), ("a", "bc"), (None, "-"), ("-", None)))).first()
    assert len(set(row)) == 4
    assert row[0] == joined_hash("2:ab1:c")


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    single = leaves_of(spark.createDataFrame([(1, None, None)], "doc_id long, source string, text string"))
    found = merkle.manifest(single).first()
    assert found.root == found.subroot == single.first().digest and found.steps == []
    assert merkle.manifest(leaves_of(no_documents(spark))).count() == 0
