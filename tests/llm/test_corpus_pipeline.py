"""The stages of the corpus pipeline, one after the other. All texts are made up."""

from __future__ import annotations

import corpus_pipeline
import pytest
from odd_rows import PROSE, no_documents, odd_documents

QUESTION = "A farmer called Anna has 12 sheep and sells 5 sheep to her brother Tom for 40 dollars so how much does Anna get for each one?"


@pytest.fixture
def folder(spark, scratch):
    spark.createDataFrame([(k, int(k % 2 == 0)) for k in range(300, 420)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def documents(spark):
    words = PROSE.split()
    prose = lambda k: " ".join(words[(k * j * j + j) % len(words)] for j in range(40 + k % 7))
    labelled = [(k, prose(k) if k % 2 == 0 else " | ".join(w + "###" for w in prose(k).split())) for k in range(300, 420)]
    return odd_documents(spark, [*labelled, (500, f"{prose(1)} {QUESTION}"), (501, f'{prose(3)} password = "hunter2hunter2"')])


def test_stages(spark, folder):
    before, seen = documents(spark), []
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, before, folder)
        assert name == "packing" or after.schema == before.schema
        after.write.parquet(f"{folder}/{len(seen)}")
        before = spark.read.parquet(f"{folder}/{len(seen)}")
        seen.append({r.doc_id: r for r in before.collect()})
    good, single, clean, masked, packed = seen
    assert {k for k in range(300, 420) if k in good} == set(range(300, 420, 2)) and {1, 2, 500, 501} <= set(good)
    assert 1 in single and 2 not in single
    assert set(single) - set(clean) == {500}
    assert set(masked) == set(clean)
    assert masked[501].text.endswith('password = "[secret removed]"') and masked[501].n_chars == len(masked[501].text)
    assert masked[1].text == PROSE
    assert set(packed) == set(masked)


def test_rows_are_told_apart_by_id_and_text(spark, folder):
    other = "Rain fell on the harbour all night and by dawn the boats were gone from their moorings."
    third = "Nobody in the village could say who had built the stone bridge or when it was last repaired."
    rows = [(1, PROSE), (7, PROSE), (7, other), (8, third), (8, third), (None, PROSE), (None, QUESTION), (9, QUESTION + " Yes."), (9, third + " " + other)]
    before = spark.createDataFrame(rows, "doc_id long, text string")
    single = corpus_pipeline.keep_first_copies(spark, before.where(~before.text.startswith(QUESTION)), folder)
    assert sorted(map(tuple, single.collect())) == [(1, PROSE), (7, other), (8, third), (9, third + " " + other)]
    nameless = spark.createDataFrame([(None, other), (None, other), (None, third)], "doc_id long, text string")
    assert sorted(r.text for r in corpus_pipeline.keep_first_copies(spark, nameless, folder).collect()) == sorted([other, third])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, before, folder)
    assert {tuple(r) for r in clean.collect()} == {row for row in rows if not row[1].startswith(QUESTION)}


def test_stages_bear_empty_tables(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents(spark), folder).count() == 0


def test_run(spark, folder):
    documents(spark).write.parquet(f"{folder}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()} >= {1, 501}
