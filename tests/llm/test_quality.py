"""The additive quality model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from odd_rows import PROSE, no_documents, odd_documents
from pyspark.sql import functions as F

from spendcast.llm import quality
from spendcast.llm.training import held_out


def made_up_texts(n, seed=1):
    """Invented prose and invented junk, labelled 1 and 0."""
    draw = np.random.default_rng(seed)
    words = PROSE.split()
    texts, labels = [], np.arange(n) % 2
    for good in labels:
        picked = draw.choice(words, draw.integers(5, 60))
        texts.append(" ".join(picked) if good else " | ".join(w + "###" for w in picked))
    return texts, labels.astype(float)


def test_learns_quality_on_texts_not_seen():
    texts, labels = made_up_texts(600)
    model = quality.fit(quality.text_features(pa.array(texts)), labels)
    unseen, truth = made_up_texts(200, seed=2)
    scores = model.score(quality.text_features(pa.array(unseen)))
    assert ((scores >= 0.5) == truth).mean() > 0.98


def test_pairs_explain_what_single_features_cannot():
    x = np.random.default_rng(3).uniform(size=(4000, 3))
    labels = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x, labels)
    assert ((model.score(x) >= 0.5) == labels).mean() > 0.95
    assert (0, 1) in model.pairs


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    texts = [PROSE, "", None, "a b", "b", " c", "x" * 50, "é è", PROSE * 3]
    together = quality.text_features(pa.array(texts))
    assert np.isfinite(together).all()
    for text, row in zip(texts, together):
        assert np.array_equal(quality.text_features(pa.array([text], pa.string()))[0], row)


def test_distinct_words_are_told_apart_by_all_their_letters():
    texts = ["переводчик переводчиц переводить", "中文维基百科 中文维基新闻", "counterattack counterpoints", "переводчик переводчик"]
    shares = quality.text_features(pa.array(texts))[:, quality.FEATURES.index("distinct_words")]
    assert shares.tolist() == [1, 1, 1, 0.5]


def test_scores_odd_documents(spark):
    documents = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, 1), (7, 0), (None, 1), (8, None)], "doc_id long, quality int")
    model = quality.fit_quality(documents, labels)
    scores = [r.s for r in documents.select(quality.quality_score(model, F.col("text")).alias("s")).collect()]
    assert len(scores) == 13 and all(0 <= s <= 1 for s in scores)


def test_without_labels_every_score_is_the_same(spark):
    model = quality.fit_quality(odd_documents(spark), spark.createDataFrame([], "doc_id long, quality int"))
    assert set(model.score(quality.text_features(pa.array(["a", PROSE])))) == {0.5}
    assert no_documents(spark).select(quality.quality_score(model, F.col("text"))).count() == 0


def test_held_out_documents_are_a_fifth(spark):
    share = spark.range(10_000).select(F.avg(held_out(F.col("id")).cast("int"))).first()[0]
    assert 0.18 < share < 0.22
