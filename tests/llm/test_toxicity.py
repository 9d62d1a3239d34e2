"""The recurrent toxicity network. All texts are made up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from odd_rows import PROSE, no_documents, odd_documents
from pyspark.sql import functions as F

from spendcast.llm import toxicity
from spendcast.llm.utf8 import utf8

INSULTS = ["blockhead", "dimwit", "nitwit"]


def made_up_texts(n, seed):
    draw, words = np.random.default_rng(seed), PROSE.lower().split()
    texts, labels = [], (np.arange(n) % 4 == 0).astype(float)
    for toxic in labels:
        picked = list(draw.choice(words, draw.integers(10, 120)))
        if toxic:
            picked[draw.integers(len(picked))] = str(draw.choice(INSULTS)) + str(draw.choice(["", "s", "ish"]))
        texts.append(" ".join(picked))
    return texts, labels


@pytest.fixture(scope="module")
def network():
    texts, labels = made_up_texts(800, 1)
    return toxicity.train(pa.array(texts), labels, steps=150)


def test_recognises_toxic_texts_not_seen(network):
    texts, labels = made_up_texts(300, 2)
    assert ((network.score(pa.array(texts)) >= 0.5) == labels).mean() > 0.97


def test_reads_long_texts_to_their_end(network):
    clean = " ".join(PROSE.lower().split() * 4000)
    low, high = network.score(pa.array([clean, clean + " you dimwit"]))
    assert low < 0.5 < high


def test_phrases_of_17_words_lie_whole_in_a_window():
    for count in (17, 32, 33, 48, 49, 200):
        of = toxicity.read(*utf8(pa.array(["word " * count])))
        ends = of.windows + of.length
        assert ends.max() == count
        assert all(((of.windows <= k) & (k + 17 <= ends)).any() for k in range(count - 16))


def test_score_does_not_depend_on_neighbours(network):
    texts = [PROSE, "", None, "you nitwit", "a", "x" * 1000, "é è"]
    together = network.score(pa.array(texts))
    alone = [network.score(pa.array([text], pa.string()))[0] for text in texts]
    assert np.allclose(together, alone, atol=1e-5)


def test_slopes_match_differences():
    network = toxicity.Network.fresh()
    for name in ("pieces", "words", "enter", "bias", "recur", "attend", "judge", "level"):
        setattr(network, name, getattr(network, name).astype(float))
    of = toxicity.read(*utf8(pa.array(["a few words that end soon", "some other words " * 12])))
    windows, labels = np.arange(len(of.windows)), np.arange(len(of.windows)) % 2

    def loss():
        odds = network.odds(of)
        return np.mean(np.log1p(np.exp(odds)) - labels * odds)

    slopes = toxicity._step(network, of, windows, labels)
    for name in ("enter", "bias", "recur", "attend", "judge", "level", "words", "pieces"):
        values = getattr(network, name)
        at = np.unravel_index(np.abs(slopes[name]).argmax(), values.shape)
        before = values[at]
        values[at] = before + 1e-3
        up = loss()
        values[at] = before - 1e-3
        down = loss()
        values[at] = before
        assert slopes[name][at] == pytest.approx((up - down) / 2e-3, rel=0.02), name


def test_scores_odd_documents(spark):
    documents = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, 1), (7, 0), (None, 1), (8, None)], "doc_id long, toxic int")
    network = toxicity.fit_toxicity(documents, labels)
    scores = [r.s for r in documents.select(toxicity.toxicity_score(network, F.col("text")).alias("s")).collect()]
    assert len(scores) == 13 and all(0 <= s <= 1 for s in scores)
    none = toxicity.fit_toxicity(no_documents(spark), labels)
    assert no_documents(spark).select(toxicity.toxicity_score(none, F.col("text"))).count() == 0


def test_without_labels_nothing_is_toxic():
    network = toxicity.train(pa.array([], pa.string()), np.zeros(0))
    assert (network.score(pa.array(["any text", "", None])) < 0.5).all()
