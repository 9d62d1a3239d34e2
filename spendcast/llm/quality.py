"""Document quality from a generalised additive model with pairwise interactions.

The score of a document is the logistic of a sum of looked-up values: one table
for each feature of the text and one for each of a few pairs of features. Boosting
fits the tables: it visits the features in turn, again and again, and each time
adds a small step of a shallow tree on that feature alone. The pairs follow on
what the single features leave unexplained. The tables show what each feature adds.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from spendcast.llm.training import picked, with_texts
from spendcast.llm.utf8 import runs, utf8, word_hashes, words

#: Labelled documents that a model is fitted to at most.
SAMPLE_ROWS = 20_000
#: Bytes of text whose features are computed at once.
CHUNK = 2 << 20

FEATURES = (
    "log_words", "word_length", "capitals", "digits", "marks", "symbols", "words_per_line", "words_per_sentence",
    "distinct_words", "common_lengths", "bare_symbols",
)
_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_MARK = np.isin(_BYTES, list(b".,;:'\"?-()"))
_END = np.isin(_BYTES, list(b".?!"))
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT & ~_MARK
_LINE = _BYTES == 10


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each text; shares have 0 where there is nothing to share."""
    data, offsets = utf8(texts)
    out = np.zeros((len(texts), len(FEATURES)))
    for first, last in runs(offsets, CHUNK):
        out[first:last] = _features(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
    return out


def _features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    def count(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(table[data], dtype=np.int64)))[offsets])

    # A text's end parts words even if the next text begins with a letter.
    split = np.insert(data, offsets[1:-1], 32)
    shifted = offsets + np.arange(len(offsets))
    begin, end = words(split)
    of_text = np.searchsorted(begin, shifted)
    n = np.maximum(np.diff(of_text), 1)
    lengths = end - begin
    total = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[of_text])
    hashes = word_hashes(split, begin, end)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(of_text, of_text[1:])])
    letters, visible = np.maximum(count(_LETTER), 1), np.maximum(total(lengths), 1)
    bare = _SYMBOL[split[begin]] if len(begin) else np.zeros(0, bool)
    return np.column_stack([
        np.log1p(np.diff(of_text)), visible / n, count(_CAPITAL) / letters, count(_DIGIT) / visible,
        count(_MARK) / visible, count(_SYMBOL) / visible, n / (count(_LINE) + 1), n / (count(_END) + 1),
        distinct / n, total(lengths <= 3) / n, total(bare) / n,
    ])


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``score`` adds up what they hold."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    intercept: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        return np.array([np.searchsorted(e, x, "right") for e, x in zip(edges, features.T)])

    def score(self, features: np.ndarray) -> np.ndarray:
        fine, coarse = self.bins(features, self.edges), self.bins(features, self.coarse)
        total = np.full(len(features), self.intercept)
        for values, at in zip(self.single, fine):
            total += values[at]
        for (a, b), values in self.pairs.items():
            total += values[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """The best cut of bins into two runs, by their sums of gradients and curvatures: its gain, the second run's first bin."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
    best = int(np.argmax(gains)) if len(gains) else 0
    return (float(gains[best]), best + 1) if len(gains) else (0.0, 0)


def _tree(g: np.ndarray, h: np.ndarray, leaves: int = 3) -> np.ndarray:
    """The value of each bin in a tree of a few leaves on one feature."""
    parts = [(0, len(g))]
    for _ in range(leaves - 1):
        found = [(*_split(g[a:b], h[a:b]), a, b) for a, b in parts]
        gain, at, a, b = max(found)
        if gain <= 1e-9:
            break
        parts.remove((a, b))
        parts += [(a, a + at), (a + at, b)]
    out = np.zeros(len(g))
    for a, b in parts:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + 1.0)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and the values of a tree that cuts rows once and then each part's columns once."""
    best, cut = -np.inf, 1
    for row in range(1, len(g)):
        gain = sum(_split(g[part].sum(0), h[part].sum(0))[0] + _gain(g[part].sum(), h[part].sum()) for part in (slice(row), slice(row, None)))
        if gain > best:
            best, cut = gain, row
    out = np.zeros_like(g)
    for part in (slice(cut), slice(cut, None)):
        _, column = _split(g[part].sum(0), h[part].sum(0))
        for side in (slice(column), slice(column, None)):
            out[part, side] = g[part, side].sum() / (h[part, side].sum() + 1.0)
    return float(best - _gain(g.sum(), h.sum())), out


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 6, rate: float = 0.15) -> AdditiveModel:
    """Boost the tables in turn: ``rounds`` times over the features, then a third as often over the best ``pairs``.

    Without rows of both labels, every score is the smoothed share of label 1.
    """
    edges = lambda n: [np.unique(np.quantile(x, np.linspace(0, 1, n + 1)[1:-1])) if len(x) else np.zeros(0) for x in features.T]
    model = AdditiveModel(edges(64), edges(12))
    model.single = [np.zeros(len(e) + 1) for e in model.edges]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model.intercept = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return model
    fine, coarse = model.bins(features, model.edges), model.bins(features, model.coarse)
    total = np.full(len(labels), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for at, values in zip(fine, model.single):
            g, h = (np.bincount(at, x, len(values)) for x in slopes())
            step = rate * _tree(g, h)
            values += step
            total += step[at]

    def table(a: int, b: int) -> tuple[float, np.ndarray]:
        shape = len(model.coarse[a]) + 1, len(model.coarse[b]) + 1
        at = coarse[a] * shape[1] + coarse[b]
        return _pair_tree(*(np.bincount(at, x, shape[0] * shape[1]).reshape(shape) for x in slopes()))

    ranked = sorted(combinations(range(features.shape[1]), 2), key=lambda pair: -table(*pair)[0])
    for _ in range(rounds // 3):
        for a, b in ranked[:pairs]:
            step = rate * table(a, b)[1]
            model.pairs[a, b] = model.pairs.get((a, b), 0) + step
            total += step[coarse[a], coarse[b]]
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """A model of ``labels.quality`` from the features of at most ``rows`` labelled documents."""
    sample = with_texts(picked(labels, "quality", rows), documents)
    measure = F.arrow_udf(lambda texts: pa.array(list(text_features(texts)), pa.list_(pa.float64())), "array<double>")
    found = sample.select("doc_id", "label", measure("text").alias("features")).toPandas().sort_values("doc_id")
    features = np.stack(found["features"]) if len(found) else np.zeros((0, len(FEATURES)))
    return fit(features, found["label"].to_numpy(float))


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """The score of each whole text, from 0 to 1; higher is better. A null text scores as an empty one."""
    score = F.arrow_udf(lambda texts: pa.array(model.score(text_features(texts))), "double")
    return score(text.cast("string"))
