"""Toxicity of texts from a small recurrent network, trained and run in numpy.

A word is read as the sum of two inputs: a vector of its own and the vectors of
its three-byte pieces, so an unseen form of an insult still looks like one. A
gated recurrent layer reads each window of words forwards and another backwards;
attention weighs the words' states into one vector, and a logistic unit scores it.
The windows of a text overlap, and all are scored. The highest counts, as one
insult is enough.

Labels are given for whole documents. Training therefore begins with all windows
of the toxic ones and then goes on with those that the network itself ranks first
in each document, beside the worst-ranked and some random windows of clean ones.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from spendcast.llm.training import picked, with_texts
from spendcast.llm.utf8 import runs, utf8, words

#: Labelled documents of either kind that a model is trained on at most, and the longest text among them in bytes.
TOXIC_ROWS, CLEAN_ROWS, LONGEST = 2000, 4000, 4096
#: Words in a window, and from the start of one to the next. A phrase of up to 17 words lies whole in a window.
WINDOW, STRIDE = 32, 16
#: Sizes of a word's vector and of a recurrent state.
INPUT, STATE = 8, 8
PIECE_BITS, WORD_BITS = 14, 15
#: Bytes of text that are read at once.
CHUNK = 1 << 18
#: Windows that are scored at once.
PART = 2048

_BYTES = np.arange(256)
_BETWEEN = ~(((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 48) & (_BYTES <= 57) | (_BYTES >= 128))
_LOWER = np.where(_BETWEEN, 32, np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES | 32, _BYTES)).astype(np.uint8)


@dataclass
class Words:
    """The words of some texts: hashes of each word and of its pieces, and the words' windows."""

    word: np.ndarray
    piece: np.ndarray
    first: np.ndarray  # of each word's pieces; one more than there are words
    windows: np.ndarray  # first word of each window
    length: np.ndarray  # words in it; none for a text without words
    text: np.ndarray  # whose window it is


def read(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of texts that lie in ``data`` between ``offsets``."""
    parted = _LOWER[np.insert(data, offsets, 32)]
    starts = offsets + np.arange(len(offsets))  # of the space before each text
    begin, end = words(parted, _BETWEEN)
    size = end - begin
    first = np.concatenate(([0], np.cumsum(size)))
    parted = parted.astype(np.uint32)
    pieces = (parted[:-2] | parted[1:-1] << 8 | parted[2:] << 16) * np.uint32(0x9E3779B1) if len(parted) > 2 else np.zeros(0, np.uint32)
    piece = pieces[np.repeat(begin - 1 - first[:-1], size) + np.arange(first[-1])]
    position = (np.arange(first[-1]) - np.repeat(first[:-1], size)).astype(np.uint32)
    word = np.add.reduceat(piece * (position * np.uint32(0x85EBCA6B) | np.uint32(1)), first[:-1], dtype=np.uint32) if len(size) else np.zeros(0, np.uint32)
    of_text = np.searchsorted(begin, starts)
    count = np.diff(of_text)
    windows = np.maximum(1, -(-(count - (WINDOW - STRIDE)) // STRIDE))
    text = np.repeat(np.arange(len(count)), windows)
    inner = STRIDE * (np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows))
    return Words(
        word * np.uint32(0xC2B2AE35) >> np.uint32(32 - WORD_BITS), piece >> np.uint32(32 - PIECE_BITS), first,
        of_text[:-1][text] + inner, np.minimum(count[text] - inner, WINDOW), text,
    )


@dataclass
class Network:
    pieces: np.ndarray
    words: np.ndarray
    enter: np.ndarray  # from a word to the gates, forwards and backwards
    bias: np.ndarray
    recur: np.ndarray  # from a state to the gates
    attend: np.ndarray
    judge: np.ndarray
    level: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)  # from the highest window to a document's log odds

    @classmethod
    def fresh(cls, seed: int = 7) -> Network:
        draw = lambda *shape, by=1.0: (np.random.default_rng([seed, *shape]).normal(0, by, shape)).astype(np.float32)
        return cls(
            draw(1 << PIECE_BITS, INPUT, by=0.1), draw(1 << WORD_BITS, INPUT, by=0.02), draw(2, INPUT, 3 * STATE, by=0.5),
            np.zeros((2, 3 * STATE), np.float32), draw(2, STATE, 3 * STATE, by=0.3), draw(2 * STATE, by=0.3),
            draw(2 * STATE, by=0.3), np.zeros(1, np.float32),
        )

    def vectors(self, of: Words) -> np.ndarray:
        if not len(of.word):
            return np.zeros((0, INPUT), np.float32)
        sums = np.add.reduceat(self.pieces[of.piece], of.first[:-1], axis=0)
        return sums / np.sqrt(np.diff(of.first), dtype=np.float32)[:, None] + self.words[of.word]

    def run(self, inputs: np.ndarray, at: np.ndarray, length: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The log odds of windows whose words are the rows ``at`` of ``inputs``; ``keep`` gets what ``slopes`` needs."""
        steps = at.shape[1]
        states = np.empty((2, steps, len(at), STATE), np.float32)
        for way in (0, 1):
            gates = inputs @ self.enter[way] + self.bias[way]
            state = np.zeros((len(at), STATE), np.float32)
            for t in range(steps) if way == 0 else reversed(range(steps)):
                given, fed = gates[at[:, t]], state @ self.recur[way]
                mix = 0.5 + 0.5 * np.tanh(0.5 * (given[:, : 2 * STATE] + fed[:, : 2 * STATE]))
                update, reset = mix[:, :STATE], mix[:, STATE:]
                new = np.tanh(given[:, 2 * STATE :] + reset * fed[:, 2 * STATE :])
                if keep is not None:
                    keep.append((way, t, state, fed, update, reset, new))
                state = new + update * (state - new)
                states[way, t] = state
        both = np.concatenate((states[0], states[1]), axis=2)
        weight = both @ self.attend
        weight[np.arange(steps)[:, None] >= np.maximum(length, 1)] = -np.inf
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tbs->bs", weight, both)
        if keep is not None:
            keep.append((both, weight, pooled))
        return pooled @ self.judge + self.level[0]

    def slopes(self, inputs: np.ndarray, at: np.ndarray, keep: list, error: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Gradients for the inputs and the parameters, from those of the log odds."""
        both, weight, pooled = keep.pop()
        out = {"judge": error @ pooled, "level": error.sum(keepdims=True), "enter": np.zeros_like(self.enter), "bias": np.zeros_like(self.bias), "recur": np.zeros_like(self.recur)}
        to_pooled = error[:, None] * self.judge
        to_weight = weight * (np.einsum("tbs,bs->tb", both, to_pooled) - (pooled * to_pooled).sum(1))
        out["attend"] = np.einsum("tb,tbs->s", to_weight, both)
        to_both = weight[:, :, None] * to_pooled + to_weight[:, :, None] * self.attend
        to_words = np.zeros((at.shape[1], len(at), INPUT), np.float32)
        carried = np.zeros((len(at), STATE), np.float32)
        for k, (way, t, state, fed, update, reset, new) in enumerate(reversed(keep)):
            if k == at.shape[1]:
                carried = np.zeros_like(carried)
            carried = carried + to_both[t, :, way * STATE : (way + 1) * STATE]
            to_new = carried * (1 - update) * (1 - new * new)
            to_update = carried * (state - new) * update * (1 - update)
            to_reset = to_new * fed[:, 2 * STATE :] * reset * (1 - reset)
            to_given = np.concatenate((to_update, to_reset, to_new), axis=1)
            to_fed = np.concatenate((to_update, to_reset, to_new * reset), axis=1)
            out["recur"][way] += state.T @ to_fed
            carried = carried * update + to_fed @ self.recur[way].T
            given = inputs[at[:, t]]
            out["enter"][way] += given.T @ to_given
            out["bias"][way] += to_given.sum(0)
            to_words[t] += to_given @ self.enter[way].T
        to_inputs = np.zeros_like(inputs)
        _add(to_inputs, at.T.ravel(), to_words.reshape(-1, INPUT))
        return to_inputs, out

    def odds(self, of: Words) -> np.ndarray:
        """The log odds of every window, some thousand windows at a time."""
        inputs, out = self.vectors(of), []
        for k in range(0, len(of.windows), PART):
            part = slice(k, k + PART)
            low, high = of.windows[k], (of.windows[part] + of.length[part]).max()
            at = np.minimum(_places(of, part) - low, high - low)
            out.append(self.run(np.concatenate((inputs[low:high], np.zeros((1, INPUT), np.float32))), at, of.length[part]))
        return np.concatenate(out)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each whole text is toxic."""
        data, offsets = utf8(texts)
        highest = np.empty(len(texts))
        for first, last in runs(offsets, CHUNK):
            of = read(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            odds = self.odds(of)
            highest[first:last] = np.maximum.reduceat(odds, np.searchsorted(of.text, np.arange(last - first)))
        return 1 / (1 + np.exp(-(self.scale[0] * highest + self.scale[1])))


def _places(of: Words, part: slice | np.ndarray) -> np.ndarray:
    """The words of windows, a row each; the last row of the inputs, a zero, is what follows a text's end."""
    at = of.windows[part, None] + np.arange(WINDOW)
    at[np.arange(WINDOW) >= of.length[part, None]] = len(of.word)
    return at


def _add(to: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    for k in range(to.shape[1]):
        to[:, k] += np.bincount(rows, values[:, k], len(to)).astype(to.dtype)


def _step(network: Network, of: Words, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """The gradients of the cross entropy over some windows."""
    at = _places(of, windows)
    used, at = np.unique(at, return_inverse=True)
    at = at.reshape(len(windows), WINDOW)
    real = used[used < len(of.word)]
    size = np.diff(of.first)[real]
    first = np.concatenate(([0], np.cumsum(size)))
    piece = of.piece[np.repeat(of.first[real] - first[:-1], size) + np.arange(first[-1])]
    part = Words(of.word[real], piece, first, of.windows, of.length, of.text)
    inputs = np.concatenate((network.vectors(part), np.zeros((len(used) - len(real), INPUT), np.float32)))
    keep: list = []
    odds = network.run(inputs, at, of.length[windows], keep)
    error = ((1 / (1 + np.exp(-odds)) - labels) / len(labels)).astype(np.float32)
    to_inputs, out = network.slopes(inputs, at, keep, error)
    to_inputs = to_inputs[: len(real)]
    out["words"], out["pieces"] = np.zeros_like(network.words), np.zeros_like(network.pieces)
    _add(out["words"], part.word, to_inputs)
    _add(out["pieces"], piece, np.repeat(to_inputs / np.sqrt(np.maximum(size, 1), dtype=np.float32)[:, None], size, axis=0))
    return out


def train(texts: pa.Array, labels: np.ndarray, steps: int = 350, batch: int = 256, rate: float = 0.01, seed: int = 7) -> Network:
    """A network for whole texts and their labels; without labels of both kinds it scores their smoothed share."""
    network = Network.fresh(seed)
    if len(np.unique(labels)) < 2:
        share = (labels.sum() + 0.25) / (len(labels) + 1)  # without any labels, nothing is called toxic
        return replace(network, scale=(0.0, float(np.log(share / (1 - share)))))
    of, draw = read(*utf8(texts)), np.random.default_rng(seed)
    toxic = labels[of.text] > 0
    moments = {name: [np.zeros_like(getattr(network, name)) for _ in range(2)] for name in ("pieces", "words", "enter", "bias", "recur", "attend", "judge", "level")}
    done = 0
    while done < steps:
        if done < steps // 5:
            chosen = np.flatnonzero(toxic)
        else:
            rank = _ranks(of.text, network.odds(of))
            chosen = np.flatnonzero(rank < np.where(toxic, 2 if done < steps // 2 else 1, 1))
        clean = np.flatnonzero(~toxic)
        chosen = np.concatenate((chosen, draw.choice(clean, min(len(clean), toxic.sum()), replace=False)))
        draw.shuffle(chosen)
        for k in range(0, len(chosen), batch)[: steps - done]:
            part, done = chosen[k : k + batch], done + 1
            for name, slope in _step(network, of, part, toxic[part].astype(np.float32)).items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                getattr(network, name)[...] -= rate * (mean / (1 - 0.9**done)) / (np.sqrt(square / (1 - 0.99**done)) + 1e-6)
    odds = network.odds(of)
    highest = np.maximum.reduceat(odds, np.searchsorted(of.text, np.arange(len(texts))))
    return replace(network, scale=_scaled(highest.astype(float), labels.astype(float)))


def _ranks(text: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """The rank of each window among those of its text, from 0 for the highest odds."""
    order = np.lexsort((-odds, text))
    out = np.empty(len(text), np.int64)
    out[order] = np.arange(len(text)) - np.searchsorted(text, text[order])
    return out


def _scaled(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and level of the logistic curve from odds to labels, held close to 1 and 0."""
    a, b = 1.0, 0.0
    for _ in range(30):
        p = 1 / (1 + np.exp(-(a * odds + b)))
        g = np.array([((p - labels) * odds).sum() + (a - 1), (p - labels).sum() + b])
        h = p * (1 - p)
        curve = np.array([[(h * odds * odds).sum() + 1, (h * odds).sum()], [(h * odds).sum(), h.sum() + 1]])
        step = np.linalg.solve(curve, g)
        step *= min(1.0, 1.0 / np.abs(step).max()) if np.abs(step).max() else 1.0
        a, b = a - step[0], b - step[1]
    return float(a), float(b)


def fit_toxicity(documents: DataFrame, labels: DataFrame, toxic: int = TOXIC_ROWS, clean: int = CLEAN_ROWS) -> Network:
    """A network trained on at most so many documents that ``labels.toxic`` marks 1 and 0."""
    sample = picked(labels.where("toxic = 1"), "toxic", toxic).union(picked(labels.where("toxic = 0"), "toxic", clean))
    found = with_texts(sample, documents, LONGEST).toPandas().sort_values("doc_id")
    return train(pa.array(found["text"], pa.string()), found["label"].to_numpy(float))


def toxicity_score(network: Network, text: Column) -> Column:
    """The probability that each whole text is toxic; a null text scores as an empty one."""
    score = F.arrow_udf(lambda texts: pa.array(network.score(texts)), "double")
    return score(text.cast("string"))
