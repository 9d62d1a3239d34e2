"""Finding benchmark questions in documents, also when their numbers, names or units were changed.

Texts are reduced to templates: a quantity (a number with its unit, if it has one) and a
name (a run of capitalised words) each become one placeholder, however many words they
have, and all other words are lower-cased. The first word of a sentence has a capital
anyway. So every text is read in three ways: word by word, as a template in which such
first words are words, and as one in which they are names. Windows of each reading are
hashed, and the documents' windows are joined with the benchmark's by their hash. A bitmap
of fixed size, made from the benchmark, lets only possible partners into that join.
Windows of nothing but placeholders are left out, or every place in a table of numbers
would meet every place in a question that lists some.

A match with enough unchanged words is a copy, whatever was done to the others. One
that reaches its length only with changed words may be another question that happens
to be phrased alike. There, the original words behind the placeholders must correspond
along the whole match: what comes twice in the question must be one word in the
document too, and two names must not become one. Two numbers may. A question that is
shorter than that length counts when it is repeated whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from spendcast.llm.utf8 import SPACE, runs, utf8, word_hashes, words

#: Placeholders and words in a window.
WIDTH = 8
#: Words of a question that a document must have in a row, or nearly so, to count as contaminated.
LEAST_WORDS = 13
#: Words other than quantities and names that must be unchanged in a match that needs changed words;
#: more in a question that is shorter than ``LEAST_WORDS``.
LEAST_KEPT, LEAST_KEPT_SHORT = 2, 6
#: A question with fewer words can't be told from chance.
SHORTEST = 4
#: The bitmap has two to this power bits.
FILTER_BITS = 24
#: Bytes of text that are read at once.
CHUNK = 1 << 18

#: Words that are units when they follow a number.
UNITS = (
    "mm cm m km in inch inches ft foot feet yard yards mile miles g kg mg lb lbs pound pounds oz ounce ounces ton tons "
    "l ml litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks "
    "month months year years mph kmh dollar dollars euro euros cent cents percent degrees"
).split()

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_BETWEEN = ~(((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | _DIGIT | (_BYTES >= 128))
_LOWER = np.where(_CAPITAL, _BYTES | 32, _BYTES).astype(np.uint8)
_STOP = np.isin(_BYTES, list(b".?!:\n"))
_POINT = np.isin(_BYTES, list(b".,"))
_NUMBER, _NAME = (np.uint64(x) for x in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB))
#: The readings of a text.
WORDS, TEMPLATE, NAMED = range(3)


def _hashed(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    return word_hashes(data, *words(data))


_UNIT_HASHES = np.sort(_hashed(" ".join(UNITS).encode()))


def _capitalised(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Words of two letters or more that begin with a capital, Latin, Greek or Cyrillic, and don't go on with one."""
    first, second = data[begin], data[np.minimum(begin + 1, len(data) - 1)]
    # Two-byte capitals: letters with accents, then the Greek and the Cyrillic ones.
    wide = (first == 0xC3) & (second <= 0x9E) | np.isin(first, (0xC4, 0xC5)) & (second % 2 == 0) | (first == 0xCE) & (second <= 0xAB) | (first == 0xD0) & (second <= 0xAF)
    return wide & (end - begin > 2) | _CAPITAL[first] & ~_CAPITAL[second] & (end - begin > 1)


class Reading(NamedTuple):
    """A text's sequence of words and placeholders."""

    word: np.ndarray  # the number of its first word
    plain: np.ndarray  # the hash of its words, odd for quantities only
    typed: np.ndarray  # the same, but one value for all names and one for all quantities
    size: np.ndarray  # how many words it has


def _readings(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[Reading]]:
    """Where words begin in texts that begin at ``starts``, each after a byte between words, and the three readings."""
    point = np.flatnonzero(_POINT[data[1:-1]] & _DIGIT[data[:-2]] & _DIGIT[data[2:]]) + 1 if len(data) > 2 else np.zeros(0, int)
    joined = _LOWER[data]
    joined[point] = 48  # a decimal point or comma inside a number
    begin, end = words(joined, _BETWEEN)
    joined[point] = data[point]
    plain = word_hashes(joined, begin, end)
    number = _DIGIT[data[begin]]
    unit = np.zeros(len(begin), bool)
    unit[1:] = number[:-1] & ~number[1:]
    unit[unit] = np.isin(plain[unit], _UNIT_HASHES)
    plain = plain & ~np.uint64(1) | number
    stops = np.concatenate(([0], np.cumsum(_STOP[data], dtype=np.int32)))
    inside = np.zeros(len(begin), bool)  # not the first word of a sentence
    inside[1:] = stops[begin[1:]] == stops[end[:-1]]
    inside[np.searchsorted(begin, starts)[np.searchsorted(begin, starts) < len(begin)]] = False
    unit &= inside
    follows = np.zeros(len(begin), bool)  # only a space after the word before
    follows[1:] = inside[1:] & (begin[1:] - end[:-1] == 1) & SPACE[data[end[:-1]]]
    capital = _capitalised(data, begin, end) & ~unit
    each = np.arange(len(begin))
    found = [Reading(each, plain, plain, np.ones(len(begin), int))]
    for name in (capital & inside, capital):
        more = unit | name & follows & np.concatenate(([False], name[:-1]))
        first = np.flatnonzero(~more)
        size = np.diff(np.append(first, len(begin)))
        within = (each - np.repeat(first, size)).astype(np.uint64)
        whole = np.add.reduceat(plain * (np.uint64(1) + within * np.uint64(0x9E3779B97F4A7C16)), first) if len(first) else plain[:0]
        whole = whole & ~np.uint64(1) | number[first]
        found.append(Reading(first, whole, np.where(number[first], _NUMBER, np.where(name[first], _NAME, whole)), size))
    return begin, found


def _rolled(values: np.ndarray, width: int, reading: int) -> np.ndarray:
    """A hash of every ``width`` values in a row."""
    n = max(len(values) - width + 1, 0)
    out = np.full(n, reading, np.uint64)
    for k in range(width if n else 0):
        out = out * np.uint64(0xFF51AFD7ED558CCD) + values[k : k + n]
    return (out ^ out >> np.uint64(29)) * np.uint64(0xC4CEB9FE1A85EC53)


def _windows(texts: pa.Array, bitmap: np.ndarray | None, short: list[int]) -> Iterator[tuple]:
    """Windows of each reading: their text's number, place, first word, hash, original words, words in each place
    and places in the text. Without a bitmap, texts shorter than a window are one; with it, any ``short`` widths are read too."""
    data, offsets = utf8(texts)
    for first, last in runs(offsets, CHUNK):
        part = offsets[first : last + 1] - offsets[first]
        parted = np.insert(data[offsets[first] : offsets[last]], part, 10)
        starts = part + np.arange(len(part))
        begin, readings = _readings(parted, starts)
        word_of_text = np.searchsorted(begin, starts)
        for reading, (word, plain, typed, size) in enumerate(readings):
            of_text = np.searchsorted(word, word_of_text)
            ordinary = np.concatenate(([0], np.cumsum((typed == plain) & (plain & np.uint64(1) == 0), dtype=np.int32)))
            for width in (WIDTH, *(short if reading == WORDS else ())):
                hashes = _rolled(typed, width, reading)
                wanted = ordinary[width:] > ordinary[: len(hashes)] if len(hashes) else np.zeros(0, bool)
                if bitmap is not None:
                    at = hashes >> np.uint64(64 - FILTER_BITS)
                    wanted = wanted & ((bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1) > 0)
                found = np.flatnonzero(wanted)
                text = np.searchsorted(of_text, found, "right") - 1
                fits = found + width <= of_text[text + 1]  # not across texts
                if bitmap is None and width < WIDTH:
                    fits &= np.diff(of_text)[text] == width
                found, text = found[fits], text[fits]
                around = found[:, None] + np.arange(width)
                yield reading, text + first, found - of_text[text], word[found] - word_of_text[text], hashes[found], plain[around], size[around], np.diff(of_text)[text]


def template_windows(texts: DataFrame, bitmap: bytes | None = None, short: Sequence[int] = range(SHORTEST, WIDTH)) -> DataFrame:
    """The windows of ``texts`` (``id``, ``text``); with a bitmap, those whose hash is in it."""
    short = list(short)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if shared is None else np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            for reading, text, place, word, hashes, original, sizes, places in _windows(batch.column(1), bits, short):
                ends = pa.array(np.arange(len(text) + 1, dtype=np.int32) * original.shape[1])
                listed = lambda values: pa.ListArray.from_arrays(ends, pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(text)), pa.array(np.full(len(text), reading, np.int32)), pa.array(place, pa.int64()), pa.array(word, pa.int64()),
                    pa.array(hashes.view(np.int64)), listed(original.view(np.int64)), listed(sizes.astype(np.int64)), pa.array(places, pa.int64()),
                ], ["id", "reading", "place", "word", "hash", "words", "sizes", "places"])

    shared = None if bitmap is None else texts.sparkSession.sparkContext.broadcast(bitmap)
    return texts.select(F.col("id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "id long, reading int, place long, word long, hash long, words array<long>, sizes array<long>, places long"
    )


def _bitmap(windows: DataFrame) -> bytes:
    """Which leading bits the hashes begin with; the result has a fixed size."""
    found = (
        windows.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("bit"))
        .groupBy(F.shiftright("bit", 3).alias("byte"))
        .agg(F.expr("bit_or(shiftleft(1, cast(bit & 7 as int)))").alias("bits"))
        .toPandas()
    )
    out = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    out[found["byte"].to_numpy(int)] = found["bits"].to_numpy(int)
    return out.tobytes()


def find_contamination(documents: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``, the
    item's words that the document repeats in their order (``matched_words``), how many
    names and quantities in them are others (``changed_words``), and ``place``, the
    document's word where the match begins.

    At least ``least_words`` words must match, or the whole item if it has fewer. If
    some of the words that this takes are changed, they must correspond, and
    ``LEAST_KEPT`` ordinary words must be unchanged, ``LEAST_KEPT_SHORT`` in a shorter item.
    Items of fewer than ``SHORTEST`` words, or without an ordinary word, can't be told from
    chance and are never found. Null or empty texts match nothing; repeated rows count
    once; a null id is an id of its own; other columns are ignored; an empty table on
    either side gives no rows.
    """
    items = template_windows(benchmark.select(F.col("item_id").alias("id"), "text"))
    short = [row["width"] for row in items.select(F.size("words").alias("width")).where(F.col("width") < WIDTH).distinct().collect()]
    texts = template_windows(documents.select(F.col("doc_id").alias("id"), "text"), _bitmap(items), short)
    # Each place of a common window: the item's words there, and the document's.
    pairs = (
        texts.select(F.col("id").alias("doc_id"), "reading", F.col("place").alias("at"), "word", "hash", F.col("words").alias("found"))
        .join(items.select(F.col("id").alias("item_id"), "reading", "place", "hash", F.col("words").alias("asked"), "sizes", "places"), ["hash", "reading"])
        .select("doc_id", "item_id", "reading", (F.col("at") - F.col("place")).alias("shift"), "place", "word", "places", F.posexplode(F.arrays_zip("asked", "found", "sizes")).alias("k", "pair"))
    )
    matched = pairs.groupBy("doc_id", "item_id", "reading", "shift", (F.col("place") + F.col("k")).alias("place")).agg(
        F.min("pair").alias("pair"), F.min("word").alias("word"), F.max("places").alias("places")
    ).select("*", "pair.asked", "pair.found", F.col("pair.sizes").alias("size"))
    changed, pair = F.col("asked") != F.col("found"), F.struct("asked", "found")
    number = F.col("found").bitwiseAND(F.lit(1)) == 1
    # Each word of the item has one partner if there are as many different pairs as different words; likewise for the document's.
    aligned = matched.groupBy("doc_id", "item_id", "reading", "shift").agg(
        F.sum("size").alias("matched_words"), F.count_if(changed).alias("changed_words"), F.min("word").alias("place"),
        F.coalesce(F.sum(F.when(~changed, F.col("size"))), F.lit(0)).alias("unchanged"),
        (F.count("*") == F.max("places")).alias("whole"),
        (
            (F.size(F.collect_set(pair)) == F.size(F.collect_set("asked")))
            & (F.size(F.collect_set(F.when(~number, pair))) == F.size(F.collect_set(F.when(~number, F.col("found")))))
        ).alias("corresponding"),
        F.count_if(~changed & ~number).alias("kept"),
    )
    long = F.col("matched_words") >= least_words
    copied = (F.col("unchanged") >= least_words) | F.col("whole") & (F.col("changed_words") == 0)
    altered = F.col("corresponding") & (long & (F.col("kept") >= LEAST_KEPT) | F.col("whole") & (F.col("kept") >= LEAST_KEPT_SHORT))
    best = F.max_by(F.struct("matched_words", "changed_words", "place"), F.struct("matched_words", -F.col("changed_words"), -F.col("place")))
    return aligned.where(copied | altered).groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
