"""Documents that corpus operators must bear: nulls, empty and very long texts, repeated rows, clashing columns."""

from __future__ import annotations

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long,"
    " score double, fingerprint string, group int, row long, hash string"
)
PROSE = "The quick brown fox jumps over the lazy dog while the small grey cat looks on from its warm place by the old door."


def odd_documents(spark, more=()):
    rows = [
        (1, PROSE), (2, PROSE), (3, None), (4, ""), (5, " \n\t "), (6, "é" * 30), (7, "x" * 300_000), (8, (PROSE + " ") * 2000),
        (9, "one"), (9, "one"), (None, PROSE), (None, None), (10, "\x00   <|endoftext|> 😀"), *more,
    ]
    return spark.createDataFrame([(i, text, "en", f"src{k % 3}" if k % 4 else None, None, *[None] * 5) for k, (i, text) in enumerate(rows)], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
