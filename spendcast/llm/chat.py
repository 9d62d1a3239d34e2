"""Formatting conversations for training, with a mask of what the model learns to say.

A turn becomes ``<|im_start|>role``, a new line, its text, ``<|im_end|>`` and a new
line. Control strings that a text itself contains are escaped and can be restored:
the backslashes between ``<`` and ``|``, none as a rule, become one more.

The text of a whole batch is assembled at once. The lengths of all its segments give
their places in the result; the fixed and the given bytes are then scattered into
one buffer, which becomes the Arrow column as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from spendcast.llm.utf8 import utf8

START, END = "<|im_start|>", "<|im_end|>"
#: The role whose texts are learned.
LEARNED = "assistant"

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(texts: pa.Array) -> pa.Array:
    """Texts without control strings."""
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_roles(roles: pa.Array) -> pa.Array:
    """Roles without control strings and line ends."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def assemble(segments: list[bytes | pa.Array], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows, each made of the ``segments`` in turn, and where each segment
    begins: a line for each row, and the end of all."""
    given = {k: utf8(x) for k, x in enumerate(segments) if not isinstance(x, bytes)}
    lengths = np.column_stack([np.diff(given[k][1]) if k in given else np.full(rows, len(x)) for k, x in enumerate(segments)])
    begins = np.concatenate(([0], np.cumsum(lengths.ravel())))
    places = begins[:-1].reshape(rows, len(segments))
    out = np.empty(begins[-1], np.uint8)
    for k, segment in enumerate(segments):
        if k in given:
            data, offsets = given[k]
            out[np.repeat(places[:, k] - offsets[:-1], lengths[:, k]) + np.arange(len(data))] = data
        else:
            out[places[:, k, None] + np.arange(len(segment))] = np.frombuffer(segment, np.uint8)
    return out, begins


def _formatted(ids: pa.Array, roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """First rows of the conversations in a batch, their formatted texts, and the learned
    spans of each as pairs of code points."""
    n = len(ids)
    learned = np.asarray(pc.fill_null(pc.equal(roles, LEARNED), False).to_numpy(zero_copy_only=False), bool)
    data, begins = assemble([START.encode(), escape_roles(roles), b"\n", escape(texts), f"{END}\n".encode()], n)
    known, values = ids.is_valid().to_numpy(zero_copy_only=False), pc.fill_null(ids, 0).to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.concatenate(([True], (values[1:] != values[:-1]) | (known[1:] != known[:-1]))))
    ends = begins[np.append(first, n) * 5]
    out = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    turns = np.flatnonzero(learned)
    conversation = np.searchsorted(first, turns, "right") - 1
    spans = np.column_stack([points[begins[turns * 5 + k]] - points[ends[conversation]] for k in (3, 4)])
    offsets = np.searchsorted(turns, np.append(first, n)).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(spans[:, 0]), pa.array(spans[:, 1])], ["start", "end"])
    return first, out, pa.ListArray.from_arrays(pa.array(offsets), pairs)


def format_conversations(turns: DataFrame) -> DataFrame:
    """The formatted conversations: ``conv_id``, ``part``, ``text`` and ``learned``, the spans
    of ``text`` (``start``, ``end`` in code points) that the assistant says.

    A conversation is one row, or several parts in order if it's longer than an Arrow
    batch; the parts of one follow each other in one partition. Turns are ordered by
    ``turn``, nulls first, and ties by role and text. A null role or text is an empty
    one, equal rows are a turn each, rows with a null ``conv_id`` are one conversation,
    other columns are ignored, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = (), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            first, texts, learned = _formatted(*batch.columns)
            ids = batch.column(0).take(pa.array(first))
            parts = np.zeros(len(ids), np.int64)
            parts[0] = part = part + 1 if last == (ids[0].as_py(),) else 0
            last, part = (ids[-1].as_py(),), int(parts[-1])
            yield pa.RecordBatch.from_arrays([ids, pa.array(parts), texts.cast(pa.string()), learned], ["conv_id", "part", "text", "learned"])

    rows = turns.select(
        F.col("conv_id").cast("long"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), "turn",
    )
    return (
        rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
        .mapInArrow(run, "conv_id long, part long, text string, learned array<struct<start: long, end: long>>")
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations hold, one row each: the number of turns, digests of
    all turns and of the learned texts, and lengths in code points.

    ``formatted`` comes straight from ``format_conversations``. Parts are read one after
    the other, so the longest conversation needs no more memory than a batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        conv, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if conv is None or row["part"] == 0:
                    if conv is not None:
                        done.append((conv, n, turns.hexdigest(), chars, learned.hexdigest(), total))
                    conv, n, turns, chars, learned, total = (row["conv_id"],), 0, sha256(), 0, sha256(), 0
                for turn in _TURN.finditer(row["text"]):
                    turns.update(f"{unescape_role(turn[1])}\n{unescape(turn[2])}\n".encode())
                    n += 1
                for span in row["learned"]:
                    text = unescape(row["text"][span["start"] : span["end"]])
                    learned.update(text.encode())
                    chars += len(text)
                total += len(row["text"])
            yield _rows(done, names, types)
            done.clear()
        if conv is not None:
            yield _rows([(conv, n, turns.hexdigest(), chars, learned.hexdigest(), total)], names, types)

    return formatted.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def _rows(done: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*((conv[0], *rest) for conv, *rest in done))) or [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names)
