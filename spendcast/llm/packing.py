"""Packing tokenised documents into training sequences of several context sizes.

Each task tokenises its documents once and packs them as it goes, so nothing
is shuffled and no task holds more than a bounded pool of short pieces:

1. Every full ``context`` of a long document is a sequence of its own.
2. What is left of each document is routed to a tier: the smallest power of two
   from ``shortest`` to ``context`` that holds it.
3. A window of the highest tier takes its longest piece; the gap is filled with
   the longest whole pieces of the shorter tiers that fit, and at last with the
   start of a short piece, whose rest stays in the pool.
4. Sequences of one tier are grouped into steps of equally many tokens.

Windows are therefore full. The last tokens of a task, fewer than one window,
become sequences whose lengths are powers of two.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

#: How the byte-level vocabulary splits a text into words before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The id that ends every document.
END = 0
#: Pieces a task holds before it packs them down to half as many.
POOL_PIECES = 8192
#: Bytes of token ids in one batch handed back to Spark.
BATCH_BYTES = 8 << 20

SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " context int, step_id long, token_ids binary"
)
_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("context", pa.int32()), ("step_id", pa.int64()),
    ("token_ids", pa.binary()),
])


@lru_cache(maxsize=2)
def tokenizer(folder: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of 50,256 ids; strings of special tokens are ordinary text."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


class Packer:
    """Packs the pieces of one task; ``rows`` collects what is ready."""

    def __init__(self, first_id: int, context: int, shortest: int, step_tokens: int):
        self.context, self.shortest, self.step_tokens = context, shortest, step_tokens
        self.next_sequence = self.next_step = first_id
        self.steps: dict[int, tuple[int, int]] = {}  # context size: open step, tokens it still takes
        self.pool: defaultdict[int, list[Piece]] = defaultdict(list)  # by length
        self.lengths = 0  # bit n is set if the pool has pieces of n ids
        self.tokens = self.pieces = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        full = len(ids) - len(ids) % self.context
        for start in range(0, full, self.context):
            self._emit([Piece(doc_id, start, len(ids), ids[start : start + self.context])], self.context)
        if full < len(ids):
            self._put(Piece(doc_id, full, len(ids), ids[full:].copy()))

    def pack(self, leave: int) -> None:
        """Fill windows until at most ``leave`` pieces are in the pool; 0 empties it."""
        while self.pieces > leave:
            longest = self.lengths.bit_length() - 1
            size = max(self.shortest, 1 << (longest - 1).bit_length())
            if size > self.tokens:  # the last tokens of the task
                size = 1 << (self.tokens.bit_length() - 1)
            window, gap = [], size
            while gap:
                fitting = self.lengths & ((2 << gap) - 1)
                piece = self._take(fitting.bit_length() - 1 if fitting else (self.lengths & -self.lengths).bit_length() - 1)
                if len(piece.ids) > gap:
                    self._put(piece._replace(start=piece.start + gap, ids=piece.ids[gap:]))
                    piece = piece._replace(ids=piece.ids[:gap])
                window.append(piece)
                gap -= len(piece.ids)
            self._emit(window, size)

    def _put(self, piece: Piece) -> None:
        self.pool[len(piece.ids)].append(piece)
        self.lengths |= 1 << len(piece.ids)
        self.tokens += len(piece.ids)
        self.pieces += 1

    def _take(self, length: int) -> Piece:
        piece = self.pool[length].pop()
        if not self.pool[length]:
            self.lengths &= ~(1 << length)
        self.tokens -= length
        self.pieces -= 1
        return piece

    def _emit(self, window: list[Piece], size: int) -> None:
        step, room = self.steps.get(size, (0, 0))
        if room < size:
            step, room = self.next_step, max(size, self.step_tokens)
            self.next_step += 1
        self.steps[size] = step, room - size
        offset = 0
        for doc_id, start, doc_tokens, ids in window:
            self.rows.append((doc_id, start, len(ids), doc_tokens, self.next_sequence, offset, size, step, ids.tobytes()))
            offset += len(ids)
        self.next_sequence += 1


def _batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x, t.type) for x, t in zip(zip(*rows), _ARROW)], schema=_ARROW)
        rows.clear()


def pack_documents(
    documents: DataFrame, tokenizer_folder: str | None = None, context: int = 1024, shortest: int = 128, step_tokens: int = 8192
) -> DataFrame:
    """One row per piece of a document: where it lies in the document (``start``,
    ``length``) and in its sequence (``sequence_id``, ``offset``), the sequence's
    ``context`` size, the step that it is trained in, and the piece's ids as
    little-endian unsigned 32-bit numbers.

    ``context`` and ``shortest`` are powers of two. ``tokenizer_folder`` holds
    ``byte_bpe_50k.tiktoken`` and defaults to ``$TOKENIZER_DIR``. Every document
    ends with the id 0. A null or empty text is that id alone; equal rows are
    packed once each; a null ``doc_id`` stays null; other columns are ignored; an
    empty table gives no rows.
    """
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(folder).encode_ordinary
        packer = Packer(TaskContext.get().partitionId() << 33, context, shortest, step_tokens)
        waiting = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                # An array of machine integers is much faster to fill than numpy's from a list.
                ids = np.frombuffer(array("I", [*encode(text.as_py() or ""), END]), np.uint32).astype("<u4")
                packer.add(doc_id.as_py(), ids)
                waiting += ids.nbytes
                if packer.pieces > POOL_PIECES:
                    packer.pack(POOL_PIECES // 2)
                if waiting > BATCH_BYTES:
                    yield from _batches(packer.rows)
                    waiting = 0
        packer.pack(0)
        yield from _batches(packer.rows)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)
