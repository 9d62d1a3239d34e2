"""Packed sequences hold every token once."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from odd_rows import no_documents, odd_documents
from tokenizers import Tokenizer

from spendcast.llm import packing


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END]


def test_pieces_give_back_every_document(spark, ids_of):
    texts = [(100 + k, " ".join(f"word{k * j % 97}é\n" for j in range(k * 7))) for k in range(150)]
    documents = odd_documents(spark, texts).where("doc_id is not null").repartition(3)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents, context=256, shortest=32, step_tokens=1024).collect():
        ids = np.frombuffer(bytes(r.token_ids), "<u4")
        assert len(ids) == r.length > 0
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length, r.context, r.step_id))
    for doc_id, text in documents.select("doc_id", "text").distinct().collect():
        found = sorted(pieces.pop(doc_id), key=lambda piece: piece[0])
        want = ids_of(text) * (2 if doc_id == 9 else 1)
        assert sorted(np.concatenate([ids for _, ids, _ in found])) == sorted(want)
        assert {n for _, _, n in found} == {len(ids_of(text))}
        if doc_id != 9:
            assert np.array_equal(np.concatenate([ids for _, ids, _ in found]), want)
            assert [start for start, _, _ in found] == list(np.cumsum([0, *(len(ids) for _, ids, _ in found)])[:-1])
    assert not pieces
    steps = defaultdict(int)
    for parts in sequences.values():
        parts.sort()
        size = sum(length for _, length, _, _ in parts)
        assert [offset for offset, *_ in parts] == list(np.cumsum([0, *(length for _, length, _, _ in parts)])[:-1])
        assert {context for _, _, context, _ in parts} == {size} and size & (size - 1) == 0 and size <= 256
        steps[parts[0][3]] += size
    assert max(steps.values()) == 1024 and sum(size == 1024 for size in steps.values()) > len(steps) // 2


def test_no_documents(spark):
    assert packing.pack_documents(no_documents(spark)).count() == 0


def test_ids_are_those_of_the_published_tokenizer(ids_of):
    encode = packing.tokenizer(os.environ["TOKENIZER_DIR"]).encode_ordinary
    draw = np.random.default_rng(6)
    alphabets = ["abc 'sll \n\t.,!1239", "éàßœñ ÀÖ çü", "日本語 кириллица ελ 😀​ 　", "<|endoftext|> "]
    for k in range(300):
        text = "".join(draw.choice(list(alphabets[k % 4]), 40))
        assert encode(text) + [packing.END] == ids_of(text)
    assert encode("a<|endoftext|>b") + [packing.END] == ids_of("a<|endoftext|>b")
