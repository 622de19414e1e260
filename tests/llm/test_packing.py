from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hirelens.llm import packing

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def whole(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]


def test_parts_give_the_ids_of_whole_texts():
    texts = ["", None, "a", " a b  c\n d ", "It's 12 o'clock, isn't it?", "a b c　d e", "x \x1cy z", "<|endoftext|> é à ü", "  "]
    texts += ["a <|endoftext|> b", "a  <|endoftext|><|endoftext|>b c", "a b" + " " * 1_100_000 + "c d", "\n" * 1_100_000]
    ids, counts = packing.encode(pa.array(texts), packing.encoding(RANKS))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [whole(t) for t in texts]


def test_pieces_are_powers_of_two_that_add_up():
    for length in (1, 2, 3, 2047, 2048, 2049, 10_000):
        pieces = packing.cuts(length, 2048)
        assert sum(pieces) == length and all(p & (p - 1) == 0 and p <= 2048 for p in pieces)


def test_round_trip_of_odd_rows(odd_docs, no_docs):
    pieces = packing.pack(odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]), RANKS, longest=64).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    texts = {row["doc_id"]: row["text"] for row in odd_docs.collect()}
    for id in {p["doc_id"] for p in pieces}:
        own = sorted((p for p in pieces if p["doc_id"] == id), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == whole(texts[id])
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
    assert packing.pack(odd_docs, RANKS).where("doc_id is null").count() > 0
    assert packing.pack(no_docs, RANKS).count() == 0
    with pytest.raises(ValueError):
        packing.pack(no_docs, RANKS, longest=100)
