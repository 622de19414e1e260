"""Pack tokenised documents into training sequences without padding.

Each document is cut into pieces whose lengths are the powers of two that add up to
its own length, the longest allowed piece repeated as often as it fits. A piece is a
sequence of its own, so no sequence crosses documents, and sequences of one length
form a bucket from which a trainer draws its batches.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelens.llm.batches import slices, text_bytes

END_ID = 1
#: The pattern that splits a text before its parts are merged into tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space beyond ASCII. Texts that hold some are encoded in one go.
WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{180E}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: Characters from which a part goes to the full tokenizer: the fast one fails on a million white-space characters in a row.
LONG_PART = 100_000


class Encoder:
    """A tokenizer in two forms with equal ids: a fast one from its rank file, and the full one.

    The rank file has a base64 token and its id on each line. The full tokenizer is the
    JSON file of the same name beside it; it also knows the special tokens, such as
    ``<|endoftext|>``, and encodes the parts that hold one.
    """

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.full = Tokenizer.from_file(os.path.splitext(path)[0] + ".json")
        self.special = [token.content for token in self.full.get_added_tokens_decoder().values()]

    def encode(self, part: str) -> list[int]:
        if len(part) >= LONG_PART or any(token in part for token in self.special):
            return self.full.encode(part, add_special_tokens=False).ids
        return self.fast.encode_ordinary(part)


@cache
def encoding(path: str) -> Encoder:
    """The tokenizer whose rank file is at ``path``, read once in each process."""
    return Encoder(path)


def encode(texts: pa.Array, encoder: Encoder) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, each text closed by ``END_ID``; and each text's count.

    A space between two visible characters always starts a token, so texts are cut
    there and each distinct part is encoded once.
    """
    data, ends = text_bytes(texts)
    starts = np.concatenate([[0], ends[:-1]])
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D)) | ((data >= 0x1C) & (data <= 0x1F))
    cut = np.zeros(data.size + 1, bool)
    if data.size > 2:
        cut[1 : data.size - 1] = (data[1:-1] == 0x20) & ~blank[:-2] & ~blank[2:]
    wide = pc.match_substring_regex(pc.fill_null(texts, ""), WIDE_SPACE).to_numpy(zero_copy_only=False)
    for text in np.flatnonzero(wide):
        cut[starts[text] : ends[text]] = False
    filled = ends > starts
    cut[starts[filled]] = True
    cut[data.size] = False
    begins = np.flatnonzero(cut)
    offsets = np.append(begins, data.size).astype(np.int64)
    parts = pa.LargeStringArray.from_buffers(begins.size, pa.py_buffer(offsets), pa.py_buffer(data))
    coded = parts.dictionary_encode()
    tokens = [encoder.encode(part) for part in coded.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    flat = np.fromiter((t for part in tokens for t in part), np.uint32, sizes.sum())
    at = coded.indices.to_numpy()
    lengths = sizes[at]
    before = np.cumsum(lengths) - lengths
    ids = flat[np.repeat((np.cumsum(sizes) - sizes)[at] - before, lengths) + np.arange(lengths.sum())]
    counts = np.zeros(ends.size, np.int64)
    if begins.size:
        counts[filled] = np.add.reduceat(lengths, np.searchsorted(begins, starts[filled]))
    return np.insert(ids, np.cumsum(counts), END_ID), counts + 1


def cuts(length: int, longest: int) -> list[int]:
    """Piece lengths of a document, longest first: powers of two that add up to it."""
    rest = length % longest
    return [longest] * (length // longest) + [1 << bit for bit in reversed(range(longest.bit_length())) if rest >> bit & 1]


def pack(docs: DataFrame, ranks: str, id: str = "doc_id", text: str = "text", longest: int = 2048) -> DataFrame:
    """Sequences of at most ``longest`` tokens, a power of two.

    ``ranks``: a tokenizer's rank file, at a path that all executors have, with the
    tokenizer's JSON file of the same name beside it. Returns one row for each sequence:
    the document's id, ``start`` (its tokens before this piece), ``length`` (a power of
    two: the bucket), ``ids`` (unsigned 32-bit little-endian), ``doc_tokens`` (the
    document's tokens with the closing one) and ``sequence_id``.
    A null or empty text is the closing token alone; repeated rows and null ids are
    packed like others; other columns play no part; an empty table gives no rows.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    kind = dict(docs.dtypes)[id]

    def cut(batches):
        encoder = encoding(ranks)
        for part in slices(batches, "text", 4 << 20):
            ids, counts = encode(part.column("text"), encoder)
            raw = ids.astype("<u4").tobytes()
            row, start, length, data = [], [], [], []
            at = 0
            for number, count in enumerate(counts.tolist()):
                begin = at
                for size in cuts(count, longest):
                    row.append(number)
                    start.append(at - begin)
                    length.append(size)
                    data.append(raw[4 * at : 4 * (at + size)])
                    at += size
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(row)), *map(pa.array, (start, length, data)), pa.array(counts[row])],
                ["id", "start", "length", "ids", "doc_tokens"],
            )

    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    pieces = rows.mapInArrow(cut, f"id {kind}, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumnRenamed("id", id).withColumn("sequence_id", F.monotonically_increasing_id())
