"""Vectorised access to the words of many texts, for use inside Arrow tasks.

Words are the runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z are lower-cased and nothing else is changed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_END = 0x20
TEXT_END = 0x0A


def slices(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's end; null counts as empty."""
    column = pc.fill_null(texts, "").cast(pa.large_string())
    column = pa.concat_arrays([column])
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column), np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends[1:] - ends[0]


@dataclass
class JoinedWords:
    """Texts as bytes: each word is followed by one space, the last word by a line feed.

    A text without words is a single line feed. ``ends`` has the position after
    each text's line feed.
    """

    data: np.ndarray
    ends: np.ndarray

    def word_ends(self) -> np.ndarray:
        return np.flatnonzero((self.data == WORD_END) | (self.data == TEXT_END))

    def strings(self) -> pa.Array:
        """One string for each separator; that of a text without words is empty."""
        apart = (self.data == WORD_END) | (self.data == TEXT_END)
        at = np.flatnonzero(apart)
        offsets = np.concatenate([[0], at - np.arange(at.size)]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(at.size, pa.py_buffer(offsets), pa.py_buffer(self.data[~apart]))

    def word_counts(self) -> np.ndarray:
        """Words in each text."""
        starts = np.concatenate([[0], self.ends[:-1]])
        stops = (self.data == WORD_END) | (self.data == TEXT_END)
        return np.add.reduceat(stops, starts, dtype=np.int64) - (self.ends - starts == 1)


def join_words(texts: pa.Array) -> JoinedWords:
    lowered = pc.ascii_lower(pc.fill_null(texts, ""))
    raw, ends = text_bytes(pc.binary_join_element_wise(lowered, "\n", ""))
    starts = np.concatenate([[0], ends[:-1]])
    space = (raw == 0x20) | ((raw >= 0x09) & (raw <= 0x0D))
    keep = ~space
    keep[1:] |= space[1:] & ~space[:-1]
    lengths = np.add.reduceat(keep, starts, dtype=np.int64)
    keep[ends[lengths == 0] - 1] = True
    lengths[lengths == 0] = 1
    data = raw[keep]
    data[space[keep]] = WORD_END
    new_ends = np.cumsum(lengths)
    data[new_ends - 1] = TEXT_END
    return JoinedWords(data, new_ends)


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to the letters A-Z, a-z and U+00C0 to U+00FF."""
    found = ascii_letters(data) | (data == 0xC3)
    found[1:] |= data[:-1] == 0xC3
    return found


def non_ascii_or_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to the letters A-Z, a-z and all characters from U+0080."""
    return ascii_letters(data) | (data >= 0x80)


def ascii_letters(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - np.uint8(0x61) < 26


def runs(texts: pa.Array, belongs: Callable[[np.ndarray], np.ndarray]) -> tuple[pa.Array, np.ndarray]:
    """The longest runs of characters that ``belongs`` picks, with A-Z lower-cased.

    Returns the runs of all texts in a row and the position of each one's text. Null
    counts as empty. ``belongs`` tells it for each byte and must refuse the line feed.
    """
    lowered = pc.ascii_lower(pc.fill_null(texts, ""))
    raw, ends = text_bytes(pc.binary_join_element_wise(lowered, "\n", ""))
    inside = belongs(raw)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int64)
    found = pa.LargeStringArray.from_buffers(starts.size, pa.py_buffer(offsets), pa.py_buffer(raw[inside]))
    return found, np.searchsorted(ends, starts, side="right")
