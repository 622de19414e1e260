"""A probabilistic suffix tree over bytes: learning, and scoring by an automaton.

The tree's nodes are contexts of up to ``DEPTH`` bytes. A context is kept where its
next-byte distribution diverges from that of its parent (the context without its
oldest byte); a byte is predicted from the longest kept context that ends before
it. Texts are read as ``batches.join_words`` gives them, so the model assigns a
probability to each sequence of words including its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from hirelens.llm.batches import TEXT_END, JoinedWords

DEPTH = 5


def gram_codes(words: JoinedWords) -> np.ndarray:
    """For each byte, the ``DEPTH`` bytes before it and itself as one number.

    Before a text's first byte stand line feeds, so no context spans two texts.
    """
    data = np.concatenate([np.full(DEPTH, TEXT_END, np.uint8), words.data])
    size = words.data.size
    codes = words.data.astype(np.int64)
    older = data[DEPTH - 1 : DEPTH - 1 + size]
    codes |= older.astype(np.int64) << 8
    for back in range(2, DEPTH + 1):
        older = np.where(older == TEXT_END, np.uint8(TEXT_END), data[DEPTH - back : DEPTH - back + size])
        codes |= older.astype(np.int64) << (8 * back)
    return codes


def count_grams(parts: Iterator[JoinedWords], flush_at: int = 4_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct codes with their counts, summed over parts until ``flush_at`` are held."""
    codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for words in parts:
        new, times = np.unique(gram_codes(words), return_counts=True)
        merged, where = np.unique(np.concatenate([codes, new]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([counts, times])).astype(np.int64)
        codes = merged
        if codes.size >= flush_at:
            yield codes, counts
            codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if codes.size:
        yield codes, counts


@dataclass
class Automaton:
    """States are kept contexts and their prefixes; both tables are states x symbols."""

    symbols: np.ndarray  # byte -> column; bytes never seen share the last column
    step: np.ndarray
    log10_p: np.ndarray

    def word_scores(self, words: JoinedWords, width: int = 8192) -> np.ndarray:
        """The log10 probability of each word with the byte that follows it.

        The bytes are cut into ``width`` strips that advance together. After
        ``DEPTH`` bytes a state depends on those bytes alone, so each strip first
        reads the bytes before its own.
        """
        size, columns = words.data.size, self.step.shape[1]
        length = -(-size // width)
        padded = np.full(DEPTH + length * width, TEXT_END, np.uint8)
        padded[DEPTH : DEPTH + size] = words.data
        symbol = self.symbols[padded]
        at = np.arange(width, dtype=np.int64) * length
        step, log10_p = self.step.ravel(), self.log10_p.ravel()
        state = np.zeros(width, np.int32)
        found = np.empty((length, width), np.float32)
        for offset in range(-DEPTH, length):
            edge = state * np.int32(columns) + symbol[at + (DEPTH + offset)]
            if offset >= 0:
                np.take(log10_p, edge, out=found[offset])
            state = np.take(step, edge)
        flat = found.T.ravel()[:size]
        return np.add.reduceat(flat, np.concatenate([[0], words.word_ends()[:-1] + 1]), dtype=np.float64)


def build(levels: dict[int, tuple[np.ndarray, np.ndarray]], min_gain: float) -> Automaton:
    """Grow the tree from counts and turn it into an automaton.

    ``levels[d]`` has the counted strings of d + 1 bytes (a context of d bytes and
    the byte after it), as sorted numbers, with their counts. Strings too rare to be
    listed share what their context leaves over, dealt out as the parent context
    predicts. ``min_gain``: the divergence from the parent, in nats summed over a
    context's occurrences, from which a context is kept.
    """
    singles, times = levels[0]
    columns = singles.size + 1
    symbols = np.full(256, columns - 1, np.int32)
    symbols[singles] = np.arange(singles.size)
    root = np.full(columns, 0.5)
    root[:-1] += times
    unseen = max(1, 256 - singles.size)
    root /= root.sum() + 0.5 * (unseen - 1)  # the last column's value is that of each unseen byte

    contexts, tables, kept = [np.zeros(1, np.int64)], [root[None]], [np.ones(1, bool)]
    for depth in range(1, max(levels) + 1):
        strings, counts = levels[depth]
        # Two line feeds before a text's start say no more than one.
        once = np.full(strings.size, depth == 1) | ((strings >> (8 * (depth - 1))) & 255 != TEXT_END)
        strings, counts = strings[once], counts[once]
        names, first = np.unique(strings >> 8, return_index=True)
        if not names.size:
            break
        parent = np.searchsorted(contexts[-1], names & ((1 << (8 * (depth - 1))) - 1))
        totals = levels[depth - 1][1][np.searchsorted(levels[depth - 1][0], names)].astype(float)
        row = np.repeat(np.arange(names.size), np.diff([*first, strings.size]))
        listed = np.zeros((names.size, columns))
        listed[row, symbols[strings & 255]] = counts
        rest = np.maximum(totals - listed.sum(1), 0) + 2.0
        above = tables[-1][parent]
        chance = (listed + rest[:, None] * above) / (listed.sum(1) + rest)[:, None]
        gain = totals * (chance * np.log(chance / above)).sum(1)
        keep = gain >= min_gain
        # A context that is not kept predicts as its parent does.
        tables.append(np.where(keep[:, None], chance, above))
        contexts.append(names)
        kept.append(keep)

    # States: kept contexts, and all prefixes of them so that reading can reach them.
    needed = [np.zeros(0, np.int64) for _ in contexts]
    for depth in range(len(contexts) - 1, 0, -1):
        own = np.union1d(contexts[depth][kept[depth]], needed[depth])
        needed[depth] = own
        if depth > 1:
            needed[depth - 1] = np.union1d(needed[depth - 1], own >> 8)
    starts = np.cumsum([1, *(x.size for x in needed[1:])])
    step = np.zeros((starts[-1], columns), np.int32)
    log10_p = np.empty((starts[-1], columns), np.float32)
    log10_p[0] = np.log10(root)
    fallback = np.zeros(starts[-1], np.int32)  # the state of the longest proper suffix

    def complete(depth: int) -> None:
        """Where a state has no longer context to go to, it goes where its suffix goes."""
        if 1 <= depth < len(contexts):
            ids = np.arange(starts[depth - 1], starts[depth])
            step[ids] = np.where(step[ids] > 0, step[ids], step[fallback[ids]])

    for depth in range(1, len(contexts)):
        complete(depth - 2)
        names = needed[depth]
        ids = np.arange(starts[depth - 1], starts[depth], dtype=np.int32)
        before = names >> 8
        parent = np.searchsorted(needed[depth - 1], before) + starts[depth - 2] if depth > 1 else np.zeros(names.size, int)
        last = symbols[names & 255]
        fallback[ids] = step[fallback[parent], last] if depth > 1 else 0
        step[parent, last] = ids
        log10_p[ids] = np.log10(tables[depth][np.searchsorted(contexts[depth], names)])
    complete(len(contexts) - 2)
    complete(len(contexts) - 1)
    return Automaton(symbols, step, log10_p)
