"""Groups the spelling variants of words, found in a trie of letter counts.

Letters fall into fifteen groups; a word's counts of each group, taken one after the other,
are its path in the trie. One edit of a word adds at most one letter to one group and takes
at most one from another. A depth-first search that may spend one surplus and one deficit
letter therefore meets every word in reach, and only the words in its leaves are compared.

Spark holds the trie in parts. Counts of words below each of its upper nodes decide where it
is cut; every part below a cut is one group of rows, to which the words in reach are sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.batches import latin_letters, runs, slices
from hirelens.llm.tables import stored

GROUPS = 15
DIGIT = 4  # bits of one count in a path
MOST = (1 << DIGIT) - 1  # higher counts are taken for this one, which brings them no further apart


class Letters:
    """The letters of many words in one array."""

    def __init__(self, words: pa.Array):
        self.codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        self.lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def paths(self) -> np.ndarray:
        """Each word's letter-group counts as digits of one number, the first group's highest."""
        word = np.repeat(np.arange(self.lengths.size), self.lengths)
        counts = np.bincount(word * GROUPS + self.codes % GROUPS, minlength=self.lengths.size * GROUPS)
        return (np.minimum(counts, MOST).reshape(-1, GROUPS) << DIGIT * np.arange(GROUPS - 1, -1, -1)).sum(1)

    def padded(self, words: np.ndarray, width: int) -> np.ndarray:
        """A row of letters for each word, filled up with zeros."""
        at = np.arange(width)
        letters = self.codes[np.minimum(self.starts[words][:, None] + at, self.codes.size - 1)]
        return np.where(at < self.lengths[words][:, None], letters, 0)


class CountTrie:
    """Nodes of a trie of letter-group counts, level by level.

    A node is the number that the counts on the way to it form. ``nodes[level]`` are sorted;
    ``ends[level]`` tells at which of them the trie ends.
    """

    def __init__(self, nodes: list[np.ndarray], ends: list[np.ndarray]):
        self.nodes, self.ends = nodes, ends

    @classmethod
    def of_paths(cls, known: np.ndarray) -> CountTrie:
        """The trie with a leaf for each path."""
        nodes = [np.unique(known >> DIGIT * (GROUPS - level)) for level in range(GROUPS + 1)]
        return cls(nodes, [np.full(found.size, level == GROUPS) for level, found in enumerate(nodes)])

    def reach(self, asking: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Ends in reach of each path, by depth-first search with one surplus and one deficit letter.

        All paths that spend their budget at the same levels go down together. Yields the
        level of the ends, the positions in ``asking`` and the nodes.
        """
        open_nodes = [(0, np.arange(asking.size), np.zeros(asking.size, np.int64), 1, 1)]
        while open_nodes:
            level, who, node, surplus, deficit = open_nodes.pop()
            at = np.searchsorted(self.nodes[level], node)
            known = at < self.nodes[level].size
            known[known] = self.nodes[level][at[known]] == node[known]
            who, node, ends = who[known], node[known], self.ends[level][at[known]]
            if ends.any():
                yield level, who[ends], node[ends]
                who, node = who[~ends], node[~ends]
            if not who.size:
                continue
            count = asking[who] >> DIGIT * (GROUPS - 1 - level) & MOST
            below = (node << DIGIT) + count
            open_nodes.append((level + 1, who, below, surplus, deficit))
            if surplus:
                more = count < MOST
                open_nodes.append((level + 1, who[more], below[more] + 1, 0, deficit))
            if deficit:
                fewer = count > 0
                open_nodes.append((level + 1, who[fewer], below[fewer] - 1, surplus, 0))


def count_words(min_length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, _ = runs(batch.column("text"), latin_letters)
        words = words.filter(pc.greater_equal(pc.utf8_length(words), min_length))
        counted = words.value_counts()
        yield pa.RecordBatch.from_arrays([counted.field(0).cast(pa.string()), counted.field(1)], ["word", "n"])


def add_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(Letters(batch.column("word")).paths())], ["word", "n", "path"])


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): the runs of Latin letters of at least ``min_length`` that occur ``min_count`` times."""
    found = docs.select(F.col(text).alias("text")).mapInArrow(partial(count_words, min_length), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def upper_trie(words: DataFrame, part_words: int) -> CountTrie:
    """The trie from the root to the nodes where it is cut into parts.

    It goes on below nodes with more than ``part_words`` words and more than a 4096th of all,
    so the number of nodes has a bound whatever the size of the table.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(GROUPS))).alias("level")
    by_path = words.groupBy("path").agg(F.count("*").alias("words"))
    nodes = by_path.select("words", levels, "path").withColumn("node", F.expr(f"shiftright(path, {DIGIT} * ({GROUPS} - level))"))
    nodes = stored(nodes.groupBy("level", "node").agg(F.sum("words").alias("words")), "trie-nodes")
    total = nodes.where("level = 0").agg(F.sum("words")).first()[0] or 0
    large = (F.col("words") > max(part_words, total // 4096)) & (F.col("level") < GROUPS)
    parents = nodes.where(large).select((F.col("level") + 1).alias("level"), F.col("node").alias("parent"))
    below = nodes.withColumn("parent", F.expr(f"shiftright(node, {DIGIT})")).join(parents, ["level", "parent"], "left_semi")
    kept = below.select("level", "node", ~large).union(nodes.where("level = 0").select("level", "node", ~large)).collect()
    at_level = [sorted((node, ends) for level, node, ends in kept if level == wanted) for wanted in range(GROUPS + 1)]
    return CountTrie(*[[np.array([row[n] for row in rows], kind) for rows in at_level] for n, kind in ((0, np.int64), (1, np.bool_))])


def send_words(upper: CountTrie, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A copy of each word for every part in reach; ``own`` marks the part that holds it."""
    for batch in batches:
        asking = batch.column("path").to_numpy()
        for level, who, node in upper.reach(asking):
            own = asking[who] >> DIGIT * (GROUPS - level) == node
            part = node << DIGIT | level  # the highest count may reach the sign, so ids can be negative
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(own), *batch.take(pa.array(who)).columns], ["part", "own", *batch.schema.names])


def one_edit_apart(a: np.ndarray, b: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether one inserted, deleted or replaced letter turns each word of ``a`` into that of ``b``.

    ``longer`` tells where ``b`` has one letter more; elsewhere both are equally long.
    """
    differ = a != b
    after_first = np.arange(a.shape[1]) >= np.where(differ.any(1), differ.argmax(1), a.shape[1])[:, None]
    shifted = (a[:, :-1] != b[:, 1:]) & after_first[:, :-1]
    return np.where(longer, ~shifted.any(1), differ.sum(1) == 1)


def near_pairs(asking: Letters, own: Letters, pairs: np.ndarray) -> np.ndarray:
    """Those of ``pairs`` (a word of ``asking``, a word of ``own``) that are one edit apart."""
    more = own.lengths[pairs[:, 1]] - asking.lengths[pairs[:, 0]]
    pairs, more = pairs[np.abs(more) < 2], more[np.abs(more) < 2]
    widths = own.lengths[pairs[:, 1]] + 1
    order, start, found = np.argsort(-widths, kind="stable"), 0, []
    while start < order.size:
        width = int(widths[order[start]])
        block = order[start : start + max(1, (1 << 21) // width)]
        start += block.size
        left, right = asking.padded(pairs[block, 0], width), own.padded(pairs[block, 1], width)
        fewer = (more[block] < 0)[:, None]
        found.append(block[one_edit_apart(np.where(fewer, right, left), np.where(fewer, left, right), more[block] != 0)])
    return pairs[np.concatenate(found)] if found else pairs


def halves(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each word's first and last letters, marked as such; two words one edit apart share an entry.

    The edit leaves the letters before or after it as they are: half of the shorter word or more.
    Returns the words' positions and the entries.
    """
    found = []
    for word in words.to_pylist():
        lengths = {len(word) // 2, (len(word) - 1) // 2}
        found.append([f"{word[:n]}-" for n in lengths] + [f"-{word[len(word) - n:]}" for n in lengths])
    return np.repeat(np.arange(len(found)), [len(entries) for entries in found]), pa.array([e for entries in found for e in entries], pa.string())


def ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts[i]`` items of each i: the i of every item, and its number among them."""
    of = np.repeat(np.arange(counts.size), counts)
    return of, np.arange(of.size) - np.repeat(np.cumsum(counts) - counts, counts)


class FiledWords:
    """The words of one part of the trie, in its leaves and there by their halves."""

    def __init__(self, words: pa.Array, paths: np.ndarray):
        self.letters, (word, entries) = Letters(words), halves(words)
        self.leaves, leaf = np.unique(paths, return_inverse=True)
        self.entries = entries.unique()
        keys = leaf[word] * len(self.entries) + pc.index_in(entries, self.entries).to_numpy()
        order = np.argsort(keys, kind="stable")
        self.keys, self.words = keys[order], word[order]

    def near(self, words: pa.Array, paths: np.ndarray) -> Iterator[np.ndarray]:
        """Pairs of a position in ``words`` and a word of the part that is one edit away.

        All pairs of one position come together.
        """
        asking, which = np.unique(paths, return_inverse=True)
        reached = [(who, np.searchsorted(self.leaves, node)) for _, who, node in CountTrie.of_paths(self.leaves).reach(asking)]
        who, leaf = (np.concatenate(parts) for parts in zip(*reached))
        leaf, n_leaves = leaf[np.argsort(who, kind="stable")], np.bincount(who, minlength=asking.size)
        first_leaf = np.cumsum(n_leaves) - n_leaves
        answered = np.flatnonzero(n_leaves[which])
        for start in range(0, answered.size, 5000):
            some = answered[start : start + 5000]
            asked = words.take(pa.array(some))
            word, entries = halves(asked)
            entry = pc.fill_null(pc.index_in(entries, self.entries), -1).to_numpy()
            word, entry = word[entry >= 0], entry[entry >= 0]
            path = which[some[word]]
            of, nth = ranges(n_leaves[path])
            keys = leaf[first_leaf[path][of] + nth] * len(self.entries) + entry[of]
            first = np.searchsorted(self.keys, keys)
            filed = np.searchsorted(self.keys, keys, side="right") - first
            word, letters = word[of], Letters(asked)
            of_word = np.concatenate([[0], np.cumsum(np.bincount(word, filed, minlength=some.size))]).astype(np.int64)
            for block in np.split(np.arange(some.size), np.flatnonzero(np.diff(of_word[:-1] >> 20)) + 1):
                inside = slice(*np.searchsorted(word, [block[0], block[-1] + 1]))
                of, nth = ranges(filed[inside])
                pairs = np.sort(word[inside][of] * self.letters.starts.size + self.words[first[inside][of] + nth])
                pairs = pairs[np.diff(pairs, prepend=-1) > 0]  # found by both halves
                pairs = near_pairs(letters, self.letters, np.stack(np.divmod(pairs, self.letters.starts.size), 1))
                yield np.stack([some[pairs[:, 0]], pairs[:, 1]], 1)


def search_part(table: pa.Table) -> pa.Table:
    """For each word sent to a part: how many of the part's words are near, and the most frequent one."""
    own = table.filter(table.column("own")).sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
    words, found = table.column("word").combine_chunks(), []
    if own.num_rows:
        filed = FiledWords(own.column("word").combine_chunks(), own.column("path").to_numpy())
        for pairs in filed.near(words, table.column("path").to_numpy()):
            near = np.bincount(pairs[:, 0], minlength=1)
            best = np.full(near.size, own.num_rows)
            np.minimum.at(best, pairs[:, 0], pairs[:, 1])
            asking = np.flatnonzero(near)
            form = own.take(pa.array(best[asking]))
            minus_n = pc.negate(form.column("n"))
            best_form = pc.make_struct(minus_n, form.column("word"), field_names=["minus_n", "form"])
            found.append(pa.table([words.take(pa.array(asking)), pa.array(near[asking]), best_form], ["word", "n_near", "best"]))
    if found:
        return pa.concat_tables(found)
    best_type = pa.struct([("minus_n", pa.int64()), ("form", pa.string())])
    return pa.table({"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()), "best": pa.array([], best_type)})


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of ``forms`` (word, form): the last form when following them.

    Forms lead to ever more frequent words, so the way ends after a few steps.
    """
    forms = stored(forms, "forms")
    steps = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    found = forms.select("word", F.col("form").alias("root"))
    while not found.join(steps, "root", "left_semi").isEmpty():
        found = stored(found.join(steps, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found


def variants(
    docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2, ratio: int = 10, part_words: int = 50_000
) -> DataFrame:
    """The words of all documents with the more frequent word that each is a variant of.

    Words are runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) with A-Z in lower case, of at
    least ``min_length`` letters and ``min_count`` occurrences. Words are near if one inserted,
    deleted or replaced letter parts them. Returns ``word``, ``form`` (its most frequent near word,
    of equal ones the first, if at least ``ratio`` times as frequent; else null), ``root`` (the
    last word when following forms; the word itself without one), ``n`` (occurrences), ``n_near``
    (near words) and ``form_n`` (the form's occurrences).

    Null and empty texts hold no words; repeated rows count each time; other columns play no
    part; an empty table gives an empty result. Texts and words may be of any length.
    """
    counted = word_counts(docs, text, min_length, min_count).mapInArrow(add_paths, "word string, n long, path long")
    words = stored(counted, "words")
    sent = words.mapInArrow(partial(send_words, upper_trie(words, part_words)), "part long, own boolean, word string, n long, path long")
    near = sent.groupBy("part").applyInArrow(search_part, "word string, n_near long, best struct<minus_n: long, form: string>")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    is_form = -F.col("best.minus_n") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.minus_n")).alias("form_n"),
    )
    found = stored(found, "near-words")
    ends = roots(found.where("form IS NOT NULL").select("word", "form"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
