"""Drop lines that recur across documents, by templates with variable words.

Two lines are alike if they have equally many words and agree in four fifths of them,
wherever the others stand. To find all such pairs without comparing every two lines, a
line is cut into more parts than words may differ, so that lines which are alike share
a part. Lines that share one are compared word by word.

Words with digits count as variable unless they are most of the line; such lines, as
in tables of numbers, recur only when they are equal. A line stays in the first
document that has it and is dropped wherever an earlier document has one like it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.batches import slices, text_bytes
from hirelens.llm.tables import stored

SPACES = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()]
IS_SPACE = np.isin(np.arange(256), [ord(c) for c in SPACES if c.isascii()])
#: White space and digits beyond ASCII.
OTHER_SPACES = f"[{''.join(c for c in SPACES if not c.isascii())}]"
OTHER_DIGITS = f"[{''.join(c for c in map(chr, range(0x80, sys.maxunicode + 1)) if c.isdecimal())}]"
#: Two lines may differ in one word of so many.
ONE_IN = 5
#: Lines with one key that are all compared with each other.
FEW_LINES = 30
#: Keys that a task compares at once, about.
KEYS_AT_ONCE = 1_000_000
#: Bytes of lines whose words are hashed at once.
AT_ONCE = 1 << 20
#: Words of more bytes are hashed one by one.
LONG_WORD = 64
#: Masks for the first bytes of eight, by their number.
FIRST_BYTES = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def with_plain_signs(lines: pa.Array) -> pa.Array:
    """The lines with a space for each kind of white space, and a zero for each digit, beyond ASCII."""
    for signs, plain in ((OTHER_SPACES, " "), (OTHER_DIGITS, "0")):
        found = pc.match_substring_regex(lines, signs)
        if pc.any(found).as_py():
            lines = pc.replace_with_mask(lines, found, pc.replace_substring_regex(lines.filter(found), signs, plain))
    return lines


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word in the bytes ``data``."""
    sizes = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(data.size + 1, "<u8", padded, strides=(1,))  # from each byte, it and the next seven
    hashes = mixed(sizes.astype(np.uint64) ^ eights[starts] & FIRST_BYTES[np.minimum(sizes, 8)])
    for done in range(8, LONG_WORD, 8):
        more = np.flatnonzero(sizes > done)
        found = eights[starts[more] + done] & FIRST_BYTES[np.minimum(sizes[more] - done, 8)]
        hashes[more] = mixed(hashes[more] ^ found)
    for at in np.flatnonzero(sizes > LONG_WORD).tolist():
        hashes[at] = xxhash.xxh3_64_intdigest(data[starts[at] : ends[at]])
    return hashes


def line_templates(lines: pa.Array, min_words: int = 5, min_fixed: int = 4) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Digests of the lines with their numbers left open, and their words' codes.

    Returns the positions of the lines that have ``min_words`` words or more, and both for
    each of these. A code has 16 bits and is 0 for words with digits. Where under
    ``min_fixed`` words, or under half of them, are fixed, the line is data: the digest is
    that of its exact text, and there are no codes.
    """
    data, line_ends = text_bytes(pc.binary_join_element_wise(with_plain_signs(lines), "\n", ""))
    edges = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    sizes = np.diff(np.searchsorted(starts, line_ends), prepend=0)
    hashes = word_hashes(data, starts, ends)
    hashes[np.searchsorted(ends, np.flatnonzero(data - np.uint8(0x30) < 10), side="right")] = 0

    long = np.flatnonzero(sizes >= max(min_words, 1))
    hashes, sizes = hashes[np.repeat(sizes >= max(min_words, 1), sizes)], sizes[long]
    if not long.size:
        return long, hashes, pa.array([], pa.binary())
    starts = np.cumsum(sizes) - sizes
    fixed = hashes > 0
    codes = np.where(fixed, hashes % np.uint64(65535) + np.uint64(1), 0).astype("<u2")
    places = np.arange(hashes.size) - np.repeat(starts, sizes)
    digests = mixed(np.add.reduceat(mixed(hashes + places.astype(np.uint64)), starts) + sizes.astype(np.uint64))
    numbers = np.add.reduceat(fixed, starts, dtype=np.int64) < np.maximum(min_fixed, sizes / 2)
    exact = lines.take(pa.array(long[numbers])).to_pylist()
    digests[numbers] = np.array([xxhash.xxh3_64_intdigest(f"=\n{line}") for line in exact], np.uint64)
    bounds = np.concatenate([[0], np.cumsum(np.where(numbers, 0, 2 * sizes))]).astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(codes[np.repeat(~numbers, sizes)])]
    return long, digests, pa.Array.from_buffers(pa.binary(), long.size, buffers)


def laid_out(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all lines in a row, and where each line begins, with the end of the last."""
    bounds = np.frombuffer(codes.buffers()[1], np.int32)[codes.offset : codes.offset + len(codes) + 1]
    return np.frombuffer(codes.buffers()[2], "<u2"), bounds // 2


def mixed(numbers: np.ndarray) -> np.ndarray:
    """A hash of each 64-bit number."""
    numbers = (numbers ^ numbers >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ numbers >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return numbers ^ numbers >> np.uint64(31)


def part_keys(codes: pa.Array, together: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Keys for the parts of each line, and the number of the line that each is for.

    A line has one part more than words that may differ, so lines that agree share a part.
    Its words are dealt to the parts in turn, or stay ``together`` with their neighbours.
    """
    words, bounds = laid_out(codes)
    sizes = np.diff(bounds)
    lines, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for size in np.unique(sizes).tolist():
        own = np.flatnonzero(sizes == size)
        parts, places = size // ONE_IN + 1, np.arange(size)
        dealt = places * parts // size if together else places % parts
        places = places[np.argsort(dealt, kind="stable")]
        hashes = mixed(words[bounds[own][:, None] + places] + (places.astype(np.uint64) + np.uint64(1) << np.uint64(16)))
        found = np.add.reduceat(hashes, np.searchsorted(np.sort(dealt), np.arange(parts)), axis=1)
        lines.append(np.repeat(own, parts))
        keys.append((found + mixed(np.array([size], np.uint64))).ravel())
    return np.concatenate(lines), np.concatenate(keys)


def agree(left: pa.Array, right: pa.Array, min_words: int = 5) -> np.ndarray:
    """Which pairs of lines differ in at most a fifth of their words and share ``min_words`` fixed ones."""
    fits = pc.equal(pc.binary_length(left), pc.binary_length(right)).to_numpy(zero_copy_only=False)
    pairs = pa.array(np.flatnonzero(fits))
    if len(pairs):
        (a, bounds), (b, _) = laid_out(left.take(pairs)), laid_out(right.take(pairs))
        same = a[: bounds[-1]] == b[: bounds[-1]]
        differing = np.add.reduceat(~same, bounds[:-1], dtype=np.int64)
        fixed = np.add.reduceat(same & (a[: bounds[-1]] > 0), bounds[:-1], dtype=np.int64)
        fits[fits] = (differing * ONE_IN <= np.diff(bounds)) & (fixed >= min_words)
    return fits


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def with_shared_keys(batches: Iterable[pa.RecordBatch], most: int = 4 * KEYS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The rows whose key another row has, too; all rows where there are more than ``most``.

    ``rows`` of the batches has the bytes of many rows, each a key, a template and a document.
    """
    held, size = [], 0

    def rows(found: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in found.T.copy()], ["key", "template", "first"])

    for batch in batches:
        for packed in batch.column("rows"):
            held.append(np.frombuffer(packed.as_buffer(), np.int64).reshape(-1, 3))
            size += len(held[-1])
            if size > most:
                yield from map(rows, held)
                held = []
    if held:
        found = np.concatenate(held)
        order = np.argsort(found[:, 0])
        key = found[order, 0]
        same = np.concatenate([[False], key[1:] == key[:-1], [False]])
        yield rows(found[order[same[:-1] | same[1:]]])


def recurring_templates(lines: DataFrame, min_words: int) -> DataFrame:
    """``template`` and ``first``, an earlier document that has it or one like it, where others follow.

    ``lines`` has ``document``, ``template`` and ``codes``.
    """
    held = lines.groupBy("template").agg(F.min("document").alias("first"), F.max("document").alias("last"), F.max("codes").alias("codes"))
    held = stored(held, "templates")

    def keys(together: bool):
        def find(batches):
            for batch in slices(batches, "codes"):
                line, key = part_keys(batch.column("codes"), together)
                columns = [signed(key), *[batch.column(name).take(pa.array(line)) for name in ("template", "first")]]
                yield pa.RecordBatch.from_arrays(columns, ["key", "template", "first"])

        return find

    def dealt(batches):
        """The rows of ``keys`` as bytes, in one piece for each part by key."""
        for batch in keys(together=False)(batches):
            rows = np.stack([column.to_numpy() for column in batch.columns], axis=1)
            part = rows[:, 0] % parts
            order = np.argsort(part, kind="stable")
            found, starts = np.unique(part[order], return_index=True)
            bounds = pa.py_buffer((np.append(starts, len(rows)) * rows.itemsize * 3).astype(np.int32))
            packed = pa.Array.from_buffers(pa.binary(), len(found), [None, bounds, pa.py_buffer(rows[order])])
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), packed], ["part", "rows"])

    def compare(batches):
        for batch in batches:
            fits = agree(batch.column("codes"), batch.column("other_codes"), min_words)
            yield batch.select(["template", "before"]).filter(pa.array(fits))

    def alike(pairs: DataFrame, label: str) -> DataFrame:
        """The ``pairs`` of a template and an ``other`` one that agree, as ``template`` and the other's first document."""
        others = sharing.select(F.col("template").alias("other"), F.col("first").alias("before"), F.col("codes").alias("other_codes"))
        pairs = stored(pairs.select("template", "other").distinct(), "line-pairs")
        both = pairs.join(sharing.select("template", "codes"), "template").join(others, "other")
        return stored(both.mapInArrow(compare, "template long, before long"), label)

    def with_earliest(keyed: DataFrame) -> DataFrame:
        """The rows of keys that lines of several documents share, with the earliest of these lines."""
        keyed = stored(keyed, "line-keys").repartition("key")
        shared = keyed.groupBy("key").agg(
            F.min_by("template", "first").alias("earliest"), F.min("first").alias("start"), F.max("first").alias("end"), F.count("*").alias("lines")
        )
        return stored(keyed.join(shared.where("start < end").drop("end").hint("shuffle_hash"), "key"), "shared-keys")

    def left_open(keyed: DataFrame, near: DataFrame) -> DataFrame:
        return keyed.where("first > start").join(near.select("template").distinct(), "template", "left_anti")

    # A line with an earlier one like it is dropped wherever it stands, so one such line is enough.
    # The earliest line of each key settles most; the others are compared with all earlier lines of
    # their keys. Where these are many, they must share a part of neighbouring words, too.
    worded = held.where("codes <> X''").select("codes", "template", "first")
    schema = "key long, template long, first long"
    # Most keys belong to one line only; these are left out before rows are grouped.
    size = worded.agg(F.sum(F.octet_length("codes") / (2 * ONE_IN) + 1)).first()[0]
    parts = int((size or 0) // KEYS_AT_ONCE) + 1
    keyed = worded.mapInArrow(dealt, "part int, rows binary").repartitionById(parts, "part")
    keyed = with_earliest(keyed.mapInArrow(with_shared_keys, schema))
    sharing = stored(worded.join(keyed.select("template").distinct(), "template", "left_semi"), "sharing-templates")
    near = alike(keyed.where("first > start").withColumnRenamed("earliest", "other"), "near-lines")
    crowded = keyed.where(F.col("lines") > FEW_LINES)
    crowded = crowded.join(left_open(crowded, near).select("key").distinct(), "key", "left_semi").select("key", "template")
    finer = sharing.join(crowded.select("template").distinct(), "template", "left_semi")
    finer = finer.mapInArrow(keys(together=True), schema).withColumnRenamed("key", "part")
    finer = with_earliest(crowded.join(finer, "template").select(F.xxhash64("key", "part").alias("key"), "template", "first"))
    keyed = keyed.where(F.col("lines") <= FEW_LINES).unionByName(finer)
    before = keyed.select("key", F.col("template").alias("other"), F.col("first").alias("before"))
    far = alike(left_open(keyed, near).join(before, "key").where("before < first"), "far-lines")

    earlier = near.union(far).groupBy("template").agg(F.min("before").alias("before"))
    found = held.select("template", "first", "last").join(earlier, "template", "left")
    return found.select("template", F.least("first", "before").alias("first"), "last").where("first < last").drop("last")


def drop_recurring_lines(
    docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = 5, min_fixed: int = 4
) -> DataFrame:
    """``docs`` with the text less the lines that an earlier document has, or has one like.

    "Earlier" means a smaller id. Lines under ``min_words`` words always stay: they
    recur by chance. Numbers are variable in lines with at least ``min_fixed`` other
    words. All rows and columns stay; a text may become empty. Null texts
    stay null. Rows with one id are one document, so their lines do not
    count as recurring; rows without an id are told apart by their text.
    """
    document = F.coalesce(F.col(id).cast("long"), F.xxhash64(F.col(text)))
    version = F.xxhash64(F.col(text))

    def templates(batches):
        for part in slices(batches, "text"):
            split = pc.split_pattern(part.column("text"), "\n")
            row, sizes = pc.list_parent_indices(split), pc.list_value_length(split).to_numpy()
            line = np.arange(len(row), dtype=np.int32) - np.repeat(np.cumsum(sizes) - sizes, sizes).astype(np.int32)
            lines = pa.RecordBatch.from_arrays([row, pa.array(line), split.flatten()], ["row", "line", "text"])
            for some in slices([lines], "text", AT_ONCE):
                long, template, codes = line_templates(some.column("text"), min_words, min_fixed)
                row, line = (some.column(name).take(pa.array(long)) for name in ("row", "line"))
                columns = [part.column("document").take(row), part.column("version").take(row), line, signed(template), codes]
                yield pa.RecordBatch.from_arrays(columns, ["document", "version", "line", "template", "codes"])

    rows = docs.where(F.col(text).isNotNull()).select(document.alias("document"), version.alias("version"), F.col(text).alias("text"))
    places = stored(rows.mapInArrow(templates, "document long, version long, line int, template long, codes binary"), "lines")
    recurring = recurring_templates(places.select("document", "template", "codes"), min_words)
    again = places.drop("codes").join(recurring, "template").where(F.col("document") > F.col("first"))
    dropped = again.groupBy("document", "version").agg(F.collect_set("line").alias("lines"))
    dropped = dropped.select(F.struct("document", "version").alias("of"), "lines")
    kept = F.filter(F.split(docs[text], "\n", -1), lambda _, at: ~F.array_contains(dropped["lines"], at))
    shorter = F.when(dropped["lines"].isNull(), docs[text]).otherwise(F.array_join(kept, "\n"))
    same = (document == dropped["of.document"]) & (version == dropped["of.version"])
    columns = [shorter.alias(name) if name == text else docs[name] for name in docs.columns]
    return docs.join(dropped, same, "left").select(*columns)
