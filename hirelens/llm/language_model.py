"""Score texts by a language model that is learned from the corpus itself.

A probabilistic suffix tree over bytes predicts each word from the bytes before it;
its predictions are averaged with the word's share of all training words. A word
that training never saw counts as one symbol, "unknown", whose probability is the
share of training words seen once. The model is learned and applied in blocks of
documents: only words, byte strings and their counts travel between tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm import suffix_tree
from hirelens.llm.batches import join_words, slices
from hirelens.llm.tables import stored

SCORES = (
    "id {id}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass
class Totals:
    """Training texts, words and distinct words, and words seen once."""

    texts: int
    words: int
    distinct: int
    once: int


def learn_tree(docs: DataFrame, text: str, min_share: float, min_gain: float) -> suffix_tree.Automaton:
    """Count byte strings over all of ``docs`` and grow the suffix tree.

    Only strings with at least ``min_share`` of all bytes come to the driver: at
    most 1 / ``min_share`` for each of the six string lengths, however large the corpus.
    """

    def count(batches):
        words = (join_words(part.column(0)) for part in slices(batches, text, 4 << 20))
        for codes, counts in suffix_tree.count_grams(words):
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])

    grams = docs.select(text).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    grams = stored(grams, "grams")
    total = grams.agg(F.sum("n")).first()[0] or 0
    least = max(2, int(min_share * total))
    levels = {}
    for depth in range(suffix_tree.DEPTH + 1):
        string = F.col("code").bitwiseAND(F.lit((1 << (8 * (depth + 1))) - 1))
        counted = grams.groupBy(string.alias("code")).agg(F.sum("n").alias("n"))
        table = counted.where(F.col("n") >= (least if depth else 1)).toArrow().sort_by("code")
        levels[depth] = table.column("code").to_numpy(), table.column("n").to_numpy()
    return suffix_tree.build(levels, min_gain)


def block_words(table: pa.Table) -> pa.Table:
    """The distinct words of a block, with how often its training texts hold them."""
    parts = []
    for part in slices(table.to_batches(), "text"):
        words = join_words(part.column("text"))
        counts = np.maximum(words.word_counts(), 1)
        held = np.repeat(part.column("held_out").to_numpy(zero_copy_only=False), counts)
        parts.append(pa.table({"word": words.strings(), "train": (~held.astype(bool)).astype(np.int64)}))
    found = pa.concat_tables(parts).group_by("word").aggregate([("train", "sum")])
    found = found.filter(pc.not_equal(found.column("word"), ""))
    block = pa.array(np.full(found.num_rows, table.column("block")[0].as_py(), np.int64))
    return pa.table({"block": block, "word": found.column("word").cast(pa.string()), "train": found.column("train_sum")})


def score_block(docs: pa.Table, known: pa.Table, tree: suffix_tree.Automaton, totals: Totals) -> list[pa.Table]:
    """Scores of one block's texts; ``known`` has its words that training saw."""
    tokens = totals.words + totals.texts
    distinct = totals.distinct + (totals.texts > 0)  # the end is a distinct token, too
    scale = np.log10(tokens + 0.1 * (distinct + 1))
    unknown = min(0.5, (totals.once + 1) / (totals.words + 2))
    ends = min(0.5, (totals.texts + 1) / (totals.words + 2))
    vocabulary = known.column("word").combine_chunks().cast(pa.large_string())
    seen = np.append(known.column("n").to_numpy(), 0).astype(float)
    scores = []
    for part in slices(docs.to_batches(), "text", 4 << 20):
        words = join_words(part.column("text"))
        strings = words.strings()
        at = pc.fill_null(pc.index_in(strings, value_set=vocabulary), len(vocabulary)).to_numpy()
        n = seen[at]
        empty = pc.equal(strings, "").to_numpy(zero_copy_only=False)
        last = words.data[words.word_ends()] == 0x0A
        goes_on = np.where(last, ends, 1 - ends)
        by_tree = tree.word_scores(words)
        both = (1 - unknown) * (0.5 * n / max(1, totals.words) * goes_on + 0.5 * 10.0**by_tree)
        log10_p = np.where(empty, by_tree, np.log10(np.where(n > 0, both, unknown * goes_on)))
        base = np.where(empty, 0.0, np.log10(n + 0.1) - scale)
        starts = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1])
        total = lambda values: np.add.reduceat(values, starts)
        scores.append(
            pa.table(
                {
                    "id": part.column("id"),
                    "held_out": part.column("held_out"),
                    "n_tokens": words.word_counts() + 1,
                    "n_known": total((n > 0).astype(np.int64)) + (totals.texts > 0),
                    "train_tokens": np.full(part.num_rows, tokens),
                    "base_score": total(base) + np.log10(totals.texts + 0.1) - scale,
                    "score": total(log10_p),
                }
            )
        )
    return scores


def score_texts(
    docs: DataFrame,
    held_out: Column,
    id: str = "doc_id",
    text: str = "text",
    min_share: float = 2e-6,
    min_gain: float = 30.0,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """log10 probability of each text, by the suffix tree and by word counts alone.

    The model learns from the rows for which ``held_out`` is false and scores all.
    Returns one row for each row of ``docs``: the id, ``held_out``, ``n_tokens`` (words
    and one end), ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (word counts with 0.1 added) and ``score``. A null text is scored
    as an empty one, a null id stays null, null ``held_out`` counts as false, other
    columns play no part. An empty table gives no rows.
    """
    rows = docs.select(
        F.col(id).alias("id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    kind = dict(rows.dtypes)["id"]
    size, texts = rows.agg(F.sum(F.octet_length("text")), F.count_if(~F.col("held_out"))).first()
    blocks = max(1, -(-(size or 0) // block_bytes))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    tree = learn_tree(rows.where(~F.col("held_out")), "text", min_share, min_gain)

    words = rows.groupBy("block").applyInArrow(block_words, "block long, word string, train long")
    words = stored(words, "block-words")
    counts = stored(words.groupBy("word").agg(F.sum("train").alias("n")).where("n > 0"), "words")
    totals = Totals(texts, *counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first())
    known = words.select("block", "word").join(counts, "word")
    shared = docs.sparkSession.sparkContext.broadcast((tree, totals))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.concat_tables(score_block(left, right, *shared.value))

    scored = rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, SCORES.format(id=kind))
    return scored.withColumnRenamed("id", id)
