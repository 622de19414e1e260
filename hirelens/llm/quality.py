"""Choose documents that resemble good ones, by importance resampling.

Two generative models of hashed word n-grams are learned, one from documents that
are labelled good and one from all documents. The ratio of a text's probabilities
under both is its importance; adding Gumbel noise to the logarithms and keeping the
largest sums draws a sample without replacement by importance.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.batches import slices
from hirelens.llm.tables import stored

BUCKETS = 1 << 16
WORDS = re.compile(r"\w+|[^\w\s]+")
REPEATED = 7  # the bucket of a word that follows itself


def ngram_buckets(text: str) -> np.ndarray:
    """Buckets of a text's words, signs and their pairs."""
    words = WORDS.findall(text.lower())
    one = np.fromiter((zlib.crc32(word.encode("utf-8", "replace")) for word in words), np.int64, len(words))
    two = (one[:-1] * 31 + one[1:]) % BUCKETS
    two[one[:-1] == one[1:]] = REPEATED
    return np.concatenate([one % BUCKETS, two])


def log_ratios(docs: DataFrame, good: set, smoothing: float = 1.0) -> np.ndarray:
    """For each bucket, the log of its share in good documents over that in all documents."""

    def count(batches):
        counts = np.zeros((2, BUCKETS), np.int64)
        for part in slices(batches, "text"):
            for id, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                found = np.bincount(ngram_buckets(text), minlength=BUCKETS)
                counts[0] += found
                if id in good:
                    counts[1] += found
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, *counts[:, used])], ["bucket", "all", "good"])

    counted = docs.mapInArrow(count, "bucket long, all long, good long").groupBy("bucket")
    table = counted.agg(F.sum("all").alias("all"), F.sum("good").alias("good")).toArrow()  # BUCKETS rows at most
    shares = []
    for name in ("good", "all"):
        counts = np.full(BUCKETS, smoothing)
        counts[table.column("bucket").to_numpy()] += table.column(name).to_numpy()
        shares.append(np.log(counts / counts.sum()))
    return shares[0] - shares[1]


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that parts good from other rows with the highest balanced accuracy."""
    if not good.any() or good.all():
        return -np.inf
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    gain = np.cumsum(~good) / (~good).sum() - np.cumsum(good) / good.sum()
    at = int(np.argmax(gain[:-1])) if gain.size > 1 else 0
    return float(weights[at] + weights[min(at + 1, weights.size - 1)]) / 2


def kth_largest(df: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The exact k-th largest value, found by narrowing histograms."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while True:
        inside = df.where(F.col(column).between(low, high))
        above = df.where(F.col(column) > high).count()
        if low == high or inside.count() <= few:
            values = sorted((row[0] for row in inside.select(column).limit(few).collect()), reverse=True)
            return low if low == high else values[k - above - 1]
        bin = F.least(F.lit(1023), F.floor((F.col(column) - low) / (high - low) * 1024))
        bins = inside.groupBy(bin.alias("bin")).agg(F.count("*").alias("n"), F.min(column), F.max(column))
        for _, n, first, last in sorted(bins.collect(), reverse=True):  # 1024 rows at most
            if above + n >= k:
                low, high = first, last
                break
            above += n


def resample(
    docs: DataFrame,
    labels: DataFrame,
    good: Column,
    id: str = "doc_id",
    text: str = "text",
    keep: int | None = None,
    ngrams: int = 200,
    max_labels: int = 20_000,
    seed: int = 17,
) -> DataFrame:
    """The documents drawn by importance, as distinct rows of id, ``version`` and ``log_weight``.

    ``labels`` has an id column of the same name; ``good`` says which labelled rows to
    resemble. At most ``max_labels`` of them are used, chosen by a hash of their ids;
    all else covers every document. ``log_weight`` is the mean log ratio over a text's
    n-grams times ``ngrams``, so long and short texts compare. ``keep`` documents are
    drawn; by default as many as lie above the weight that best parts good from other
    labelled documents. Rows that tie with the last one drawn are drawn, too.
    ``version`` is a hash of the text: equal rows share one decision, and rows that share
    an id but not a text are judged apart. Null and empty texts weigh 0. Without labels
    of both kinds all documents are drawn. Null ids and other columns are no obstacle.
    """
    chosen = labels.select(F.col(id).alias("id"), good.alias("good")).dropna()
    chosen = chosen.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(max_labels).collect()
    known = {row["id"]: bool(row["good"]) for row in chosen}
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(rows, {k for k, v in known.items() if v}))

    def weigh(batches):
        for part in slices(batches, "text"):
            found = (ngram_buckets(text) for text in part.column("text").to_pylist())
            weights = [float(ratios.value[b].mean()) * ngrams if b.size else 0.0 for b in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("version"), pa.array(weights)], ["id", "version", "log_weight"]
            )

    kind = dict(rows.dtypes)["id"]
    marked = rows.withColumn("version", F.xxhash64("text"))
    weighed = marked.mapInArrow(weigh, f"id {kind}, version long, log_weight double").distinct()
    point = (F.pmod(F.xxhash64("id", "version", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = stored(weighed.withColumn("drawn", F.col("log_weight") - F.log(-F.log(point))), "weights")
    if keep is None:
        judged = [(w, known[i]) for i, w in weighed.where(F.col("id").isin(list(known))).select("id", "log_weight").collect()] if known else []
        cut = best_cut(np.array([w for w, _ in judged]), np.array([g for _, g in judged], bool))
        keep = weighed.where(F.col("log_weight") >= cut).count()
    if keep <= 0:
        return weighed.where("false").select(F.col("id").alias(id), "version", "log_weight")
    if keep < weighed.count():
        weighed = weighed.where(F.col("drawn") >= kth_largest(weighed, "drawn", keep))
    return weighed.select(F.col("id").alias(id), "version", "log_weight")


def keep_drawn(docs: DataFrame, drawn: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``resample`` has drawn, with all their columns."""
    other = drawn.select(F.col(id).alias("drawn_id"), F.col("version").alias("drawn_version"))
    same = docs[id].eqNullSafe(other["drawn_id"])
    return docs.join(other, same & (F.xxhash64(F.coalesce(docs[text], F.lit(""))) == other["drawn_version"]), "left_semi")
