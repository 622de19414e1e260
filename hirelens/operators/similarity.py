"""Skill-set vectors, MinHash signatures, nearest-job search, co-occurrence, clusters.

Vocabulary indices come from the skill dimension (a fixed, small table); every
per-job computation is a native array expression, so signatures and Jaccard
distances run inside generated code with no Python in the loop.
"""

from __future__ import annotations

import random

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A prime just below 2^31: hash values stay within a signed 64-bit product.
MINHASH_PRIME = 2038074743


def vocabulary(names: DataFrame) -> DataFrame:
    """Distinct skill names sorted by code point, with their index from 0.

    The window spans the distinct names of the skill dimension only, whose size
    does not grow with the postings.
    """
    distinct = names.select("skill_name").distinct()
    return distinct.withColumn(
        "index", (F.row_number().over(Window.orderBy("skill_name")) - 1).cast("int")
    )


def skill_sets(names: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per job: sorted distinct vocabulary indices and the names in the same order."""
    indexed = names.join(vocab, "skill_name", "inner")
    return indexed.groupBy("job_id").agg(
        F.array_sort(F.collect_set(F.struct("index", "skill_name"))).alias("_pairs")
    ).select(
        "job_id",
        F.col("_pairs.index").alias("skill_indices"),
        F.col("_pairs.skill_name").alias("skill_names"),
    )


def minhash_params(num_hashes: int, seed: int) -> list[tuple[int, int]]:
    """Coefficients ``(a, b)`` of the universal hashes ``(a * x + b) mod p``."""
    rng = random.Random(seed)
    return [(rng.randrange(1, MINHASH_PRIME), rng.randrange(0, MINHASH_PRIME))
            for _ in range(num_hashes)]


def minhash_signature(indices: Column, params: list[tuple[int, int]]) -> Column:
    """Per hash function, the minimum hash over the set's indices (array<bigint>)."""
    def hashed(a: int, b: int):
        return lambda x: F.pmod(x.cast("bigint") * F.lit(a) + F.lit(b), F.lit(MINHASH_PRIME))

    return F.array(*[F.array_min(F.transform(indices, hashed(a, b))) for a, b in params])


def python_signature(indices: list[int], params: list[tuple[int, int]]) -> list[int]:
    """The same signature for a small query set held by the caller."""
    return [min((a * x + b) % MINHASH_PRIME for x in indices) for a, b in params]


def jaccard_distance(names: Column, query: list[str]) -> Column:
    """``1 - |A and B| / |A or B|`` against a literal query set."""
    q = F.array(*[F.lit(v) for v in query]).cast("array<string>")
    inter = F.size(F.array_intersect(names, q))
    union = F.size(F.array_union(names, q))
    return (F.lit(1.0) - inter.cast("double") / union.cast("double")).alias("distance")


def nearest(sets: DataFrame, query: list[str], k: int) -> DataFrame:
    """The ``k`` jobs of smallest Jaccard distance, ties by job id (a top-k)."""
    return (
        sets.select("job_id", "skill_names", jaccard_distance(F.col("skill_names"), query))
        .orderBy(F.col("distance").asc(), F.col("job_id").asc())
        .limit(k)
    )


def candidates(signed: DataFrame, query_signature: list[int]) -> DataFrame:
    """Jobs whose signature agrees with the query's in at least one position."""
    cond = None
    for i, v in enumerate(query_signature):
        c = F.col("signature")[i] == F.lit(v)
        cond = c if cond is None else (cond | c)
    return signed.filter(cond)


def cooccurrence(names: DataFrame) -> DataFrame:
    """Jobs sharing each unordered pair of skill names, with the Jaccard overlap.

    Pairs are formed within a job's own skill set, whose size is bounded by the
    skill dimension; per-pair and per-skill counts are then aggregated.
    """
    per_job = names.groupBy("job_id").agg(F.array_sort(F.collect_set("skill_name")).alias("s"))
    pairs = per_job.select(
        "job_id",
        F.explode(
            F.flatten(F.transform(
                F.sequence(F.lit(0), F.size("s") - 1),
                lambda i: F.transform(
                    F.slice("s", i + 2, F.size("s")),
                    lambda b: F.struct(F.element_at("s", i + 1).alias("a"), b.alias("b")),
                ),
            ))
        ).alias("p"),
    )
    both = pairs.groupBy(F.col("p.a").alias("skill_a"), F.col("p.b").alias("skill_b")).agg(
        F.count(F.lit(1)).alias("jobs_both")
    )
    single = names.groupBy("skill_name").agg(F.count(F.lit(1)).alias("jobs"))
    left = single.select(F.col("skill_name").alias("skill_a"), F.col("jobs").alias("jobs_a"))
    right = single.select(F.col("skill_name").alias("skill_b"), F.col("jobs").alias("jobs_b"))
    return (
        both.join(left, "skill_a").join(right, "skill_b")
        .select(
            "skill_a", "skill_b", "jobs_both", "jobs_a", "jobs_b",
            (F.col("jobs_both") / (F.col("jobs_a") + F.col("jobs_b") - F.col("jobs_both")))
            .alias("jaccard"),
        )
    )


def binary_vectors(sets: DataFrame, vocab_size: int) -> DataFrame:
    """0/1 feature vectors over the vocabulary."""
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(vocab_size - 1)),
        lambda i: F.when(F.array_contains("skill_indices", i), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    return sets.withColumn("features", array_to_vector(dense))


def kmeans_clusters(vectors: DataFrame, k: int, seed: int, max_iter: int):
    """Lloyd's k-means (k-means|| start) until assignments settle or rounds run out."""
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0,
                   featuresCol="features", predictionCol="cluster").fit(vectors)
    return model, model.transform(vectors)


def cluster_summary(assigned: DataFrame, top: int) -> DataFrame:
    """Per cluster: its size and its ``top`` most frequent skill names."""
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    counts = (
        assigned.select("cluster", F.explode("skill_names").alias("skill_name"))
        .groupBy("cluster", "skill_name").agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("cluster").orderBy(F.col("n").desc(), F.col("skill_name").asc())
    top_names = (
        counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top)
        .groupBy("cluster")
        .agg(F.array_sort(F.collect_list(F.struct("_r", "skill_name"))).alias("_t"))
        .select("cluster", F.col("_t.skill_name").alias("top_skills"))
    )
    return sizes.join(top_names, "cluster", "left")
