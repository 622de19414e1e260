"""Similar-job search, skill vectors, skill co-occurrence and skill clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import bundles, similarity
from hirelens.operators.insights import job_skill_names
from hirelens.session import output_path
from hirelens.sources.tables import read_tables

SEED = 1234
NUM_HASHES = 3
DEFAULT_QUERY = ("Information Technology", "Management")


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "job_skills", "skills")
    return job_skill_names(t["job_skills"], t["skills"])


def _sets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    names = _names(spark, data_dir)
    vocab = similarity.vocabulary(names)
    return similarity.skill_sets(names, vocab), vocab


def skill_vocabulary_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    sets, vocab = _sets(spark, data_dir)
    size = vocab.select(F.count(F.lit(1)).cast("int")).scalar()
    return sets.select("job_id", "skill_indices", "skill_names", size.alias("vocab_size"))


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of skills, of any size, that many jobs ask for together."""
    return bundles.skill_bundles(_names(spark, data_dir))


def _signed(sets: DataFrame, seed: int) -> DataFrame:
    params = similarity.minhash_params(NUM_HASHES, seed)
    return sets.withColumn("signature", similarity.minhash_signature(F.col("skill_indices"), params))


def minhash_signatures(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    sets, _ = _sets(spark, data_dir)
    return _signed(sets, seed).select("job_id", "signature")


def _known(vocab: DataFrame, query: tuple[str, ...]) -> list[tuple[int, str]]:
    """Vocabulary entries of the query names (at most the size of the query)."""
    rows = vocab.filter(F.col("skill_name").isin(list(query))).collect()
    return sorted((r["index"], r["skill_name"]) for r in rows)


def similar_jobs_search(spark: SparkSession, data_dir: str,
                        query: tuple[str, ...] = DEFAULT_QUERY, k: int = 5,
                        seed: int = SEED) -> DataFrame:
    """Approximate nearest jobs: MinHash candidates ranked by exact Jaccard distance."""
    sets, vocab = _sets(spark, data_dir)
    known = _known(vocab, query)
    if not known:
        return sets.select("job_id", "skill_names", F.lit(1.0).alias("distance")).limit(0)
    params = similarity.minhash_params(NUM_HASHES, seed)
    signature = similarity.python_signature([i for i, _ in known], params)
    found = similarity.candidates(_signed(sets, seed), signature)
    return similarity.nearest(found, [n for _, n in known], k)


def exact_similar_jobs(spark: SparkSession, data_dir: str,
                       query: tuple[str, ...] = DEFAULT_QUERY, k: int = 5) -> DataFrame:
    """Exact nearest jobs by Jaccard distance over every job with skills."""
    sets, vocab = _sets(spark, data_dir)
    known = _known(vocab, query)
    if not known:
        return sets.select("job_id", "skill_names", F.lit(1.0).alias("distance")).limit(0)
    return similarity.nearest(sets, [n for _, n in known], k)


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.cooccurrence(_names(spark, data_dir))


def skill_clusters(spark: SparkSession, data_dir: str, k: int = 8, seed: int = SEED,
                   max_iter: int = 50, top: int = 5) -> DataFrame:
    """K-means over binary skill vectors; writes a per-cluster summary beside."""
    sets, vocab = _sets(spark, data_dir)
    size = vocab.count()
    vectors = similarity.binary_vectors(sets, size).persist()
    try:
        _, assigned = similarity.kmeans_clusters(vectors, k, seed, max_iter)
        result = assigned.select("job_id", F.col("cluster").cast("int"), "skill_names")
        path = output_path(spark, data_dir, "clusters")
        result.write.mode("overwrite").parquet(f"{path}/assignments")
        saved = spark.read.parquet(f"{path}/assignments")
        similarity.cluster_summary(saved, top).write.mode("overwrite").parquet(f"{path}/summary")
    finally:
        vectors.unpersist()
    return saved.select("job_id", "cluster")


# Reference SQL (DuckDB dialect) for the similarity queries, used by the tests.
SKILL_NAMES_REFERENCE_CTE = """
names AS (
  SELECT DISTINCT js.job_id, s.skill_name
  FROM job_skills js JOIN skills s ON js.skill_abr = s.skill_abr
  WHERE s.skill_name IS NOT NULL
),
vocab AS (
  SELECT skill_name, CAST(row_number() OVER (ORDER BY skill_name) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT skill_name FROM names)
)
"""

SKILL_VOCABULARY_VECTORS_REFERENCE_SQL = f"""
WITH {SKILL_NAMES_REFERENCE_CTE}
SELECT n.job_id, list(v.idx ORDER BY v.idx) AS skill_indices,
       list(n.skill_name ORDER BY v.idx) AS skill_names,
       (SELECT CAST(count(*) AS INTEGER) FROM vocab) AS vocab_size
FROM names n JOIN vocab v ON n.skill_name = v.skill_name
GROUP BY n.job_id
"""

SKILL_COOCCURRENCE_REFERENCE_SQL = f"""
WITH {SKILL_NAMES_REFERENCE_CTE},
single AS (SELECT skill_name, count(*) AS jobs FROM names GROUP BY skill_name),
pairs AS (
  SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS jobs_both
  FROM names a JOIN names b ON a.job_id = b.job_id AND a.skill_name < b.skill_name
  GROUP BY 1, 2
)
SELECT p.skill_a, p.skill_b, p.jobs_both, sa.jobs AS jobs_a, sb.jobs AS jobs_b,
       p.jobs_both / (sa.jobs + sb.jobs - p.jobs_both) AS jaccard
FROM pairs p JOIN single sa ON p.skill_a = sa.skill_name JOIN single sb ON p.skill_b = sb.skill_name
"""

EXACT_SIMILAR_JOBS_REFERENCE_SQL = f"""
WITH {SKILL_NAMES_REFERENCE_CTE},
known AS (
  SELECT list(skill_name ORDER BY skill_name) AS q FROM vocab
  WHERE skill_name IN ('Information Technology', 'Management')
),
sets AS (SELECT job_id, list(skill_name ORDER BY skill_name) AS skill_names FROM names GROUP BY job_id)
SELECT job_id, skill_names,
       1 - len(list_intersect(skill_names, q)) / len(list_distinct(list_concat(skill_names, q)))
         AS distance
FROM sets, known
ORDER BY distance, job_id
LIMIT 5
"""


def _signature_sql(indices: str) -> str:
    parts = [
        f"list_min(list_transform({indices}, lambda x: (CAST(x AS BIGINT) * {a} + {b}) % "
        f"{similarity.MINHASH_PRIME}))"
        for a, b in similarity.minhash_params(NUM_HASHES, SEED)
    ]
    return "[" + ", ".join(parts) + "]"


MINHASH_SIGNATURES_REFERENCE_SQL = f"""
WITH {SKILL_NAMES_REFERENCE_CTE},
sets AS (
  SELECT n.job_id, list(v.idx ORDER BY v.idx) AS idx
  FROM names n JOIN vocab v ON n.skill_name = v.skill_name GROUP BY n.job_id
)
SELECT job_id, {_signature_sql("idx")} AS signature FROM sets
"""

SIMILAR_JOBS_SEARCH_REFERENCE_SQL = f"""
WITH {SKILL_NAMES_REFERENCE_CTE},
sets AS (
  SELECT n.job_id, list(v.idx ORDER BY v.idx) AS idx,
         list(n.skill_name ORDER BY v.idx) AS skill_names
  FROM names n JOIN vocab v ON n.skill_name = v.skill_name GROUP BY n.job_id
),
known AS (
  SELECT list(idx ORDER BY idx) AS qi, list(skill_name ORDER BY skill_name) AS q FROM vocab
  WHERE skill_name IN ('Information Technology', 'Management')
),
signed AS (
  SELECT s.job_id, s.skill_names, {_signature_sql("s.idx")} AS sig, {_signature_sql("k.qi")} AS qsig,
         k.q
  FROM sets s, known k
)
SELECT job_id, skill_names,
       1 - len(list_intersect(skill_names, q)) / len(list_distinct(list_concat(skill_names, q)))
         AS distance
FROM signed
WHERE sig[1] = qsig[1] OR sig[2] = qsig[2] OR sig[3] = qsig[3]
ORDER BY distance, job_id
LIMIT 5
"""
