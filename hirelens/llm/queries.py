"""The corpus operators applied to whole tables with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import divergence, exact, language_model, lines, mixing, neighbours, packing, quality, search, secrets, simhash, urls

BASE_SECRETS = ("assign", "access", "hex")

URL_RULES = (
    urls.UrlRule("org/", urls.ALLOW),
    urls.UrlRule("example.org/es/", urls.BLOCK),
    urls.UrlRule("example.org/en/1", urls.BLOCK),
    urls.UrlRule("com/fr/", urls.ALLOW),
    urls.UrlRule("com/de/", urls.BLOCK),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts and a digest of the base kinds, all spans as text."""
    found = secrets.scan(table(spark, data_dir, "documents"))
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_SECRETS],
        F.sha2(joined_spans(of_kind(*BASE_SECRETS)), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
    )


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the text that remains after recurring lines are dropped."""
    return lines.drop_recurring_lines(table(spark, data_dir, "documents")).select("doc_id", "text")


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn for their likeness to those labelled good, with their importance."""
    good = F.col("quality") == 1
    return quality.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), good).drop("version")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page, with the rule that decides."""
    return urls.judge(table(spark, data_dir, "pages"), URL_RULES)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; a tenth of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return language_model.score_texts(table(spark, data_dir, "documents"), held_out)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which one of those with the same text stays."""
    found = exact.deduplicate(spark, f"{data_dir}/documents.parquet")
    return found.withColumnRenamed("text_digest", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mixing.mix(table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth vector."""
    return search.top_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def rank_file() -> str:
    """The tokenizer's rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    pieces = packing.pack(table(spark, data_dir, "documents"), rank_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words typical of each."""
    return divergence.audit(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five near neighbours by cosine for every fiftieth vector."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
