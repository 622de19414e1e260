"""Exact deduplication as a stream with state on disk.

Documents stream through keyed state that never expires. For each digest it holds the
largest id seen, how many documents had it and where the content of the one that
stays can be read. This state answers which document stays. Digests that several documents
share are hits, whose texts are compared byte for byte: where unequal texts share a digest,
each text gets an answer of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.tables import stored, work_path
from hirelens.sources.feeds import stream_path

#: State lives on disk, and a task closes its store when it has written its changes: a
#: run is one batch, and an open store takes several megabytes however little it holds.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def stream_digests(
    spark: SparkSession, path: str, state: str, id: str, text: str, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Take in the files of ``path`` that the state has not seen; the state of each digest.

    ``state``: a folder that all executors share. Called again with the same folder, the
    stream goes on where it stopped: only new files are read.
    """
    documents = spark.readStream.schema(spark.read.parquet(path).schema).parquet(stream_path(path))
    place = F.struct(F.col(id).alias("id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    seen = documents.groupBy(digest(F.coalesce(F.col(text), F.lit(""))).alias("digest"))
    seen = seen.agg(F.max(place).alias("stays"), F.count("*").alias("documents"))

    def keep(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state}/digests/batch={batch}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        stream = seen.writeStream.outputMode("update").option("checkpointLocation", f"{state}/checkpoint")
        stream.trigger(availableNow=True).foreachBatch(keep).start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    kept = spark.read.parquet(f"{state}/digests")
    newest = F.max_by(F.struct("stays", "documents"), "documents")  # a digest's count only grows
    return kept.groupBy("digest").agg(newest.alias("newest")).select("digest", "newest.*")


def deduplicate(
    spark: SparkSession,
    path: str,
    id: str = "doc_id",
    text: str = "text",
    state: str | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Of equal texts in the Parquet table at ``path``, the row with the largest id stays.

    Returns one row for each document: the id, ``keep_id`` (of the row that stays),
    ``group_size``, ``kept`` and ``text_digest``. Null counts as the empty text. A null id
    stays only where all of its group are null, and then has no ``keep_id``. Rows that
    repeat the largest id are all kept: they are one document. Other columns play no part.
    Very long texts need no special care: only their digests enter the state.

    ``state``: a shared folder that keeps the state for later runs, which then take in only
    the files added to ``path`` since. Files already taken in must stay.
    """
    seen = stream_digests(spark, path, state or work_path(spark, "exact"), id, text, digest)
    hits = seen.where("documents > 1").select("digest", F.col("stays.id").alias("keep_id"), F.col("documents").alias("group_size"))
    hits = stored(hits, "hits")
    content = F.coalesce(F.col(text), F.lit(""))
    rows = spark.read.parquet(path).select(F.col(id).alias("id"), content.alias("text"), digest(content).alias("digest"))
    # Grouping by the whole text compares all bytes; equal texts within a task are one before they move.
    texts = rows.groupBy("digest", "text").agg(F.max("id").alias("own_keep_id"), F.count("*").alias("own_size"))
    texts = texts.select("digest", F.xxhash64("text").alias("content"), "own_keep_id", "own_size")
    # A text that all documents of its digest share is confirmed; the others stand apart.
    apart = stored(texts.join(hits, "digest").where("own_size != group_size").drop("keep_id", "group_size"), "unequal-texts")

    marked = rows.select("id", "digest", F.xxhash64("text").alias("content")).join(hits, "digest", "left")
    marked = marked.join(apart, ["digest", "content"], "left")
    keep_id = F.when(F.col("own_size").isNotNull(), F.col("own_keep_id"))
    keep_id = keep_id.when(F.col("group_size").isNotNull(), F.col("keep_id")).otherwise(F.col("id"))
    return marked.select(
        F.col("id").alias(id),
        keep_id.alias("keep_id"),
        F.coalesce("own_size", "group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.col("digest").alias("text_digest"),
    )
