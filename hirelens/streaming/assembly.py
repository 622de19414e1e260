"""Job records that several independent streams fill in: postings, skills, benefits and pay lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators.cleaning import with_version_keys
from hirelens.sources.deliveries import CompactedTable
from hirelens.streaming.sources import table_stream

VERSION = ["_listed", "_views", "_applies", "_complete", "_hash"]

# Each list of a record: the stream and the column that fill it, and the values' type.
LISTS = {
    "skill_codes": ("job_skills", "skill_abr", "string"),
    "benefits": ("benefits", "type", "string"),
    "salary_ids": ("salaries", "salary_id", "bigint"),
}


def posting_parts(postings: DataFrame) -> DataFrame:
    """The version keys of each job's latest posting; greater ones are newer."""
    return with_version_keys(postings).groupBy("job_id").agg(F.max(F.struct(*VERSION)).alias("posting"))


def list_parts(name: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.groupBy("job_id").agg(F.collect_set(LISTS[name][1]).alias(name))


def with_all_parts(records: DataFrame) -> DataFrame:
    """Records of one stream with the other streams' parts left null."""
    kinds = {"posting": "struct<_listed: timestamp, _views: int, _applies: int, _complete: boolean, _hash: string>"}
    kinds |= {name: f"array<{kind}>" for name, (_, _, kind) in LISTS.items()}
    parts = [F.col(name) if name in records.columns else F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()]
    return records.filter("job_id IS NOT NULL").select("job_id", *parts)


def merge_parts(records: DataFrame) -> DataFrame:
    """One record per job: the latest posting and all distinct list values."""
    lists = [F.array_distinct(F.flatten(F.collect_set(name))).alias(name) for name in LISTS]
    return records.groupBy("job_id").agg(F.max("posting").alias("posting"), *lists)


def job_records(spark: SparkSession, sink_dir: str) -> CompactedTable:
    return CompactedTable(spark, sink_dir, records=lambda stored: stored, merge=merge_parts)


def assembled(table: CompactedTable) -> DataFrame:
    """Jobs whose latest posting has all required fields, with their sorted lists."""
    found = table.read()
    if found is None:
        found = with_all_parts(table.spark.createDataFrame([], "job_id bigint"))
    lists = [F.array_sort(F.coalesce(name, F.array().cast(f"array<{kind}>"))).alias(name) for name, (_, _, kind) in LISTS.items()]
    return found.filter("posting._complete").select("job_id", F.col("posting._listed").alias("listed_time"), *lists)


def assemble_postings(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                      files_per_trigger: int | None = None, compact_every: int = 20) -> DataFrame:
    """Run the four streams side by side until all that is available has been taken in.

    Each micro-batch adds its parts to the keyed table, so :func:`assembled` gives the current
    records at any time. Parts wait there for their posting however long it takes; nothing
    is late. The table is compacted after ``compact_every`` micro-batches of postings and
    at the end. Streams resume from their checkpoints, and a repeated micro-batch counts once.
    """
    table = job_records(spark, sink_dir)

    def start(stream: str, parts: Callable[[DataFrame], DataFrame]):
        def store(batch: DataFrame, batch_id: int) -> None:
            table.add(with_all_parts(parts(batch)), f"{stream} {batch_id}")
            if stream == "postings" and (batch_id + 1) % compact_every == 0:
                table.compact()

        writer = table_stream(spark, source_dir, stream, files_per_trigger).writeStream.foreachBatch(store)
        return writer.option("checkpointLocation", f"{checkpoint_dir}/{stream}").trigger(availableNow=True).start()

    queries = [start("postings", posting_parts), *[start(stream, list_parts(name)) for name, (stream, _, _) in LISTS.items()]]
    for query in queries:
        query.awaitTermination()
    table.compact()
    return assembled(table)
