"""When each company is hiring: runs of listings without a long pause, kept from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.parsing import epoch_millis_to_timestamp, whole_number_id
from hirelens.schemas import RAW_SCHEMAS
from hirelens.sources.deliveries import CompactedTable
from hirelens.streaming.sources import run_available, table_stream


def job_days(postings: DataFrame) -> DataFrame:
    """First and last listing of each job on each day."""
    listings = postings.select(whole_number_id("company_id").alias("company_id"), "job_id", epoch_millis_to_timestamp("listed_time").alias("first"))
    return merge_days(listings.dropna(subset=["company_id", "first"]).withColumns({"last": F.col("first"), "day": F.to_date("first")}))


def merge_days(days: DataFrame) -> DataFrame:
    return days.groupBy("company_id", "job_id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def hiring_bursts(days: DataFrame) -> DataFrame:
    """The longest runs of a company's listings with at most three days between two of them.

    Listings of one day always belong together, so runs are found over days: a company with
    very many listings still has few days to order.
    """
    by_day = days.groupBy("company_id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("company_id").orderBy("day")
    starts = F.coalesce(F.col("first") > F.lag("last").over(order) + F.expr("INTERVAL 72 HOURS"), F.lit(True))
    numbered = by_day.withColumn("starts", starts).withColumn("burst", F.sum(F.col("starts").cast("int")).over(order))
    spans = numbered.groupBy("company_id", "burst").agg(F.min("first").alias("burst_start"), F.max("last").alias("burst_end"))
    jobs = days.join(numbered.select("company_id", "day", "burst"), ["company_id", "day"])
    jobs = jobs.groupBy("company_id", "burst").agg(F.count_distinct("job_id").alias("postings"))
    return spans.join(jobs, ["company_id", "burst"]).drop("burst")


def follow_hiring_bursts(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                         files_per_trigger: int | None = None, compact_every: int = 20) -> DataFrame:
    """Add the available postings to the stored listings; the bursts as they are then.

    No listing is too late: bursts are derived from all stored days, so one that closes a gap
    joins two bursts. A repeated micro-batch counts once.
    """
    table = CompactedTable(spark, sink_dir, records=lambda stored: stored, merge=merge_days)

    def store(batch: DataFrame, batch_id: int) -> None:
        table.add(job_days(batch), str(batch_id))
        if (batch_id + 1) % compact_every == 0:
            table.compact()

    run_available(table_stream(spark, source_dir, "postings", files_per_trigger).writeStream.foreachBatch(store), checkpoint_dir)
    table.compact()
    days = table.read()
    if days is None:
        days = job_days(spark.createDataFrame([], RAW_SCHEMAS["postings"]))
    return hiring_bursts(days)
