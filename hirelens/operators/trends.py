"""Skill-event timeline and trend windows.

A timeline is a DataFrame of ``(skill_abr, job_id, ts)`` with ``ts`` in epoch
seconds. When it carries a ``listing_date`` column (the written, date-partitioned
timeline), window filters are also stated on that column so that only the
needed date partitions are read.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.parsing import utc_month_of_epoch_seconds

DAY = 86_400
DEFAULT_AS_OF = datetime(2024, 5, 1, tzinfo=timezone.utc)


def epoch_seconds(as_of: datetime | int | float | None) -> int:
    """A reference time as whole epoch seconds (naive datetimes are UTC)."""
    if as_of is None:
        as_of = datetime.now(timezone.utc)
    if isinstance(as_of, (int, float)):
        return int(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return int(as_of.timestamp())


def skill_timeline(job_skills: DataFrame, postings: DataFrame) -> DataFrame:
    """One event per job-skill row at its job's listing time (strict postings).

    The posting side has one row per job, so the join does not multiply events.
    """
    listed = postings.select(
        "job_id", F.unix_seconds(F.col("listed_time")).alias("ts")
    ).filter(F.col("ts").isNotNull())
    return job_skills.select("skill_abr", "job_id").join(listed, "job_id", "inner").select(
        "skill_abr", "job_id", "ts"
    )


def with_listing_date(timeline: DataFrame) -> DataFrame:
    """Add the UTC date of each event, the partition column of a written timeline."""
    return timeline.withColumn(
        "listing_date", F.date_from_unix_date(F.floor(F.col("ts") / DAY).cast("int"))
    )


def since(timeline: DataFrame, cutoff: int) -> DataFrame:
    """Events with ``ts >= cutoff`` (pruning date partitions when present)."""
    out = timeline.filter(F.col("ts") >= F.lit(cutoff))
    if "listing_date" in timeline.columns:
        first_day = F.date_from_unix_date(F.lit(cutoff // DAY))
        out = out.filter(F.col("listing_date") >= first_day)
    return out


def trending(timeline: DataFrame, as_of: int, days: int) -> DataFrame:
    """Events per skill with ``ts >= as_of - days``; no upper bound."""
    return (
        since(timeline, as_of - days * DAY)
        .groupBy("skill_abr")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("skill_abr").asc())
    )


def trend_windows(timeline: DataFrame, skill: str, windows: list[int], as_of: int) -> DataFrame:
    """Counts of one skill in several trailing windows, in one pass."""
    widest = max(windows)
    events = since(timeline, as_of - widest * DAY).filter(F.col("skill_abr") == F.lit(skill))
    counts = events.agg(
        *[F.count_if(F.col("ts") >= F.lit(as_of - w * DAY)).alias(f"w{i}")
          for i, w in enumerate(windows)]
    )
    rows = [
        F.struct(F.lit(w).cast("int").alias("window_days"), F.lit(skill).alias("skill"),
                 F.col(f"w{i}").cast("bigint").alias("count"))
        for i, w in enumerate(windows)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def emerging(timeline: DataFrame, short_days: int, long_days: int, as_of: int,
             include_new: bool = False) -> DataFrame:
    """Skills whose recent count, scaled by long/short, outgrows their history.

    A skill needs events in both periods; with ``include_new`` skills with
    recent events and no history are kept too, with a NULL ratio.
    """
    recent_from = as_of - short_days * DAY
    history_from = as_of - long_days * DAY
    counts = since(timeline, history_from).groupBy("skill_abr").agg(
        F.count_if(F.col("ts") >= F.lit(recent_from)).alias("recent_count"),
        F.count_if(F.col("ts") < F.lit(recent_from)).alias("historical_count"),
    )
    scale = float(long_days) / float(short_days)
    keep = F.col("recent_count") > 0
    if not include_new:
        keep = keep & (F.col("historical_count") > 0)
    return (
        counts.filter(keep)
        .withColumn(
            "growth_ratio",
            F.when(F.col("historical_count") > 0,
                   F.col("recent_count") * F.lit(scale) / F.col("historical_count")),
        )
        .orderBy(F.col("growth_ratio").desc_nulls_first(), F.col("skill_abr").asc())
    )


def monthly_demand(timeline: DataFrame) -> DataFrame:
    """Events per month and skill, with each skill's share of the month.

    The share's window runs over the already aggregated rows (one per month and
    skill), never over raw events.
    """
    per = timeline.groupBy(
        utc_month_of_epoch_seconds("ts").alias("month"), "skill_abr"
    ).agg(F.count(F.lit(1)).alias("events"))
    month_total = F.sum("events").over(Window.partitionBy("month"))
    return per.withColumn("share", F.col("events") / month_total)
