"""Column statistics, computed in one aggregation pass and reshaped with unpivot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATS = ("n", "mean", "stddev", "min", "max")


def column_stats(df: DataFrame, columns: list[str], count_name: str = "n") -> DataFrame:
    """Count of non-NULL values, mean, sample stddev, min and max per column.

    All statistics of all columns are one aggregate (partial aggregation on
    every map task, one tiny exchange); the single wide row is then unpivoted
    into one row per column, in the order given.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n_{i}"),
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_samp(x).alias(f"stddev_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n_{i}").alias(count_name),
            F.col(f"mean_{i}").alias("mean"),
            F.when(F.col(f"n_{i}") >= 2, F.col(f"stddev_{i}")).alias("stddev"),
            F.col(f"min_{i}").alias("min"),
            F.col(f"max_{i}").alias("max"),
            F.lit(i).alias("_pos"),
        )
        for i, c in enumerate(columns)
    ]
    return (
        wide.select(F.explode(F.array(*structs)).alias("s"))
        .select("s.*")
        .orderBy("_pos")
        .drop("_pos")
    )


def salary_stats(wide: DataFrame) -> DataFrame:
    """Mean, sample stddev, min and max of the three posting salary columns."""
    aggs = []
    for c in ("min_salary", "med_salary", "max_salary"):
        aggs += [
            F.avg(c).alias(f"mean_{c}"),
            F.stddev_samp(c).alias(f"stddev_{c}"),
            F.min(c).alias(f"min_{c}"),
            F.max(c).alias(f"max_{c}"),
        ]
    return wide.agg(*aggs)


def headline_stats(wide: DataFrame) -> DataFrame:
    return wide.agg(
        F.avg("min_salary").alias("mean_min_salary"),
        F.max("max_salary").alias("max_max_salary"),
        F.avg("company_employee_count").alias("mean_employee_count"),
        F.max("company_follower_count").alias("max_follower_count"),
    )


def first_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (a per-partition top-k, then a merge)."""
    return df.orderBy(F.col(key).asc()).limit(n)
