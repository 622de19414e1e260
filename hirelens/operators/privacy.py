"""Privacy and fairness checks over the salary model input.

Group sizes and distinct counts are aggregates with map-side combining, so a
quasi-identifier group holding a large share of rows never lands whole in one
task. Row suppression is a null-safe semi join against the qualifying groups.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_counts(rows: DataFrame, quasi_ids: list[str]) -> DataFrame:
    """Rows per quasi-identifier group (NULL equals NULL)."""
    return rows.groupBy(*quasi_ids).agg(F.count(F.lit(1)).alias("count"))


def k_anonymous_groups(rows: DataFrame, quasi_ids: list[str], k: int) -> DataFrame:
    return group_counts(rows, quasi_ids).filter(F.col("count") >= k)


def k_anonymize(rows: DataFrame, quasi_ids: list[str], k: int) -> DataFrame:
    """Keep only rows whose group has at least ``k`` rows; repeats are kept."""
    groups = k_anonymous_groups(rows, quasi_ids, k).select(
        *[F.col(c).alias(f"_g_{c}") for c in quasi_ids]
    )
    cond = None
    for c in quasi_ids:
        term = rows[c].eqNullSafe(groups[f"_g_{c}"])
        cond = term if cond is None else (cond & term)
    return rows.join(groups, cond, "left_semi")


def l_diverse_groups(rows: DataFrame, quasi_ids: list[str], sensitive: str, l: int) -> DataFrame:
    """Groups whose sensitive column takes at least ``l`` distinct values."""
    return (
        rows.groupBy(*quasi_ids)
        .agg(F.count_distinct(sensitive).alias("diversity"))
        .filter(F.col("diversity") >= l)
    )


def laplace_noise(scale: float, rng: random.Random | None = None) -> float:
    """One draw from a Laplace distribution of the given scale (inverse CDF)."""
    r = rng or random.SystemRandom()
    u = r.random() - 0.5
    while u == -0.5:
        u = r.random() - 0.5
    return -scale * math.copysign(1.0, u) * math.log(1 - 2 * abs(u))


def dp_mean(rows: DataFrame, column: str, epsilon: float, sensitivity: float = 1.0,
            bounds: tuple[float, float] | None = None,
            rng: random.Random | None = None) -> DataFrame:
    """The mean of ``column`` plus Laplace noise, drawn once per release.

    Without bounds the noise scale is ``sensitivity / epsilon``. With bounds
    ``(lo, hi)`` values are clamped and the scale is ``(hi - lo) / (n * epsilon)``.
    Only the noisy value is returned.
    """
    value: Column = F.col(column).cast("double")
    if bounds is not None:
        lo, hi = bounds
        value = F.least(F.greatest(value, F.lit(float(lo))), F.lit(float(hi)))
    stats = rows.agg(F.avg(value).alias("_mean"), F.count(F.lit(1)).alias("_n"))
    unit = laplace_noise(1.0, rng)
    if bounds is None:
        scale = F.lit(float(sensitivity) / float(epsilon))
    else:
        scale = F.lit(float(bounds[1] - bounds[0]) / float(epsilon)) / F.col("_n")
    return stats.select(
        F.lit(float(epsilon)).alias("epsilon"),
        (F.col("_mean") + scale * F.lit(unit)).alias("noisy_mean"),
    )


def disparate_impact(rows: DataFrame, group: str, value: str,
                     privileged: str | None, unprivileged: str | None) -> DataFrame:
    """Mean of ``value`` for two groups and their ratio (unprivileged / privileged)."""
    p = F.col(group) == F.lit(privileged)
    u = F.col(group) == F.lit(unprivileged)
    means = rows.agg(
        F.avg(F.when(p, F.col(value).cast("double"))).alias("privileged_mean"),
        F.avg(F.when(u, F.col(value).cast("double"))).alias("unprivileged_mean"),
    )
    return means.select(
        F.lit(privileged).cast("string").alias("privileged_location"),
        F.lit(unprivileged).cast("string").alias("unprivileged_location"),
        "privileged_mean",
        "unprivileged_mean",
        F.when(F.col("privileged_mean") != 0,
               F.col("unprivileged_mean") / F.col("privileged_mean")).alias("disparate_impact"),
    )


def most_frequent(rows: DataFrame, column: str, n: int) -> list:
    """The ``n`` most frequent values (ties by value), a top-k of the counts."""
    top = (
        rows.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
        .orderBy(F.col("_c").desc(), F.col(column).asc()).limit(n).collect()
    )
    return [r[column] for r in top]
