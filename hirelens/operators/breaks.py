"""Days on which a daily series changes its level."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def level_changes(counts: np.ndarray, penalty: float = 3.0) -> list[int]:
    """Positions at which the mean of daily counts changes, by binary segmentation.

    Counts of a span are taken for draws around one mean; a cut gains twice the log-likelihood
    that two means add. The best cut of a span (the earliest, if several) counts if it gains
    more than ``penalty`` times the logarithm of the span's days; then both parts are searched.
    """
    total, found, spans = np.concatenate([[0], np.cumsum(counts)]), [], [(0, len(counts))]

    def likelihood(events, days):
        return np.where(events > 0, events * np.log(np.maximum(events, 1) / days), 0.0)

    while spans:
        start, end = spans.pop()
        if end - start < 2:
            continue
        cuts = np.arange(start + 1, end)
        before, after = total[cuts] - total[start], total[end] - total[cuts]
        gains = 2 * (likelihood(before, cuts - start) + likelihood(after, end - cuts) - likelihood(before + after, end - start))
        if gains.max() > penalty * math.log(end - start):
            cut = int(cuts[np.flatnonzero(gains >= gains.max() - 1e-9)[0]])  # rounding must not break a tie
            found.append(cut)
            spans += [(start, cut), (cut, end)]
    return sorted(found)


def demand_breaks(events: DataFrame) -> DataFrame:
    """When demand for each skill changed its level, from events (skill_abr, job_id, ts in seconds).

    Repeated pairs of skill and job count once. Returns ``skill_abr``, ``break_day`` (the first day
    of the new level) and the mean events per day since the break before and until the next.
    Spark counts the events of each day; a task then holds one number for each day of a skill.
    """
    once = events.groupBy("skill_abr", "job_id").agg(F.min("ts").alias("ts"))
    daily = once.groupBy("skill_abr", F.date_from_unix_date(F.floor(F.col("ts") / 86_400).cast("int")).alias("day")).agg(F.count("*").alias("n"))
    first, last = daily.agg(F.min("day"), F.max("day")).first()

    def search(series: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((last - first).days + 1, np.int64)
        counts[[(day - first).days for day in series["day"]]] = series["n"]
        edges = [0, *level_changes(counts), len(counts)]
        levels = [counts[start:end].mean() for start, end in zip(edges, edges[1:])]
        days = [first + dt.timedelta(days=edge) for edge in edges[1:-1]]
        return pd.DataFrame({"skill_abr": series["skill_abr"].iloc[0], "break_day": pd.Series(days, dtype=object), "daily_before": levels[:-1], "daily_after": levels[1:]})

    return daily.groupBy("skill_abr").applyInPandas(search, "skill_abr string, break_day date, daily_before double, daily_after double")
