"""Sets of skills that jobs often ask for together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skill_bundles(names: DataFrame, min_jobs: int = 5, min_share: float = 0.001) -> DataFrame:
    """Sets of two or more skills that ``min_jobs`` jobs and ``min_share`` of all jobs ask for.

    ``names`` has the (job_id, skill_name) pairs; jobs without any do not count. A bundle may
    have any size. Returns ``skills`` (sorted), ``jobs``, ``support`` (their share of all jobs)
    and ``lift`` (the support over what unrelated skills would have).
    """
    sets = names.groupBy("job_id").agg(F.collect_set("skill_name").alias("items"))
    total = sets.count()
    least = max(min_jobs, math.ceil(round(min_share * total, 6)))
    # half a job less, so that rounding in the share never excludes a set with exactly ``least`` jobs
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(1, total))).fit(sets).freqItemsets
    found = found.select(F.array_sort("items").alias("skills"), F.col("freq").alias("jobs"))
    shares = found.filter(F.size("skills") == 1).select(F.col("skills")[0].alias("skill"), (F.col("jobs") / total).alias("share"))
    bundles = found.filter(F.size("skills") > 1)
    expected = bundles.select("skills", F.explode("skills").alias("skill")).join(F.broadcast(shares), "skill")  # at most 1 / min_share skills a set size
    expected = expected.groupBy("skills").agg(F.product("share").alias("expected"))
    support = F.col("jobs") / total
    return bundles.join(expected, "skills").select("skills", "jobs", support.alias("support"), (support / F.col("expected")).alias("lift"))
