"""Publish every row with its identifying columns coarsened until k rows look alike.

The distinct combinations of values are split like a k-d tree: a part is cut at a value of
one column as long as both sides keep k rows. Parts too large for one task are first cut
by Spark, all of them at once in each step; the rest of a part's splits happen in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_fully(weights: np.ndarray, places: np.ndarray, k: int) -> list[np.ndarray]:
    """Groups of positions, none of which a further cut could split into sides of ``k`` rows.

    ``weights``: the rows of each combination; ``places``: its place in each column's order.
    """
    waiting, done = [np.arange(len(weights))], []
    while waiting:
        part, best, halves = waiting.pop(), k - 1, None
        for column in places.T:
            order = part[np.argsort(column[part], kind="stable")]
            upto = np.cumsum(weights[order])
            ends = np.flatnonzero(np.diff(column[order]))  # the last of each value but the greatest
            smaller = np.minimum(upto[ends], upto[-1] - upto[ends])
            if ends.size and smaller.max() > best:
                cut = ends[smaller.argmax()] + 1
                best, halves = smaller.max(), [order[:cut], order[cut:]]
        if halves:
            waiting += halves
        else:
            done.append(part)
    return done


def generalize(rows: DataFrame, columns: list[str], k: int, work_dir: str, part_size: int = 200_000) -> DataFrame:
    """``rows`` with each of ``columns`` replaced by the range ``<column>_from`` to ``<column>_to``.

    Rows that show the same ranges form a group of at least ``k``. Groups never overlap in all
    columns, and none could be cut further at a value of one column. No row is left out, unless
    there are fewer than ``k`` in all: then nothing can be published. NULL is a value of its own
    that comes first. A task splits up to ``part_size`` combinations of values. Work tables go to
    ``work_dir``.
    """
    spark = rows.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work_dir}/{name}")

    names = [f"value{n}" for n in range(len(columns))]
    places = [f"place{n}" for n in range(len(columns))]
    counts = rows.groupBy(*[F.col(c).alias(name) for c, name in zip(columns, names)]).agg(F.count("*").alias("rows"))
    cells = counts = stored(counts, "combinations")
    for name, place in zip(names, places):
        # Sorted partitions are numbered in order, so these numbers compare as the values do.
        ordered = counts.select(F.col(name).alias("value")).distinct().orderBy("value")
        ordered = stored(ordered.withColumn(place, F.monotonically_increasing_id()), place)
        cells = cells.join(ordered, F.equal_null(name, "value")).drop("value")
    cells = stored(cells.withColumn("part", F.lit(0).cast("long")), "step0")

    step = 0
    while True:
        large = cells.groupBy("part").agg(F.count("*").alias("size"), *[F.percentile_approx(p, 0.5).alias(f"{p}_mid") for p in places])
        large = large.filter(F.col("size") > part_size).drop("size")
        sides = cells.join(large, "part").groupBy("part").agg(
            F.sum("rows").alias("all"),
            *[F.first(f"{p}_mid").alias(f"{p}_mid") for p in places],
            *[F.sum(F.when(F.col(p) < F.col(f"{p}_mid"), F.col("rows")).otherwise(0)).alias(f"{p}_below") for p in places],
            *[F.sum(F.when(F.col(p) <= F.col(f"{p}_mid"), F.col("rows")).otherwise(0)).alias(f"{p}_upto") for p in places],
        )
        cuts = [
            F.struct(F.least(F.col(left), F.col("all") - F.col(left)).alias("smaller"), F.lit(n).alias("column"), last.alias("last"))
            for n, p in enumerate(places)
            for left, last in [(f"{p}_below", F.col(f"{p}_mid") - 1), (f"{p}_upto", F.col(f"{p}_mid"))]
        ]
        cuts = sides.select("part", F.array_max(F.array(*cuts)).alias("cut")).filter(F.col("cut.smaller") >= k)
        cuts = stored(cuts, f"cuts{step}")
        if cuts.isEmpty():
            break
        step += 1
        place = F.element_at(F.array(*places), F.col("cut.column") + 1)
        right = F.coalesce(place > F.col("cut.last"), F.lit(False)).cast("long")
        cells = cells.join(cuts, "part", "left").withColumn("part", 2 * F.col("part") + right).drop("cut")
        cells = stored(cells, f"step{step}")

    def split(part: pd.DataFrame) -> pd.DataFrame:
        order = part[places].to_numpy()
        published = []
        for group in split_fully(part["rows"].to_numpy(), order, k):
            shown = part.iloc[group][names].copy()
            for n, name in enumerate(names):
                shown[f"{name}_from"] = part[name].iloc[group[order[group, n].argmin()]]
                shown[f"{name}_to"] = part[name].iloc[group[order[group, n].argmax()]]
            published.append(shown)
        return pd.concat(published)

    types = {name: cells.schema[name].dataType.simpleString() for name in names}
    schema = [f"{name} {kind}" for name, kind in types.items()]
    schema += [f"{name}_{end} {kind}" for name, kind in types.items() for end in ("from", "to")]
    enough = F.lit((cells.agg(F.sum("rows")).first()[0] or 0) >= k)
    ranges = stored(cells.filter(enough).groupBy("part").applyInPandas(split, ", ".join(schema)), "ranges")
    same = reduce(and_, [F.equal_null(rows[c], ranges[name]) for c, name in zip(columns, names)])
    shown = [ranges[f"{name}_{end}"].alias(f"{c}_{end}") for c, name in zip(columns, names) for end in ("from", "to")]
    return rows.join(ranges, same).select(*[rows[c] for c in rows.columns if c not in columns], *shown)
