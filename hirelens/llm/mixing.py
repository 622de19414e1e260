"""Mix sources to target weights by entropy balancing.

Each source should contribute a given number of words. Of all document rates that
meet these totals and stay below a limit, entropy balancing picks those closest to one
for every document: exp(tilt * size), cut at the limit, with one tilt for each source.
The tilts solve a convex dual problem by Newton's method; each iteration sums over the
sizes in parallel. The rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.tables import numbered, stored, unused_name

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, limit: float) -> DataFrame:
    """(source, documents, source_size, target) by source, null last, with repeating weights.

    Targets add up to ``share`` of all words and are proportional to the weights, but
    none exceeds ``limit`` times its source: what is above goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    # One row for each source; these windows run over the list of sources only.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    most = F.col("source_size") * limit
    full_first = Window.orderBy(most / F.col("weight"), "place")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    after = full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_sources = Window.partitionBy()
    ranked = totals.withColumn("place", place).withColumn("weight", weight)
    # If every source before this one is full, the words left for each unit of weight:
    left = F.sum("source_size").over(all_sources) * share - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    ranked = ranked.withColumn("level", left / F.sum("weight").over(after)).withColumn("most", most)
    # The first source that is not full at its own level sets the level of all; later ones' levels are lower.
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(all_sources)
    target = F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))
    return ranked.select("source", "documents", "source_size", target.cast("double").alias("target"))


def solve_tilts(sizes: DataFrame, targets: DataFrame, limit: float, tolerance: float = 1e-6, rounds: int = 60) -> DataFrame:
    """``targets`` with the ``tilt`` at which a source's rates add up to its target.

    Newton steps stay between the tilts known to be too small and too large; a step
    that would leave them halves the distance instead.
    """
    cells = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    inf = F.lit(float("inf"))
    # With every document at the limit, or none wanted, no iteration is needed.
    fixed = F.when(F.col("target") >= limit * F.col("source_size") * (1 - 1e-9), inf).when(F.col("target") <= 0, -inf)
    state = targets.withColumn("tilt", F.coalesce(fixed, F.lit(0.0))).withColumn("low", -inf).withColumn("high", inf)
    state = stored(state.withColumn("done", fixed.isNotNull()), "tilts")
    for _ in range(rounds):
        if not state.where("not done").head(1):
            return state
        unit = F.col("size") * F.col("documents") / F.col("source_size")
        rate = F.exp(F.col("tilt") * unit)
        words = F.col("n") * F.col("size") * F.least(rate, F.lit(limit))
        slope = F.when(rate < limit, F.col("n") * F.col("size") * unit * rate).otherwise(0.0)
        open_ones = state.where("not done")
        sums = cells.withColumnRenamed("source", "of").join(open_ones, F.col("of").eqNullSafe(F.col("source")))
        sums = sums.groupBy("of").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        now = state.join(sums, F.col("of").eqNullSafe(F.col("source")), "left")
        gap = F.col("target") - F.col("words")
        now = now.withColumn("low", F.when(gap > 0, F.col("tilt")).otherwise(F.col("low")))
        now = now.withColumn("high", F.when(gap < 0, F.col("tilt")).otherwise(F.col("high")))
        step = F.col("tilt") + gap / F.greatest("slope", F.lit(1e-9))
        reach = 1 + F.abs("tilt")
        lowest = F.when(F.col("low") == -inf, F.col("tilt") - reach).otherwise(F.col("low"))
        highest = F.when(F.col("high") == inf, F.col("tilt") + reach).otherwise(F.col("high"))
        halved = F.when((F.col("low") == -inf) | (F.col("high") == inf), F.greatest(lowest, F.least(highest, step)))
        halved = halved.otherwise((F.col("low") + F.col("high")) / 2)
        new = F.when((step > lowest) & (step < highest), step).otherwise(halved)
        met = F.abs(gap) <= tolerance * F.col("target")
        done = F.col("done") | F.coalesce(met, F.lit(True))
        state = now.withColumn("tilt", F.when(done, F.col("tilt")).otherwise(new)).withColumn("done", done)
        state = stored(state.select("source", "documents", "source_size", "target", "tilt", "low", "high", "done"), "tilts")
    return state


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    limit: int = 2,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    part: int = 1000,
) -> DataFrame:
    """How often each document goes into a mix in which sources have the given weights.

    Sources are taken by code point, null last, and get ``weights`` in turn. Returns one
    row for each row of ``docs``: the id, ``size`` in words, ``source_size``, ``target`` (both of
    its source), ``copies`` (at most ``limit``) and ``taken`` (size times copies). The same
    rows always give the same copies. Rounding carries over from one document to the next
    by size, in parts of about ``part`` documents, so a source misses its target by a
    fraction of a long document. Null and empty texts have size 0 and no copies. Repeated
    rows are documents of their own; other columns play no part.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(source).alias("of"), word_count(F.col(text)).alias("size"))
    rows = stored(rows, "word-counts")
    sizes = rows.withColumnRenamed("of", "source")
    tilts = solve_tilts(sizes, source_targets(sizes, weights, share, limit), limit)
    marked = rows.join(tilts, F.col("of").eqNullSafe(F.col("source")))
    unit = F.col("size") * F.col("documents") / F.col("source_size")
    rate = F.when(F.col("size") == 0, 0.0).otherwise(F.least(F.exp(F.col("tilt") * unit), F.lit(float(limit))))
    mark = F.xxhash64("id", "size")
    marked = marked.select("*", rate.alias("rate"), mark.alias("mark"), F.pmod(mark, F.ceil(F.col("documents") / part)).alias("part"))
    in_order = Window.partitionBy("of", "part").orderBy(F.desc("size"), "mark", "id")
    upto = F.sum("rate").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Half a copy ahead, so that rounding is to the nearest; a little more absorbs errors of the sum.
    copies = F.floor(F.col("upto") + 0.500001) - F.floor(F.col("upto") - F.col("rate") + 0.500001)
    copies = F.when(F.col("rate") > 0, F.greatest(F.lit(0), F.least(copies, F.lit(limit)))).otherwise(0)
    rounded = marked.withColumn("upto", upto).withColumn("copies", copies.cast("int"))
    return rounded.select(
        F.col("id").alias(id), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed(docs: DataFrame, text: str = "text", source: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them, with their columns as they were."""
    row, copy = unused_name(docs, "row"), unused_name(docs, "copy")
    rows = numbered(docs, row, "numbered")
    taken = mix(rows, id=row, text=text, source=source, **options).where("copies > 0")
    taken = taken.select(F.col(row).alias("taken_row"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(copy))
    return rows.join(taken, F.col(row) == F.col("taken_row")).select(*[rows[name] for name in docs.columns])
