"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b): the smallest node it reaches.

    Two steps alternate until nothing changes: each node hands its larger neighbours to
    its smallest one, then its smaller ones. Both keep components whole and turn each
    into a star after a number of rounds that grows with the logarithm of its size.
    Links stay as many as they were or become fewer. Nulls and loops are ignored.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = stored(pairs.where("a > b").distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first()
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct()
            )
        before = state
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to"))
        pairs = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        least = pairs.groupBy("a").agg(F.min("b").alias("to"))
        moved = pairs.join(least, "a").where("b > to").select(F.col("b").alias("a"), F.col("to").alias("b"))
        pairs = stored(moved.union(least).distinct(), "links")
