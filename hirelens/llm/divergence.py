"""Compares the word use of sources exactly, through bitmaps of terms by count.

Each (language, source) group turns its count of a term into a smoothed share, and two shares
into a divergence. Both depend on the counts alone, so terms with equal counts are handled
together: a bitmap holds the terms that a group uses a given number of times. Intersecting two
groups' bitmaps gives the number of terms for each pair of counts, which is multiplied by the
divergence of that pair. Terms that a group never uses follow by complement.

Terms are numbered by frequency, 64 to a bitmap: frequent terms, which have many different
counts, then share few bitmaps, and the long tail of rare terms has few counts for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.batches import non_ascii_or_letters, runs, slices
from hirelens.llm.tables import numbered, stored

SHARE_UNIT = 1_000_000_000


GROUP = ["lang", "source"]


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each term's occurrences and documents by group, for a few megabytes of text at a time."""
    for batch in slices(batches, "text"):
        numbers: dict[tuple[str, str], int] = {}
        pairs = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        group = np.array([numbers.setdefault(pair, len(numbers)) for pair in pairs])
        terms, document = runs(batch.column("text"), non_ascii_or_letters)
        terms = terms.dictionary_encode()
        size = max(1, len(terms.dictionary))
        in_document, n = np.unique(document * size + terms.indices.to_numpy(), return_counts=True)
        in_group, which = np.unique(group[in_document // size] * size + in_document % size, return_inverse=True)
        lang, source = (pa.array(names, pa.string()).take(pa.array(in_group // size)) for names in zip(*numbers))
        term = terms.dictionary.take(pa.array(in_group % size)).cast(pa.string())
        n, documents = np.bincount(which, n, in_group.size), np.bincount(which, minlength=in_group.size)
        columns = [lang, source, term, pa.array(n.astype(np.int64)), pa.array(documents.astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, [*GROUP, "term", "n", "documents"])


def share(n: str, group_n: str) -> Column:
    """The smoothed share of a term among the kept terms, in billionths and exact."""
    return F.expr(f"1 + {SHARE_UNIT} * (cast({n} AS decimal(19, 0)) + 2) div ({group_n} + 2 * terms)")


def divergence(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def compare_groups(use: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): each pair of a language's sources with their divergence.

    The value sums over the terms' pairs of counts. With d(a, b) for counts a and b, it is
    that of terms which neither group uses, plus d(a, 0) - d(0, 0) for each term of one
    group, plus what the terms of both differ from that.
    """
    bitmaps = use.groupBy(*GROUP, "n", F.expr("id div 64").alias("block")).agg(F.expr("bit_or(shiftleft(1L, int(id % 64)))").alias("bits"))
    of_count = [*GROUP, share("n", "total").alias("share"), "unused"]
    bitmaps = stored(bitmaps.join(groups, GROUP).select(*of_count, "block", "bits"), "count-bitmaps")
    a, b = (bitmaps.toDF("lang", *[f"{side}_{name}" for name in ("source", "share", "unused")], "block", f"{side}_bits") for side in "ab")
    extra = f"""{divergence("a_share", "b_share")} - {divergence("a_share", "b_unused")}
        - {divergence("a_unused", "b_share")} + {divergence("a_unused", "b_unused")}"""
    both = a.join(b, ["lang", "block"]).where("a_source < b_source AND a_bits & b_bits != 0")
    both = both.groupBy("lang", "a_source", "b_source").agg(F.expr(f"sum(bit_count(a_bits & b_bits) * ({extra}))").alias("value"))

    other = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("other"))
    terms = bitmaps.groupBy(*GROUP, "share", "unused").agg(F.expr("sum(bit_count(bits))").alias("n"))
    one = terms.join(other, "lang").where("source != item").groupBy(*GROUP, "item")
    one = one.agg(F.expr(f"""sum(n * ({divergence("share", "other")} - {divergence("unused", "other")}))""").alias("value"))
    none = groups.join(other, "lang").where("source != item")
    none = none.select(*GROUP, "item", F.coalesce(F.expr(f"""terms * {divergence("unused", "other")}"""), F.lit(0)).alias("value"))

    parts = [none, one, one.select("lang", "item", "source", "value"), both, both.select("lang", "b_source", "a_source", "value")]
    total = parts[0]
    for part in parts[1:]:
        total = total.union(part)
    return total.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))


def audit(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """How far the word use of each language's sources differs, and by which terms.

    Terms are runs of letters and of all characters from U+0080, with A-Z in lower case. A
    language keeps those in at least ``min_documents`` of its documents. A term's share is
    1 + floor(10^9 * (n + 2) / (N + 2 * V)) for its n of the group's N occurrences of the V
    kept terms; the divergence of shares p and q is floor((p - q)^2 / (p + q)).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, largest
    value first, then by item). Part ``pair`` has each other source of the language with the
    divergence summed over all kept terms. Part ``term`` has the ``top_terms`` terms that
    the source uses more than its language does.

    Null texts, languages and sources count as empty ones; a source whose documents hold no
    term is compared like any other; repeated rows are documents of their own; other columns
    play no part; an empty table gives an empty result. Texts may be of any length.
    """
    docs = docs.select(*[F.coalesce(F.col(column), F.lit("")).alias(name) for name, column in (("lang", lang), ("source", source), ("text", text))])
    counts = docs.mapInArrow(count_terms, "lang string, source string, term string, n long, documents long")
    counts = stored(counts.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    kept = kept.where(F.col("documents") >= min_documents).drop("documents").orderBy("lang", F.desc("lang_n"), "term")
    kept = numbered(kept, "id", "terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    use = stored(counts.drop("documents").join(kept, ["lang", "term"]), "term-use")
    groups = docs.select(*GROUP).distinct().join(use.groupBy(*GROUP).agg(F.sum("n").alias("total")), GROUP, "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"]).withColumn("unused", F.expr("if(terms > 0, 1, null)") * share("0", "total"))
    groups = stored(groups, "groups")

    typical = use.join(groups, GROUP).withColumns({"share": share("n", "total"), "lang_share": share("lang_n", "lang_total")})
    typical = typical.where("share > lang_share").select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(divergence("share", "lang_share")).alias("value"))
    pairs = compare_groups(use, groups).select(*GROUP, F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    ranked = typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return ranked.union(pairs.withColumn("rank", F.row_number().over(order))).select(*GROUP, "part", "item", "value", "rank")
