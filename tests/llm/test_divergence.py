"""The source audit against sums over every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hirelens.llm import divergence
from tests.llm.plain import LOWER

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows, min_documents, top_terms):
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = Counter(TERM.findall((text or "").translate(LOWER)))
        uses[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    result = []
    for lang, found in documents.items():
        kept = [term for term, n in found.items() if n >= min_documents]

        def shares(counts):
            total = sum(counts[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 10**9 * (counts[term] + 2) // total for term in kept}

        def apart(p, q, terms):
            return sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in terms)

        of = {source: shares(counts) for (of_lang, source), counts in uses.items() if of_lang == lang}
        whole = shares(sum((counts for (of_lang, _), counts in uses.items() if of_lang == lang), Counter()))
        for source, p in of.items():
            pairs = [(-apart(p, q, kept), other) for other, q in of.items() if other != source]
            terms = [(-apart(p, whole, [t]), t) for t in kept if uses[lang, source][t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                result += [(lang, source, part, item, -value, n) for n, (value, item) in enumerate(ranked, 1)]
    return sorted(result)


@pytest.mark.parametrize("min_documents", [1, 12, 1000])
def test_audit_matches_sums_over_all_terms(spark, min_documents):
    rng = random.Random(min_documents)
    terms = [f"{a}{b}" for a in "aäBczé日" for b in "xyzuvwÉ本rst"]
    rows = []
    for _ in range(400):
        source = rng.choice(["a", "b", "c", "c", "c", None, "ü"])
        weights = [1 / (1 + (n + len(source or "")) % 40) ** 2 for n in range(len(terms))]
        rows.append((rng.choice(["en", "en", "fr", None]), source, " 1,".join(rng.choices(terms, weights, k=rng.randrange(30)))))
    rows += [("en", "silent", None), ("en", "silent", "1 2 3"), ("alone", "one", "word " * 50)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    found = divergence.audit(docs, min_documents=min_documents, top_terms=4)
    assert sorted(map(tuple, found.collect())) == plain_audit(rows, min_documents, 4)


def test_audit_of_odd_rows(odd_docs, no_docs):
    docs = odd_docs.withColumns({"lang": F.lit(None).cast("string"), "source": F.col("doc_id").cast("string"), "share": F.lit(1), "item": F.lit(1)})
    rows = [(r["lang"], r["source"] or None, r["text"]) for r in docs.collect()]
    assert sorted(map(tuple, divergence.audit(docs, min_documents=1).collect())) == plain_audit(rows, 1, 10)
    assert divergence.audit(docs.limit(0)).count() == 0


def test_a_very_long_term(spark):
    docs = spark.createDataFrame([("en", "a", "x" * 1_000_000), ("en", "b", "y")], "lang string, source string, text string")
    assert divergence.audit(docs, min_documents=1).where("part = 'term'").count() == 2
