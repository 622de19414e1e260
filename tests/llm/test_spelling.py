"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from hirelens.llm import spelling
from tests.llm.plain import LOWER


def plain_variants(texts, min_length, min_count=2, ratio=10):
    """Edit distances by the textbook recurrence, for each pair of words."""
    counts = Counter(w.translate(LOWER) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and edits(v, w) == 1] for w in words}
    best = {w: min(found, key=lambda v: (-words[v], v), default=None) for w, found in near.items()}
    forms = {w: v if v and words[v] >= ratio * words[w] else None for w, v in best.items()}

    def root(w):
        return root(forms[w]) if forms[w] else w

    return sorted((w, forms[w] or "", root(w), n, len(near[w]), words.get(forms[w], 0)) for w, n in words.items())


def rows_of(found):
    return sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in found.collect())


@pytest.mark.parametrize("min_length, part_words", [(3, 5), (4, 40), (1, 10_000)])
def test_variants_match_a_comparison_of_all_pairs(spark, min_length, part_words):
    rng = random.Random(min_length)
    syllables = ["ba", "ab", "na", "é", "an", "t", "eat", "tea", "É", "ÿ"]
    words = ["".join(rng.choices(syllables, k=rng.randrange(1, 5))) for _ in range(150)]
    weights = [10 ** rng.uniform(0, 3.5) for _ in words]
    texts = [" ".join(rng.choices(words, weights, k=60)) for _ in range(200)] + ["aaaaaaaaaaaaaaaaaaaa aaaaaaaaaaaaaaaaaaa"] * 2
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    found = spelling.variants(docs, min_length=min_length, part_words=part_words)
    assert rows_of(found) == plain_variants(texts, min_length)


def test_forms_are_followed_to_the_last(spark):
    texts = ["wandering"] * 2 + ["wanderings"] * 20 + ["wonderings"] * 200 + ["wonderingz"] * 2000
    found = {r["word"]: (r["form"], r["root"]) for r in spelling.variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert found["wandering"] == ("wanderings", "wonderingz") and found["wonderingz"] == (None, "wonderingz")


def test_variants_of_odd_rows(spark, odd_docs, no_docs):
    found = {row["word"]: row["n"] for row in spelling.variants(odd_docs, min_length=5).collect()}
    assert found == {"alpha": 20_000, "gamma": 20_000, "delta": 20_000, "three": 3, "seven": 3}
    assert spelling.variants(no_docs).count() == 0


def test_a_very_long_word(spark):
    word = "ab" * 500_000
    docs = spark.createDataFrame([(word,), (word,), (word + "c",), (word + "c",)], "text string")
    assert sorted(row["n_near"] for row in spelling.variants(docs).collect()) == [1, 1]
