"""Line, quality and URL filters."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hirelens.llm import lines, quality, urls


def texts_of(df):
    return {row["doc_id"]: row["text"] for row in df.collect()}


def test_recurring_lines_stay_in_the_first_document(spark):
    notice = "All rights reserved by the owner of this site"
    long_line = " ".join(f"word{chr(97 + i)}" for i in range(12))
    docs = [
        (1, f"{notice}\nown text of one document"),
        (2, f"own words of the second\n{notice}\nshort one"),
        (3, "short one\nPosted on 12 May at 10:31 by admin"),
        (4, "Posted on 7 May at 9:05 by admin\n\n"),
        (5, long_line),
        (6, long_line.replace("wordl", "other")),
        (7, long_line.replace("worda", "other")),
    ]
    kept = texts_of(lines.drop_recurring_lines(spark.createDataFrame(docs, "doc_id long, text string")))
    assert kept[1] == docs[0][1]
    assert kept[2] == "own words of the second\nshort one"
    assert kept[3] == docs[2][1] and kept[4] == "\n"  # numbers are variable
    assert kept[6] == "" and kept[7] == ""  # one word of twelve differs, wherever it stands


def test_variable_words_may_stand_anywhere(spark):
    words = [f"{a}{b}" for a in "abcdef" for b in "klmnopqrst"]
    with_words = lambda places: " ".join(places.get(at, word) for at, word in enumerate(words))
    docs = [
        (1, with_words({15: "Anna", 30: "Rome"})),
        (2, with_words({15: "Maria", 30: "Oslo"})),
        (3, with_words({3: "Berta"})),
        (4, with_words({at: "other" for at in range(0, 60, 4)})),  # a quarter of the words differ
        (5, "Posted by Anna in news today"),
        (6, "Posted by Maria in news today"),
        (7, "Removed by Oscar from sports yesterday"),
    ]
    kept = texts_of(lines.drop_recurring_lines(spark.createDataFrame(docs, "doc_id long, text string")))
    assert {id for id, text in kept.items() if text} == {1, 4, 5, 7}


def test_every_recurring_line_is_found(spark):
    rng = random.Random(5)
    rows = []
    for size in (6, 9, 10, 14, 23, 60):
        for _ in range(6):
            base = [rng.choice("abcdefgh") * 3 + str(at) * (rng.random() < 0.1) for at in range(size)]
            for _ in range(8):
                changed = set(rng.sample(range(size), rng.randint(0, size // 3)))
                rows.append(" ".join(rng.choice("pqrstuv") * 4 if at in changed else word for at, word in enumerate(base)))
    # Many lines share their even words, and pairs of them agree in the others, too.
    for n in range(40):
        rows.append(" ".join("same" if at % 3 == 0 else f"w{chr(97 + n // 2 % 26)}{chr(97 + at)}" for at in range(14)) + " " * (n % 2))
    rng.shuffle(rows)

    def alike(left, right):
        pairs = list(zip(*[["" if any(map(str.isdigit, word)) else word for word in line.split()] for line in (left, right)]))
        same = [a for a, b in pairs if a == b]
        if len(left.split()) != len(right.split()):
            return False
        return len(same) == len(pairs) or 5 * (len(pairs) - len(same)) <= len(pairs) and sum(map(bool, same)) >= 5

    kept = texts_of(lines.drop_recurring_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    stays = {at for at, row in enumerate(rows) if not any(alike(row, other) for other in rows[:at])}
    assert 0 < len(stays) < len(rows)
    assert {id for id, text in kept.items() if text} == stays


def test_lines_of_numbers_recur_only_when_equal(spark):
    docs = [(1, "3 14 15 92 65\nnorth 12 14 9 10 7 8"), (2, "1 2 3 4 5\nnorth 3 5 9 11 2 1"), (3, "1 2 3 4 5\nsouth 3 5 9 11 2 1")]
    kept = texts_of(lines.drop_recurring_lines(spark.createDataFrame(docs, "doc_id long, text string")))
    assert kept == {1: docs[0][1], 2: docs[1][1], 3: "south 3 5 9 11 2 1"}


def test_templates_leave_numbers_open_in_any_script():
    long_word = "abcdefgh" * 9
    same = [
        ["on 12 May we met Anna", "on\u00a07 May\u2003we  met Anna ", " on \u0663 May we met Anna"],
        [f"we read {long_word} once more", f"we\tread {long_word}\u3000once more"],
        [f"we read {long_word}x once more"],
        [f"we read {long_word[:-1]}x once more"],
        ["we read once more abcdefgh"],
        ["we read once abcdefgh more"],
        ["1 2 3 4 five"],
        ["1 2 3 4  five"],
    ]
    rows = ["too short", "", *[line for group in same for line in group]]
    long, digests, codes = lines.line_templates(pa.array(rows))
    assert long.tolist() == list(range(2, len(rows)))
    found = iter(zip(digests.tolist(), codes.to_pylist()))
    groups = [{next(found) for _ in group} for group in same]
    assert all(len(group) == 1 for group in groups) and len(set.union(*groups)) == len(same)
    assert np.frombuffer(codes[0].as_py(), "<u2").astype(bool).tolist() == [True, False, True, True, True, True]
    assert codes[-1].as_py() == b""


def test_only_rows_with_shared_keys_are_grouped():
    rows = [(5, 1, 10), (7, 2, 11), (5, 3, 12), (-1, 4, 13), (8, 5, 14), (-1, 6, 15), (5, 7, 16)]
    packed = [np.array(rows[at : at + 3], np.int64).tobytes() for at in range(0, len(rows), 3)]
    batches = [pa.RecordBatch.from_pydict({"rows": packed[:1]}), pa.RecordBatch.from_pydict({"rows": packed[1:]})]

    def found(**most):
        return sorted(tuple(row.values()) for batch in lines.with_shared_keys(iter(batches), **most) for row in batch.to_pylist())

    assert found() == sorted(row for row in rows if row[0] in (5, -1))
    assert found(most=4) == sorted(rows)  # too many to compare at once: none is lost
    assert list(lines.with_shared_keys(iter([]))) == []


def test_lines_of_odd_rows(odd_docs, no_docs):
    kept = lines.drop_recurring_lines(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    rows = [(row["doc_id"], row["text"]) for row in kept.collect()]
    assert (2, None) in rows and (1, "One two three four five six seven.") in rows and rows.count((6, "")) == 2
    assert lines.drop_recurring_lines(no_docs).count() == 0


def test_resampling_keeps_good_texts(spark):
    """On held-out rows, the drawn documents are the good ones."""
    rng = random.Random(3)
    common = [f"w{chr(97 + i)}" for i in range(26)]
    good = lambda: " ".join(rng.choices(common, k=rng.randrange(40, 300)))
    bad = lambda: " ".join(word + "***" for word in rng.choices(common, k=rng.randrange(40, 300)))
    docs = [(i, bad() if i % 5 == 0 else good()) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(150)], "doc_id long, quality int")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    drawn = {row["doc_id"] for row in quality.resample(table, labels, F.col("quality") == 1).collect()}
    assert drawn == {i for i in range(400) if i % 5}
    assert quality.resample(table, labels, F.col("quality") == 1, keep=37).count() == 37


def test_resampling_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (5, None), (None, 1)], "doc_id long, quality int")
    drawn = quality.resample(odd_docs, labels, F.col("quality") == 1)
    kept = quality.keep_drawn(odd_docs, drawn)
    assert kept.count() == odd_docs.count() and kept.columns == odd_docs.columns
    assert quality.resample(no_docs, labels.limit(0), F.col("quality") == 1).count() == 0


def test_kth_largest_with_ties(spark):
    values = [float(i % 50) for i in range(1000)]
    table = spark.createDataFrame([(v,) for v in values], "x double")
    for k in (1, 20, 21, 999, 1000):
        assert quality.kth_largest(table, "x", k, few=25) == sorted(values, reverse=True)[k - 1]


def test_best_cut():
    assert quality.best_cut(np.array([1.0, 5.0, 2.0, 6.0]), np.array([False, True, False, True])) == 3.5
    assert quality.best_cut(np.array([1.0]), np.array([True])) == -np.inf


RULES = (urls.UrlRule("org/", "allow"), urls.UrlRule("example.org/es/", "block"), urls.UrlRule("example.org/en/1", "block"))


def test_url_verdicts(spark):
    pages = {
        "http://a.Example.ORG/es/5?q": ("example.org/es/", "block"),
        "https://example.org/en/123#x": ("example.org/en/1", "block"),
        "https://example.org/en/923": ("org/", "allow"),
        "https://badexample.org/es/": ("org/", "allow"),
        "https://example.org": (None, "allow"),
        "https://www.cheap-pills.example.net/x": (None, "block"),
        "https://www.cheap-pills.example.org/x": ("org/", "allow"),
        "https://site.example.com/cheap-pills.html": (None, "allow"),
        "no address": (None, "allow"),
        None: (None, "allow"),
        "": (None, "allow"),
    }
    rows = [(n, url, "x") for n, url in enumerate(pages)] * 2
    table = spark.createDataFrame(rows, "page_id long, url string, rule string")
    found = urls.judge(table, RULES).collect()
    assert len(found) == len(rows)
    assert {row["page_id"]: (row["rule"], row["verdict"]) for row in found} == dict(enumerate(pages.values()))
    assert urls.judge(table.limit(0), RULES).count() == 0
    assert {row["verdict"] for row in urls.judge(table, (), ()).collect()} == {"allow"}


def test_spam_on_any_host_is_blocked(spark):
    pages = {
        "https://mega-casino.example.net/win": "block",
        "https://ads-track.example.com/1": "block",
        "https://adult-x.example.com": "block",
        "https://poker.example.com/a": "block",
        "https://site.example.com/en/casino/1": "block",
        "https://alphabets.example.com/ads.html": "allow",
        "https://site.example.com/news/casino-fire": "allow",
    }
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    assert {row["page_id"]: row["verdict"] for row in urls.judge(table, ()).collect()} == dict(enumerate(pages.values()))


def test_rule_words_stand_whole():
    assert urls.UrlRule("example.org/en/1", "block").words() == ["example", "org", "en"]
    assert urls.UrlRule("cheap-*.shop/", "block").words() == ["cheap", "shop"]
