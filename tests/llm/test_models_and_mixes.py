"""Language model, exact deduplication, mixing, search and the pipeline."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hirelens.llm import exact, language_model, mixing, search, suffix_tree
from hirelens.llm.batches import join_words
from tests.llm.plain import words


def test_automaton_reads_the_longest_kept_context():
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["abc", "abd", "bca", "x"], (5, 1, 3, 2), k=30)) for _ in range(80)]
    read = join_words(pa.array(texts))
    ((codes, counts),) = suffix_tree.count_grams(iter([read]))
    levels = {}
    for depth in range(suffix_tree.DEPTH + 1):
        keys, where = np.unique(codes & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        levels[depth] = keys, np.bincount(where, counts).astype(np.int64)
    tree = suffix_tree.build(levels, min_gain=5.0)
    together = tree.word_scores(read, width=64)
    alone = np.concatenate([tree.word_scores(join_words(pa.array([t])), width=1) for t in texts])
    assert np.allclose(together, alone, rtol=1e-5)  # neighbours in a batch play no part
    root = suffix_tree.build({0: levels[0]}, min_gain=5.0)
    assert together.sum() > root.word_scores(read).sum() * 0.6
    assert np.allclose((10.0 ** tree.log10_p[:, :-1]).sum(1) + (257 - tree.log10_p.shape[1]) * 10.0 ** tree.log10_p[:, -1], 1, atol=1e-3)


def test_scores_of_held_out_texts(spark):
    rng = random.Random(2)
    vocabulary = [f"{a}{b}" for a in ("ba", "ko", "mi") for b in ("ra", "tu", "ne", "so")]
    docs = [(i, " ".join(rng.choices(vocabulary, k=30)) + f" new{i}") for i in range(200)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    held = F.col("doc_id") % 10 == 0
    rows = {row["doc_id"]: row for row in language_model.score_texts(table, held, block_bytes=4000).collect()}
    counts = Counter(w for i, text in docs if i % 10 for w in [*words(text), None])
    total, distinct = sum(counts.values()), len(counts)
    for id, text in docs:
        tokens = [*words(text), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        row = rows[id]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert row["base_score"] == pytest.approx(base)
    held_rows = [row for row in rows.values() if row["held_out"]]
    assert sum(r["score"] for r in held_rows) > sum(r["base_score"] for r in held_rows)


def test_scores_of_odd_rows(odd_docs, no_docs):
    rows = language_model.score_texts(odd_docs, F.lit(False)).collect()
    assert len(rows) == odd_docs.count() and all(math.isfinite(r["score"]) and r["score"] < 0 for r in rows)
    untrained = language_model.score_texts(odd_docs, F.lit(True)).collect()
    assert len(untrained) == odd_docs.count() and all(r["base_score"] == pytest.approx(0) for r in untrained)
    assert language_model.score_texts(no_docs, F.lit(False)).count() == 0


def plain_groups(rows):
    groups = defaultdict(list)
    for id, text in rows:
        groups[text or ""].append(id)
    return {(id, text or ""): (max(groups[text or ""]), len(groups[text or ""])) for id, text in rows}


@pytest.mark.parametrize("digest", [exact.sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)], ids=["whole", "colliding"])
def test_exact_duplicates(spark, tmp_path, digest):
    rng = random.Random(4)
    rows = [(i, rng.choice([None, "", " ", "a", "A", "é", *map(str, range(40))])) for i in range(150)]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(path)
    found = exact.deduplicate(spark, path, digest=digest).collect()
    plain, texts = plain_groups(rows), dict(rows)
    assert len(found) == len(rows)
    for row in found:
        assert (row["keep_id"], row["group_size"]) == plain[row["doc_id"], texts[row["doc_id"]] or ""]
        assert row["kept"] == (row["doc_id"] == row["keep_id"])


def test_the_stream_goes_on_with_new_files(spark, tmp_path):
    path, state = str(tmp_path / "documents.parquet"), str(tmp_path / "state")
    spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string").write.parquet(path)
    assert exact.stream_digests(spark, path, state, "doc_id", "text").count() == 2
    spark.createDataFrame([(3, "a")], "doc_id long, text string").write.mode("append").parquet(path)
    seen = exact.stream_digests(spark, path, state, "doc_id", "text").where("documents = 2").collect()
    assert [row["stays"]["id"] for row in seen] == [3]
    spark.createDataFrame([(4, "b"), (5, "c"), (0, "a")], "doc_id long, text string").write.mode("append").parquet(path)
    found = exact.deduplicate(spark, path, state=state).select("doc_id", "keep_id", "group_size").collect()
    assert sorted(map(tuple, found)) == [(0, 3, 3), (1, 3, 3), (2, 4, 2), (3, 3, 3), (4, 4, 2), (5, 5, 1)]


def test_exact_duplicates_of_odd_rows(spark, odd_docs, no_docs, tmp_path):
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        docs.write.parquet(str(tmp_path / name))
        assert exact.deduplicate(spark, str(tmp_path / name)).count() == docs.count()


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", "b", "c", "d", None]), " ".join(["w"] * rng.randrange(0, 80))) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mix(docs, part=200)
    assert sorted(found.collect()) == sorted(mixing.mix(docs.repartition(7), part=200).collect())
    by_source, target, size = Counter(), {}, Counter()
    of = {i: s for i, s, _ in rows}
    for row in found.collect():
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        by_source[of[row["doc_id"]]] += row["taken"]
        target[of[row["doc_id"]]] = row["target"]
        size[of[row["doc_id"]]] += row["size"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source, words_taken in by_source.items():
        assert target[source] <= 2 * size[source] + 1e-6
        assert words_taken == pytest.approx(target[source], rel=0.01)


def test_mix_of_odd_rows(odd_docs, no_docs):
    assert mixing.mix(odd_docs).count() == odd_docs.count()
    assert mixing.mixed(odd_docs).columns == odd_docs.columns
    assert mixing.mix(no_docs).count() == 0 and mixing.mixed(no_docs).count() == 0


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.3, (300, 7)).round(3)
    vectors[100:160] = vectors[100]  # ties
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [(1000, None), (1001, []), (1002, [None] * 7), (1003, [float("nan")] * 7), (1004, [float("inf")] * 7), (None, [1.0] * 7)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in search.top_products(table, F.col("vec_id") % 20 == 0, block_rows=70, query_rows=4).collect():
        found[row["query_id"]].append((row["rank"], row["vec_id"], row["score"]))
    whole = np.floor(256 * vectors).astype(int)
    assert set(found) == set(range(0, 300, 20))
    for query, hits in found.items():
        products = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(300), -products)) if i != query][:5]
        assert sorted(hits) == [(n + 1, i, products[i]) for n, i in enumerate(best)]
    assert search.top_products(table.limit(0), F.lit(True)).count() == 0
    assert search.top_products(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2


def test_search_sends_no_vectors_through_the_driver(spark):
    table = spark.range(200).selectExpr("id AS vec_id", "array(id / 200, 0.5D) AS embedding")
    found = search.top_products(table, F.col("vec_id") % 20 == 0, block_rows=50)
    assert len(found.collect()) == 50
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_pipeline(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_dir).columns == docs.columns, name
    found = corpus_pipeline.run(spark, small_dir)
    assert found.count() > 0 and found.where("length > 2048").count() == 0


def test_pipeline_stages_take_odd_rows(spark, odd_docs, small_dir):
    import corpus_pipeline

    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_docs, small_dir).count() > 0
        assert stage(spark, odd_docs.limit(0), small_dir).count() == 0
