from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from hirelens.llm import simhash
from hirelens.llm.components import connected_components
from tests.llm.plain import components, words


def plain_fingerprint(text):
    found = words(text)
    if not found:
        return 0
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_any_three_differing_positions_leave_one_group_untouched():
    assert len(simhash.POSITION_GROUPS) == 14
    for differing in combinations(range(8), 3):
        assert any(not set(differing) & set(group) for group in simhash.POSITION_GROUPS)


def test_fingerprints_match_a_plain_version():
    texts = ["", None, "One", "one TWO", "a b c", "É à  b\tc\nd a b c a b c", "x " * 500]
    assert simhash.fingerprints(pa.array(texts)).tolist() == [plain_fingerprint(t) for t in texts]


def test_links_connect_exactly_what_is_close(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(30)]
    for center in values[:3]:  # one crowded group for each of three fingerprints
        values += [center ^ sum(1 << b for b in rng.sample(range(64), rng.choice((1, 2, 3, 5)))) for _ in range(60)]
    signed = sorted({int(np.uint64(v).astype(np.int64)) for v in values})
    close = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = dict(connected_components(simhash.linked_fingerprints(table)).collect())
    assert {v: found.get(v, v) for v in signed} == components(signed, close)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {c for _, c in connected_components(links).collect()} == {0}
    assert connected_components(links.limit(0)).count() == 0


def test_odd_rows(spark, odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {row["doc_id"]: row for row in rows}
    assert by_id[6]["component_id"] == 1
    assert by_id[4]["component_id"] == 2 and by_id[4]["fingerprint"] == "0" * 16
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == 5  # the sentence, blank texts, the long text, "no id here" and the last
    assert simhash.near_duplicates(no_docs).count() == 0 and simhash.drop_near_duplicates(no_docs).count() == 0
