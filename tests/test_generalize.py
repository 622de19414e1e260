"""Coarsened rows: every law that makes them safe and no coarser than needed."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from hirelens.operators.generalize import generalize
from hirelens.operators.text_index import search, text_totals, untagged_skills, word_index


def below(value):
    return (value is not None, value or "")


def could_be_cut(values, k):
    order = sorted(map(below, values))
    return any(order[n - 1] != order[n] for n in range(k, len(order) - k + 1))


@pytest.mark.parametrize("count, part_size", [(400, 200_000), (400, 5), (4, 5), (5, 5), (0, 5)])
def test_each_group_is_large_apart_and_fine(spark, tmp_path, count, part_size):
    rng = random.Random(count)
    places = [None, "", "Zürich", "Łódź", *[f"town {n}" for n in range(30)]]
    weights = [40, 1, 1, 1, *[3] * 30]
    rows = [(n, rng.choices(places, weights)[0], rng.choice("abcdefgh")) for n in range(count)]
    table = spark.createDataFrame(rows, "id long, place string, trade string")
    found = generalize(table, ["place", "trade"], 5, str(tmp_path / "work"), part_size).collect()
    if count < 5:
        assert found == []
        return
    assert Counter(row["id"] for row in found) == Counter(row[0] for row in rows)
    groups = defaultdict(list)
    for row in found:
        groups[tuple(row)[1:]].append(rows[row["id"]])
    for (low, high, first, last), members in groups.items():
        assert len(members) >= 5
        assert (low, high) == tuple(pick((m[1] for m in members), key=below) for pick in (min, max))
        assert (first, last) == (min(m[2] for m in members), max(m[2] for m in members))
        assert not could_be_cut([m[1] for m in members], 5) and not could_be_cut([m[2] for m in members], 5)
    apart = lambda a, b: below(a[1]) < below(b[0]) or below(b[1]) < below(a[0]) or a[3] < b[2] or b[3] < a[2]
    ranges = list(groups)
    assert all(apart(a, b) for n, a in enumerate(ranges) for b in ranges[:n])


JOBS = "job_id long, title string, description string"


def test_search_finds_whole_words_and_answers_further_phrases(spark):
    jobs = spark.createDataFrame(
        [(1, "Night nurse", "care care"), (2, "Nurse", None), (3, None, None), (4, "Nurses", "nightly"), (5, "nurse", "")], JOBS
    )
    index, totals = word_index(jobs), text_totals(jobs)
    rows = [(r["phrase"], r["search_rank"], r["job_id"]) for r in search(index, totals, ["night nurse", "Nurse nurse!", "cook"]).collect()]
    assert sorted(rows) == [
        ("Nurse nurse!", 1, 2), ("Nurse nurse!", 2, 5), ("Nurse nurse!", 3, 1),
        ("night nurse", 1, 1), ("night nurse", 2, 2), ("night nurse", 3, 5),
    ]
    assert search(word_index(jobs.limit(0)), text_totals(jobs.limit(0)), ["nurse"]).count() == 0


def test_skills_in_texts_but_not_in_tags(spark):
    jobs = spark.createDataFrame(
        [(1, "Sales, sales", "Project-management and salesforce"), (2, "project", "management of SALES"), (3, "sales", None), (4, None, "it it it")], JOBS
    )
    skills = [("SALE", "Sales"), ("SLS", "sales!"), ("PRJM", "Project Management"), ("IT", "it it"), ("X", None), ("Y", "--")]
    skills = spark.createDataFrame(skills, "skill_abr string, skill_name string")
    tags = spark.createDataFrame([(3, "SLS"), (2, "sale"), (1, "X"), (None, "SALE")], "job_id long, skill_abr string")
    assert sorted(map(tuple, untagged_skills(jobs, tags, skills).collect())) == [
        (1, "project management", 1), (1, "sales", 2), (2, "sales", 1), (4, "it it", 2),
    ]


def test_the_words_of_a_job_are_found_once_for_the_index(spark):
    jobs = spark.range(3).selectExpr("id AS job_id", "string(id) AS title", "string(-id) AS description")
    assert word_index(jobs)._jdf.queryExecution().optimizedPlan().toString().count("split(") == 2  # title and description


def test_totals_from_the_index_equal_those_from_the_texts(spark):
    jobs = spark.createDataFrame([(1, "Night nurse", "a a b"), (2, "", None), (3, "!", "Nurse")], "job_id long, title string, description string")
    for some in (jobs, jobs.filter("job_id = 2"), jobs.limit(0)):
        assert text_totals(some, word_index(some)).collect() == text_totals(some).collect()


def test_the_words_of_a_job_are_found_once_for_its_skills(spark):
    jobs = spark.createDataFrame([], "job_id long, title string, description string")
    skills = spark.createDataFrame([("IT", "Information Technology")], "skill_abr string, skill_name string")
    found = untagged_skills(jobs, spark.createDataFrame([], "job_id long, skill_abr string"), skills)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(lower(coalesce(transform(array(description") == 1 and "arrays_zip" not in plan
