"""Deliveries that follow each other, tables that are folders, and values with white space."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirelens.functions.parsing import parse_decimal
from hirelens.operators import demand
from hirelens.plans import cleaning, insights, trends
from hirelens.sources.tables import read_table


def halves(df, tmp_path, name):
    """Two folders, each with a table of every other key."""
    key = df.columns[0] if name != "postings" else "job_id"
    for part in (0, 1):
        rows = df.where(F.pmod(F.col(key).cast("long"), F.lit(2)) == part)
        rows.repartition(3).write.mode("overwrite").parquet(str(tmp_path / f"d{part}" / f"{name}.parquet"))
    return [str(tmp_path / "d0"), str(tmp_path / "d1")]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_deliveries_add_up_in_any_order(spark, small_dir, tmp_path, order):
    folders = halves(read_table(spark, small_dir, "postings"), tmp_path, "postings")
    halves(read_table(spark, small_dir, "employee_counts"), tmp_path, "employee_counts")
    for job, whole in (
        (cleaning.postings_upsert, cleaning.postings_upsert(spark, small_dir)),
        (cleaning.company_snapshot_merge, cleaning.company_snapshot_merge(spark, small_dir)),
    ):
        for number in order:
            merged = job(spark, folders[number], target=str(tmp_path / job.__name__))
        assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_new_files_in_one_folder_are_a_new_delivery(spark, small_dir, tmp_path):
    companies = read_table(spark, small_dir, "companies")
    for name in ("company_industries", "company_specialities"):
        read_table(spark, small_dir, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    ids = companies.select("company_id").distinct().count()
    for part in (0, 1):
        companies.where(F.col("company_id") % 2 == part).write.mode("overwrite").parquet(str(tmp_path / "companies.parquet"))
        current = insights.company_profile_current(spark, str(tmp_path))
    assert current.count() == ids


def test_written_tables_follow_their_input(spark, small_dir, tmp_path):
    postings = read_table(spark, small_dir, "postings")
    counts = []
    for part in (0, 1):
        postings.where(F.col("job_id") % 2 == part).write.mode("append").parquet(str(tmp_path / "postings.parquet"))
        counts.append(cleaning.strict_postings(spark, str(tmp_path)).count())
    assert 0 < counts[0] < counts[1] == cleaning.strict_postings(spark, small_dir).count()


def test_readers_of_written_tables_skip_what_they_do_not_need(spark, small_dir):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan(insights.company_hiring_trend(spark, small_dir))
    assert "PartitionFilters: [isnotnull(listing_date" in plan(trends.trending_skills(spark, small_dir))


def test_exports_read_back_the_same(spark, tmp_path):
    rows = spark.createDataFrame(
        [(" padded ", 1), ('say "hi"', 2), ("back\\slash", 3), ("a,b", 4), ("two\nlines", 5), (None, 6), ("", 7), ('\\"', 8)],
        "title string, n int",
    )
    demand.export_csv(rows, str(tmp_path / "out"))
    assert sorted(demand.read_back_csv(spark, str(tmp_path / "out"), rows.schema).collect(), key=lambda r: r["n"]) == rows.collect()
