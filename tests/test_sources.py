"""CSV readers, exports, typed ingestion and warehouse loads."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from hirelens.operators import demand
from hirelens.plans import ingest, reports
from hirelens.schemas import TABLE_NAMES
from hirelens.sources import files
from hirelens.sources.tables import delivery_id, stored_once


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="hirelens-csv-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_permissive_csv_keeps_quoted_newlines_and_reports_rejects(spark):
    # Made-up rows: one intact row with a quoted line break, a non-number in an
    # int column, and a row with an extra field.
    path = _write('name,n\n"two\nlines",1\nbad,notanint\nextra,2,3\n')
    schema = {"t": StructType([StructField("name", StringType()), StructField("n", IntegerType())])}
    tables, failures = files.read_csv_permissive(spark, {"t": path}, schema)
    assert failures == {}
    rows = tables["t"].filter(F.col(files.CORRUPT).isNull()).collect()
    assert [(r["name"], r["n"]) for r in rows] == [("two\nlines", 1)]
    rejects = files.rejected_csv_rows(tables).collect()
    assert len(rejects) == 2
    assert all(r.table_name == "t" and r.file_path for r in rejects)


def test_permissive_csv_skips_unreadable_table(spark):
    schema = {"t": StructType([StructField("name", StringType())])}
    tables, failures = files.read_csv_permissive(spark, {"t": "/nonexistent/hirelens.csv"}, schema)
    assert tables == {} and "t" in failures


def test_text_and_inferred_readers(spark):
    path = _write("a,b\n1,x\n2,y\n")
    text = files.read_csv_text(spark, {"t": path})["t"]
    assert dict(text.dtypes) == {"a": "string", "b": "string"}
    inferred = files.read_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["a"] == "int"


def test_demand_export_reads_back(spark, mid_dir):
    target = tempfile.mkdtemp(prefix="hirelens-export-")
    result = reports.skill_demand_report(spark, mid_dir, export_to=target)
    back = demand.read_back_csv(spark, target, result.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, result.collect()))


def test_ingest_counts_add_up_and_rerun_does_not_double(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="hirelens-typed-")
    first = {r.table_name: r for r in ingest.ingest_raw_tables(spark, odd_dir, target).collect()}
    again = {r.table_name: r for r in ingest.ingest_raw_tables(spark, odd_dir, target).collect()}
    assert first == again
    for name, r in first.items():
        assert r.rows_read == r.rows_written + r.rows_rejected
        raw = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).count()
        assert r.rows_read == raw
    written = spark.read.parquet(os.path.join(target, "postings"))
    assert dict(written.dtypes)["company_id"] == "bigint"


def test_warehouse_load_is_recorded_once(spark, small_dir):
    location = tempfile.mkdtemp(prefix="hirelens-wh-")
    first = ingest.warehouse_bulk_load(spark, small_dir, batch_id="b1", location=location,
                                       database="hirelens_wh_test")
    counts = {r.table_name: (r.loaded_rows, r.rejected_rows) for r in first.collect()}
    again = ingest.warehouse_bulk_load(spark, small_dir, batch_id="b1", location=location,
                                       database="hirelens_wh_test")
    assert {r.table_name: (r.loaded_rows, r.rejected_rows) for r in again.collect()} == counts
    assert spark.table("hirelens_wh_test.postings").count() == counts["postings"][0]
    ingest.warehouse_bulk_load(spark, small_dir, batch_id="b2", location=location,
                               database="hirelens_wh_test")
    assert spark.table("hirelens_wh_test.postings").count() == 2 * counts["postings"][0]
    for name, (loaded, rejected) in counts.items():
        raw = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).count()
        assert loaded + rejected == raw


def test_warehouse_takes_in_only_new_files(spark, small_dir, tmp_path):
    feed = tmp_path / "feed"
    for name in TABLE_NAMES:
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(str(feed / f"{name}.parquet"))
    load = lambda: {
        r.table_name: r.loaded_rows + r.rejected_rows
        for r in ingest.warehouse_bulk_load(spark, str(feed), location=str(tmp_path / "wh"), database="hirelens_wh_files").collect()
    }
    first = load()
    assert load() == first
    more = spark.read.parquet(os.path.join(small_dir, "skills.parquet")).limit(3)
    more.coalesce(1).write.mode("append").parquet(str(feed / "skills.parquet"))
    assert load() == {**first, "skills": first["skills"] + 3}
    assert spark.table("hirelens_wh_files.postings").count() <= first["postings"]


@pytest.mark.parametrize("rows", [[(1, "a"), (None, None)], []])
def test_a_finished_table_is_read_without_building_it(spark, tmp_path, rows):
    path, table = str(tmp_path / "table"), spark.createDataFrame(rows, "id long, name string")
    first = stored_once(spark, path, lambda: table)

    def build():
        raise AssertionError("the table is there already")

    again = stored_once(spark, path, build)
    assert again.schema == first.schema
    assert sorted(again.collect(), key=str) == sorted(rows, key=str)


def test_a_delivery_is_known_by_its_files(spark, tmp_path):
    table = spark.createDataFrame([(1, "a")], "job_id long, skill_abr string")
    table.write.parquet(str(tmp_path / "job_skills.parquet"))
    before = delivery_id(spark, str(tmp_path), "job_skills")
    assert delivery_id(spark, str(tmp_path), "job_skills") == before
    table.write.mode("append").parquet(str(tmp_path / "job_skills.parquet"))
    assert delivery_id(spark, str(tmp_path), "job_skills") != before
