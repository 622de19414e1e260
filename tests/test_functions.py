"""Edge cases of the parsing and normalising expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from hirelens.functions import parsing
from hirelens.operators.cleaning import lenient_salary_int


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_truncating_int_parse(spark):
    df = one_column(spark, ["17.9", "n/a", "3e10", None, " -4.5 ", "85,000", "$52000.0", ""])
    got = [r[0] for r in df.select(parsing.truncate_to_int(parsing.parse_decimal("v"))).collect()]
    assert got == [17, None, None, None, -4, None, None, None]


def test_lenient_salary_defaults_to_zero(spark):
    df = one_column(spark, ["17.9", "n/a", None])
    assert [r[0] for r in df.select(lenient_salary_int("v")).collect()] == [17, 0, 0]


def test_epoch_millis(spark):
    df = one_column(spark, ["1713397508000.0", "garbage", None, "9e20"])
    got = [r[0] for r in df.select(
        F.date_format(parsing.epoch_millis_to_timestamp("v"), "yyyy-MM-dd HH:mm:ss")
    ).collect()]
    assert got == ["2024-04-17 23:45:08", None, None, None]


def test_recode_pay_period(spark):
    df = one_column(spark, ["HOURLY", "YEARLY", "MONTHLY", None, "hourly"])
    got = [r[0] for r in df.select(parsing.recode_pay_period("v")).collect()]
    assert got == ["hourly", "yearly", "MONTHLY", None, "hourly"]


def test_remote_flags(spark):
    df = one_column(spark, ["TRUE", "1.0", None, " true ", "1"])
    strict = [r[0] for r in df.select(parsing.strict_remote_flag("v")).collect()]
    loose = [r[0] for r in df.select(parsing.loose_remote_flag("v")).collect()]
    assert strict == [True, False, False, False, False]
    assert loose == [True, True, False, True, True]


def test_scrub_text(spark):
    df = one_column(spark, [" <b>C++</b> dev, café! ", "!!!", None, "a\n\tb"])
    got = [r[0] for r in df.select(parsing.scrub_text("v")).collect()]
    assert got == ["b C b dev caf", "", None, "a b"]


def test_whole_number_id(spark):
    df = one_column(spark, [1001.0, 17.5, None, float("nan")], "double")
    assert [r[0] for r in df.select(parsing.whole_number_id("v")).collect()] == [1001, None, None, None]


def test_utc_month_ignores_session_zone(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 31, 23, 30),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        ts = F.timestamp_seconds(F.lit(1711927800))  # 2024-03-31 23:30 UTC
        got = df.select(parsing.utc_month(ts)).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert str(got) == "2024-03-01"


def test_parse_time_units(spark):
    df = spark.createDataFrame(
        [("1713397508000.0", "1713397508", "2024-04-17 23:45:08"), ("x", "y", "not a time")],
        "ms string, s string, t string",
    )
    fmt = "yyyy-MM-dd HH:mm:ss"
    got = df.select(
        F.date_format(parsing.parse_time("ms", "millis"), fmt),
        F.date_format(parsing.parse_time("s", "seconds"), fmt),
        parsing.parse_time("t", "text").isNotNull(),
    ).collect()
    assert tuple(got[0])[:2] == ("2024-04-17 23:45:08", "2024-04-17 23:45:08") and got[0][2]
    assert tuple(got[1]) == (None, None, False)


def test_scrubbing_stays_out_of_generated_code(spark):
    texts = one_column(spark, ["C++"]).select(parsing.scrub_text("v"))
    assert "transform(array(" in texts._jdf.queryExecution().optimizedPlan().toString()
