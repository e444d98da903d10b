import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dqloop.functions.values import as_date, as_number, full_match, is_after, is_negative, is_true, normalize, normalize_frame


def test_normalize_trims_spaces_only_and_nulls_tokens(spark):
    df = spark.createDataFrame([(" a ",), ("",), ("  NULL ",), ("null",), ("Null",), ("\tx",), (None,), ("N/A",)], "v string")
    got = [r[0] for r in df.select(normalize("v")).collect()]
    assert got == ["a", None, None, None, "Null", "\tx", None, "N/A"]


def test_normalize_frame_keeps_schema(spark):
    df = spark.createDataFrame([(" a ", "NULL")], "x string, y string")
    out = normalize_frame(df)
    assert out.schema == df.schema
    assert out.collect()[0] == ("a", None)


def test_numbers_round_half_away_from_zero(spark):
    vals = ["-0.4", "-0.5", "-12.50", "abc", None, "1,299.00", "1_000", "1e3", "-0", "12.", ".5", "+7", "12\n"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(as_number("v")).collect()]
    assert got == [Decimal(0), Decimal(-1), Decimal(-13), None, None, None, None, None, Decimal(0), None, None, Decimal(7), None]


def test_dates_are_strict_calendar_dates(spark):
    vals = ["2026-08-01", "2026-08-02", "2031", "2031-02-30", "2026-13-01", "2026-02-29", "2025-06-01 junk", "n/a", "2026-8-02"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(as_date("v").cast("string")).collect()]
    assert got == ["2026-08-01", "2026-08-02", None, None, None, None, None, None, None]


def test_full_match_rejects_trailing_newline(spark):
    df = spark.createDataFrame([("1234567890",), ("1234567890\n",), ("123456789",), (None,)], "v string")
    got = [r[0] for r in df.select(full_match(F.col("v"), "[0-9]{10}")).collect()]
    assert got == [True, False, False, None]


def test_negative_numbers_and_later_dates_agree_with_parsed_values(spark):
    vals = ["-0.4", "-0.5", "-5", "--5", "- 5", "-5\n", "-1e3", "-", "5", "+5", "2026-08-01", "2026-08-02", "2027-02-30", "2026-8-02", "9999-12-31", "n/a", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    day = dt.date(2026, 8, 1)
    found = df.select("v", is_negative("v").alias("negative"), is_after("v", day).alias("after")).collect()
    assert [r.v for r in found if r.negative] == ["-0.5", "-5"]
    assert [r.v for r in found if r.after] == ["2026-08-02", "9999-12-31"]
    parsed = df.select(is_true(as_number("v") < 0), is_true(as_date("v") > F.lit(day))).collect()
    assert [(r.negative, r.after) for r in found] == [tuple(r) for r in parsed]
