import pytest
from pyspark.sql import functions as F

from delaylens.functions.measures import pct, rounded_ratio
from delaylens.functions.parsing import clean_text, parse_bool, parse_date, parse_decimal, parse_int, truthy_flag


def test_rounded_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (50, 10001), (1, 0), (5, 1000), (-5, 1000)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [1.01, -1.01, 0.0, None, 0.01, -0.01]


def test_pct_of_counts(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (0, 0)], "a long, b long")
    assert [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()] == [33.33, 66.67, None]


def test_clean_text_strips_unicode_space_and_null_tokens(spark):
    values = [" a\t", " b ", "", "nan", "None", "NaN", " ", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(clean_text("s")).collect()]
    assert got == ["a", "b", None, None, None, "NaN", None, None]


def test_parse_bool_spellings(spark):
    values = ["y", "no", "t", "1.0", "TRUE", "0", "f", "Yes", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_bool(F.col("s"))).collect()]
    assert got == [True, False, None, None, True, False, None, True, None]


def test_parse_int_whole_numerals_only(spark):
    values = ["82", "82.0", "-3", "82.5", "abc", "1e3", "99999999999", "7."]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_int(F.col("s"))).collect()]
    assert got == [82, 82, -3, None, None, None, None, 7]


def test_parse_decimal_and_date(spark):
    df = spark.createDataFrame(
        [("0.7240", "2026-03-01 00:00:00"), ("x", "2026-02-30"), ("123.5", "31/12/2026"), ("3", "2026-12-31T08:00")],
        "n string, d string",
    )
    got = df.select(parse_decimal(F.col("n"), 5, 3).alias("n"), parse_date(F.col("d")).alias("d")).collect()
    assert [str(r["n"]) if r["n"] is not None else None for r in got] == ["0.724", None, None, "3.000"]
    assert [r["d"].isoformat() if r["d"] else None for r in got] == ["2026-03-01", None, None, "2026-12-31"]


@pytest.mark.parametrize("value,expected", [("True", 1), (" y ", 1), ("1", 1), ("0", 0), (None, 0), ("t", 0)])
def test_truthy_flag(spark, value, expected):
    df = spark.createDataFrame([(value,)], "s string")
    assert df.select(truthy_flag("s")).first()[0] == expected
