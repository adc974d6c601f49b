"""Scalar expressions: parsing, keys and display formats."""

import random

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (currency_full, currency_short, date_key, number_short, parse_flag,
                                parse_integer, parse_number, record_hash, version_key)


def _one(spark, expr, value, kind):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text,expected", [
    ("24924.50", 24925), ("24924.5", 24925), ("-2.5", -3), ("2.49", 2), ("07", 7), ("NA", None),
    ("", None), (None, None), ("1O", None), ("#REF!", None), ("123456.0", 123456), ("~5", None)])
def test_parse_integer(spark, text, expected):
    assert _one(spark, parse_integer, text, "string") == expected


def test_parse_number_scale(spark):
    assert str(_one(spark, lambda c: parse_number(c, 7), "2.5", "string")) == "2.5000000"
    assert _one(spark, lambda c: parse_number(c, 7), "NA", "string") is None


@pytest.mark.parametrize("text,expected", [
    ("TRUE", True), ("true", True), ("True", True), (" TRUE", False), ("FALSE", False),
    ("1", False), ("N", False), (None, False)])
def test_parse_flag(spark, text, expected):
    assert _one(spark, parse_flag, text, "string") is expected


def test_date_key(spark):
    df = spark.sql("SELECT DATE'2010-02-05' AS d, CAST(NULL AS DATE) AS n")
    row = df.select(date_key("d").alias("a"), date_key("n").alias("b")).first()
    assert row.a == 20100205 and row.b is None


def test_record_hash_nulls_are_empty_text(spark):
    df = spark.sql("SELECT 1L AS a, CAST(NULL AS STRING) AS b, '' AS c")
    row = df.select(record_hash(["a", "b"]).alias("h1"), record_hash(["a", "c"]).alias("h2"),
                    F.md5(F.lit("1|")).alias("want")).first()
    assert row.h1 == row.h2 == row.want


def test_version_key_null_when_key_incomplete(spark):
    df = spark.sql("SELECT 1L AS s, 1L AS d, 20200103L AS k UNION ALL SELECT 1L, NULL, 20200103L")
    ids = [r.i for r in df.select(version_key(["s", "d", "k"], "2024-01-01 00:00:00").alias("i"))
           .collect()]
    assert ids[0] == _md5("1|1|20200103|2024-01-01 00:00:00.000000") and ids[1] is None


def _md5(text):
    import hashlib
    return hashlib.md5(text.encode()).hexdigest()


# The dashboard's short money format, written out directly in Python.
def _py_currency_short(v):
    if v is None:
        return "$0"
    a = abs(v)
    for size, unit in ((1e9, "B"), (1e6, "M"), (1e3, "K")):
        if a >= size:
            return f"${v / size:.2f}{unit}"
    return f"${v:,.2f}"


def _py_number_short(v):
    if v is None:
        return "0"
    a = abs(v)
    for size, unit in ((1e9, "B"), (1e6, "M"), (1e3, "K")):
        if a >= size:
            return f"{v / size:.2f}{unit}"
    return f"{v:,.0f}"


@pytest.mark.parametrize("value,text", [
    (None, "$0"), (0.0, "$0.00"), (999.5, "$999.50"), (1005.0, "$1.00K"), (999999.0, "$1000.00K"),
    (-1500.0, "$-1.50K"), (1234567.0, "$1.23M")])
def test_currency_short_cases(spark, value, text):
    assert _one(spark, currency_short, value, "double") == text


def test_short_formats_match_python_on_random_values(spark):
    rng = random.Random(7)
    values = [rng.choice([1, -1]) * rng.uniform(0, 10 ** rng.randint(0, 13)) for _ in range(3000)]
    values += [999.995, 999999.5, 1e9 - 0.001, 0.005, 2.675, -0.004]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select("v", currency_short("v").alias("c"), number_short("v").alias("n")).collect()
    for r in rows:
        assert r.c == _py_currency_short(r.v), r.v
        assert r.n == _py_number_short(r.v), r.v


def test_currency_full(spark):
    df = spark.sql("SELECT CAST(24925 AS DECIMAL(18,0)) AS a, CAST(-3 AS DECIMAL(18,0)) AS b, "
                   "CAST(NULL AS DECIMAL(18,0)) AS c")
    row = df.select(currency_full("a").alias("a"), currency_full("b").alias("b"),
                    currency_full("c").alias("c")).first()
    assert (row.a, row.b, row.c) == ("$24,925.00", "$-3.00", "")


def test_unparseable_sales_date_fails_the_job(spark):
    import datetime as dt
    from tillroll import schemas
    from tillroll.operators import staging
    # Made-up raw rows for the test: the second date is junk.
    raw = spark.createDataFrame([("1", "1", "2020-01-03", "10", "FALSE", "f.csv", dt.datetime(2022, 3, 7)),
                                 ("1", "2", "junk", "10", "FALSE", "f.csv", dt.datetime(2022, 3, 7))],
                                schemas.SALES_RAW)
    with pytest.raises(Exception, match="(?i)date|parse"):
        staging.stage_sales(raw).collect()
