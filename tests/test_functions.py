"""Column functions: number cleaning, rates, shares, labels and report metadata."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wardwatch.functions.labels import building_label
from wardwatch.functions.numbers import (
    alternating_share,
    coerce_decimal_to_long,
    coerce_double_to_long,
    coerce_text_to_long,
    zero_if_null,
)
from wardwatch.functions.rates import (
    percent_half_even,
    percent_half_up,
    prefix_percent,
    suffix_percent,
)
from wardwatch.operators.export import with_report_metadata


def _values(spark, data, schema, expr):
    df = spark.createDataFrame([(v,) for v in data], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_double_rounds_half_to_even(spark):
    data = [2.5, 3.5, -2.7, float("nan"), float("inf"), float("-inf"), 1e20, None, 0.5]
    got = _values(spark, data, "v double", coerce_double_to_long("v"))
    assert got == [2, 4, -3, None, None, None, None, None, 0]


def test_decimal_truncates_toward_zero(spark):
    data = [Decimal("2.7"), Decimal("-2.7"), None]
    got = _values(spark, data, "v decimal(12,3)", coerce_decimal_to_long("v"))
    assert got == [2, -2, None]


def test_text_numbers(spark):
    data = ["1,234.9", "-2.7", " 7 ", "1e3", "1_0", "١٢", "۱۲", "+.5", "5.", " 8 "]
    got = _values(spark, data, "v string", coerce_text_to_long("v"))
    assert got == [1234, -2, 7, 1000, 10, 12, 12, 0, 5, 8]


def test_unreadable_text_is_null_and_zero_with_default(spark):
    data = ["", "%85", "nan", "inf", "1d", "1e30", None, "n/a", "1.2.3", "1__0", "_1", "-", "1e"]
    got = _values(spark, data, "v string", coerce_text_to_long("v"))
    assert got == [None] * len(data)
    zeros = _values(spark, data, "v string", zero_if_null(coerce_text_to_long("v")))
    assert zeros == [0] * len(data)


def test_rates_half_up_and_half_even(spark):
    pairs = [(1, 8), (23, 40), (5, 4), (3, 0), (3, 8), (0, 5)]
    df = spark.createDataFrame(pairs, "n long, d long")
    rows = df.select(
        prefix_percent(percent_half_up("n", "d")).alias("detail"),
        suffix_percent(percent_half_even("n", "d")).alias("total"),
    ).collect()
    assert [r.detail for r in rows] == ["%13", "%58", "%125", "%0", "%38", "%0"]
    assert [r.total for r in rows] == ["12%", "57%", "125%", "0%", "38%", "0%"]


def test_half_up_is_exact_over_a_grid(spark):
    df = spark.range(0, 201).selectExpr("id as n").crossJoin(
        spark.range(1, 201).selectExpr("id as d")
    )
    wrong = df.where(
        percent_half_up("n", "d")
        != F.expr("CAST(ROUND(CAST(n AS DECIMAL(20,0)) * 100 / CAST(d AS DECIMAL(20,0)), 0) AS BIGINT)")
    )
    assert wrong.count() == 0


def test_alternating_share(spark):
    df = spark.createDataFrame(
        [([1, 2, 3, 4, 5, 6],), ([],), (None,), ([0, 0],), ([1, None, 3],)],
        "a array<bigint>",
    )
    even = [r[0] for r in df.select(alternating_share("a", 1, 4, True)).collect()]
    odd = [r[0] for r in df.select(alternating_share("a", 1, 5, False)).collect()]
    assert even == ["%38", None, None, None, "%75"]
    assert odd == ["%57", None, None, None, "%0"]


def test_alternating_share_of_a_given_total(spark):
    df = spark.createDataFrame([([1, 2, 3, 4, 5, 6], 64, 48)], "a array<bigint>, t64 long, t48 long")
    row = df.select(
        alternating_share("a", 1, 4, True, F.col("t64")).alias("even"),
        alternating_share("a", 1, 5, False, F.col("t48")).alias("odd"),
    ).first()
    assert (row.even, row.odd) == ("%12", "%25")


def test_alternating_share_default_window(spark):
    df = spark.createDataFrame([([1, 2, 3, 4, 5, 6],)], "a array<bigint>")
    assert df.select(alternating_share("a")).first()[0] == "%43"


def test_building_labels_keep_spaces(spark):
    got = _values(spark, [7, 9, 0, 12, None], "b long", building_label("b"))
    assert got == ["مستشفى القلب ", " مركز السموم", "Unknown", "Unknown", "Unknown"]


def test_report_metadata_formats(spark):
    df = spark.createDataFrame([(1,)], "x int")
    at = dt.datetime(2024, 3, 5, 7, 8, 9)
    row = with_report_metadata(df, "T", at).first()
    assert (row.title, row.generated_minute, row.generated_second) == (
        "T",
        "2024-03-05 07:08",
        "2024-03-05 07:08:09",
    )


def test_coerce_integers_by_column_type(spark):
    from wardwatch.functions.numbers import coerce_integers

    df = spark.createDataFrame(
        [(3, 2.5, Decimal("-2.7"), "1,234.9", "keep"), (None, float("nan"), None, "n/a", "x")],
        "i int, d double, m decimal(12,3), t string, other string",
    )
    cleaned = coerce_integers(df, ["i", "d", "m", "t"]).collect()
    assert [tuple(r) for r in cleaned] == [(3, 2, -2, 1234, "keep"), (None, None, None, None, "x")]
    zeros = coerce_integers(df, ["i", "d", "m", "t"], or_zero=True).collect()
    assert tuple(zeros[1]) == (0, 0, 0, 0, "x")
    assert coerce_integers(df, ["t"]).schema["t"].dataType.simpleString() == "bigint"


def test_alternating_shares_of_a_stated_total(spark):
    from wardwatch.plans.bed_returns import alternating_share as job
    from wardwatch.schemas import TABLE_SCHEMAS
    from wardwatch.sources.tables import Tables

    row = (1, 2, None, None, None, None, [1, 2, 3, 4, 5, 6])
    tables = Tables(spark, frames={"bed_returns": spark.createDataFrame([row], TABLE_SCHEMAS["bed_returns"])})
    assert job(spark, tables, start=1, end=4).first().share == "%38"
    assert job(spark, tables, start=1, end=4, total=64).first().share == "%12"
    assert job(spark, tables, total=0).first().share is None
