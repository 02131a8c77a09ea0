"""Column conforming and deterministic first rows, checked against brute force."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch.operators.shape import conform_columns, first_match


def test_conform_columns_orders_fills_and_keeps_extras(spark):
    df = spark.createDataFrame([(1, "x", 5)], "b long, name string, extra int")
    out = conform_columns(
        df, [("name", T.StringType()), ("missing", T.LongType()), ("b", T.LongType())], drop=("b",)
    )
    assert out.columns == ["name", "missing", "b", "extra"]
    assert out.schema["missing"].dataType == T.LongType()
    assert tuple(out.first()) == ("x", None, 1, 5)


def test_first_match_equals_brute_force(spark):
    rows = [
        ("u1", 1010, "a"), ("u1", 1001, "b"), ("u1", 1001, "a"),
        ("u2", None, "c"), ("u2", 1011, "d"),
        ("u3", 2000, "e"),
    ]
    df = spark.createDataFrame(rows, "user_name string, group_code int, credential string")
    got = {tuple(r) for r in first_match(df, ["user_name"], ["group_code"]).collect()}

    def key(r):
        return (r[1] is not None, r[1] if r[1] is not None else 0, r[2])

    expected = set()
    for name in {r[0] for r in rows}:
        best = min((r for r in rows if r[0] == name), key=key)
        expected.add(best)
    assert got == expected


def test_first_match_is_independent_of_partitioning(spark):
    df = spark.range(0, 2000).select(
        (F.col("id") % 7).alias("k"), (F.col("id") % 13).alias("o"), F.col("id").alias("v")
    )
    a = {tuple(r) for r in first_match(df, ["k"], ["o"]).collect()}
    b = {tuple(r) for r in first_match(df.repartition(17), ["k"], ["o"]).collect()}
    assert a == b
