"""Join helpers: same rows as a plain left join, without a NULL-key hot spot."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardwatch.operators.joins import exists_flag, left_lookup


def test_left_lookup_equals_left_join(spark):
    left = spark.createDataFrame(
        [(1, 10), (2, None), (3, 10), (4, 20), (5, None), (5, None), (6, 99), (7, 20)],
        "id long, k long",
    )
    right = spark.createDataFrame([(10, "a"), (20, "b"), (30, "c")], "rk long, v string")
    got = sorted(tuple(r) for r in left_lookup(left, right, "k", "rk").collect())
    plain = left.join(right, left.k == right.rk, "left").select("id", "k", "v")
    assert got == sorted(tuple(r) for r in plain.collect())


def test_skipped_rows_never_match(spark):
    left = spark.createDataFrame([(1, 10, True), (2, 10, False)], "id long, k long, skip boolean")
    right = spark.createDataFrame([(10, "a")], "rk long, v string")
    got = {r.id: r.v for r in left_lookup(left, right, "k", "rk", skip=F.col("skip")).collect()}
    assert got == {1: None, 2: "a"}


def test_null_keys_spread_over_partitions(spark):
    left = spark.range(0, 4000).select("id", F.lit(None).cast("long").alias("k"))
    right = spark.createDataFrame([(10, "a")], "rk long, v string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = left_lookup(left, right, "k", "rk")
        sizes = joined.rdd.glom().map(len).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 4000
    assert max(sizes) < 4000 / 2


def test_exists_flag_never_multiplies(spark):
    left = spark.createDataFrame([(1,), (2,), (3,)], "p long")
    keys = spark.createDataFrame([(1,), (1,), (1,), (3,)], "p long")
    got = sorted(tuple(r) for r in exists_flag(left, keys, ["p"], "flag").collect())
    assert got == [(1, True), (2, False), (3, True)]
