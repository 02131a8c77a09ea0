"""Ward bed returns: cleaning their loosely typed counts and keeping the latest per ward."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.running import running
from wardwatch.functions.numbers import (
    alternating_share,
    coerce_decimal_to_long,
    coerce_double_to_long,
    coerce_text_to_long,
    zero_if_null,
)

CLEAN_COLUMNS = ("beds_text_int", "beds_decimal_int", "beds_double_int")


def coerce_bed_return_numbers(bed_returns: DataFrame) -> DataFrame:
    """One row per return with the three bed counts cleaned to BIGINT (NULL if unreadable)."""
    return bed_returns.select(
        "return_id",
        "f_w_code",
        "reported_at",
        coerce_text_to_long("beds_text").alias("beds_text_int"),
        coerce_decimal_to_long("beds_decimal").alias("beds_decimal_int"),
        coerce_double_to_long("beds_double").alias("beds_double_int"),
    )


def coerce_bed_return_numbers_or_zero(bed_returns: DataFrame) -> DataFrame:
    """The cleaned counts with 0 for anything missing or unreadable."""
    cleaned = coerce_bed_return_numbers(bed_returns)
    return cleaned.withColumns({c: zero_if_null(c) for c in CLEAN_COLUMNS})


def alternating_shares(
    bed_returns: DataFrame,
    start: int = 0,
    end: int = 11,
    even: bool = True,
    total: float | None = None,
) -> DataFrame:
    """Per return, the share of shift counts at even (or odd) positions, as '%N'.

    The share is one of ``total`` or, by default, of all of the return's counts.
    """
    whole = None if total is None else F.lit(total)
    return bed_returns.select(
        "return_id", alternating_share("shift_counts", start, end, even, whole).alias("share")
    )


def latest_per_ward(bed_returns: DataFrame) -> DataFrame:
    """The latest return of each ward: greatest reported_at, then greatest return_id.

    ``max`` over a struct led by (reported_at, return_id) is an ordinary aggregate, so
    it is computed partially on every partition before the shuffle and a ward with
    many returns never gathers them in one place. Only the winner's text is cleaned.
    """
    latest = (
        bed_returns.where(F.col("f_w_code").isNotNull())
        .groupBy("f_w_code")
        .agg(F.max(F.struct("reported_at", "return_id", "beds_text")).alias("latest"))
    )
    return latest.select(
        "f_w_code",
        F.col("latest.return_id").alias("return_id"),
        F.col("latest.reported_at").alias("reported_at"),
        coerce_text_to_long(F.col("latest.beds_text")).alias("beds"),
    )


def counted_returns(bed_returns: DataFrame) -> DataFrame:
    """The returns that count: of a ward's returns of one instant, the one with the greatest id.

    ``beds`` is the cleaned count, NULL where it cannot be read.
    """
    cleaned = bed_returns.where(F.col("f_w_code").isNotNull()).select(
        "f_w_code", "reported_at", "return_id", coerce_text_to_long("beds_text").alias("beds")
    )
    return latest_of_each_instant(cleaned)


def latest_of_each_instant(returns: DataFrame) -> DataFrame:
    """One row per ward and reported_at: that of the greatest return_id.

    Whatever the order in which returns are merged, and however often, the result is the same.
    """
    return (
        returns.groupBy("f_w_code", "reported_at")
        .agg(F.max(F.struct("return_id", "beds")).alias("last"))
        .select("f_w_code", "reported_at", "last.return_id", "last.beds")
    )


def bed_count_spans(returns: DataFrame) -> DataFrame:
    """Since when and until when each ward's reported bed count held.

    ``returns`` has one row per ward and instant, as ``counted_returns`` gives them. A count
    holds until the ward's next return; successive returns with equal counts, or without a
    readable one, form one span. The last span of a ward has no end.
    """
    ward, order = ["f_w_code"], ["reported_at"]
    # The greatest (time, beds) of the earlier returns is the return before this one.
    latest = F.struct("reported_at", "beds")
    steps = running(returns, ward, order, latest, "previous", "max", before=True)
    starts = steps.where("previous IS NULL OR NOT previous.beds <=> beds").select(
        "f_w_code", "reported_at", "beds"
    )
    ended = running(
        starts, ward, order, F.col("reported_at"), "valid_to", "min", before=True, backwards=True
    )
    return ended.select("f_w_code", F.col("reported_at").alias("valid_from"), "valid_to", "beds")
