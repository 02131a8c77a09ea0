"""Jobs over ward bed returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardwatch.operators import bed_returns as br
from wardwatch.plans.common import tables_of, write_table
from wardwatch.session import work_folder
from wardwatch.sources.versions import newest_version, write_version


def coerce_bed_return_numbers(
    spark: SparkSession, source_dir: str, path: str | None = None
) -> DataFrame:
    """Write the cleaned returns as a table and return it read back."""
    cleaned = br.coerce_bed_return_numbers(tables_of(spark, source_dir).bed_returns)
    return write_table(cleaned, path, "bed-returns-clean")


def coerce_bed_return_numbers_or_zero(spark: SparkSession, source_dir: str) -> DataFrame:
    return br.coerce_bed_return_numbers_or_zero(tables_of(spark, source_dir).bed_returns)


def alternating_share(
    spark: SparkSession,
    source_dir: str,
    start: int = 0,
    end: int = 11,
    even: bool = True,
    total: float | None = None,
) -> DataFrame:
    returns = tables_of(spark, source_dir).bed_returns
    return br.alternating_shares(returns, start, end, even, total)


def latest_bed_return_per_ward(spark: SparkSession, source_dir: str) -> DataFrame:
    return br.latest_per_ward(tables_of(spark, source_dir).bed_returns)


RETURNS_SCHEMA = "f_w_code long, reported_at timestamp, return_id long, beds long"


def bed_return_history(
    spark: SparkSession, source_dir: str, path: str | None = None
) -> DataFrame:
    """Merge the bed returns into the history kept at ``path`` and give its spans.

    The history may come from earlier batches, younger ones included: a late return splits a
    span or joins two, and a batch that was merged before changes nothing. Every merge writes
    a new version of the table; by default a new history begins.
    """
    path = path or work_folder(spark, "bed-return-history")
    batch = br.counted_returns(tables_of(spark, source_dir).bed_returns)
    known = newest_version(spark, path, RETURNS_SCHEMA)
    write_version(br.latest_of_each_instant(known.unionByName(batch)), path)
    return br.bed_count_spans(newest_version(spark, path, RETURNS_SCHEMA))
