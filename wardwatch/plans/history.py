"""Time-series jobs and the sponsor-chain walk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardwatch.operators import forecast, past, tracing, visits
from wardwatch.operators import history as hist
from wardwatch.operators.sponsors import sponsor_chain_roots as walk_chains
from wardwatch.plans.common import tables_of, write_table


def discharges_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return hist.discharges_by_day(tables_of(spark, source_dir))


def arrivals_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return hist.arrivals_by_day(tables_of(spark, source_dir).arrival)


def length_of_stay_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return hist.length_of_stay_percentiles(tables_of(spark, source_dir))


def daily_census_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return hist.daily_census_history(tables_of(spark, source_dir))


def sponsor_chain_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    return walk_chains(tables_of(spark, source_dir).patient)


def bed_turnover_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return visits.bed_turnover_by_month(tables_of(spark, source_dir))


def average_length_of_stay_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return visits.average_length_of_stay_by_month(tables_of(spark, source_dir))


def readmissions_by_month(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    return visits.readmissions_by_month(tables_of(spark, source_dir), days)


def ward_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    return visits.ward_transfers(tables_of(spark, source_dir))


def monthly_peak_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return past.monthly_peak_occupancy(tables_of(spark, source_dir))


def occupancy_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.occupancy_forecast(tables_of(spark, source_dir))


def stay_timeline(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write the repaired stays as a table and return it read back."""
    return write_table(tracing.stay_timeline(tables_of(spark, source_dir)), path, "stay-timeline")


def infection_tracing(
    spark: SparkSession,
    source_dir: str,
    source: int | None = None,
    until: dt.datetime | None = None,
) -> DataFrame:
    """Who was exposed by patient ``source``, from the repaired stays."""
    timeline = stay_timeline(spark, source_dir)
    return tracing.infection_tracing(timeline, tables_of(spark, source_dir).room, source, until)
