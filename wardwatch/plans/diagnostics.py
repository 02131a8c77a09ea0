"""Jobs that explain gaps and oddities in the report's figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardwatch.operators import diagnostics as diag
from wardwatch.operators import links, relief
from wardwatch.plans.common import tables_of, write_table
from wardwatch.session import work_folder


def vanished_buildings(spark: SparkSession, source_dir: str) -> DataFrame:
    return diag.vanished_buildings(tables_of(spark, source_dir))


def capacity_dropped_buildings(spark: SparkSession, source_dir: str) -> DataFrame:
    return diag.capacity_dropped_buildings(tables_of(spark, source_dir))


def overfull_rooms(spark: SparkSession, source_dir: str) -> DataFrame:
    return diag.overfull_rooms(tables_of(spark, source_dir))


def repeated_census_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return diag.repeated_census_patients(tables_of(spark, source_dir))


def uncategorised_occupants(spark: SparkSession, source_dir: str) -> DataFrame:
    return diag.uncategorised_occupants(tables_of(spark, source_dir))


def sponsor_problems(spark: SparkSession, source_dir: str) -> DataFrame:
    return diag.sponsor_problems(tables_of(spark, source_dir).patient)


def stale_open_stays(spark: SparkSession, source_dir: str, min_days: int = 30) -> DataFrame:
    return diag.stale_open_stays(tables_of(spark, source_dir), min_days)


def bed_return_discrepancies(spark: SparkSession, source_dir: str) -> DataFrame:
    return diag.bed_return_discrepancies(tables_of(spark, source_dir))


def relieve_full_rooms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan the moves from a written table of the rooms' occupants."""
    tables = tables_of(spark, source_dir)
    occupants = write_table(relief.room_occupants(tables), None, "room-occupants")
    return relief.relieve_full_rooms(tables, occupants)


def source_link_audit(
    spark: SparkSession, source_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Count and set aside the rows of each link between the tables that point nowhere."""
    quarantine = quarantine or work_folder(spark, "dangling-links")
    return links.source_link_audit(tables_of(spark, source_dir), quarantine)
