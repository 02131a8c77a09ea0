"""Capacity, occupancy counters and rates per building, room and ward."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardwatch.operators import capacity as cap
from wardwatch.operators import occupancy as occ
from wardwatch.plans.common import tables_of


def bed_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    return cap.bed_capacity(tables_of(spark, source_dir))


def occupancy_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return occ.occupancy_by_category(tables_of(spark, source_dir))


def building_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    return occ.building_headcount(tables_of(spark, source_dir))


def building_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return occ.building_summary(tables_of(spark, source_dir))


def occupied_beds(spark: SparkSession, source_dir: str) -> DataFrame:
    return occ.occupied_beds(tables_of(spark, source_dir))


def type_occupancy_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return occ.type_occupancy_rates(tables_of(spark, source_dir))


def building_occupancy_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return occ.building_occupancy_rate(tables_of(spark, source_dir))


def consistent_occupancy_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return occ.consistent_occupancy_rates(tables_of(spark, source_dir))


def room_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return occ.room_occupancy(tables_of(spark, source_dir))


def occupancy_by_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return occ.occupancy_by_rank(tables_of(spark, source_dir))


def ward_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return occ.ward_occupancy(tables_of(spark, source_dir))


def occupancy_long_form(spark: SparkSession, source_dir: str) -> DataFrame:
    return occ.occupancy_long_form(tables_of(spark, source_dir))


def census_by_ward_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return occ.census_by_ward_name(tables_of(spark, source_dir))


def occupancy_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return occ.occupancy_cube(tables_of(spark, source_dir))
