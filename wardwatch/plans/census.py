"""Census jobs: the current census, its parts and its exclusions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.codes import DEFAULT_CODES
from wardwatch.functions.categories import rank_category as rank_category_col
from wardwatch.operators import census as ops
from wardwatch.plans.common import tables_of


def current_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per current occupancy, with building, ward, room and patient keys."""
    return ops.current_census(tables_of(spark, source_dir))


def present_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.present_admissions(tables_of(spark, source_dir).patient_in)


def real_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.real_patients(tables_of(spark, source_dir).patient)


def open_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.open_stays(tables_of(spark, source_dir).stays)


def room_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables_of(spark, source_dir)
    return ops.room_locations(t.room, t.ward)


def census_with_sponsor(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.census_with_sponsor(tables_of(spark, source_dir))


def census_companion_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.census_companion_flags(tables_of(spark, source_dir))


def rank_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's service category from the rank alone."""
    patient = tables_of(spark, source_dir).patient
    return patient.select(
        "patient_num", "rank", rank_category_col("rank", DEFAULT_CODES).alias("rank_category")
    )


def patient_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's six-way category, with the sponsor's rank."""
    return ops.patient_categories(tables_of(spark, source_dir).patient)


def empty_buildings(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.empty_buildings(tables_of(spark, source_dir))


def census_exclusions(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.census_exclusions(tables_of(spark, source_dir))


def present_without_open_stay(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.present_without_open_stay(tables_of(spark, source_dir))


def approx_distinct_census_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct patients in the census per building.

    Patients are first sketched per room (HyperLogLog, merged map-side), the room
    sketches are joined to located rooms and merged per building, so no step gathers a
    building's patients in one place. Relative error is about 0.8% (lgConfigK 14).
    """
    t = tables_of(spark, source_dir)
    per_room = ops.census_visits(t).groupBy("room_num").agg(
        F.hll_sketch_agg("patient_num", 14).alias("sketch")
    )
    rooms = ops.located_rooms(t).select("room_num", "building_num").distinct()
    return (
        per_room.join(rooms, "room_num")
        .groupBy("building_num")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("building_num", F.hll_sketch_estimate("sketch").cast("long").alias("distinct_patients"))
    )
