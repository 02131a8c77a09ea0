"""Bed capacity per building and per ward.

Capacity is summed from room rows by room state (room_case: stored or working) and room
type (general or care). A NULL bed count adds 0, a sum over no rooms is 0, other codes
add nothing, and a repeated room row counts each time. One conditional aggregate
computes all four sums in a single pass over the rooms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.codes import DEFAULT_CODES, Codes
from wardwatch.operators.census import room_locations
from wardwatch.sources.tables import Tables

CAPACITY_COLUMNS = ("stored_general", "stored_care", "working_general", "working_care")


def _beds_where(case: int, room_type: int) -> F.Column:
    matched = (F.col("room_case") == case) & (F.col("room_type") == room_type)
    return F.coalesce(
        F.sum(F.when(matched, F.coalesce(F.col("bed_count"), F.lit(0)))), F.lit(0)
    ).cast("long")


def bed_capacity(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """One row per building row with its stored/working x general/care beds and total."""
    sums = []
    for state, case in (("stored", codes.stored_case), ("working", codes.working_case)):
        for type_name, room_type in codes.room_types:
            sums.append(_beds_where(case, room_type).alias(f"{state}_{type_name}"))
    per_building = (
        room_locations(tables.room, tables.ward)
        .where(F.col("building_num").isNotNull())
        .groupBy("building_num")
        .agg(*sums)
    )
    filled = tables.building.select("building_num").join(per_building, "building_num", "left")
    zeros = {c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in CAPACITY_COLUMNS}
    return filled.withColumns(zeros).withColumn(
        "capacity_total", sum((F.col(c) for c in CAPACITY_COLUMNS), F.lit(0).cast("long"))
    ).select("building_num", *CAPACITY_COLUMNS, "capacity_total")


def ward_beds(room: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Working and stored beds (general and care rooms) per ward code."""
    typed = F.col("room_type").isin(codes.general_room, codes.care_room)
    beds = F.coalesce(F.col("bed_count"), F.lit(0))

    def total(case: int) -> F.Column:
        hit = typed & (F.col("room_case") == case)
        return F.coalesce(F.sum(F.when(hit, beds)), F.lit(0)).cast("long")

    return room.where(F.col("f_w_code").isNotNull()).groupBy("f_w_code").agg(
        total(codes.working_case).alias("working_beds"),
        total(codes.stored_case).alias("stored_beds"),
    )
