"""Checks that explain where the report's figures come from, or fall short.

The report keeps several rules of its source that make figures disagree: empty
buildings lose their capacity, a building can vanish from it, some occupants fall in no
category, rooms can hold more census rows than beds. These operators list each case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.codes import DEFAULT_CODES, Codes
from wardwatch.operators.capacity import bed_capacity
from wardwatch.operators.census import (
    census_visits,
    classified_visits,
    current_census,
    empty_buildings,
    is_open,
    located_rooms,
)
from wardwatch.operators.occupancy import building_headcount, room_occupancy
from wardwatch.sources.tables import Tables

MICROS_PER_DAY = 86_400_000_000


def vanished_buildings(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Buildings that are neither empty by the loose test nor in the census."""
    counted = building_headcount(tables, codes).select("building_num")
    return (
        tables.building.select("building_num")
        .join(empty_buildings(tables, codes), "building_num", "left_anti")
        .join(counted, "building_num", "left_anti")
    )


def capacity_dropped_buildings(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Empty buildings with beds, which the report shows with zero capacity."""
    capacity = bed_capacity(tables, codes).select("building_num", "capacity_total")
    return (
        empty_buildings(tables, codes)
        .join(capacity, "building_num")
        .where(F.col("capacity_total") > 0)
    )


def overfull_rooms(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Occupied rooms with more census rows than beds, or not in working service."""
    over = F.col("occupants") > F.coalesce(F.col("bed_count"), F.lit(0))
    not_working = F.col("room_case").isNull() | (F.col("room_case") != codes.working_case)
    problem = F.when(over, F.lit("over_beds")).when(not_working, F.lit("not_working"))
    return (
        room_occupancy(tables, codes)
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select(
            "room_num", "f_w_code", "building_num", "room_case", "bed_count", "occupants", "problem"
        )
    )


def repeated_census_patients(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Patients with two or more census rows, and how many distinct visits they span.

    Each visit row is weighted by the number of located room rows of its room (room
    copies multiply census rows), after the rooms are reduced to one weight per number.
    """
    weights = located_rooms(tables).groupBy("room_num").agg(F.count(F.lit(1)).alias("copies"))
    return (
        census_visits(tables, codes)
        .join(weights, "room_num")
        .groupBy("patient_num")
        .agg(
            F.sum("copies").cast("long").alias("census_rows"),
            F.countDistinct("arival_serial").alias("serials"),
        )
        .where(F.col("census_rows") >= 2)
    )


def uncategorised_occupants(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per building: headcount, rows in the twelve category counters, and the rest."""
    placed = F.col("category").isNotNull()
    per_room = classified_visits(tables, codes, companions=False).groupBy("room_num").agg(
        F.count("*").alias("headcount"), F.count_if(placed).alias("placed")
    )
    rooms = located_rooms(tables).select("room_num", "room_type", "building_num")
    counted_types = F.col("room_type").isin(*[room_type for _, room_type in codes.room_types])
    return (
        per_room.join(rooms, "room_num")
        .groupBy("building_num")
        .agg(
            F.sum("headcount").alias("headcount"),
            F.sum(F.when(counted_types, F.col("placed")).otherwise(0)).alias("categorised"),
        )
        .withColumn("uncategorised", F.col("headcount") - F.col("categorised"))
    )


def sponsor_problems(patient: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Family patients whose sponsor cannot place them in a category.

    'not_found' when no patient has the sponsor number, else 'not_serving' (the
    sponsor's rank is NULL or neither an officer nor an enlisted rank).
    """
    family = patient.where(
        (F.col("rank") == codes.family_rank) & F.col("kinship_patient_num").isNotNull()
    ).select("patient_num", "kinship_patient_num")
    sponsors = patient.select(
        F.col("patient_num").alias("kinship_patient_num"),
        F.col("rank").alias("sponsor_rank"),
        F.lit(True).alias("found"),
    )
    serving = F.col("sponsor_rank").isin(*codes.officer_ranks, *codes.enlisted_ranks)
    joined = family.join(sponsors, "kinship_patient_num", "left")
    problem = F.when(F.col("found").isNull(), F.lit("not_found")).when(
        ~F.coalesce(serving, F.lit(False)), F.lit("not_serving")
    )
    return joined.select(
        "patient_num", "kinship_patient_num", problem.alias("problem")
    ).where(F.col("problem").isNotNull())


def stale_open_stays(
    tables: Tables,
    min_days: int = 30,
    as_of: F.Column | None = None,
    codes: Codes = DEFAULT_CODES,
) -> DataFrame:
    """Stays in the census that began at least ``min_days`` whole days before ``as_of``.

    Visits whose last stay was never closed keep counting in the census for as long as
    the admission stays flagged present; this lists them for follow-up. ``as_of``
    defaults to the latest going_in_time of the stays table, the data's own "now",
    evaluated once as a scalar subquery. open_days is whole days from going_in_time to
    ``as_of``.
    """
    stays = tables.stays
    now = as_of if as_of is not None else stays.agg(F.max("going_in_time")).scalar()
    elapsed = F.unix_micros(now) - F.unix_micros("going_in_time")
    key = ["patient_num", "arival_serial", "room_num"]
    counted = current_census(tables, codes).select(*key)
    return (
        stays.where(is_open())
        .select(*key, "going_in_time", F.floor(elapsed / MICROS_PER_DAY).cast("long").alias("open_days"))
        .where(F.col("open_days") >= min_days)
        .join(counted, key, "left_semi")
    )


def bed_return_discrepancies(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Each ward's latest bed return against the working beds of its rooms.

    One row per ward with a return: the latest return (as in
    ``latest_bed_return_per_ward``), the working beds counted from the room table
    (general and care rooms in service, NULL beds as 0, 0 for a ward without rooms),
    and difference = reported - working, NULL when the report cannot be read. Only wards
    whose report is unreadable or differs from the room table are listed.
    """
    from wardwatch.operators.bed_returns import latest_per_ward
    from wardwatch.operators.capacity import ward_beds

    latest = latest_per_ward(tables.bed_returns)
    beds = ward_beds(tables.room.dropDuplicates(["room_num"]), codes).select("f_w_code", "working_beds")
    joined = latest.join(beds, "f_w_code", "left").withColumn(
        "working_beds", F.coalesce(F.col("working_beds"), F.lit(0).cast("long"))
    )
    return joined.select(
        "f_w_code",
        "return_id",
        "reported_at",
        F.col("beds").alias("reported_beds"),
        "working_beds",
        (F.col("beds") - F.col("working_beds")).alias("difference"),
    ).where(F.col("difference").isNull() | (F.col("difference") != 0))
