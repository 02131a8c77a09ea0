"""Occupancy counters per building and per room, and the report's numeric rows.

Counters come from ``room_visit_counts`` (census visits grouped per room) joined to the
located room rows, then summed per building. Every figure therefore counts census rows,
not people: two open stays, a repeated admission or arrival row, or a repeated room row
all count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.codes import DEFAULT_CODES, Codes
from wardwatch.functions.rates import percent_half_up, prefix_percent
from wardwatch.operators.capacity import CAPACITY_COLUMNS, bed_capacity, ward_beds
from wardwatch.operators.census import (
    census_visits,
    classified_visits,
    empty_buildings,
    located_rooms,
    room_visit_counts,
)
from wardwatch.sources.tables import Tables


def counter_columns(codes: Codes = DEFAULT_CODES) -> list[str]:
    """The fourteen occupant counters in report order."""
    names = [f"{c}_{t}" for c in codes.categories for t, _ in codes.room_types]
    return names + [f"companion_{t}" for t, _ in codes.room_types]


def _room_counts_located(tables: Tables, codes: Codes) -> DataFrame:
    rooms = located_rooms(tables).select("room_num", "f_w_code", "room_type", "building_num")
    return room_visit_counts(tables, codes).join(rooms, "room_num")


def occupancy_counters(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per building with census rows: the fourteen counters and the headcount."""
    sums = []
    for category in (*codes.categories, "companion"):
        for type_name, room_type in codes.room_types:
            value = F.when(F.col("room_type") == room_type, F.col(category)).otherwise(0)
            sums.append(F.sum(value).cast("long").alias(f"{category}_{type_name}"))
    sums.append(F.sum("headcount").cast("long").alias("headcount"))
    ordered = counter_columns(codes)
    return (
        _room_counts_located(tables, codes)
        .groupBy("building_num")
        .agg(*sums)
        .select("building_num", *ordered, "headcount")
    )


def occupancy_by_category(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """The fourteen counters per building with at least one census row."""
    return occupancy_counters(tables, codes).select("building_num", *counter_columns(codes))


def building_headcount(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """All census rows per building, whatever the category or room type.

    Needs no categories, so it skips the sponsor and companion lookups: visits are
    counted per room, and each located room row adds its room's count.
    """
    per_room = census_visits(tables, codes).groupBy("room_num").agg(
        F.count(F.lit(1)).alias("n")
    )
    rooms = located_rooms(tables).select("room_num", "building_num")
    return (
        per_room.join(rooms, "room_num")
        .groupBy("building_num")
        .agg(F.sum("n").cast("long").alias("headcount"))
    )


def building_summary(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """The report's numeric detail rows, one per building.

    Occupied buildings carry their capacity, counters and headcount. Buildings that are
    empty by the loose test carry zeros only, capacity included even when their rooms
    hold beds. A building in neither set (its occupants fail the census matching) has no
    row at all.
    """
    counters = counter_columns(codes)
    columns = ["building_num", *CAPACITY_COLUMNS, *counters, "headcount"]
    occupied = occupancy_counters(tables, codes).join(
        bed_capacity(tables, codes).drop("capacity_total"), "building_num"
    )
    zeros = empty_buildings(tables, codes).select(
        "building_num", *[F.lit(0).cast("long").alias(c) for c in columns[1:]]
    )
    return occupied.select(*columns).unionByName(zeros)


def occupied(type_name: str, codes: Codes = DEFAULT_CODES) -> F.Column:
    """Occupied beds of one room type: the six categories plus companions.

    Workers count here; uncategorised occupants do not.
    """
    parts = [F.col(f"{c}_{type_name}") for c in (*codes.categories, "companion")]
    return sum(parts[1:], parts[0])


def with_occupied_beds(summary: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Add capacity_total and occupied_general / _care / _total."""
    capacity = sum((F.col(c) for c in CAPACITY_COLUMNS[1:]), F.col(CAPACITY_COLUMNS[0]))
    return summary.withColumns(
        {
            "capacity_total": capacity,
            "occupied_general": occupied("general", codes),
            "occupied_care": occupied("care", codes),
        }
    ).withColumn("occupied_total", F.col("occupied_general") + F.col("occupied_care"))


def with_type_rates(summary: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Add rate_general and rate_care as report text ('%58').

    Numerator: occupants other than workers, companions included; denominator: working
    beds of that type. Exact ratio rounded half up; '%0' without working beds.
    """
    rated = {}
    for type_name, _ in codes.room_types:
        counted = [c for c in codes.categories if c != "worker"] + ["companion"]
        parts = [F.col(f"{c}_{type_name}") for c in counted]
        numerator = sum(parts[1:], parts[0])
        rated[f"rate_{type_name}"] = prefix_percent(
            percent_half_up(numerator, F.col(f"working_{type_name}"))
        )
    return summary.withColumns(rated)


def with_building_rate(summary: DataFrame) -> DataFrame:
    """Add rate_total: headcount over all working beds, rounded half up, as '%N'.

    The headcount counts workers, uncategorised occupants and other room types but not
    companions, so it need not agree with the two type rates.
    """
    working = F.col("working_general") + F.col("working_care")
    return summary.withColumn(
        "rate_total", prefix_percent(percent_half_up(F.col("headcount"), working))
    )


def occupied_beds(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Total capacity and occupied beds per building summary row."""
    return with_occupied_beds(building_summary(tables, codes), codes).select(
        "building_num", "capacity_total", "occupied_general", "occupied_care", "occupied_total"
    )


def type_occupancy_rates(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    return with_type_rates(building_summary(tables, codes), codes).select(
        "building_num", "rate_general", "rate_care"
    )


def building_occupancy_rate(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    return with_building_rate(building_summary(tables, codes)).select("building_num", "rate_total")


def consistent_occupancy_rates(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Occupied over working beds for every building, as unrounded fractions.

    Unlike the report, one numerator (occupied beds, workers and companions included)
    serves every rate, and empty buildings keep their real capacity. A rate is NULL when
    its denominator is 0.
    """
    beds = occupancy_counters(tables, codes).select(
        "building_num",
        occupied("general", codes).alias("occupied_general"),
        occupied("care", codes).alias("occupied_care"),
    )
    capacity = bed_capacity(tables, codes).select("building_num", "working_general", "working_care")
    joined = capacity.join(beds, "building_num", "left").fillna(
        0, subset=["occupied_general", "occupied_care"]
    )
    wg, wc = F.col("working_general"), F.col("working_care")
    og, oc = F.col("occupied_general"), F.col("occupied_care")
    return joined.select(
        "building_num",
        "working_general",
        "working_care",
        "occupied_general",
        "occupied_care",
        F.try_divide(og.cast("double"), F.when(wg != 0, wg.cast("double"))).alias("rate_general"),
        F.try_divide(oc.cast("double"), F.when(wc != 0, wc.cast("double"))).alias("rate_care"),
        F.try_divide(
            (og + oc).cast("double"), F.when(wg + wc != 0, (wg + wc).cast("double"))
        ).alias("rate_total"),
    )


def room_occupancy(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Census rows per occupied (room_num, f_w_code, building_num) against its beds.

    Visits are counted per room first; each located room row copy multiplies them, as
    it multiplies census rows.
    """
    visits = census_visits(tables, codes).groupBy("room_num").agg(
        F.count(F.lit(1)).alias("visits")
    )
    # Rows sharing a room number are copies; the minimum picks one deterministically.
    rooms = (
        located_rooms(tables)
        .groupBy("room_num", "f_w_code", "building_num")
        .agg(
            F.min(F.struct("room_type", "room_case", "bed_count")).alias("r"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select(
            "room_num", "f_w_code", "building_num", "r.room_type", "r.room_case", "r.bed_count", "copies"
        )
    )
    return visits.join(rooms, "room_num").select(
        "room_num",
        "f_w_code",
        "building_num",
        "room_type",
        "room_case",
        "bed_count",
        (F.col("visits") * F.col("copies")).alias("occupants"),
    )


def occupancy_by_rank(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Census rows per building, patient rank and room type (NULLs form groups)."""
    per_room = census_visits(tables, codes).groupBy("room_num", "rank").agg(
        F.count(F.lit(1)).alias("n")
    )
    rooms = located_rooms(tables).select("room_num", "room_type", "building_num")
    return (
        per_room.join(rooms, "room_num")
        .groupBy("building_num", "rank", "room_type")
        .agg(F.sum("n").cast("long").alias("occupants"))
    )


def ward_occupancy(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per ward row: working and stored beds, and census rows in its rooms."""
    per_room = census_visits(tables, codes).groupBy("room_num").agg(
        F.count(F.lit(1)).alias("n")
    )
    occupants = (
        per_room.join(located_rooms(tables).select("room_num", "f_w_code"), "room_num")
        .groupBy("f_w_code")
        .agg(F.sum("n").cast("long").alias("occupants"))
    )
    zero = F.lit(0).cast("long")
    return (
        tables.ward.select("f_w_code", "building_num")
        .join(ward_beds(tables.room, codes), "f_w_code", "left")
        .join(occupants, "f_w_code", "left")
        .select(
            "f_w_code",
            "building_num",
            F.coalesce("working_beds", zero).alias("working_beds"),
            F.coalesce("stored_beds", zero).alias("stored_beds"),
            F.coalesce("occupants", zero).alias("occupants"),
        )
    )


def occupancy_long_form(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """The fourteen counters per building as rows of (category, room_type, occupants)."""
    counters = counter_columns(codes)
    wide = occupancy_by_category(tables, codes)
    long = wide.unpivot("building_num", counters, "counter", "occupants")
    type_names = [t for t, _ in codes.room_types]
    pattern = "^(.*)_(" + "|".join(type_names) + ")$"
    return long.select(
        "building_num",
        F.regexp_extract("counter", pattern, 1).alias("category"),
        F.regexp_extract("counter", pattern, 2).alias("room_type"),
        F.col("occupants").cast("long").alias("occupants"),
    )


def census_by_ward_name(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Census rows per ward with a display name, for ward-level rounds.

    One row per ward row with at least one census row: f_w_code, building_num, the
    ward's display name (surrounding white space removed and inner runs of white space
    made one space; the stored name is free text), occupants (all census rows in its
    rooms) and occupants_general / occupants_care by room type. Visits are counted per
    room before the room join.
    """
    per_room = census_visits(tables, codes).groupBy("room_num").agg(F.count(F.lit(1)).alias("n"))
    rooms = located_rooms(tables).select("room_num", "f_w_code", "room_type")
    per_ward = (
        per_room.join(rooms, "room_num")
        .groupBy("f_w_code")
        .agg(
            F.sum("n").cast("long").alias("occupants"),
            F.coalesce(F.sum(F.when(F.col("room_type") == codes.general_room, F.col("n"))), F.lit(0))
            .cast("long")
            .alias("occupants_general"),
            F.coalesce(F.sum(F.when(F.col("room_type") == codes.care_room, F.col("n"))), F.lit(0))
            .cast("long")
            .alias("occupants_care"),
        )
    )
    display = F.trim(F.regexp_replace(F.col("ward_name"), r"\s+", " "))
    return per_ward.join(
        tables.ward.select("f_w_code", "building_num", display.alias("ward_name")), "f_w_code"
    ).select("f_w_code", "building_num", "ward_name", "occupants", "occupants_general", "occupants_care")


CUBE_COLUMNS = ("building_num", "category", "room_type")


def occupancy_cube(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Occupants by every mix of building, category and room type, subtotals included.

    ``level`` lists the columns that a row is broken down by, comma-separated, and is empty
    for the grand total; columns outside it are NULL, and so can values within it be.
    ``occupants`` and ``companions`` count census rows, ``patients`` distinct patients. There
    is always a grand total.
    """
    rooms = located_rooms(tables).select("room_num", "room_type", "building_num")
    per_patient = (
        classified_visits(tables, codes)
        .join(rooms, "room_num")
        .groupBy(*CUBE_COLUMNS, "patient_num")
        .agg(F.count("*").alias("occupants"), F.count_if("has_companion").alias("companions"))
    )
    # A row without occupants, so that the grand total is there even for an empty hospital.
    nobody = tables.spark.range(1).select(
        *[F.lit(None).cast(per_patient.schema[c].dataType).alias(c) for c in (*CUBE_COLUMNS, "patient_num")],
        F.lit(0).alias("occupants"),
        F.lit(0).alias("companions"),
    )
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_COLUMNS])
    return (
        per_patient.unionByName(nobody)
        .cube(*CUBE_COLUMNS)
        .agg(
            level.alias("level"),
            F.sum("occupants").alias("occupants"),
            F.sum("companions").alias("companions"),
            F.count_distinct("patient_num").alias("patients"),
        )
        .where("occupants > 0 OR level = ''")
        .select("level", *CUBE_COLUMNS, "occupants", "companions", "patients")
    )
