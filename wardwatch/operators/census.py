"""The current census and the filters and joins it is made of.

The census is one row per current occupancy: an open room stay of a present, real
patient, matched to its admission and arrival (same patient and visit serial), to its
room, the room's ward and the ward's building. All joins are inner and nothing is
de-duplicated, so repeated rows in any input multiply census rows: the report counts
rows, not people.

Plan shape, chosen for large tables:

* ``census_visits`` joins the visit-keyed tables on (patient_num, arival_serial) after
  the selective filters (open stays, present admissions, real patients), which Catalyst
  pushes into the Parquet scans.
* Room, ward and building are joined last. Aggregating queries group visits per room
  first (``room_visit_counts``), so the join to rooms moves one row per room instead of
  one per stay, and the emergency room that takes a large share of all stays is
  absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.codes import DEFAULT_CODES, Codes
from wardwatch.functions.categories import occupant_category
from wardwatch.operators.joins import exists_flag, left_lookup
from wardwatch.sources.tables import Tables

CENSUS_COLUMNS = (
    "building_num",
    "f_w_code",
    "room_num",
    "room_type",
    "patient_num",
    "arival_serial",
    "rank",
    "kinship_patient_num",
)


def is_open() -> Column:
    """A stay is open when it has no departure date and no departure time.

    An empty time string counts as no time (the source system stores NULL as ''); a
    time of only spaces is a time.
    """
    time = F.col("going_out_time")
    return F.col("going_out_date").isNull() & (time.isNull() | (time == F.lit("")))


def open_stays(stays: DataFrame) -> DataFrame:
    """Room stays that have not ended; all columns, repeated rows kept."""
    return stays.where(is_open())


def present_admissions(patient_in: DataFrame) -> DataFrame:
    """Admissions whose present flag is 1; 0, NULL and other values are left out."""
    return patient_in.where(F.col("present_in") == 1)


def real_patients(patient: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Patients other than the placeholder number; a sponsor number of 0 is allowed."""
    return patient.where(
        F.col("patient_num").isNotNull() & (F.col("patient_num") != codes.placeholder_patient)
    )


def room_locations(room: DataFrame, ward: DataFrame) -> DataFrame:
    """Each room row with the building number of its ward (inner join on the ward code).

    The ward table is a small dimension; Spark broadcasts it when its measured size is
    under the broadcast threshold and shuffles otherwise.
    """
    wards = ward.select("f_w_code", "building_num")
    return room.join(wards, "f_w_code").select(
        "room_num", "f_w_code", "room_type", "room_case", "bed_count", "building_num"
    )


def located_rooms(tables: Tables) -> DataFrame:
    """Room rows whose ward points at an existing building (the census's room side)."""
    buildings = tables.building.select("building_num")
    return room_locations(tables.room, tables.ward).join(buildings, "building_num")


def census_visits(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Open stays matched to present admissions, arrivals and real patients.

    One row per combination of matching rows, with the stay's patient_num,
    arival_serial and room_num and the patient's rank and kinship_patient_num. Rooms
    are not joined yet.
    """
    visit = ["patient_num", "arival_serial"]
    stays = open_stays(tables.stays).where(
        F.col("patient_num") != codes.placeholder_patient
    ).select(*visit, "room_num")
    admissions = present_admissions(tables.patient_in).select(*visit)
    arrivals = tables.arrival.select(*visit)
    patients = real_patients(tables.patient, codes).select(
        "patient_num", "rank", "kinship_patient_num"
    )
    return (
        stays.join(admissions, visit)
        .join(arrivals, visit)
        .join(patients, "patient_num")
        .select(*visit, "room_num", "rank", "kinship_patient_num")
    )


def current_census(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """One row per current occupancy (see the module docstring).

    The join to rooms is row by row here; a hot room shows up as a skewed partition of
    this join, which adaptive execution splits across tasks.
    """
    rooms = located_rooms(tables).select("room_num", "f_w_code", "room_type", "building_num")
    return census_visits(tables, codes).join(rooms, "room_num").select(*CENSUS_COLUMNS)


def with_sponsor(df: DataFrame, patient: DataFrame) -> DataFrame:
    """Add ``sponsor_rank``: the rank of the patient whose number is kinship_patient_num.

    The sponsor is looked up in the whole patient table (admitted or not, number 0
    allowed). NULL when there is no sponsor number, no such patient, or a NULL rank.
    """
    sponsors = patient.select(
        F.col("patient_num").alias("__sponsor_num"), F.col("rank").alias("sponsor_rank")
    )
    return left_lookup(df, sponsors, "kinship_patient_num", "__sponsor_num")


def with_companion_flag(df: DataFrame, companions: DataFrame) -> DataFrame:
    """Add ``has_companion``: whether any companion record names the patient.

    Records from any visit count; several records give true once and never add rows.
    """
    return exists_flag(df, companions, ["patient_num"], "has_companion")


def classified_visits(
    tables: Tables, codes: Codes = DEFAULT_CODES, companions: bool = True
) -> DataFrame:
    """``census_visits`` with sponsor_rank, has_companion and the six-way category.

    Without ``companions`` their table is not read and has_companion is left out.

    The companion flag is joined first: the visits are already partitioned by patient
    number after the patient join, so only the companion table moves. The sponsor
    lookup (by the sponsor's number) comes last.
    """
    visits = census_visits(tables, codes)
    if companions:
        visits = with_companion_flag(visits, tables.companions)
    visits = with_sponsor(visits, tables.patient)
    return visits.withColumn(
        "category",
        occupant_category("rank", "kinship_patient_num", "sponsor_rank", codes),
    )


def room_visit_counts(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Census counters per room before rooms are joined.

    One row per room_num with: ``headcount`` (visit rows), one count per category,
    ``companion`` (rows whose patient has a companion record). Each room row copy later
    multiplies these, as it multiplies census rows.
    """
    visits = classified_visits(tables, codes)
    counts = [F.count(F.lit(1)).alias("headcount")]
    counts += [F.count_if(F.col("category") == c).alias(c) for c in codes.categories]
    counts.append(F.count_if(F.col("has_companion")).alias("companion"))
    return visits.groupBy("room_num").agg(*counts)


def census_with_sponsor(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Every census row with the sponsoring patient's rank."""
    return with_sponsor(current_census(tables, codes), tables.patient)


def census_companion_flags(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Every census row, once, with whether the patient has any companion record."""
    return with_companion_flag(current_census(tables, codes), tables.companions).select(
        *CENSUS_COLUMNS, "has_companion"
    )


def patient_categories(patient: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Each patient row with sponsor_rank and its six-way category."""
    return with_sponsor(patient, patient).select(
        "patient_num",
        "sponsor_rank",
        occupant_category("rank", "kinship_patient_num", "sponsor_rank", codes).alias("category"),
    )


def witness_buildings(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Buildings with an open stay of a real patient who has a present admission.

    This is the report's looser emptiness test: the stay is matched to the patient and
    to any present admission by patient number alone (no serial match, no arrival).
    Semi joins keep it an existence test, so patients with many admissions and stays
    never multiply rows; rooms are reduced to distinct numbers before the room join.
    """
    patients = real_patients(tables.patient, codes).select("patient_num")
    admitted = present_admissions(tables.patient_in).select("patient_num")
    rooms = (
        open_stays(tables.stays)
        .where(F.col("patient_num") != codes.placeholder_patient)
        .select("patient_num", "room_num")
        .join(patients, "patient_num", "left_semi")
        .join(admitted, "patient_num", "left_semi")
        .select("room_num")
        .distinct()
    )
    located = room_locations(tables.room, tables.ward).select("room_num", "building_num")
    return rooms.join(located, "room_num").select("building_num").distinct()


def empty_buildings(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Building rows with no witness for the loose occupancy test."""
    return tables.building.select("building_num").join(
        witness_buildings(tables, codes), "building_num", "left_anti"
    )


def present_without_open_stay(tables: Tables) -> DataFrame:
    """Present admissions whose visit has no open room stay; repeated rows kept."""
    visit = ["patient_num", "arival_serial"]
    stays = open_stays(tables.stays).select(*visit)
    return present_admissions(tables.patient_in).join(stays, visit, "left_anti").select(*visit)


EXCLUSION_REASONS = (
    "placeholder_patient",
    "unknown_patient",
    "no_admission",
    "not_present",
    "no_arrival",
    "unknown_room",
    "no_ward",
    "no_building",
)


def census_exclusions(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Open stays that give no census row, with the first reason that applies.

    Each check is a lookup against one row per key (patient numbers are unique; the
    other tables are reduced to their keys first), so no lookup multiplies stays. Placeholder stays skip the lookups and are spread over
    partitions rather than sent to the one partition of patient 0.
    """
    visit = ["patient_num", "arival_serial"]
    stays = open_stays(tables.stays).select(*visit, "room_num")
    placeholder = F.col("patient_num") == codes.placeholder_patient

    # Patient numbers are unique, so this lookup cannot multiply stays.
    known = tables.patient.select(
        F.col("patient_num").alias("__p"), F.lit(True).alias("known_patient")
    )
    admissions = tables.patient_in.groupBy(*visit).agg(
        F.bool_or(F.coalesce(F.col("present_in") == 1, F.lit(False))).alias("any_present")
    )
    arrivals = tables.arrival.select(*visit).distinct().withColumn("has_arrival", F.lit(True))
    wards = tables.ward.select("f_w_code", "building_num")
    buildings = tables.building.select("building_num").distinct().withColumn(
        "has_building", F.lit(True)
    )
    room_status = (
        tables.room.select("room_num", "f_w_code")
        .join(wards.withColumn("has_ward", F.lit(True)), "f_w_code", "left")
        .join(buildings, "building_num", "left")
        .groupBy("room_num")
        .agg(
            F.bool_or(F.coalesce("has_ward", F.lit(False))).alias("has_ward"),
            F.bool_or(F.coalesce("has_building", F.lit(False))).alias("has_building"),
        )
        .withColumn("has_room", F.lit(True))
        .withColumnRenamed("room_num", "__room")
    )

    checked = left_lookup(stays, known, "patient_num", "__p", skip=placeholder)
    checked = checked.join(admissions, visit, "left").join(arrivals, visit, "left")
    checked = left_lookup(checked, room_status, "room_num", "__room")
    reason = (
        F.when(placeholder, F.lit("placeholder_patient"))
        .when(F.col("known_patient").isNull(), F.lit("unknown_patient"))
        .when(F.col("any_present").isNull(), F.lit("no_admission"))
        .when(~F.col("any_present"), F.lit("not_present"))
        .when(F.col("has_arrival").isNull(), F.lit("no_arrival"))
        .when(F.col("has_room").isNull(), F.lit("unknown_room"))
        .when(~F.col("has_ward"), F.lit("no_ward"))
        .when(~F.col("has_building"), F.lit("no_building"))
    )
    return checked.select(*visit, "room_num", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
