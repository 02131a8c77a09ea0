"""The hospital at past instants: the report as of a time, and the peaks of each month.

Stays and visits keep their times, so what the census would have shown at an earlier instant
can be worked out: a stay that has ended since was open then, and a visit was present from
its admission until its discharge, whatever the flag says now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.codes import DEFAULT_CODES, Codes
from wardwatch.operators.capacity import bed_capacity
from wardwatch.operators.census import is_open, located_rooms, real_patients
from wardwatch.sources.tables import Tables

VISIT = ["patient_num", "arival_serial"]
_WHITE_SPACE = " \t\n\r\x0b\x0c"


def departed_at() -> Column:
    """When a stay with a departure date ended; NULL without a date.

    The time counts when it is a time of day written H:MM or HH:MM, with or without seconds
    and white space around it. Any other time, or none, means midnight.
    """
    date, time = F.col("going_out_date"), F.trim(F.col("going_out_time"), F.lit(_WHITE_SPACE))
    written = F.concat_ws(" ", date.cast("string"), time)
    read = F.try_to_timestamp(written, F.lit("yyyy-MM-dd H:mm[:ss]"))
    usual = time.rlike("^[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$")
    return F.when(date.isNotNull(), F.coalesce(F.when(usual, read), date.cast("timestamp")))


def visit_spans(tables: Tables) -> DataFrame:
    """When each visit was in the hospital: admitted_at, and discharged_at or NULL.

    Copies count once; visits without a readable admission, or discharged before it, were
    never there.
    """
    return (
        tables["admission_times"]
        .where("admitted_at IS NOT NULL AND (discharged_at IS NULL OR discharged_at > admitted_at)")
        .select(*VISIT, "admitted_at", "discharged_at")
        .distinct()
    )


def tables_as_of(tables: Tables, as_of: dt.datetime) -> Tables:
    """The tables as the census would have found them at ``as_of``.

    Later stays are left out, stays that ended later are open, and an admission is present
    if its visit was in the hospital. Patients, rooms and beds are as they are now.
    """
    instant = F.lit(as_of).cast("timestamp")
    still_there = F.col("__departed") > instant
    stays = tables.stays.where(F.col("going_in_time") <= instant).withColumn("__departed", departed_at())
    stays = stays.withColumns(
        {
            "going_out_date": F.when(~F.coalesce(still_there, F.lit(False)), F.col("going_out_date")),
            "going_out_time": F.when(~F.coalesce(still_there, F.lit(False)), F.col("going_out_time")),
        }
    ).drop("__departed")
    there = (
        visit_spans(tables)
        .where((F.col("admitted_at") <= instant) & (F.col("discharged_at").isNull() | (F.col("discharged_at") > instant)))
        .select(*VISIT, F.lit(1).alias("__there"))
        .distinct()
    )
    admissions = tables.patient_in.join(there, VISIT, "left").select(
        *VISIT, F.coalesce("__there", F.lit(0)).alias("present_in")
    )
    return tables.replaced(patient_going_in_room=stays, patient_in=admissions)


def occupied_spans(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """When each stay counted as an occupant: room_num, ``since`` and ``until`` (or NULL).

    One row per match of a stay with its admission, arrival and patient, as in the census.
    """
    stays = (
        tables.stays.where(F.col("patient_num") != codes.placeholder_patient)
        .where(F.col("going_out_date").isNotNull() | is_open())
        .select(*VISIT, "room_num", "going_in_time", departed_at().alias("departed"))
        .where("departed IS NULL OR departed > going_in_time")
    )
    # A visit whose spans overlap was there once at any instant, so its spans are merged.
    order = Window.partitionBy(*VISIT).orderBy("admitted_at", F.desc_nulls_first("discharged_at"))
    forever = F.lit("9999-12-31").cast("timestamp")
    end = F.coalesce("discharged_at", forever)
    before = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    visits = (
        visit_spans(tables)
        .select(*VISIT, F.greatest("admitted_at", before).alias("admitted_at"), end.alias("discharged_at"))
        .where("discharged_at > admitted_at")
    )
    since = F.greatest("going_in_time", "admitted_at")
    until = F.least("departed", "discharged_at")
    return (
        stays.join(visits, VISIT)
        .join(tables.patient_in.select(*VISIT), VISIT)
        .join(tables.arrival.select(*VISIT), VISIT)
        .join(real_patients(tables.patient, codes).select("patient_num"), "patient_num")
        .select("room_num", since.alias("since"), until.alias("until"))
        .where("since < until")
    )


def headcount_changes(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """By how much each building's headcount changed, and when.

    Changes are summed per room first, so the join to rooms moves one row per room and
    instant and a room with many stays is summed where its rows lie.
    """
    both = F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")),
    )
    per_room = (
        occupied_spans(tables, codes)
        .select("room_num", F.inline(both))
        .groupBy("room_num", "at")
        .agg(F.sum("change").alias("change"))
    )
    rooms = located_rooms(tables).select("room_num", "building_num")
    return (
        per_room.join(rooms, "room_num")
        .groupBy("building_num", "at")
        .agg(F.sum("change").alias("change"))
    )


def _months(tables: Tables) -> DataFrame:
    """Every building with every month from the first stay's to the last one's."""
    first = tables.stays.agg(F.min("going_in_time")).scalar()
    last = tables.stays.agg(F.max("going_in_time")).scalar()
    months = F.sequence(
        F.trunc(first, "month"), F.trunc(last, "month"), F.make_ym_interval(F.lit(0), F.lit(1))
    )
    return tables.building.select("building_num", F.explode(months).alias("month"))


def monthly_peak_occupancy(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """The highest headcount per building and month, when it was first reached, and the beds.

    The headcount is that of the census at each instant. It only changes when a stay begins
    or ends, so these instants and the month's first one are all that need looking at. They
    are swept hour by hour: each hour gives its total change and its highest point, and only
    these hourly rows are put in sequence per building.
    """
    months = _months(tables)
    # A change of nothing at the start of each month makes its opening headcount count.
    openings = months.select("building_num", F.col("month").cast("timestamp").alias("at"), F.lit(0).alias("change"))
    changes = (
        headcount_changes(tables, codes)
        .unionByName(openings)
        .groupBy("building_num", "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("hour", F.date_trunc("hour", "at"))
    )
    in_hour = Window.partitionBy("building_num", "hour").orderBy("at")
    # The earliest of equally high points: the greatest of (height, -time).
    point = F.struct(F.col("height"), (-F.unix_micros("at")).alias("earliness"))
    hours = (
        changes.withColumn("height", F.sum("change").over(in_hour))
        .groupBy("building_num", "hour")
        .agg(F.sum("change").alias("change"), F.max(point).alias("top"))
    )
    earlier = Window.partitionBy("building_num").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    height = F.coalesce(F.sum("change").over(earlier), F.lit(0)) + F.col("top.height")
    peaks = (
        hours.select(
            "building_num",
            F.trunc("hour", "month").alias("month"),
            F.struct(height.alias("height"), F.col("top.earliness")).alias("top"),
        )
        .groupBy("building_num", "month")
        .agg(F.max("top").alias("top"))
    )
    beds = bed_capacity(tables, codes).select(
        "building_num", (F.col("working_general") + F.col("working_care")).alias("working_beds")
    )
    return (
        months.join(peaks, ["building_num", "month"])
        .join(beds, "building_num")
        .select(
            "building_num",
            "month",
            F.col("top.height").cast("long").alias("peak"),
            F.timestamp_micros(-F.col("top.earliness")).alias("peak_at"),
            "working_beds",
        )
    )
