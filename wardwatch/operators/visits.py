"""Indicators per visit: lengths of stay, bed turnover, readmissions and ward transfers.

A visit is one admission of a patient, however many rooms it passes through. Copied rows
count once, and the placeholder patient, who stands for many people, is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardwatch.codes import DEFAULT_CODES, Codes
from wardwatch.operators.capacity import bed_capacity
from wardwatch.sources.tables import Tables

VISIT = ["patient_num", "arival_serial"]
NO_VISIT = -1
DAY_MICROS = 86_400_000_000


def visit_times(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Admission and discharge time of each identified patient's visit."""
    return (
        tables["admission_times"]
        .where(F.col("patient_num") != codes.placeholder_patient)
        .dropDuplicates(["arival_serial"])
    )


def discharged_visits(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Ended visits with the building of their last stay (NULL where it cannot be found).

    A visit discharged before its admission is left out.
    """
    ended = visit_times(tables, codes).where("discharged_at >= admitted_at")
    last = (
        tables.stays.where(F.col("patient_num") != codes.placeholder_patient)
        .groupBy(*VISIT)
        .agg(F.max(F.struct("going_in_time", "room_num")).alias("last"))
        .select(*VISIT, "last.room_num")
    )
    rooms = tables.room.dropDuplicates(["room_num"]).select("room_num", "f_w_code")
    wards = tables.ward.select("f_w_code", "building_num")
    return (
        ended.join(last, VISIT, "left").join(rooms, "room_num", "left").join(wards, "f_w_code", "left")
    ).select(*VISIT, "admitted_at", "discharged_at", "building_num")


def readmissions_by_month(
    tables: Tables, days: int = 30, codes: Codes = DEFAULT_CODES
) -> DataFrame:
    """Discharges per month and building, and how many were followed by a readmission.

    A discharge counts as readmitted when the patient's next admission at or after it, of
    another visit, comes within ``days`` times 24 hours.
    """
    discharges = discharged_visits(tables, codes)
    events = discharges.select(*VISIT, F.col("discharged_at").alias("at"), F.lit(False).alias("admission")).union(
        visit_times(tables, codes).where("admitted_at IS NOT NULL").select(*VISIT, "admitted_at", F.lit(True))
    )
    # Read from the last event to the first, the next admission is a running minimum.
    latest_first = Window.partitionBy("patient_num").orderBy(F.desc("micros"))
    from_now = latest_first.rangeBetween(Window.unboundedPreceding, 0)
    after_now = latest_first.rangeBetween(Window.unboundedPreceding, -1)

    def coming(serial: Column, window: WindowSpec) -> Column:
        return F.min(F.when(F.col("admission"), F.struct("micros", serial.alias("serial")))).over(window)

    own = F.col("arival_serial")
    # A visit that ended as it began finds itself first. Of the next admissions at one instant,
    # the smallest and the greatest serial are both its own only if there is no other.
    first, last = coming(own, from_now), coming(-own, from_now)
    other = F.when(
        (first["serial"] != own) | (last["serial"] != -own), first["micros"]
    ).otherwise(coming(own, after_now)["micros"])
    following = (
        events.withColumn("micros", F.unix_micros("at"))
        .withColumn("next", other)
        .where("NOT admission")
        .select(*VISIT, F.coalesce(F.col("next") - F.col("micros") <= days * DAY_MICROS, F.lit(False)).alias("again"))
    )
    return (
        discharges.join(following, VISIT)
        .groupBy(F.trunc("discharged_at", "month").alias("month"), "building_num")
        .agg(F.count("*").alias("discharges"), F.count_if("again").alias("readmitted"))
        .withColumn("rate", F.col("readmitted") / F.col("discharges"))
    )


def ward_transfers(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Moves between wards within visits: their number, and the visits that made them."""
    stays = (
        tables.stays.where(
            (F.col("patient_num") != codes.placeholder_patient) & (F.col("arival_serial") != NO_VISIT)
        )
        .select(*VISIT, "room_num", "going_in_time")
        .distinct()
    )
    rooms = tables.room.dropDuplicates(["room_num"]).select("room_num", "f_w_code")
    order = Window.partitionBy(*VISIT).orderBy("going_in_time", "room_num")
    moves = (
        stays.join(rooms, "room_num", "left")
        .select(
            *VISIT,
            F.col("f_w_code").alias("from_ward"),
            F.lead("f_w_code").over(order).alias("to_ward"),
            F.lead("room_num").over(order).alias("next_room"),
        )
        .where("next_room IS NOT NULL AND NOT from_ward <=> to_ward")
    )
    return (
        moves.groupBy("from_ward", "to_ward", *VISIT)
        .agg(F.count("*").alias("moves"))
        .groupBy("from_ward", "to_ward")
        .agg(F.sum("moves").alias("moves"), F.count("*").alias("visits"))
    )


def bed_turnover_by_month(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Patients discharged per current working bed, per building and month.

    Turnover is NULL for a building without working beds.
    """
    monthly = (
        discharged_visits(tables, codes)
        .groupBy("building_num", F.trunc("discharged_at", "month").alias("month"))
        .agg(F.count("*").alias("discharges"))
    )
    beds = bed_capacity(tables, codes).select(
        "building_num", (F.col("working_general") + F.col("working_care")).alias("working_beds")
    )
    return monthly.join(beds, "building_num").select(
        "building_num",
        "month",
        "discharges",
        "working_beds",
        F.try_divide(F.col("discharges").cast("double"), "working_beds").alias("turnover"),
    )


def average_length_of_stay_by_month(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Mean time from admission to discharge (hours), per building and month of discharge.

    Whole microseconds are summed, so the mean is exact up to one division.
    """
    length = F.unix_micros("discharged_at") - F.unix_micros("admitted_at")
    return (
        discharged_visits(tables, codes)
        .groupBy("building_num", F.trunc("discharged_at", "month").alias("month"))
        .agg(F.count("*").alias("visits"), F.sum(length).alias("total"))
        .select(
            "building_num", "month", "visits", (F.col("total") / F.col("visits") / 3.6e9).alias("mean_hours")
        )
    )
