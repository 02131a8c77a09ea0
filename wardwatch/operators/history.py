"""Time series over stays and visits: discharges, arrivals, stay lengths, daily census.

All of these group by day and building. Stays are counted per room first, and only
those per-room figures are joined to rooms, so the join moves one row per (room, day)
instead of one per stay, and a hot room is absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.codes import DEFAULT_CODES, Codes
from wardwatch.operators.census import is_open, located_rooms, real_patients
from wardwatch.sources.tables import Tables

# Written forms of a departure time after trimming: H:MM or HH:MM, optionally with
# seconds. Out-of-range or other text does not parse.
_DEPARTURE_FORMAT = "yyyy-MM-dd H:mm[:ss]"


def departure_time(date_col: str = "going_out_date", time_col: str = "going_out_time") -> Column:
    """The departure instant from the date and a readable time, else NULL."""
    text = F.concat_ws(" ", F.col(date_col).cast("string"), F.trim(F.col(time_col)))
    return F.when(
        F.col(date_col).isNotNull() & F.col(time_col).isNotNull(),
        F.try_to_timestamp(text, F.lit(_DEPARTURE_FORMAT)),
    )


def discharges_by_day(tables: Tables) -> DataFrame:
    """Ended stays (a departure date) per departure date and building.

    Each stay row joined to every located room row counts once; the time plays no part.
    """
    per_room = (
        tables.stays.where(F.col("going_out_date").isNotNull())
        .groupBy("going_out_date", "room_num")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rooms = located_rooms(tables).select("room_num", "building_num")
    return (
        per_room.join(rooms, "room_num")
        .groupBy("going_out_date", "building_num")
        .agg(F.sum("n").cast("long").alias("discharges"))
    )


def arrivals_by_day(arrival: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Visits per calendar day, identified patients and placeholder visits apart.

    Repeated rows count once: rows are first reduced to distinct (day, serial, patient),
    which spreads the placeholder patient's visits over the shuffle by serial. Rows that
    share a visit serial are copies, so after that step each serial is one row and only
    the identified-patient count needs a distinct aggregate.
    """
    placeholder = F.col("patient_num") == codes.placeholder_patient
    visits = arrival.select(
        F.to_date("arival_time").alias("arrival_date"), "arival_serial", "patient_num"
    ).distinct()
    return visits.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_distinct(F.when(~placeholder, F.col("patient_num"))).alias("identified_patients"),
        F.count_if(placeholder).alias("placeholder_arrivals"),
    )


def length_of_stay_percentiles(tables: Tables, accuracy_k: int = 400) -> DataFrame:
    """Median and 90th percentile of room-stay length (hours) per building.

    A stay is measured when it has a departure date and a readable departure time and
    does not end before it began; ``unmeasured`` counts the other ended stays. Lengths are sketched per room (KLL quantile sketches,
    merged map-side), room sketches are merged per building, and quantiles are read
    from the merged sketch; rank error is about 1% at the default ``accuracy_k``.
    """
    ended = tables.stays.where(~is_open()).select("room_num", stay_hours().alias("hours"))
    measured = F.when(F.col("hours") >= 0, F.col("hours"))
    per_room = (
        ended.withColumn("hours", measured)
        .groupBy("room_num")
        .agg(
            F.kll_sketch_agg_double("hours", accuracy_k).alias("sketch"),
            F.count_if(F.col("hours").isNull()).alias("unmeasured"),
        )
    )
    rooms = located_rooms(tables).select("room_num", "building_num")
    merged = (
        per_room.join(rooms, "room_num")
        .groupBy("building_num")
        .agg(
            F.kll_merge_agg_double("sketch").alias("sketch"), F.sum("unmeasured").alias("unmeasured")
        )
    )
    stays = F.kll_sketch_get_n_double("sketch").cast("long")

    def quantile(rank: float) -> Column:
        return F.when(stays > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(rank)))

    return merged.select(
        "building_num",
        stays.alias("stays"),
        quantile(0.5).alias("median_hours"),
        quantile(0.9).alias("p90_hours"),
        "unmeasured",
    )


def daily_census_history(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Census at midnight for every building and every day of the data, zeros included.

    A stay of a real patient whose visit has an admission and an arrival occupies a bed
    at midnight of day D when it began before D and had not ended before D. A stay still
    open counts only while its admission is flagged present, as in the census. A closed
    stay with no departure date cannot be placed and is left out. Counts are stay rows per
    located room row, as in the census.

    Each stay contributes +1 on its first day and -1 on the day after its last; deltas
    are summed per (room, day), joined to rooms and summed per (building, day), and a
    running sum per building gives the series, one row per day and building.
    """
    visit = ["patient_num", "arival_serial"]
    present = F.max(F.coalesce(F.col("present_in") == 1, F.lit(False))).alias("present")
    admitted = tables.patient_in.groupBy(*visit).agg(present)
    arrived = tables.arrival.select(*visit)
    patients = real_patients(tables.patient, codes).select("patient_num")
    placed = (
        tables.stays.where(F.col("going_out_date").isNotNull() | is_open())
        .where(F.col("patient_num") != codes.placeholder_patient)
        .join(patients, "patient_num", "left_semi")
        .join(arrived, visit, "left_semi")
        .join(admitted, visit)
        .where(F.col("going_out_date").isNotNull() | F.col("present"))
    )
    first_day = F.date_add(F.to_date("going_in_time"), 1)
    after_last = F.date_add(F.col("going_out_date"), 1)
    spans = placed.select("room_num", first_day.alias("first_day"), after_last.alias("end_day")).where(
        F.col("end_day").isNull() | (F.col("end_day") > F.col("first_day"))
    )
    # Both deltas of a stay come from one row, so the stay joins run once.
    events = F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(1).alias("d")),
        F.struct(F.col("end_day").alias("day"), F.lit(-1).alias("d")),
    )
    per_room = (
        spans.select("room_num", F.explode(events).alias("e"))
        .where(F.col("e.day").isNotNull())
        .groupBy("room_num", F.col("e.day").alias("census_date"))
        .agg(F.sum("e.d").alias("d"))
    )
    rooms = located_rooms(tables).select("room_num", "building_num")
    changes = (
        per_room.join(rooms, "room_num").groupBy("building_num", "census_date").agg(F.sum("d").alias("d"))
    )
    first = tables.stays.agg(F.min(first_day)).scalar()
    last = tables.stays.agg(F.max(F.greatest(first_day, "going_out_date"))).scalar()
    days = tables.building.select(
        "building_num", F.explode(F.sequence(first, last)).alias("census_date")
    )
    so_far = Window.partitionBy("building_num").orderBy("census_date")
    return days.join(changes, ["building_num", "census_date"], "left").select(
        "building_num",
        "census_date",
        F.coalesce(F.sum("d").over(so_far), F.lit(0)).cast("long").alias("occupied"),
    )


def stay_hours() -> Column:
    """Length of a stay in hours, from going_in_time to its readable departure.

    Computed from whole microseconds, so sub-second arrival times are not truncated.
    """
    ended = departure_time()
    micros = F.unix_micros(ended) - F.unix_micros(F.col("going_in_time"))
    return micros / F.lit(3_600_000_000.0)
