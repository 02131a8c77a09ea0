"""A small hand-built hospital whose report was worked out by hand.

Seventeen patients, five buildings. Each patient has one arrival, one admission and one
open stay with serial 1 and the present flag set, except where noted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from wardwatch.schemas import TABLE_SCHEMAS
from wardwatch.sources.tables import Tables

ROOMS = [
    # room_num, f_w_code, room_type, room_case, bed_count
    (101, 10, 1, 0, 10),
    (102, 10, 2, 0, 3),
    (103, 10, 1, 1, 3),
    (104, 10, 2, 1, None),
    (105, 10, 3, 0, 5),
    (201, 20, 1, 0, 8),
    (202, 20, 2, 1, 2),
    (301, 30, 1, 0, 6),
    (401, 40, 1, 0, 7),
    (501, 50, 1, 0, 46),
]

PATIENTS = [
    # patient_num, rank, kinship_patient_num, room_num, exception
    (0, 1, None, 101, None),  # placeholder number, never counted
    (1, 3, None, 101, None),  # officer with two companion records (counts once)
    (2, 12, None, 101, None),  # enlisted
    (3, 20, 1, 101, None),  # officer's family
    (4, 20, 2, 102, None),  # enlisted family in care, with a companion
    (5, 20, None, 101, None),  # civilian
    (6, 29, None, 101, None),  # worker, left out of the per-type rate
    (7, 20, 999, 101, None),  # sponsor missing: no category
    (8, 22, None, 105, None),  # officer in a room of another type: no category
    (9, 23, None, 201, None),  # 1 of 8 beds: the rounding tie
    (10, 1, None, 202, None),  # stored room, building without care beds in service
    (11, 1, None, 401, "serial2"),  # stay serial 2: building 4 vanishes
    (12, 1, None, 301, "date"),  # closed by date alone
    (13, 1, None, 301, "absent"),  # not present
    (14, 20, None, 501, None),  # building 0 has no name
    (15, 1, None, 301, "time"),  # closed by time alone
    (16, 21, None, 101, None),  # uncategorised rank
]


def golden_rows() -> dict[str, list[tuple]]:
    t0 = dt.datetime(2024, 1, 1, 8, 0, 0)
    arrival, patient_in, stays, patient = [], [], [], []
    for num, rank, kin, room, exc in PATIENTS:
        patient.append((num, rank, kin))
        arrival.append((num, 1, t0))
        patient_in.append((num, 1, 0 if exc == "absent" else 1))
        stays.append(
            (
                num,
                2 if exc == "serial2" else 1,
                room,
                t0,
                dt.date(2024, 1, 1) if exc == "date" else None,
                "12:00" if exc == "time" else None,
            )
        )
    return {
        "building": [(b,) for b in (0, 1, 2, 3, 4)],
        "ward": [(10, 1, "w10"), (20, 2, "w20"), (30, 3, "w30"), (40, 4, "w40"), (50, 0, "w50")],
        "room": ROOMS,
        "patient": patient,
        "arrival": arrival,
        "patient_in": patient_in,
        "patient_going_in_room": stays,
        "association_in_room": [(1, 1, "A"), (1, 1, "B"), (4, 1, "C")],
    }


def make_tables(spark: SparkSession, rows: dict[str, list[tuple]]) -> Tables:
    frames = {
        name: spark.createDataFrame(rows.get(name, []), TABLE_SCHEMAS[name])
        for name in TABLE_SCHEMAS
    }
    return Tables(spark, frames=frames)
