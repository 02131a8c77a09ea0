"""Declared schemas of the source tables.

Column names and types follow the source system (``arival_serial`` is its spelling).
Every column is nullable; keys are BIGINT.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, TS, D = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "building": _schema(("building_num", L)),
    "ward": _schema(("f_w_code", L), ("building_num", L), ("ward_name", S)),
    "room": _schema(
        ("room_num", L), ("f_w_code", L), ("room_type", I), ("room_case", I), ("bed_count", L)
    ),
    "patient": _schema(("patient_num", L), ("rank", I), ("kinship_patient_num", L)),
    "arrival": _schema(("patient_num", L), ("arival_serial", L), ("arival_time", TS)),
    "patient_in": _schema(("patient_num", L), ("arival_serial", L), ("present_in", I)),
    "admission_times": _schema(
        ("patient_num", L), ("arival_serial", L), ("admitted_at", TS), ("discharged_at", TS)
    ),
    "patient_going_in_room": _schema(
        ("patient_num", L),
        ("arival_serial", L),
        ("room_num", L),
        ("going_in_time", TS),
        ("going_out_date", D),
        ("going_out_time", S),
    ),
    "association_in_room": _schema(
        ("patient_num", L), ("arival_serial", L), ("companion_name", S)
    ),
    "users": _schema(("user_name", S), ("credential", S), ("group_code", I)),
    "requests": _schema(("attempt_id", L), ("received_at", TS), ("body", S)),
    "bed_returns": _schema(
        ("return_id", L),
        ("f_w_code", L),
        ("reported_at", TS),
        ("beds_text", S),
        ("beds_decimal", T.DecimalType(12, 3)),
        ("beds_double", T.DoubleType()),
        ("shift_counts", T.ArrayType(L, True)),
    ),
}

# The tables the census and the audit are made from; admission times serve only indicators.
TABLE_NAMES: tuple[str, ...] = tuple(n for n in TABLE_SCHEMAS if n != "admission_times")

# Output schema of the occupancy report (detail rows and total row).
REPORT_COUNTERS: tuple[str, ...] = (
    "stored_general",
    "stored_care",
    "working_general",
    "working_care",
    "officer_general",
    "officer_care",
    "enlisted_general",
    "enlisted_care",
    "worker_general",
    "worker_care",
    "officer_family_general",
    "officer_family_care",
    "enlisted_family_general",
    "enlisted_family_care",
    "civilian_general",
    "civilian_care",
    "companion_general",
    "companion_care",
)
REPORT_COLUMNS: tuple[str, ...] = (
    "building_name",
    "capacity_total",
    *REPORT_COUNTERS,
    "occupied_general",
    "occupied_care",
    "occupied_total",
    "rate_general",
    "rate_care",
    "rate_total",
)
