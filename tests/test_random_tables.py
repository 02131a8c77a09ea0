"""Jobs against their expected-result SQL on small random hospitals with odd rows.

Every table is generated within the promises the jobs rely on (unique building, ward
and patient numbers; rows sharing a room number, a visit serial or an attempt id are
copies) and otherwise freely: NULL codes, unknown wards and buildings, placeholder
patients, sponsor loops, repeated rows.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wardwatch.plans import census, census_sql, diagnostics, occupancy, occupancy_sql, report
from wardwatch.schemas import TABLE_SCHEMAS

from tests.compare import diff, duckdb_connection

T0 = dt.datetime(2024, 3, 1, 9, 30)

JOBS = {
    "current_census": (census.current_census, census_sql.CURRENT_CENSUS_SQL),
    "census_exclusions": (census.census_exclusions, census_sql.CENSUS_EXCLUSIONS_SQL),
    "empty_buildings": (census.empty_buildings, census_sql.EMPTY_BUILDINGS_SQL),
    "patient_category": (census.patient_category, census_sql.PATIENT_CATEGORY_SQL),
    "building_summary": (occupancy.building_summary, occupancy_sql.BUILDING_SUMMARY_SQL),
    "room_occupancy": (occupancy.room_occupancy, occupancy_sql.ROOM_OCCUPANCY_SQL),
    "ward_occupancy": (occupancy.ward_occupancy, occupancy_sql.WARD_OCCUPANCY_SQL),
    "vanished_buildings": (diagnostics.vanished_buildings, occupancy_sql.VANISHED_BUILDINGS_SQL),
    "occupancy_report": (report.occupancy_report, occupancy_sql.OCCUPANCY_REPORT_SQL),
}


@st.composite
def hospitals(draw):
    def maybe(values):
        return st.one_of(st.none(), st.sampled_from(values))

    buildings = draw(st.sets(st.integers(0, 5), max_size=5))
    wards = [
        (code, draw(maybe([0, 1, 2, 3, 4, 5, 99])), f"w{code}")
        for code in draw(st.sets(st.integers(10, 15), max_size=6))
    ]
    rooms = []
    for num in draw(st.sets(st.integers(100, 107), max_size=8)):
        row = (num, draw(maybe([10, 11, 12, 13, 14, 15, 16])), draw(maybe([0, 1, 2, 3])),
               draw(maybe([0, 1, 2])), draw(maybe([0, 1, 2, 5])))
        rooms += [row] * draw(st.integers(1, 2))
    patients = [
        (p, draw(maybe([1, 12, 20, 20, 21, 22, 23, 29])), draw(maybe([-1, 0, 1, 2, 3, 4, 9])))
        for p in draw(st.sets(st.integers(0, 8), max_size=9))
    ]
    visits = [(s, draw(st.integers(0, 9))) for s in range(1, draw(st.integers(0, 12)) + 1)]
    arrival, patient_in = [], []
    for serial, p in visits:
        if draw(st.booleans()) or draw(st.booleans()):
            arrival += [(p, serial, T0)] * draw(st.integers(1, 2))
        if draw(st.booleans()) or draw(st.booleans()):
            patient_in += [(p, serial, draw(maybe([0, 1, 1, 2])))] * draw(st.integers(1, 2))
    stays = []
    for _ in range(draw(st.integers(0, 14))):
        serial, p = draw(st.sampled_from(visits)) if visits else (1, 0)
        if draw(st.integers(0, 5)) == 0:
            serial = -1
        ending = draw(st.sampled_from(["open", "open", "empty", "spaces", "date", "time"]))
        date = dt.date(2024, 3, 2) if ending == "date" else None
        time = {"empty": "", "spaces": "  ", "time": "10:00"}.get(ending)
        stays.append((p, serial, draw(st.integers(100, 108)), T0, date, time))
    companions = [(p, None, "c") for p in draw(st.lists(st.integers(0, 9), max_size=4))]
    return {
        "building": [(b,) for b in buildings],
        "ward": wards,
        "room": rooms,
        "patient": patients,
        "arrival": arrival,
        "patient_in": patient_in,
        "patient_going_in_room": stays,
        "association_in_room": companions,
    }


def _write(spark, rows, folder):
    for name in TABLE_SCHEMAS:
        spark.createDataFrame(rows.get(name, []), TABLE_SCHEMAS[name]).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(hospitals())
def test_jobs_match_sql_on_random_hospitals(spark, scratch, hospital):
    folder = os.path.join(scratch, uuid.uuid4().hex)
    _write(spark, hospital, folder)
    con = duckdb_connection(folder)
    for name, (job, sql) in JOBS.items():
        problem = diff(job(spark, folder), con, sql)
        assert problem is None, (name, problem, hospital)
