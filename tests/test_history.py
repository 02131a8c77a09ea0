"""Series and estimates without a fixed result, checked against brute force."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

from wardwatch.operators.history import length_of_stay_percentiles
from wardwatch.operators.sponsors import sponsor_chain_roots
from wardwatch.operators.visits import readmissions_by_month
from wardwatch.plans import census, history

from tests.compare import duckdb_connection
from tests.fixtures import golden_rows, make_tables

BRUTE_DAILY_CENSUS = """
WITH q AS (
    SELECT s.*, w.building_num FROM patient_going_in_room s
    JOIN room r ON r.room_num = s.room_num
    JOIN ward w ON w.f_w_code = r.f_w_code
    JOIN building b ON b.building_num = w.building_num
    WHERE s.patient_num <> 0
      AND EXISTS (SELECT 1 FROM patient p WHERE p.patient_num = s.patient_num)
      AND EXISTS (SELECT 1 FROM patient_in i WHERE i.patient_num = s.patient_num
                  AND i.arival_serial = s.arival_serial)
      AND EXISTS (SELECT 1 FROM arrival a WHERE a.patient_num = s.patient_num
                  AND a.arival_serial = s.arival_serial)
      AND (s.going_out_date IS NOT NULL
           OR ((s.going_out_time IS NULL OR s.going_out_time = '')
               AND EXISTS (SELECT 1 FROM patient_in i WHERE i.patient_num = s.patient_num
                           AND i.arival_serial = s.arival_serial AND i.present_in = 1)))
),
spans AS (
    SELECT building_num, CAST(going_in_time AS DATE) + 1 AS first_day, going_out_date AS last_in
    FROM q
    WHERE going_out_date IS NULL OR going_out_date >= CAST(going_in_time AS DATE) + 1
),
bound AS (
    SELECT max(greatest(CAST(going_in_time AS DATE) + 1, going_out_date)) AS last_day
    FROM patient_going_in_room
)
SELECT building_num, CAST(d AS DATE) AS day, count(*) AS n
FROM spans, bound,
     LATERAL unnest(generate_series(first_day, COALESCE(last_in, last_day), INTERVAL 1 DAY)) t(d)
GROUP BY ALL
"""


def test_daily_census_matches_day_by_day_count(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {
        (r.building_num, r.census_date): r.occupied
        for r in history.daily_census_history(spark, folder).collect()
    }
    brute = defaultdict(int)
    for b, day, n in duckdb_connection(folder).execute(BRUTE_DAILY_CENSUS).fetchall():
        brute[(b, day)] = n
    assert all(got.get(k) == v for k, v in brute.items())
    assert all(v == brute.get(k, 0) for k, v in got.items())
    # Every building has one row per day, without gaps, from the first day to the last.
    assert len({b for b, _ in got}) == 13
    assert len(got) == 13 * len({day for _, day in got})
    per_building = defaultdict(list)
    for b, day in got:
        per_building[b].append(day)
    for days in per_building.values():
        days.sort()
        assert (days[-1] - days[0]).days + 1 == len(days)


def test_stay_length_quantiles_are_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = defaultdict(list)
    sql = """
        SELECT w.building_num,
               (epoch(CAST(s.going_out_date AS TIMESTAMP)
                      + to_seconds(CAST(split_part(trim(s.going_out_time), ':', 1) AS BIGINT) * 3600
                                   + CAST(split_part(trim(s.going_out_time), ':', 2) AS BIGINT) * 60
                                   + COALESCE(TRY_CAST(NULLIF(split_part(trim(s.going_out_time), ':', 3), '') AS BIGINT), 0)))
                - epoch(s.going_in_time)) / 3600.0 AS hours
        FROM patient_going_in_room s
        JOIN room r ON r.room_num = s.room_num
        JOIN ward w ON w.f_w_code = r.f_w_code
        JOIN building b ON b.building_num = w.building_num
        WHERE s.going_out_date IS NOT NULL
          AND regexp_full_match(s.going_out_time, '\\s*[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?\\s*')
    """
    for b, hours in duckdb_connection(folder).execute(sql).fetchall():
        if hours is not None and hours >= 0:
            exact[b].append(hours)
    rows = history.length_of_stay_percentiles(spark, folder).collect()
    assert {r.building_num for r in rows} == set(exact)
    for r in rows:
        values = sorted(exact[r.building_num])
        assert r.stays == len(values)
        for q, estimate in ((0.5, r.median_hours), (0.9, r.p90_hours)):
            below = sum(1 for v in values if v < estimate) / len(values)
            at_most = sum(1 for v in values if v <= estimate) / len(values)
            assert below - 0.02 <= q <= at_most + 0.02


def test_ended_stays_without_a_length_are_counted(spark):
    t0, day = dt.datetime(2024, 3, 1, 9), dt.date(2024, 3, 1)
    ends = [(day, "12:00"), (day, None), (None, "12:00"), (day, "8:00"), (day, "noon"), (None, ""), (None, None)]
    stays = [(1, i, 101, t0, *end) for i, end in enumerate(ends)] + [(1, 9, 301, t0, day, "x")]
    tables = make_tables(spark, golden_rows() | {"patient_going_in_room": stays})
    got = {r.building_num: tuple(r)[1:] for r in length_of_stay_percentiles(tables).collect()}
    assert got == {1: (1, 3.0, 3.0, 4), 3: (0, None, None, 1)}


def test_distinct_census_patients_within_tolerance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = dict(
        duckdb_connection(folder)
        .execute(
            "WITH "
            + __import__("wardwatch.plans.census_sql", fromlist=["x"]).CENSUS_CTE
            + " SELECT building_num, count(DISTINCT patient_num) FROM census GROUP BY 1"
        )
        .fetchall()
    )
    got = {r.building_num: r.distinct_patients for r in census.approx_distinct_census_patients(spark, folder).collect()}
    assert set(got) == set(exact)
    for b, n in exact.items():
        assert abs(got[b] - n) <= max(2, 0.05 * n)


def test_sponsor_chains(spark):
    patients = [
        (1, 20, 2), (2, 20, 3), (3, 1, None),  # 1 -> 2 -> 3, a root
        (4, 20, 5), (5, 20, 4),  # a two-patient loop
        (6, 20, 999),  # sponsor missing
        (7, 20, -1),  # sponsor number -1
        (8, 20, 8),  # own sponsor
        (9, 20, 10), (10, 20, 11), (11, 20, 10),  # chain into a loop
        (12, 3, None),  # no sponsor: no row
        (13, 1, 0), (0, 20, None),  # sponsor is the placeholder patient
    ]
    df = spark.createDataFrame(patients, "patient_num long, rank int, kinship_patient_num long")
    got = {r.patient_num: (r.root_patient_num, r.hops, r.outcome) for r in sponsor_chain_roots(df).collect()}
    assert got == {
        1: (3, 2, "root"),
        2: (3, 1, "root"),
        4: (4, 2, "cycle"),
        5: (5, 2, "cycle"),
        6: (6, 1, "missing"),
        7: (7, 1, "missing"),
        8: (8, 1, "cycle"),
        9: (10, 3, "cycle"),
        10: (10, 2, "cycle"),
        11: (11, 2, "cycle"),
        13: (0, 1, "root"),
    }


def test_arrivals_count_copies_once(spark, scratch):
    rows = [(5, 1, dt.datetime(2024, 1, 1, 9)), (5, 1, dt.datetime(2024, 1, 1, 9)),
            (0, 2, dt.datetime(2024, 1, 1, 10)), (0, 3, dt.datetime(2024, 1, 1, 11)),
            (5, 4, dt.datetime(2024, 1, 2, 1))]
    from wardwatch.operators.history import arrivals_by_day

    df = spark.createDataFrame(rows, "patient_num long, arival_serial long, arival_time timestamp")
    got = sorted(tuple(r) for r in arrivals_by_day(df).collect())
    assert got == [(dt.date(2024, 1, 1), 3, 1, 2), (dt.date(2024, 1, 2), 1, 1, 0)]


def test_readmissions_with_equal_instants(spark):
    rng = random.Random(2)
    t0 = dt.datetime(2024, 3, 1)
    visits = []
    for serial in range(60):
        begin = rng.randrange(40)
        visits.append((rng.randrange(1, 6), serial, begin, begin + rng.choice([0, 0, 1, 5])))
    rows = [(p, s, t0 + dt.timedelta(days=a), t0 + dt.timedelta(days=b)) for p, s, a, b in visits]
    tables = make_tables(spark, {"admission_times": rows + rows[:9]})
    for days in (1, 3):
        got = readmissions_by_month(tables, days).agg({"discharges": "sum", "readmitted": "sum"}).first()
        again = [
            any(q == p and s != other and b <= a2 <= b + days for q, other, a2, _ in visits) for p, s, _, b in visits
        ]
        assert sorted(got) == sorted((len(visits), sum(again)))
