"""Peaks, repaired stays, infection tracing, bed-count spans and link checks on small tables."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from wardwatch.operators import access, past, tracing
from wardwatch.operators.occupancy import building_headcount, occupancy_cube
from wardwatch.operators.running import running
from wardwatch.plans import bed_returns, diagnostics, history
from wardwatch.schemas import TABLE_SCHEMAS
from wardwatch.sources.tables import Tables

from tests.fixtures import golden_rows, make_tables
from pyspark.sql import functions as F

T0 = dt.datetime(2024, 3, 1)


def hours(n: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=n)


def test_running_figures_continue_over_slices(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), hours(rng.randrange(200)), i, rng.choice([None, 1, 2, 7])) for i in range(120)]
    df = spark.createDataFrame(rows, "k string, at timestamp, id long, v long")
    for how, merge in (("sum", sum), ("max", max), ("min", min)):
        for before in (False, True):
            for backwards in (False, True):
                got = running(df, ["k"], ["at", "id"], F.col("v"), "r", how, before, backwards)
                for k, at, i, _, r in got.collect():
                    seen = [
                        v for k2, at2, i2, v in rows
                        if k2 == k and v is not None and (i2 != i or not before)
                        and ((at2, i2) >= (at, i) if backwards else (at2, i2) <= (at, i))
                    ]
                    assert (r or None) == (merge(seen) if seen else None)


def test_peak_equals_the_census_of_its_instant(spark, data_root):
    tables = Tables(spark, os.path.join(data_root, "odd"))
    peaks = past.monthly_peak_occupancy(tables).where("peak > 0").orderBy("month", "building_num").collect()
    for row in peaks[:: len(peaks) // 4]:
        then = building_headcount(past.tables_as_of(tables, row.peak_at))
        assert then.where(F.col("building_num") == row.building_num).first().headcount == row.peak


def _exposed(stays, source):
    """First exposures by looking at every patient and every instant, in order of time."""
    since = {source: min(s[3] for s in stays if s[0] == source)}
    where = {}
    for t in sorted({s[3] for s in stays}):
        while True:
            inside = {(r, p) for p, _, r, start, end in stays if start <= t and (end is None or t < end)}
            new = {
                (p, r) for r, p in inside if p not in since
                and any(q in since and since[q] <= t and r2 == r for r2, q in inside)
            }
            if not new:
                break
            for p, r in new:
                since[p], where[p] = t, r
    return {p: (since[p], where[p]) for p in where}


@pytest.mark.parametrize("seed", range(4))
def test_tracing_matches_instant_by_instant_search(spark, seed):
    rng = random.Random(seed)
    stays = []
    for patient in range(1, 25):
        t = rng.randrange(60)
        for visit in range(rng.randint(1, 3)):
            length = rng.choice([0, 1, 3, 8, 30])
            end = None if rng.random() < 0.05 else hours(t + length)
            stays.append((patient, visit, rng.choice([1, 1, 2, 3, 4, 5, 6]), hours(t), end))
            if end is None:
                break
            t += length + rng.choice([0, 0, 5, 20])
    timeline = spark.createDataFrame(
        stays, "patient_num long, arival_serial long, room_num long, going_in_time timestamp, left_at timestamp"
    )
    room = spark.createDataFrame([(r,) for r in (1, 1, 2, 3, 4, 5, 6)], "room_num long")
    got = tracing.infection_tracing(timeline, room, source=1).collect()
    expected = _exposed(stays, 1)
    assert {r.patient_num: (r.exposed_at, r.room_num) for r in got} == expected
    for r in got:
        assert r.exposed_by == 1 or expected[r.exposed_by][0] < r.exposed_at
        assert any(
            p == r.exposed_by and room_num == r.room_num and start <= r.exposed_at and (end is None or r.exposed_at < end)
            for p, _, room_num, start, end in stays
        )
    until = hours(40)
    before = tracing.infection_tracing(timeline, room, source=1, until=until).collect()
    assert {r.patient_num for r in before} == {p for p, (at, _) in expected.items() if at <= until}


def test_tracing_starts_from_the_first_patient_of_the_emergency_room(spark):
    day = dt.date(2024, 3, 2)
    stays = [
        (4, 1, 900001, hours(5), day, "6:00"),
        (3, 2, 900001, hours(5), day, " 7:30 "),
        (5, 3, 900001, hours(32), None, None),  # the room was empty when this one came
        (0, 4, 900001, hours(6), None, None),
    ]
    tables = make_tables(spark, {"patient_going_in_room": stays, "room": [(900001, 1, 1, 0, 5)]})
    assert [tuple(r) for r in history.infection_tracing(spark, tables).collect()] == [(4, hours(5), 900001, 3)]
    empty = make_tables(spark, {})
    assert history.infection_tracing(spark, empty).count() == 0
    assert past.monthly_peak_occupancy(empty).count() == 0


def test_late_bed_returns_split_spans_and_replays_change_nothing(spark, scratch):
    def merge(*returns):
        rows = [(i, 7, hours(h), beds, None, None, None) for i, h, beds in returns]
        frame = spark.createDataFrame(rows, TABLE_SCHEMAS["bed_returns"])
        spans = bed_returns.bed_return_history(
            spark, Tables(spark, frames={"bed_returns": frame}), f"{scratch}/history"
        )
        return [(r.valid_from, r.valid_to, r.beds) for r in spans.orderBy("valid_from").collect()]

    first = ((1, 0, "10"), (2, 50, "10"), (3, 90, "n/a"))
    assert merge(*first) == [(hours(0), hours(90), 10), (hours(90), None, None)]
    late = [(hours(0), hours(20), 10), (hours(20), hours(50), 12), (hours(50), hours(90), 10), (hours(90), None, None)]
    assert merge((4, 20, "12")) == late
    assert merge(*first) == late
    assert merge((5, 20, "10"), (0, 90, "8")) == [(hours(0), hours(90), 10), (hours(90), None, None)]


def test_refusals_are_counted_since_the_last_accepted_attempt(spark):
    # User names and outcomes are made up for the test.
    outcomes = ["BAD_CREDENTIAL", "MISSING_INPUT", "GROUP_DENIED", "UNDETERMINED", "OK", "OK",
                "BAD_CREDENTIAL", "BAD_CREDENTIAL", "OK", "UNKNOWN_USER"]
    rows = [(i, hours(20 * (i // 2)), "ann", o) for i, o in enumerate(outcomes)]
    rows += [(50 + i, hours(i), "ann ", "BAD_CREDENTIAL") for i in range(5)] + [(99, hours(9), None, "OK")]
    audit = spark.createDataFrame(rows, "attempt_id long, received_at timestamp, user_name string, outcome string")
    assert [tuple(r) for r in access.accepted_after_refusals(audit).collect()] == [(4, "ann", hours(40), 3, hours(0))]
    assert access.accepted_after_refusals(audit, 2).count() == 2


def test_dangling_rows_are_set_aside(spark, scratch):
    rows = golden_rows()
    rows["ward"] = rows["ward"] + [(60, 77, "lost"), (70, None, "none")]
    tables = make_tables(spark, rows)
    audit = diagnostics.source_link_audit(spark, tables, f"{scratch}/set-aside")
    got = {(r.table_name, r.link): (r.row_count, r.missing, r.dangling) for r in audit.collect()}
    assert len(got) == 14 and got["ward", "building_num"] == (7, 1, 1)
    assert got["patient", "kinship_patient_num"] == (17, 14, 1) and got["room", "f_w_code"] == (10, 0, 0)
    lost = spark.read.parquet(f"{scratch}/set-aside/table_name=ward/link=building_num").collect()
    assert [tuple(r) for r in lost] == [(60, 77, "lost")]


def test_cube_of_an_empty_hospital_has_a_grand_total(spark):
    assert [tuple(r) for r in occupancy_cube(make_tables(spark, {})).collect()] == [("", None, None, None, 0, 0, 0)]


def test_tracing_goes_on_over_new_year_in_a_room_that_is_never_empty(spark):
    def day(n):
        return dt.datetime(2022, 12, 1) + dt.timedelta(days=n)

    stays = [(i, 1, 1, day(20 * i), day(20 * i + 25)) for i in range(40)]
    stays += [(50, 1, 2, day(0), None), (7, 2, 2, day(400), day(401)), (51, 1, 1, day(900), None)]
    timeline = spark.createDataFrame(
        stays, "patient_num long, arival_serial long, room_num long, going_in_time timestamp, left_at timestamp"
    )
    room = spark.createDataFrame([(1,), (2,)], "room_num long")
    got = {r.patient_num: (r.exposed_at, r.room_num, r.exposed_by) for r in tracing.infection_tracing(timeline, room, 0).collect()}
    assert got == {i: (day(20 * i), 1, i - 1) for i in range(1, 40)} | {50: (day(400), 2, 7)}


def test_tracing_moves_the_stays_only_when_they_are_dealt(spark, monkeypatch):
    # The infection passes through a chain of rooms, one patient and one round at a time.
    stays = [(i, r, r, hours(10 * r + 5 * (r > i)), hours(10 * r + 8)) for i in range(6) for r in (i, i + 1)]
    timeline = spark.createDataFrame(
        stays, "patient_num long, arival_serial long, room_num long, going_in_time timestamp, left_at timestamp"
    )
    room = spark.range(7).withColumnRenamed("id", "room_num")
    plans = []
    write = tracing._add_earlier

    def watched(known, found, step):
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return write(known, found, step)

    monkeypatch.setattr(tracing, "_add_earlier", watched)
    assert tracing.infection_tracing(timeline, room, 0).count() == 5
    assert len(plans) > 10 and not any("Exchange" in p for p in plans[1:])
