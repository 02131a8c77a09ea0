"""Moves out of full rooms, headcount forecasts and the account review."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from wardwatch.operators import forecast, past, relief
from wardwatch.operators.access import account_review
from wardwatch.operators.census import current_census
from wardwatch.operators.occupancy import building_headcount
from wardwatch.plans import diagnostics
from wardwatch.sources.tables import Tables
from pyspark.sql import functions as F

from tests.fixtures import make_tables


def check_moves(tables: Tables) -> int:
    """Check a plan against rooms and occupants counted one by one; the number of moves."""
    occupants = defaultdict(set)
    for r in current_census(tables).collect():
        occupants[r.room_num].add((r.patient_num, r.arival_serial))
    building = {w.f_w_code: w.building_num for w in tables.ward.collect()}
    known = {b.building_num for b in tables.building.collect()}
    rooms = {
        r.room_num: (building[r.f_w_code], r.room_type, max(r.bed_count or 0, 0) if r.room_case == 0 else 0)
        for r in tables.room.collect()
        if building.get(r.f_w_code) in known
    }
    moves = diagnostics.relieve_full_rooms(tables.spark, tables).collect()
    given_up, received, stuck = defaultdict(list), Counter(), Counter()
    for m in moves:
        assert (m.patient_num, m.arival_serial) in occupants[m.from_room_num]
        given_up[m.from_room_num].append((m.move, m.patient_num, m.arival_serial))
        if m.to_room_num is None:
            stuck[rooms[m.from_room_num][:2]] += 1
        else:
            assert rooms[m.to_room_num][:2] == rooms[m.from_room_num][:2]
            received[m.to_room_num] += 1
    for room, (_, _, places) in rooms.items():
        gone = given_up.pop(room, [])
        assert len(gone) == max(len(occupants[room]) - places, 0)
        assert sorted(m for m, _, _ in gone) == list(range(1, len(gone) + 1))
        assert len({(patient, serial) for _, patient, serial in gone}) == len(gone)
        free = max(places - len(occupants[room]), 0)
        assert received[room] <= free
        assert received[room] == free or not stuck[rooms[room][:2]]
    assert not given_up
    return len(moves)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_moves_fill_free_beds_and_never_more(spark, data_root, dataset):
    assert check_moves(Tables(spark, os.path.join(data_root, dataset))) > 0


@pytest.mark.parametrize("seed", range(3))
def test_moves_when_rooms_are_numbered_in_slices(spark, monkeypatch, seed):
    monkeypatch.setattr(relief, "SLICE_ROWS", 4)
    rng = random.Random(seed)
    beds = [None, -3, 0, 1, 2, 9, 30]
    rooms = [(n, rng.choice([1, 2, 3]), rng.choice([1, None]), rng.choice([0, 0, 0, 1]), rng.choice(beds)) for n in range(12)]
    start = dt.datetime(2024, 1, 1)
    visits = [(p, s) for p in range(1, 40) for s in (1, 2)]
    stays = [(p, s, rng.choice([0, 0, 0, rng.randrange(12)]), start, None, None) for p, s in visits]
    tables = make_tables(
        spark,
        {
            "building": [(1,), (2,)],
            "ward": [(1, 1, "a"), (2, 1, "b"), (3, 2, "c")],
            "room": rooms + rooms[:2],
            "patient": [(p, 1, None) for p in range(1, 40)],
            "arrival": [(p, s, start) for p, s in visits],
            "patient_in": [(p, s, 1) for p, s in visits],
            "patient_going_in_room": stays + stays[:5],
        },
    )
    assert check_moves(tables) > 0


def test_midnight_headcounts_equal_the_census_of_that_instant(spark, data_root):
    tables = Tables(spark, os.path.join(data_root, "odd"))
    counts = forecast.midnight_headcounts(tables).where("building_num = 1").orderBy("date").collect()
    for row in (counts[200], counts[-1]):
        then = building_headcount(past.tables_as_of(tables, dt.datetime.combine(row.date, dt.time())))
        assert then.where(F.col("building_num") == 1).first().headcount == row.headcount


def test_forecasts_beat_the_week_before(spark, data_root):
    rows = forecast.occupancy_forecast(Tables(spark, os.path.join(data_root, "sf0.01"))).collect()
    counts = {(r.building_num, r.forecast_date): r.headcount for r in rows}
    assert len(counts) == len(rows) and all(r.forecast is not None and r.forecast >= 0 for r in rows)
    last = max(d for (_, d), n in counts.items() if n is not None)
    assert max(d for _, d in counts) == last + dt.timedelta(days=7)
    week = dt.timedelta(days=7)
    judged = [r for r in rows if r.headcount is not None and (r.building_num, r.forecast_date - week) in counts]
    error = sum(abs(r.headcount - r.forecast) for r in judged)
    assert error < 0.9 * sum(abs(r.headcount - counts[r.building_num, r.forecast_date - week]) for r in judged)


def test_forecasts_rest_on_headcounts_a_week_old(spark):
    rng = random.Random(3)
    first = dt.date(2024, 1, 1)
    rows = [(b, first + dt.timedelta(days=d), rng.randrange(30) + d // 9) for b in (1, 2) for d in range(120)]

    def forecasts(rows):
        frame = spark.createDataFrame(rows, "building_num long, date date, headcount long")
        return {(r.building_num, r.date): r.forecast for r in forecast.week_ahead_forecast(frame).collect()}

    change = first + dt.timedelta(days=90)
    before = forecasts(rows)
    after = forecasts([(b, d, None if d >= change else n) for b, d, n in rows])
    known = [k for k in before if k[1] < change + dt.timedelta(days=7)]
    assert all(before[k] == after[k] for k in known) and before != after
    # A lasting climb is followed: after 100 days of one more a day, nothing is left to err about.
    climb = forecasts([(1, first + dt.timedelta(days=d), d) for d in range(120)])
    assert climb[1, first + dt.timedelta(days=110)] == pytest.approx(110)


def test_account_review_of_unused_and_empty_accounts(spark):
    # Names and credentials are made up for the test.
    users = [("ann", "one", 1001), ("Ann", "one", 7), ("bob", "", 1005), ("cy", "", None), ("cy", None, 7)]
    tables = make_tables(spark, {"users": users})
    got = {r.user_name: tuple(r)[1:] for r in account_review(tables.requests, tables.users).collect()}
    assert got == {
        "ann": (1, True, 0, 0, None, True, True),
        "Ann": (1, False, 0, 0, None, False, True),
        "bob": (1, True, 0, 0, None, True, False),
        "cy": (2, False, 0, 0, None, False, False),
    }


def test_plans_of_an_empty_hospital_are_empty(spark):
    empty = make_tables(spark, {})
    assert diagnostics.relieve_full_rooms(spark, empty).count() == 0
    assert forecast.occupancy_forecast(empty).count() == 0
