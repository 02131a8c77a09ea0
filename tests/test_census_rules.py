"""Census rules on small hand-built rows, one rule per case."""

from __future__ import annotations

import datetime as dt

from wardwatch.operators.census import census_exclusions, current_census, empty_buildings
from wardwatch.operators.occupancy import building_headcount, occupancy_by_category

from tests.fixtures import make_tables

T0 = dt.datetime(2024, 1, 1, 8, 0)


def _rows(stays, patient_in=None, rooms=None, wards=None):
    """Patients 1-9 (rank 3), each with arrival and present admission of serial 1."""
    return {
        "building": [(1,), (2,)],
        "ward": wards or [(10, 1, "w"), (20, 2, "w"), (30, 99, "w"), (40, None, "w")],
        "room": rooms or [(101, 10, 1, 0, 4), (102, 10, None, 0, 2), (103, 30, 1, 0, 1),
                          (104, 40, 1, 0, 1), (105, None, 1, 0, 1), (201, 20, 2, 0, 3)],
        "patient": [(p, 3, None) for p in range(0, 10)],
        "arrival": [(p, 1, T0) for p in range(0, 10)],
        "patient_in": patient_in or [(p, 1, 1) for p in range(0, 10)],
        "patient_going_in_room": [
            (p, 1, room, T0, date, time) for p, room, date, time in stays
        ],
    }


def _census(spark, rows):
    return sorted((r.patient_num, r.room_num) for r in current_census(make_tables(spark, rows)).collect())


def test_open_means_no_date_and_no_time_or_an_empty_time(spark):
    stays = [(1, 101, None, None), (2, 101, None, ""), (3, 101, None, "  "),
             (4, 101, dt.date(2024, 1, 2), None), (5, 101, None, "10:00")]
    assert _census(spark, _rows(stays)) == [(1, 101), (2, 101)]


def test_present_flag_must_be_one(spark):
    stays = [(1, 101, None, None), (2, 101, None, None), (3, 101, None, None)]
    admissions = [(1, 1, 1), (2, 1, 2), (3, 1, None)] + [(p, 1, 1) for p in range(4, 10)]
    assert _census(spark, _rows(stays, patient_in=admissions)) == [(1, 101)]


def test_rooms_need_a_ward_and_an_existing_building(spark):
    stays = [(1, 101, None, None), (2, 103, None, None), (3, 104, None, None),
             (4, 105, None, None), (5, 999, None, None), (0, 101, None, None)]
    rows = _rows(stays)
    assert _census(spark, rows) == [(1, 101)]
    reasons = sorted(
        (r.patient_num, r.reason) for r in census_exclusions(make_tables(spark, rows)).collect()
    )
    assert reasons == [(0, "placeholder_patient"), (2, "no_building"), (3, "no_building"),
                       (4, "no_ward"), (5, "unknown_room")]


def test_other_room_types_count_in_headcount_only(spark):
    rows = _rows([(1, 101, None, None), (2, 102, None, None), (3, 201, None, None)])
    tables = make_tables(spark, rows)
    heads = dict(building_headcount(tables).collect())
    assert heads == {1: 2, 2: 1}
    counters = {r.building_num: r for r in occupancy_by_category(tables).collect()}
    assert counters[1].officer_general == 1 and counters[1].officer_care == 0
    assert counters[2].officer_care == 1


def test_repeated_room_rows_double_census_rows(spark):
    rooms = [(101, 10, 1, 0, 4), (101, 10, 1, 0, 4), (201, 20, 2, 0, 3)]
    rows = _rows([(1, 101, None, None), (2, 201, None, None)], rooms=rooms)
    assert _census(spark, rows) == [(1, 101), (1, 101), (2, 201)]


def test_emptiness_ignores_the_serial_and_the_arrival(spark):
    rows = _rows([(1, 201, None, None)])
    rows["patient_going_in_room"] = [(1, 7, 201, T0, None, None)]
    tables = make_tables(spark, rows)
    assert current_census(tables).count() == 0
    assert sorted(r[0] for r in empty_buildings(tables).collect()) == [1]


def test_ward_display_names_are_tidied(spark):
    from wardwatch.operators.occupancy import census_by_ward_name

    wards = [(10, 1, "\t Ward  A \n"), (20, 2, "جناح   ب")]
    rows = _rows([(1, 101, None, None), (2, 102, None, None), (3, 201, None, None)], wards=wards)
    got = {r.f_w_code: tuple(r)[1:] for r in census_by_ward_name(make_tables(spark, rows)).collect()}
    assert got == {10: (1, "Ward A", 2, 1, 0), 20: (2, "جناح ب", 1, 0, 1)}
