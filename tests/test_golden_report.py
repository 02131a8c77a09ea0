"""The report of the hand-built hospital, cell by cell and in order."""

from __future__ import annotations

import datetime as dt

from wardwatch.codes import BUILDING_LABELS, TOTAL_LABEL
from wardwatch.operators.census import current_census, empty_buildings
from wardwatch.operators.diagnostics import vanished_buildings
from wardwatch.operators.report import occupancy_report

from tests.fixtures import golden_rows, make_tables

LABEL = dict(BUILDING_LABELS)

# Expected rows: name, then the 25 figures in report order.
EXPECTED = [
    (LABEL[1], 16, 3, 0, 10, 3, 1, 0, 1, 0, 1, 0, 1, 0, 0, 1, 1, 0, 1, 1, 6, 2, 8, "%50", "%67", "%69", 1),
    (LABEL[2], 10, 0, 2, 8, 0, 0, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 1, 2, "%13", "%0", "%25", 2),
    (LABEL[3], 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, "%0", "%0", "%0", 3),
    ("Unknown", 46, 0, 0, 46, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0, 1, 0, 1, "%2", "%0", "%2", 4),
    (TOTAL_LABEL, 72, 3, 2, 64, 3, 1, 1, 2, 0, 1, 0, 1, 0, 0, 1, 2, 0, 1, 1, 8, 3, 11, "12%", "100%", "16%", 5),
]


def _report(spark, rows):
    return [tuple(r) for r in occupancy_report(make_tables(spark, rows)).orderBy("position").collect()]


def test_golden_report_cell_by_cell(spark):
    assert _report(spark, golden_rows()) == EXPECTED


def test_building_three_is_empty_and_four_vanishes(spark):
    tables = make_tables(spark, golden_rows())
    assert sorted(r[0] for r in empty_buildings(tables).collect()) == [3]
    assert sorted(r[0] for r in vanished_buildings(tables).collect()) == [4]
    assert current_census(tables).count() == 12


def test_repeated_arrival_doubles_counts(spark):
    rows = golden_rows()
    rows["arrival"] = rows["arrival"] + [(9, 1, dt.datetime(2024, 1, 1, 9, 0))]
    report = {r[0]: r for r in _report(spark, rows)}
    building2 = report[LABEL[2]]
    assert building2[8] == 2  # enlisted_general
    assert building2[23] == "%25"  # 2 of 8 working general beds


def test_empty_inputs_give_only_a_total_row(spark):
    rows = _report(spark, {})
    assert len(rows) == 1
    total = rows[0]
    assert total[0] == TOTAL_LABEL
    assert all(v is None for v in total[1:23])
    assert total[23:] == ("0%", "0%", "0%", 1)


def test_repeated_companion_rows_and_closed_stays_change_nothing(spark):
    rows = golden_rows()
    rows["association_in_room"] = rows["association_in_room"] * 3
    rows["patient_going_in_room"] = rows["patient_going_in_room"] + [
        (2, 1, 101, dt.datetime(2024, 1, 1), dt.date(2024, 1, 2), "10:00")
    ]
    assert _report(spark, rows) == EXPECTED


def test_total_row_equals_column_sums(spark):
    rows = _report(spark, golden_rows())
    details, total = rows[:-1], rows[-1]
    for i in range(1, 23):
        assert total[i] == sum(r[i] for r in details)


def test_standalone_total_row_agrees(spark):
    from wardwatch.operators.occupancy import building_summary
    from wardwatch.operators.report import detail_rows, total_row

    tables = make_tables(spark, golden_rows())
    standalone = total_row(detail_rows(building_summary(tables))).collect()
    assert [tuple(r) + (5,) for r in standalone] == [EXPECTED[-1]]
