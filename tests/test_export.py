"""Export of the report in each format, read back unchanged."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from wardwatch.plans.report import (
    conform_columns,
    export_occupancy_report,
    occupancy_report,
    report_display_headers,
)

from tests.compare import rows_of_spark


@pytest.mark.parametrize("fmt", ["parquet", "CSV", "Json"])
def test_round_trip(spark, data_root, scratch, fmt):
    source = os.path.join(data_root, "sf0.001")
    at = dt.datetime(2024, 3, 5, 7, 8, 9)
    back = export_occupancy_report(spark, source, f"{scratch}/out", fmt, "Bed report", at)
    report = occupancy_report(spark, source)
    assert back.columns == report.columns + ["title", "generated_minute", "generated_second"]
    got = sorted(rows_of_spark(back), key=lambda r: r[report.columns.index("position")])
    want = sorted(rows_of_spark(report), key=lambda r: r[report.columns.index("position")])
    assert [r[: len(report.columns)] for r in got] == want
    assert {r[-3:] for r in got} == {("Bed report", "2024-03-05 07:08", "2024-03-05 07:08:09")}


def test_csv_has_one_header_line_in_utf8(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    export_occupancy_report(spark, source, f"{scratch}/csv", "csv", "تقرير")
    files = [f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")]
    text = open(f"{scratch}/csv/{files[0]}", encoding="utf-8").read().splitlines()
    assert text[0].startswith("building_name,capacity_total")
    assert sum(1 for line in text if line.startswith("building_name")) == 1
    assert any("تقرير" in line for line in text[1:])


def test_unknown_format_writes_nothing(spark, data_root, scratch):
    with pytest.raises(ValueError):
        export_occupancy_report(spark, os.path.join(data_root, "sf0.001"), f"{scratch}/x", "html")
    assert not os.path.exists(f"{scratch}/x")


@pytest.mark.parametrize("title", ["two\nlines", "", " padded "])
def test_csv_title_comes_back_unchanged(spark, data_root, scratch, title):
    source = os.path.join(data_root, "sf0.001")
    back = export_occupancy_report(spark, source, f"{scratch}/out", "csv", title).collect()
    assert len(back) == occupancy_report(spark, source).count()
    assert {r["title"] for r in back} == {title}


def test_format_names_are_exact(spark, data_root, scratch):
    with pytest.raises(ValueError):
        export_occupancy_report(spark, os.path.join(data_root, "sf0.001"), f"{scratch}/x", " csv ")


def test_display_headers_rename_every_column_and_keep_the_rows(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    plain, shown = occupancy_report(spark, source), report_display_headers(spark, source)
    assert len(set(shown.columns)) == len(plain.columns)
    assert rows_of_spark(shown) == rows_of_spark(plain)


def test_conformed_rows_have_the_report_layout(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    rows = conform_columns(spark, source)
    assert rows.columns == [*occupancy_report(spark, source).columns[:-1], "headcount"]
    assert rows.where("building_name IS NOT NULL OR rate_total IS NOT NULL").isEmpty()
