"""The bed-occupancy report, its parts and its export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardwatch.operators import report as rep
from wardwatch.operators import shape
from wardwatch.operators.export import export_report, normalise_format, read_export
from wardwatch.operators.occupancy import building_summary
from wardwatch.operators.past import tables_as_of
from wardwatch.plans.common import tables_of
from wardwatch.session import work_folder

DEFAULT_TITLE = "Bed occupancy by building"


def occupancy_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail rows per building in report order, then the total row, numbered."""
    return rep.occupancy_report(tables_of(spark, source_dir))


def occupancy_report_as_of(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = dt.datetime(2026, 1, 1)
) -> DataFrame:
    """The report as it would have been at ``as_of``, with today's rooms and beds."""
    return rep.occupancy_report(tables_as_of(tables_of(spark, source_dir), as_of))


def report_total_row(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.report_total_row(tables_of(spark, source_dir))


def report_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.ordered_buildings(building_summary(tables_of(spark, source_dir)))


def building_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.building_labels(tables_of(spark, source_dir).building)


def buildings_by_number(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.numbered_by_building(building_summary(tables_of(spark, source_dir)))


def report_display_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report with readable display headers, ready for export."""
    return rep.with_display_headers(occupancy_report(spark, source_dir))


def export_occupancy_report(
    spark: SparkSession,
    source_dir: str,
    path: str | None = None,
    fmt: str = "parquet",
    title: str = DEFAULT_TITLE,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Write the report with title and generation time; return the folder read back.

    ``path`` defaults to a new folder below the session's checkpoint folder. An unknown
    format raises ``ValueError`` before anything is written.
    """
    name = normalise_format(fmt)
    target = path or work_folder(spark, f"occupancy-report-{name}")
    schema = export_report(occupancy_report(spark, source_dir), target, name, title, at)
    return read_export(spark, target, name, schema)


def conform_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The building summary in the report's column layout, its own extra columns last.

    Report columns that the summary lacks are NULL.
    """
    summary = building_summary(tables_of(spark, source_dir))
    return shape.conform_columns(summary, rep.report_layout(), drop=("building_num",))
