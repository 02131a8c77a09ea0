"""The bed-occupancy report: detail rows per building, a total row, order and export.

Detail rows come from ``building_summary`` (at most one row per building), so every
step after it works on a table bounded by the building dimension. Detail rows and the
total row come out of one aggregation over the summary (``report_rows``), so the census
behind it runs once, and the total row exists even when there are no detail rows. Row
numbers come from one window over those bounded rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch.codes import DEFAULT_CODES, Codes
from wardwatch.functions.labels import building_label, label_position
from wardwatch.functions.rates import percent_half_even, suffix_percent
from wardwatch.operators.occupancy import (
    building_summary,
    counter_columns as counter_names,
    with_building_rate,
    with_occupied_beds,
    with_type_rates,
)
from wardwatch.schemas import REPORT_COLUMNS, REPORT_COUNTERS
from wardwatch.sources.tables import Tables

NUMERIC_REPORT_COLUMNS = (
    "capacity_total",
    *REPORT_COUNTERS,
    "occupied_general",
    "occupied_care",
    "occupied_total",
)


def report_layout() -> list[tuple[str, T.DataType]]:
    """The report's columns in order, with their types: text for names and rates, else counts."""
    text = [c for c in REPORT_COLUMNS if c not in NUMERIC_REPORT_COLUMNS]
    return [(c, T.StringType() if c in text else T.LongType()) for c in REPORT_COLUMNS]


def building_labels(building: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Each building row with its display name, or the unknown label."""
    return building.select("building_num", building_label("building_num", codes).alias("building_name"))


def detail_rows(summary: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Summary rows with name, occupied beds and the two kinds of detail-row rates."""
    rated = with_building_rate(with_type_rates(with_occupied_beds(summary, codes), codes))
    return rated.withColumn("building_name", building_label("building_num", codes))


def _total_rates() -> dict[str, F.Column]:
    og, oc, ot = F.col("occupied_general"), F.col("occupied_care"), F.col("occupied_total")
    wg, wc = F.col("working_general"), F.col("working_care")
    return {
        "rate_general": suffix_percent(percent_half_even(og, wg)),
        "rate_care": suffix_percent(percent_half_even(oc, wc)),
        "rate_total": suffix_percent(percent_half_even(ot, wg + wc)),
    }


def report_rows(summary: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Detail rows and the total row from a single aggregation over the summary.

    Every summary row is emitted twice, once keyed by its building and once keyed as the
    total, and one grouping sums both. The summary is therefore computed once however
    the optimizer prunes columns, and the total row always exists: a single seed row
    with no values joins the total group, so with no detail rows the sums are NULL.

    Detail rows round their rates half up on exact ratios (workers left out of the type
    rates, the headcount over all working beds for the building rate). The total row
    rounds occupied over working beds half to even, workers and companions included.
    Columns: ``__is_total`` (0 or 1), ``building_num`` and the report columns.
    """
    carried = ["stored_general", "stored_care", "working_general", "working_care",
               *counter_names(codes), "headcount"]
    spark = summary.sparkSession
    real = summary.select("building_num", *carried, F.lit(False).alias("__seed"))
    seed = spark.range(1).select(
        F.lit(None).cast("long").alias("building_num"),
        *[F.lit(None).cast("long").alias(c) for c in carried],
        F.lit(True).alias("__seed"),
    )
    keyed = F.array(
        F.struct(F.lit(0).alias("__is_total"), F.col("building_num"), F.col("__seed"), *carried),
        F.struct(
            F.lit(1).alias("__is_total"),
            F.lit(None).cast("long").alias("building_num"),
            F.col("__seed"),
            *carried,
        ),
    )
    grouped = (
        real.unionByName(seed)
        .select(F.explode(keyed).alias("r"))
        .select("r.*")
        .where((F.col("__is_total") == 1) | ~F.col("__seed"))
        .groupBy("__is_total", "building_num")
        .agg(*[F.sum(c).cast("long").alias(c) for c in carried])
    )
    detail = detail_rows(grouped, codes)
    is_total = F.col("__is_total") == 1
    totals = _total_rates()
    return detail.withColumns(
        {
            "building_name": F.when(is_total, F.lit(codes.total_label)).otherwise(
                F.col("building_name")
            ),
            **{k: F.when(is_total, v).otherwise(F.col(k)) for k, v in totals.items()},
        }
    ).select("__is_total", "building_num", *REPORT_COLUMNS)


def total_row(details: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """The labelled total over detail rows: column sums and overall rates.

    Sums are NULL when there are no detail rows; a rate is '0%' when its denominator is
    0 or NULL.
    """
    sums = details.agg(*[F.sum(c).cast("long").alias(c) for c in NUMERIC_REPORT_COLUMNS])
    return sums.withColumns(_total_rates()).select(
        F.lit(codes.total_label).alias("building_name"),
        *NUMERIC_REPORT_COLUMNS,
        "rate_general",
        "rate_care",
        "rate_total",
    )


def order_key(codes: Codes = DEFAULT_CODES) -> list:
    """Named hospitals in label-list order, then the rest by building number."""
    return [
        F.asc_nulls_last(label_position("building_name", codes)),
        F.asc_nulls_last("building_num"),
    ]


def ordered_buildings(summary: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """building_num, building_name and 1-based position of each detail row.

    The window has no partition key: it runs over the report's detail rows, at most one
    per building, which the building dimension bounds.
    """
    named = summary.select("building_num", building_label("building_num", codes).alias("building_name"))
    position = F.row_number().over(Window.orderBy(*order_key(codes))).cast("long")
    return named.withColumn("position", position)


def numbered_by_building(summary: DataFrame) -> DataFrame:
    """Detail rows numbered by ascending building number, NULL last (bounded window)."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("building_num"))).cast("long")
    return summary.select("building_num").withColumn("position", position)


def assemble_report(summary: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Detail rows in report order, then the total row; ``position`` numbers them.

    The window has no partition key: it runs over at most one row per building plus the
    total, which the building dimension bounds.
    """
    position = F.row_number().over(
        Window.orderBy(F.asc("__is_total"), *order_key(codes))
    ).cast("long")
    return (
        report_rows(summary, codes)
        .withColumn("position", position)
        .select(*REPORT_COLUMNS, "position")
    )


def occupancy_report(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """The 26-column bed-occupancy report with a position column, total row last."""
    return assemble_report(building_summary(tables, codes), codes)


def report_total_row(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """The report's total row alone."""
    rows = report_rows(building_summary(tables, codes), codes)
    return rows.where(F.col("__is_total") == 1).select(*REPORT_COLUMNS)


# Readable export headers: measure over room type, flattened into one name per column.
DISPLAY_HEADERS = {
    "building_name": "Hospital",
    "capacity_total": "Bed capacity",
    "stored_general": "Stored beds - general",
    "stored_care": "Stored beds - care",
    "working_general": "Working beds - general",
    "working_care": "Working beds - care",
    "officer_general": "Officers - general",
    "officer_care": "Officers - care",
    "enlisted_general": "Other ranks - general",
    "enlisted_care": "Other ranks - care",
    "worker_general": "Civilian workers - general",
    "worker_care": "Civilian workers - care",
    "officer_family_general": "Officers' families - general",
    "officer_family_care": "Officers' families - care",
    "enlisted_family_general": "Other ranks' families - general",
    "enlisted_family_care": "Other ranks' families - care",
    "civilian_general": "Civilians - general",
    "civilian_care": "Civilians - care",
    "companion_general": "Companions - general",
    "companion_care": "Companions - care",
    "occupied_general": "Occupied beds - general",
    "occupied_care": "Occupied beds - care",
    "occupied_total": "Occupied beds - total",
    "rate_general": "Occupancy rate - general",
    "rate_care": "Occupancy rate - care",
    "rate_total": "Occupancy rate - total",
    "position": "Row",
}


def with_display_headers(report: DataFrame, headers: dict[str, str] | None = None) -> DataFrame:
    """Rename report columns to display headers; columns without one keep their name."""
    mapping = headers or DISPLAY_HEADERS
    return report.withColumnsRenamed({k: v for k, v in mapping.items() if k in report.columns})
