"""Forecasts of each building's midnight headcount, a week ahead.

Headcounts hover around a level for months and sometimes climb or fall for weeks, so no
single rule is best throughout. Several simple rules forecast every date, and each date takes
the rule that was nearest over all buildings in the latest four weeks known by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.codes import DEFAULT_CODES, Codes
from wardwatch.operators.past import headcount_changes
from wardwatch.sources.tables import Tables

DAYS_AHEAD = 7
# Dates before the first forecast, so that every rule has something to go by.
DAYS_OF_HISTORY = 56
JUDGED_DAYS = 28


def midnight_headcounts(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Each building's headcount at 00:00 of every date from the first stay's to the last one's.

    Changes are summed per date before they are put in sequence, so a sequence has one row
    per date whatever the number of stays.
    """
    first = F.to_date(tables.stays.agg(F.min("going_in_time")).scalar())
    last = F.to_date(tables.stays.agg(F.max("going_in_time")).scalar())
    dates = tables.building.select("building_num").distinct().withColumn(
        "date", F.explode(F.sequence(first, last))
    )
    # A change counts from the first midnight that does not lie before it.
    midnight = F.to_date(F.col("at") + F.expr("INTERVAL '1' DAY") - F.expr("INTERVAL '0.000001' SECOND"))
    changes = (
        headcount_changes(tables, codes)
        .groupBy("building_num", midnight.alias("date"))
        .agg(F.sum("change").alias("change"))
    )
    until_then = Window.partitionBy("building_num").orderBy("date")
    return dates.join(changes, ["building_num", "date"], "left").select(
        "building_num", "date", F.coalesce(F.sum("change").over(until_then), F.lit(0)).alias("headcount")
    )


def _known(days: int, skipped: int = 0) -> Column:
    """Mean headcount of ``days`` dates, the latest one known when forecasting or an earlier one."""
    latest = -DAYS_AHEAD - skipped
    order = Window.partitionBy("building_num").orderBy("date")
    return F.avg("headcount").over(order.rowsBetween(latest - days + 1, latest))


def week_ahead_forecast(headcounts: DataFrame) -> DataFrame:
    """Add ``forecast`` to the ``headcount`` of each ``building_num`` and ``date``.

    Expects every building to have every date, with NULL for headcounts still to come. A
    forecast rests on headcounts of dates at least ``DAYS_AHEAD`` days earlier alone. It is
    NULL for the first days, when there are none.
    """
    # The middle of the latest week lies three days before its end.
    climb = (_known(7) - _known(7, skipped=7)) * ((DAYS_AHEAD + 3) / 7)
    rules = {
        "__latest": _known(1),
        "__week": _known(7),
        "__month": _known(28),
        "__season": _known(56),
        "__trend": F.greatest(_known(7) + F.coalesce(climb, F.lit(0.0)), F.lit(0.0)),
    }
    same_date = Window.partitionBy("date")
    judged = (
        Window.partitionBy("building_num")
        .orderBy("date")
        .rowsBetween(-DAYS_AHEAD - JUDGED_DAYS + 1, -DAYS_AHEAD)
    )
    errors = {f"{r}_error": F.sum(F.abs(F.col("headcount") - F.col(r))).over(same_date) for r in rules}
    choices = [
        F.struct(F.coalesce(F.sum(f"{r}_error").over(judged), F.lit(0.0)), F.lit(i), F.col(r).alias("forecast"))
        for i, r in enumerate(rules)
    ]
    return (
        headcounts.withColumns(rules)
        .withColumns(errors)
        .withColumn("forecast", F.array_min(F.array(*choices))["forecast"])
        .select(*headcounts.columns, "forecast")
    )


def occupancy_forecast(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Forecast and actual midnight headcounts, from ``DAYS_OF_HISTORY`` days after the first stay.

    The last ``DAYS_AHEAD`` dates lie after the last stay; their ``headcount`` is NULL.
    """
    known = midnight_headcounts(tables, codes)
    first = F.to_date(tables.stays.agg(F.min("going_in_time")).scalar())
    last = F.to_date(tables.stays.agg(F.max("going_in_time")).scalar())
    coming = tables.building.select("building_num").distinct().select(
        "building_num",
        F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, DAYS_AHEAD))).alias("date"),
        F.lit(None).cast("long").alias("headcount"),
    )
    return (
        week_ahead_forecast(known.unionByName(coming))
        .where(F.col("date") >= F.date_add(first, DAYS_OF_HISTORY))
        .select("building_num", F.col("date").alias("forecast_date"), "forecast", "headcount")
    )
