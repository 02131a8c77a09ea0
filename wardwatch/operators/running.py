"""Running sums, maxima and minima over ordered events, a slice of time at a time.

An ordinary running window puts all rows of a key into one task, and some keys here hold a
large share of the rows: a shared account, the emergency room, a whole ward. So the events
are cut into time slices. Each slice is summed up in one row; a window over those few rows
carries the figure from slice to slice; and the rows of a slice continue from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _add(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


_MERGES = {"sum": (F.sum, _add), "max": (F.max, F.greatest), "min": (F.min, F.least)}


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: Column,
    name: str,
    how: str = "sum",
    before: bool = False,
    backwards: bool = False,
    unit: str = "day",
) -> DataFrame:
    """Add ``name``: the sum, max or min of ``value`` over the key's rows up to each row.

    ``order`` starts with a timestamp; neither it nor ``keys`` may be NULL. Rows that are
    equal in ``order`` share one figure. With ``before`` the row itself is left out, and
    ``order`` must tell all rows of a key apart. ``backwards`` runs from the last row to the
    first. NULL values are passed over. ``unit`` is the length of a slice.
    """
    merge, combine = _MERGES[how]
    direction = F.desc if backwards else F.asc
    rows = df.withColumns({"__slice": F.date_trunc(unit, order[0]), "__value": value})
    passed = Window.partitionBy(*keys).orderBy(direction("__slice")).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy(*keys, "__slice")
        .agg(merge("__value").alias("__total"))
        .select(*keys, "__slice", merge("__total").over(passed).alias("__carried"))
    )
    within = Window.partitionBy(*keys, "__slice").orderBy(*map(direction, order))
    if before:
        within = within.rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(carried, [*keys, "__slice"])
        .withColumn(name, combine(F.col("__carried"), merge("__value").over(within)))
        .select(*df.columns, name)
    )
