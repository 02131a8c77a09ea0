"""Shaping helpers: fixed column order, and one deterministic row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_columns(
    df: DataFrame,
    ordered: list[tuple[str, T.DataType]],
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Put the ``ordered`` columns first, in that order, then any other columns.

    A column of ``ordered`` that ``df`` lacks becomes a NULL of its declared type, and
    the columns named in ``drop`` are left out. Extra columns keep their order.
    """
    present = set(df.columns)
    names = [name for name, _ in ordered]
    head = [
        F.col(name) if name in present else F.lit(None).cast(dtype).alias(name)
        for name, dtype in ordered
    ]
    extras = [F.col(c) for c in df.columns if c not in names and c not in drop]
    return df.select(*head, *extras)


def first_match(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order``, then by every column.

    A minimum over a struct led by the order columns is an ordinary aggregate, so it is
    reduced on each partition before the shuffle and a key with many rows is never
    gathered in one place. The remaining columns break ties, so the choice does not
    depend on row order. NULLs in the order columns sort first.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[c.alias(f"__o{i}") for i, c in enumerate(order_cols)],
        *[F.col(c).alias(c) for c in rest],
    )
    return (
        df.groupBy(*keys)
        .agg(F.min(packed).alias("__first"))
        .select(*keys, *[F.col(f"__first.{c}").alias(c) for c in rest])
    )
