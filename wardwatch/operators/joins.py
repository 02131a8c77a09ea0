"""Join helpers that keep unmatched keys from piling into one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUTE = "__route"


def _as_list(keys: str | list[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def left_lookup(
    left: DataFrame,
    right: DataFrame,
    left_keys: str | list[str],
    right_keys: str | list[str],
    skip: Column | None = None,
) -> DataFrame:
    """Left join ``right`` onto ``left`` on ``left_keys == right_keys``.

    Left rows with a NULL key, or that ``skip`` marks, can never match. A plain hash
    shuffle would still send all of them to the single partition of the NULL key (most
    patients have no sponsor; failed requests have no user name), so they get a spread
    routing value instead, while matching rows route by the key alone. The routing value
    is a hash of the whole row: deterministic, so a retried task routes rows the same
    way and Spark can still reuse identical shuffles; exact copies share a partition,
    which adaptive skew-join splitting divides if they are many. The columns of
    ``right`` other than its keys are added, NULL for unmatched rows; ``right`` should
    hold one row per key unless multiplying left rows is intended.
    """
    lkeys, rkeys = _as_list(left_keys), _as_list(right_keys)
    cannot = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in lkeys])
    if skip is not None:
        cannot = cannot | F.coalesce(skip, F.lit(False))
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    lhs = left.withColumn(_ROUTE, F.when(cannot, row_hash))
    rhs = right.withColumn(_ROUTE, F.lit(None).cast("long"))
    condition = reduce(
        lambda a, b: a & b, [lhs[lk] == rhs[rk] for lk, rk in zip(lkeys, rkeys)]
    ) & lhs[_ROUTE].eqNullSafe(rhs[_ROUTE])
    added = [c for c in right.columns if c not in rkeys]
    return lhs.join(rhs, condition, "left").select(
        *[lhs[c] for c in left.columns], *[rhs[c] for c in added]
    )


def exists_flag(
    left: DataFrame, keys_df: DataFrame, on: list[str], flag: str
) -> DataFrame:
    """Add boolean ``flag``: whether ``keys_df`` holds a row with the same ``on`` values.

    ``keys_df`` is reduced to its distinct keys first (a map-side partial aggregate), so
    repeated rows on that side never multiply left rows and the flag is never NULL.
    """
    marks = keys_df.select(*on).distinct().withColumn(flag, F.lit(True))
    return left.join(marks, on, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
