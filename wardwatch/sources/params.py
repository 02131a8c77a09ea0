"""Queries with bound parameters.

Values are passed as named parameter markers (``:name``), never spliced into the SQL
text, so quotes, ``%`` or ``_`` in a value match only themselves.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _bind(value: Any) -> Any:
    if isinstance(value, (list, tuple)):
        return F.array(*[F.lit(v) for v in value])
    return value


def query_with_params(
    spark: SparkSession, sql: str, frames: dict[str, DataFrame] | None = None, **params: Any
) -> DataFrame:
    """Run ``sql`` with ``:name`` markers bound to ``params``.

    ``frames`` names DataFrames the text refers to as ``{name}``. Lists bind as arrays.
    """
    args: dict[str, Any] = {key: _bind(value) for key, value in params.items()}
    return spark.sql(sql, args=args, **(frames or {}))
