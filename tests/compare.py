"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

SOURCE_TABLES = (
    "admission_times",
    "building", "ward", "room", "patient", "arrival", "patient_in",
    "patient_going_in_room", "association_in_room", "users", "requests", "bed_returns",
)


def duckdb_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')"
        )
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def _coarse(value):
    if isinstance(value, float):
        return ("f", float(f"{value:.6g}"))
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return ("n", "") if value is None else ("v", repr(value))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _same_within_tolerance(got: list[tuple], expected: list[tuple]) -> bool:
    """Equal row multisets, doubles compared with a relative tolerance of 1e-9."""
    if len(got) != len(expected):
        return False
    left = sorted(got, key=_coarse)
    right = sorted(expected, key=_coarse)
    return all(_close(a, b) for a, b in zip(left, right))


def diff(spark_df, con, sql: str) -> str | None:
    """None when both sides hold the same rows (as multisets) and column names.

    Doubles are compared with a relative tolerance of 1e-9, since sums in a different
    order differ in the last bits.
    """
    names, expected = rows_of_duckdb(con, sql)
    if list(spark_df.columns) != names:
        return f"columns differ: spark {spark_df.columns} vs sql {names}"
    got = rows_of_spark(spark_df)
    a, b = Counter(got), Counter(expected)
    if a == b or _same_within_tolerance(got, expected):
        return None
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    return (
        f"rows differ: spark {len(got)} vs sql {len(expected)}; "
        f"only in spark {only_spark}; only in sql {only_sql}"
    )
