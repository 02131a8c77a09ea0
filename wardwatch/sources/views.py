"""Temporary views for SQL users.

``register_tables`` names the source tables (with their declared schemas) as views, so
existing SQL over them runs unchanged in ``spark.sql``; ``register_jobs`` adds job
results, such as the current census or the report, as views that SQL can build on. A
view is only a name for a lazy plan: nothing runs until a query uses it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from wardwatch.schemas import TABLE_NAMES
from wardwatch.sources.tables import read_table


def register_tables(
    spark: SparkSession, source_dir: str, names: Iterable[str] = TABLE_NAMES, prefix: str = ""
) -> list[str]:
    """Register each source table as a temporary view ``<prefix><name>``."""
    registered = []
    for name in names:
        view = f"{prefix}{name}"
        read_table(spark, source_dir, name).createOrReplaceTempView(view)
        registered.append(view)
    return registered


def register_jobs(
    spark: SparkSession,
    source_dir: str,
    jobs: dict[str, Callable[[SparkSession, str], DataFrame]],
    prefix: str = "",
) -> list[str]:
    """Register the result of each job ``(spark, source_dir)`` as a temporary view."""
    registered = []
    for name, job in jobs.items():
        view = f"{prefix}{name}"
        job(spark, source_dir).createOrReplaceTempView(view)
        registered.append(view)
    return registered
