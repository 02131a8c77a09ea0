"""Shared pieces of the job functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardwatch.session import work_folder
from wardwatch.sources.tables import Tables


def tables_of(spark: SparkSession, source: str | Tables) -> Tables:
    """The tables of a folder; ``Tables`` from elsewhere, such as a database, as they are."""
    return source if isinstance(source, Tables) else Tables(spark, source)


def write_table(df: DataFrame, path: str | None, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (or a new work folder) and read it back.

    Writing cuts the lineage: the returned DataFrame scans the written files, so a
    lost executor never forces the upstream joins to run again. An existing ``path`` is
    an error; nothing already there is replaced.
    """
    spark = df.sparkSession
    target = path or work_folder(spark, purpose)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
