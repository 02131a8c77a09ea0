"""Loading and checking the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardwatch.plans.common import tables_of
from wardwatch.sources.tables import Tables, table_row_counts


def load_hospital_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the eleven source tables with declared schemas and count their rows.

    Every file of a table is checked: a missing or mistyped column raises
    ``SchemaMismatchError`` naming the table and column before any data is read.
    """
    tables = tables_of(spark, source_dir)
    if tables.source_dir is not None:
        tables = Tables(spark, tables.source_dir, tables.fmt, every_file=True)
    return table_row_counts(tables)
