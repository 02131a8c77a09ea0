"""Writing the occupancy report to a folder as Parquet, CSV or JSON."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXPORT_FORMATS = ("parquet", "csv", "json")

# Building names carry meaningful leading and trailing spaces. An empty title is not a
# missing one, so NULL has a mark of its own.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
}


def normalise_format(fmt: str) -> str:
    """The lower-case format name; anything but parquet, csv or json is an error."""
    name = (fmt or "").lower()
    if name not in EXPORT_FORMATS:
        raise ValueError(f"unknown export format {fmt!r}; use one of {', '.join(EXPORT_FORMATS)}")
    return name


def with_report_metadata(
    report: DataFrame, title: str, at: dt.datetime | None = None
) -> DataFrame:
    """Add the title and the generation time at minute and at second precision.

    ``at`` defaults to the query's current timestamp, which Spark fixes once per query,
    so every row carries the same instant (formatted in the session time zone).
    """
    ts = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return report.withColumns(
        {
            "title": F.lit(title).cast("string"),
            "generated_minute": F.date_format(ts, "yyyy-MM-dd HH:mm"),
            "generated_second": F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
        }
    )


def export_report(
    report: DataFrame,
    path: str,
    fmt: str,
    title: str,
    at: dt.datetime | None = None,
) -> T.StructType:
    """Write the report with its metadata to ``path``; return the written schema.

    The format is checked before anything is written. CSV gets one header line and
    UTF-8 text. The report is bounded by the building count, so it is written as one
    file per folder.
    """
    name = normalise_format(fmt)
    out = with_report_metadata(report, title, at).coalesce(1)
    writer = out.write.mode("errorifexists").format(name)
    if name == "csv":
        writer = writer.options(**_CSV_OPTIONS)
    if name == "json":
        writer = writer.option("encoding", "UTF-8").option("ignoreNullFields", "false")
    writer.save(path)
    return out.schema


def read_export(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read an exported report folder back with the schema it was written with."""
    name = normalise_format(fmt)
    reader = spark.read.format(name).schema(schema)
    if name == "csv":
        reader = reader.options(multiLine="true", **_CSV_OPTIONS)
    return reader.load(path)
