"""Storing the source tables bucketed on their join keys.

The census joins stays, admissions and arrivals on (patient_num, arival_serial) and
patients and companion records on patient_num. Read from plain files, every one of
those joins shuffles its inputs. Written once as bucketed tables (Spark's own
``bucketBy``), the inputs of each join are already hash-partitioned the same way, so
the census reads co-located buckets and the large tables never move: only the small
intermediate results are shuffled.

The tables are registered in the session's catalog as external tables at ``location``;
with a persistent metastore they can be read by later sessions with ``catalog_tables``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from wardwatch.schemas import TABLE_NAMES
from wardwatch.sources.tables import Tables, read_table

# Bucketing columns per table: the keys the census joins them on.
BUCKET_KEYS: dict[str, tuple[str, ...]] = {
    "patient_going_in_room": ("patient_num", "arival_serial"),
    "patient_in": ("patient_num", "arival_serial"),
    "arrival": ("patient_num", "arival_serial"),
    "patient": ("patient_num",),
    "association_in_room": ("patient_num",),
    "room": ("room_num",),
}


def write_bucketed_tables(
    spark: SparkSession,
    source_dir: str,
    database: str,
    location: str,
    buckets: int,
    names: tuple[str, ...] = TABLE_NAMES,
) -> Tables:
    """Write the source tables as Parquet tables bucketed on ``BUCKET_KEYS``.

    Each table is read with its declared schema and written to ``location/<name>``,
    registered as ``database.<name>`` (a new database is placed below ``location``);
    tables without bucketing keys are written plain.
    Use the same ``buckets`` for all tables so that joined tables line up. An existing
    table is an error. Returns the tables read back from the catalog.
    """
    root = location.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/_database'")
    for name in names:
        writer = read_table(spark, source_dir, name).write.format("parquet").option(
            "path", f"{root}/{name}"
        )
        keys = BUCKET_KEYS.get(name)
        if keys:
            writer = writer.bucketBy(buckets, *keys).sortBy(*keys)
        writer.mode("errorifexists").saveAsTable(f"`{database}`.`{name}`")
    return catalog_tables(spark, database, names)


def catalog_tables(
    spark: SparkSession, database: str, names: tuple[str, ...] = TABLE_NAMES
) -> Tables:
    """The tables of ``database`` as a ``Tables`` value for the operators."""
    return Tables(spark, frames={name: spark.table(f"`{database}`.`{name}`") for name in names})
