"""Census headcount per building over a stream of room stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.codes import DEFAULT_CODES, Codes
from wardwatch.operators.census import is_open, located_rooms, present_admissions, real_patients
from wardwatch.plans.common import write_table
from wardwatch.session import work_folder
from wardwatch.sources.tables import Tables
from wardwatch.streaming.common import (
    merge_batches,
    read_table_before,
    run_available,
    stream_folders,
    stream_table,
)

HEADCOUNT_SCHEMA = "building_num long, headcount long"


def visit_weights(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per (patient_num, arival_serial): census rows one open stay of that visit makes.

    The number of present admission rows times arrival rows, for real patients; a
    visit missing either has no row.
    """
    visit = ["patient_num", "arival_serial"]
    admissions = present_admissions(tables.patient_in).groupBy(*visit).agg(
        F.count(F.lit(1)).alias("adm")
    )
    arrivals = tables.arrival.groupBy(*visit).agg(F.count(F.lit(1)).alias("arr"))
    patients = real_patients(tables.patient, codes).groupBy("patient_num").agg(
        F.count(F.lit(1)).alias("pat")
    )
    return (
        admissions.join(arrivals, visit)
        .join(patients, "patient_num")
        .select(*visit, (F.col("adm") * F.col("arr") * F.col("pat")).alias("visit_weight"))
    )


def room_weights(tables: Tables) -> DataFrame:
    """Per (room_num, building_num): the number of located room rows."""
    return located_rooms(tables).groupBy("room_num", "building_num").agg(
        F.count(F.lit(1)).alias("room_weight")
    )


def streaming_census_by_building(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    codes: Codes = DEFAULT_CODES,
) -> DataFrame:
    """Census rows per building, maintained as stays stream in; returns the table.

    The fixed tables are reduced once, before the stream starts, to per-visit and per-room
    weights. Each micro-batch counts its stays per room before it joins rooms, so a room
    that takes a large part of the stays is one row by then.
    """
    base = work_folder(spark, "stream-census")
    output, checkpoint = stream_folders(spark, "stream-census", output, checkpoint)
    tables = Tables(spark, source_dir)
    write_table(visit_weights(tables, codes), f"{base}/visit_weights", "visit-weights")
    write_table(room_weights(tables), f"{base}/room_weights", "room-weights")

    def counted(batch: DataFrame) -> DataFrame:
        session = batch.sparkSession
        per_room = (
            batch.join(session.read.parquet(f"{base}/visit_weights"), ["patient_num", "arival_serial"])
            .groupBy("room_num")
            .agg(F.sum("visit_weight").alias("rows"))
        )
        return (
            per_room.join(session.read.parquet(f"{base}/room_weights"), "room_num")
            .groupBy("building_num")
            .agg(F.sum(F.col("rows") * F.col("room_weight")).cast("long").alias("headcount"))
        )

    def added(rows: DataFrame) -> DataFrame:
        return rows.groupBy("building_num").agg(F.sum("headcount").alias("headcount"))

    stays = (
        stream_table(spark, source_dir, "patient_going_in_room", max_files_per_trigger)
        .where(is_open() & (F.col("patient_num") != codes.placeholder_patient))
        .select("patient_num", "arival_serial", "room_num")
    )
    writer = stays.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        merge_batches(output, HEADCOUNT_SCHEMA, counted, added)
    )
    run_available(writer)
    return read_table_before(spark, output, HEADCOUNT_SCHEMA)
