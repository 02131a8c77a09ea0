"""The latest bed return per ward, upserted as returns stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators.bed_returns import latest_per_ward
from wardwatch.streaming.common import (
    merge_batches,
    read_table_before,
    run_available,
    stream_folders,
    stream_table,
)

LATEST_SCHEMA = "f_w_code long, return_id long, reported_at timestamp, beds long"


def bed_returns_upsert_stream(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep a table keyed by ward with its latest return; return the table.

    A late return replaces the stored one only when it is newer, or equally new with a
    greater id, so applying a batch again changes nothing.
    """
    output, checkpoint = stream_folders(spark, "stream-bed-returns", output, checkpoint)

    def newest(rows: DataFrame) -> DataFrame:
        latest = F.max(F.struct("reported_at", "return_id", "beds")).alias("latest")
        return rows.groupBy("f_w_code").agg(latest).select(
            "f_w_code", "latest.return_id", "latest.reported_at", "latest.beds"
        )

    writer = (
        stream_table(spark, source_dir, "bed_returns", max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge_batches(output, LATEST_SCHEMA, latest_per_ward, newest))
    )
    run_available(writer)
    return read_table_before(spark, output, LATEST_SCHEMA)
