"""The access audit and hourly outcome counts over a stream of login requests.

Copies of an attempt are dropped by id alone, so the stream's state holds attempt ids and
nothing else. Each micro-batch is then audited like a batch of its own, against the accounts
table as it is, and no credential is written anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators.access import access_audit
from wardwatch.sources.tables import read_table
from wardwatch.streaming.common import (
    merge_batches,
    read_batches,
    read_table_before,
    run_available,
    stream_folders,
    stream_table,
    write_batches,
)

AUDIT_SCHEMA = (
    "attempt_id long, received_at timestamp, user_name string, outcome string, group_code int"
)
COUNTS_SCHEMA = "window_start timestamp, outcome string, attempts long"


def _new_requests(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None
) -> DataFrame:
    """Each attempt once over the whole stream, however late a copy comes (no watermark)."""
    requests = stream_table(spark, source_dir, "requests", max_files_per_trigger)
    return requests.dropDuplicates(["attempt_id"])


def streaming_access_audit(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Audit requests as they arrive; return the outcomes so far, one per attempt.

    Each micro-batch writes a folder below ``output``. A restart with the same ``output`` and
    ``checkpoint`` resumes without losing or repeating attempts.
    """
    output, checkpoint = stream_folders(spark, "stream-access-audit", output, checkpoint)

    def audited(batch: DataFrame) -> DataFrame:
        return access_audit(batch, read_table(batch.sparkSession, source_dir, "users"))

    writer = (
        _new_requests(spark, source_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_batches(output, audited))
    )
    run_available(writer)
    return read_batches(spark, output, AUDIT_SCHEMA)


def streaming_outcome_counts_by_hour(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct attempts per (clock hour, outcome), kept current as requests arrive.

    Late requests count in their own hour.
    """
    output, checkpoint = stream_folders(spark, "stream-outcomes-by-hour", output, checkpoint)

    def counted(batch: DataFrame) -> DataFrame:
        audit = access_audit(batch, read_table(batch.sparkSession, source_dir, "users"))
        hour = F.date_trunc("hour", "received_at").alias("window_start")
        return audit.groupBy(hour, "outcome").agg(F.count(F.lit(1)).alias("attempts"))

    def added(rows: DataFrame) -> DataFrame:
        return rows.groupBy("window_start", "outcome").agg(F.sum("attempts").alias("attempts"))

    writer = (
        _new_requests(spark, source_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge_batches(output, COUNTS_SCHEMA, counted, added))
    )
    run_available(writer)
    return read_table_before(spark, output, COUNTS_SCHEMA)
