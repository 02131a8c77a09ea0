"""Streaming jobs: copies across batches, late rows, and resuming after a stop."""

from __future__ import annotations

import os
import shutil

import pytest

from wardwatch.plans import access as batch_access
from wardwatch.plans import bed_returns as batch_bed_returns
from wardwatch.streaming.access import streaming_access_audit, streaming_outcome_counts_by_hour
from wardwatch.streaming.bed_returns import bed_returns_upsert_stream

from tests.compare import rows_of_spark


def _split_table(spark, source_dir, name, target_dir, parts, order_by):
    """Write table ``name`` as ``parts`` files, in ``order_by`` order, each file its own folder."""
    df = spark.read.parquet(f"{source_dir}/{name}.parquet").orderBy(*order_by)
    chunks = []
    total = df.count()
    size = -(-total // parts)
    rows = df.collect()
    for i in range(parts):
        part = rows[i * size : (i + 1) * size]
        folder = f"{target_dir}/part{i}"
        spark.createDataFrame(part, df.schema).coalesce(1).write.parquet(folder)
        chunks.append(folder)
    return chunks


def _publish(chunks, table_dir, upto):
    """Move the first ``upto`` chunk files into the table folder the stream watches."""
    os.makedirs(table_dir, exist_ok=True)
    for i, folder in enumerate(chunks[:upto]):
        for f in os.listdir(folder):
            if f.endswith(".parquet") and not os.path.exists(f"{table_dir}/chunk{i}.parquet"):
                shutil.copy(f"{folder}/{f}", f"{table_dir}/chunk{i}.parquet")


def _sorted(df):
    return sorted(rows_of_spark(df), key=repr)


def test_audit_resumes_without_losing_or_repeating(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    source = f"{scratch}/src"
    os.makedirs(source)
    for name in ("users",):
        shutil.copy(f"{odd}/{name}.parquet", f"{source}/{name}.parquet")
    # Files in descending received_at order, so later files hold earlier requests, and
    # copies of an attempt can land in different files.
    chunks = _split_table(spark, odd, "requests", f"{scratch}/chunks", 4, ["received_at"])
    chunks = chunks[::-1]
    table_dir = f"{source}/requests.parquet"
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"

    _publish(chunks, table_dir, 2)
    streaming_access_audit(spark, source, output=out, checkpoint=ckpt, max_files_per_trigger=1)
    _publish(chunks, table_dir, 4)
    result = streaming_access_audit(spark, source, output=out, checkpoint=ckpt, max_files_per_trigger=1)

    expected = batch_access.access_audit(spark, odd)
    assert _sorted(result) == _sorted(expected.select(*result.columns))


def test_outcome_counts_resume(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    source = f"{scratch}/src"
    os.makedirs(source)
    shutil.copy(f"{odd}/users.parquet", f"{source}/users.parquet")
    chunks = _split_table(spark, odd, "requests", f"{scratch}/chunks", 3, ["attempt_id"])
    table_dir = f"{source}/requests.parquet"
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _publish(chunks, table_dir, 1)
    streaming_outcome_counts_by_hour(spark, source, output=out, checkpoint=ckpt)
    _publish(chunks, table_dir, 3)
    result = streaming_outcome_counts_by_hour(spark, source, output=out, checkpoint=ckpt)

    from pyspark.sql import functions as F

    expected = (
        batch_access.audit_frame(spark, odd)
        .groupBy(F.date_trunc("hour", "received_at").alias("window_start"), "outcome")
        .agg(F.count_distinct("attempt_id").alias("attempts"))
    )
    assert _sorted(result) == _sorted(expected)


def test_bed_return_upsert_is_not_applied_twice(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    source = f"{scratch}/src"
    chunks = _split_table(spark, odd, "bed_returns", f"{scratch}/chunks", 3, ["return_id"])
    table_dir = f"{source}/bed_returns.parquet"
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _publish(chunks, table_dir, 2)
    bed_returns_upsert_stream(spark, source, output=out, checkpoint=ckpt, max_files_per_trigger=1)
    _publish(chunks, table_dir, 3)
    bed_returns_upsert_stream(spark, source, output=out, checkpoint=ckpt, max_files_per_trigger=1)
    # A third start with nothing new must leave the table as it is.
    result = bed_returns_upsert_stream(spark, source, output=out, checkpoint=ckpt)
    expected = batch_bed_returns.latest_bed_return_per_ward(spark, odd)
    assert _sorted(result) == _sorted(expected)


def test_census_resumes_and_matches_the_batch_headcount(spark, data_root, scratch):
    from wardwatch.plans import occupancy as batch_occupancy
    from wardwatch.streaming.census import streaming_census_by_building

    odd = os.path.join(data_root, "odd")
    source = f"{scratch}/src"
    os.makedirs(source)
    for name in ("patient_in", "arrival", "patient", "room", "ward", "building"):
        shutil.copy(f"{odd}/{name}.parquet", f"{source}/{name}.parquet")
    chunks = _split_table(
        spark, odd, "patient_going_in_room", f"{scratch}/chunks", 3, ["going_in_time"]
    )
    table_dir = f"{source}/patient_going_in_room.parquet"
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _publish(chunks, table_dir, 1)
    streaming_census_by_building(spark, source, output=out, checkpoint=ckpt)
    _publish(chunks, table_dir, 3)
    result = streaming_census_by_building(spark, source, output=out, checkpoint=ckpt, max_files_per_trigger=1)
    expected = batch_occupancy.building_headcount(spark, odd)
    assert _sorted(result) == _sorted(expected)


def test_audit_keeps_no_credential(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    result = streaming_access_audit(spark, source, output=out, checkpoint=ckpt)
    assert "credential" not in result.columns and result.count() > 0
    state = spark.read.format("statestore").load(ckpt)
    assert state.schema["key"].dataType.fieldNames() == ["attempt_id"]
    assert state.where("value IS NOT NULL").select("value.*").distinct().count() <= 1


def test_output_of_another_stream_is_refused(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    bed_returns_upsert_stream(spark, folder, f"{scratch}/table", f"{scratch}/first")
    with pytest.raises(ValueError, match="another stream"):
        bed_returns_upsert_stream(spark, folder, f"{scratch}/table", f"{scratch}/second")
    again = bed_returns_upsert_stream(spark, folder, f"{scratch}/table", f"{scratch}/first")
    assert again.count() == bed_returns_upsert_stream(spark, folder).count()
