"""Stream sources and run helpers."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from wardwatch.schemas import TABLE_SCHEMAS
from wardwatch.session import work_folder
from wardwatch.sources.tables import table_path
from wardwatch.sources.versions import complete_versions


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def stream_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files with its declared schema.

    A table stored as a folder (``<name>.parquet/part-*.parquet``) streams its files as
    they appear; a table stored as one file streams that file.
    """
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(source_dir)


def stream_folders(
    spark: SparkSession, purpose: str, output: str | None, checkpoint: str | None
) -> tuple[str, str]:
    """The folders a stream writes to; what is not given goes to a new work folder.

    A stream without a checkpoint numbers its batches from 0 again, and would take those that
    another stream left in ``output`` for its own. So that is an error.
    """
    base = None if output and checkpoint else work_folder(spark, purpose)
    output, checkpoint = output or f"{base}/table", checkpoint or f"{base}/checkpoint"
    if complete_versions(spark, output) and not _is_directory(spark, checkpoint):
        raise ValueError(f"{output} holds another stream's batches; give its checkpoint or a new folder")
    return output, checkpoint


def run_available(writer: DataStreamWriter) -> None:
    """Process everything available now, in as many micro-batches as needed, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _write_once(df: DataFrame, path: str, batch_id: int) -> None:
    if batch_id not in complete_versions(df.sparkSession, path):
        df.write.parquet(f"{path}/{batch_id}-{uuid.uuid4().hex[:12]}")


def _adaptive(batch: DataFrame) -> DataFrame:
    """Let Spark split hot keys in the joins of this micro-batch, as in batch jobs."""
    batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    return batch


def write_batches(path: str, change: Callable[[DataFrame], DataFrame]):
    """A foreachBatch function that writes ``change(batch)`` to a folder of its own."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_once(change(_adaptive(batch)), path, batch_id)

    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches so far; a replayed batch counts once."""
    folders = complete_versions(spark, path)
    return spark.read.schema(schema).parquet(*folders.values()) if folders else spark.createDataFrame([], schema)


def merge_batches(
    path: str,
    schema: T.StructType,
    change: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
):
    """A foreachBatch function that keeps a table with one row per key.

    Every batch writes the whole table anew: ``merge`` of the last table's rows and
    ``change(batch)``. The keys are few (wards, buildings, hours), so a table stays small
    however long the stream runs. A replayed batch starts from the table before it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = read_table_before(spark, path, schema, batch_id)
        _write_once(merge(before.unionByName(change(_adaptive(batch)))), path, batch_id)

    return write


def read_table_before(
    spark: SparkSession, path: str, schema: T.StructType, batch_id: float = float("inf")
) -> DataFrame:
    """The keyed table as it was before ``batch_id``; by default the current one."""
    earlier = {n: f for n, f in complete_versions(spark, path).items() if n < batch_id}
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(earlier[max(earlier)])
