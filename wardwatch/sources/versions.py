"""Tables that are written anew at every change, each time to a folder of its own.

Readers take the newest complete version, so a change that fails half way is never seen and
nothing is overwritten or deleted. Older versions can be removed when no job reads them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def complete_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """The completely written version folders below ``path`` by their number."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    folders = {}
    for status in fs.listStatus(root):
        folder = status.getPath()
        number = folder.getName().split("-")[0]
        if number.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
            folders.setdefault(int(number), folder.toString())
    return folders


def newest_version(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path`` as last written; empty before the first version."""
    versions = complete_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(versions[max(versions)])


def write_version(df: DataFrame, path: str) -> None:
    """Write ``df`` as the next version of the table at ``path``."""
    number = max(complete_versions(df.sparkSession, path), default=-1) + 1
    df.write.parquet(f"{path}/{number}-{uuid.uuid4().hex[:12]}")
