"""Following sponsor links from patient to patient.

A family patient names a sponsoring patient, who may name another. The chain from each
patient ends at a patient with no sponsor (a root), at a number that is no patient
(missing), or when it returns to a patient already on it (a cycle).

The walk is a loop of joins: every step joins the still-walking chains to the link
table on the current patient number, settles the chains that end there and carries
the rest one hop further. The link table is hash-partitioned on patient_num once and
checkpointed, so each step shuffles only the shrinking frontier; each frontier is
checkpointed too, so a lost executor never replays earlier steps, and every settled
part is a single join away from checkpointed data. The number of steps is
the longest chain; each chain carries only its own path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.session import checkpoint_root

RESULT_COLUMNS = ("patient_num", "root_patient_num", "hops", "outcome")


def sponsor_chain_roots(patient: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """One row per patient with a sponsor number: root, hops and outcome."""
    spark = patient.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = (
        patient.select("patient_num", "kinship_patient_num")
        .repartition(parts, "patient_num")
        .checkpoint()
    )
    frontier = links.where(F.col("kinship_patient_num").isNotNull()).select(
        F.col("patient_num").alias("start"),
        F.col("kinship_patient_num").alias("current"),
        F.col("patient_num").alias("previous"),
        F.lit(1).alias("hops"),
        F.array(F.col("patient_num")).alias("path"),
    )
    step_links = links.select(
        F.col("patient_num").alias("current"),
        F.col("kinship_patient_num").alias("next"),
        F.lit(True).alias("found"),
    )
    settled: list[DataFrame] = []
    while True:
        frontier = frontier.checkpoint()
        if frontier.isEmpty():
            break
        step = frontier.join(step_links, "current", "left")
        outcome = (
            F.when(F.col("found").isNull(), F.lit("missing"))
            .when(F.array_contains("path", F.col("current")), F.lit("cycle"))
            .when(F.col("next").isNull(), F.lit("root"))
        )
        step = step.withColumn("outcome", outcome)
        done = step.where(F.col("outcome").isNotNull()).select(
            F.col("start").alias("patient_num"),
            F.when(F.col("outcome") == "missing", F.col("previous"))
            .otherwise(F.col("current"))
            .alias("root_patient_num"),
            F.col("hops").cast("int").alias("hops"),
            "outcome",
        )
        # Each settled part is one join away from checkpointed inputs, so its lineage
        # stays short without a checkpoint of its own.
        settled.append(done)
        frontier = step.where(F.col("outcome").isNull()).select(
            "start",
            F.col("next").alias("current"),
            F.col("current").alias("previous"),
            (F.col("hops") + 1).alias("hops"),
            F.concat(F.col("path"), F.array(F.col("current"))).alias("path"),
        )
    result = frontier.select(
        F.col("start").alias("patient_num"),
        F.col("current").alias("root_patient_num"),
        F.col("hops").cast("int").alias("hops"),
        F.lit(None).cast("string").alias("outcome"),
    )
    for part in settled:
        result = result.unionByName(part)
    return result.select(*RESULT_COLUMNS)
