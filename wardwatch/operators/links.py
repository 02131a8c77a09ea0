"""The links between the hospital tables: which rows point nowhere."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.joins import left_lookup
from wardwatch.sources.tables import Tables


class Link(NamedTuple):
    """Columns of a table whose values should occur in the columns of another table."""

    columns: tuple[str, ...]
    target: str
    target_columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return ",".join(self.columns)


_PATIENT = Link(("patient_num",), "patient", ("patient_num",))
_VISIT = Link(("patient_num", "arival_serial"), "arrival", ("patient_num", "arival_serial"))

LINKS: dict[str, tuple[Link, ...]] = {
    "ward": (Link(("building_num",), "building", ("building_num",)),),
    "room": (Link(("f_w_code",), "ward", ("f_w_code",)),),
    "bed_returns": (Link(("f_w_code",), "ward", ("f_w_code",)),),
    "patient": (Link(("kinship_patient_num",), "patient", ("patient_num",)),),
    "arrival": (_PATIENT,),
    "patient_in": (_VISIT, _PATIENT),
    "admission_times": (_VISIT, _PATIENT),
    "patient_going_in_room": (_VISIT, _PATIENT, Link(("room_num",), "room", ("room_num",))),
    "association_in_room": (_VISIT, _PATIENT),
}


def dangling_rows(tables: Tables, name: str) -> DataFrame:
    """The rows of table ``name`` once for each ``link`` whose value occurs nowhere.

    Rows with a NULL in the link's columns have no value to look up and are left out.
    """
    table = rows = tables[name]
    broken = []
    for i, link in enumerate(LINKS[name]):
        keys = [f"__key{i}_{c}" for c in link.target_columns]
        target = (
            tables[link.target]
            .select(*[F.col(c).alias(k) for c, k in zip(link.target_columns, keys)])
            .distinct()
            .withColumn(f"__known{i}", F.lit(True))
        )
        rows = left_lookup(rows, target, list(link.columns), keys)
        filled = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in link.columns])
        broken.append(F.when(filled & F.col(f"__known{i}").isNull(), F.lit(link.name)))
    return rows.select(*table.columns, F.explode(F.array_compact(F.array(*broken))).alias("link"))


def source_link_audit(tables: Tables, quarantine: str) -> DataFrame:
    """Rows, missing values and dangling values of every link between the tables.

    Writes the dangling rows below ``quarantine``, in one folder per table and link
    (``table_name=room/link=f_w_code``), in one pass per table; the counts of dangling rows
    are those of the written ones. The tables themselves stay as they are. Copies count each
    time.
    """
    spark, parts = tables.spark, []
    for name, links in LINKS.items():
        table, folder = tables[name], f"{quarantine}/table_name={name}"
        found = dangling_rows(tables, name)
        found.write.mode("errorifexists").partitionBy("link").parquet(folder)
        written = spark.read.schema(found.schema).parquet(folder)
        missing = [
            F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in link.columns])).alias(f"missing{i}")
            for i, link in enumerate(links)
        ]
        per_link = F.array(
            *[F.struct(F.lit(link.name).alias("link"), F.col(f"missing{i}").alias("missing")) for i, link in enumerate(links)]
        )
        counts = table.agg(F.count("*").alias("row_count"), *missing).select("row_count", F.inline(per_link))
        dangling = written.groupBy("link").agg(F.count("*").alias("dangling"))
        parts.append(
            counts.join(dangling, "link", "left").select(
                F.lit(name).alias("table_name"),
                "link",
                "row_count",
                "missing",
                F.coalesce("dangling", F.lit(0)).cast("long").alias("dangling"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
