"""Moves out of overfull and closed rooms into free beds of the same building and room type.

Both sides are numbered through per building and room type: the occupants that must leave, and
the free places. Equal numbers belong together, so the plan is one equi-join, and no room
receives more than it can hold. A room's occupants are numbered in slices, since a single
emergency room may hold a large share of all occupants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.codes import DEFAULT_CODES, Codes
from wardwatch.operators.census import census_visits, located_rooms
from wardwatch.sources.tables import Tables

SLICE_ROWS = 10_000
KIND = ["building_num", "kind"]
VISIT = ["patient_num", "arival_serial"]


def _before(column: str, keys: list[str], order: str) -> Column:
    """Sum of ``column`` over the rows of the same ``keys`` that come earlier in ``order``."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(earlier), F.lit(0))


def room_places(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Each room once, with its building, type and the places it offers.

    A room that is not working offers none, nor does a missing or negative bed count.
    ``kind`` is the room type in a form in which two missing types are equal.
    """
    working = F.col("room_case") == codes.working_case
    beds = F.greatest(F.coalesce("bed_count", F.lit(0)), F.lit(0))
    return (
        located_rooms(tables)
        .select(
            "room_num",
            "building_num",
            F.coalesce(F.col("room_type").cast("string"), F.lit("")).alias("kind"),
            F.when(working, beds).otherwise(0).cast("long").alias("places"),
        )
        .distinct()
    )


def _numbered(rows: DataFrame) -> DataFrame:
    """Number each room's occupants from 1 as ``move``, at most ``SLICE_ROWS`` or so in a task's sort."""
    slices = F.ceil(F.col("occupants") / SLICE_ROWS)
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64(*VISIT), slices))
    offsets = (
        sliced.groupBy("room_num", "slice")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("room_num", "slice", _before("rows", ["room_num"], "slice").alias("offset"))
    )
    within = F.row_number().over(Window.partitionBy("room_num", "slice").orderBy(*VISIT))
    return sliced.join(offsets, ["room_num", "slice"]).withColumn("move", F.col("offset") + within)


def _free_places(rooms: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row per free place that is needed, numbered from 1 per building and type.

    Places beyond the number ``wanted`` there are left out before rooms are spread into places.
    """
    free = (
        rooms.where("places > occupants")
        .withColumn("free", F.col("places") - F.col("occupants"))
        .withColumn("offset", _before("free", KIND, "room_num"))
        .join(wanted, KIND)
        .withColumn("used", F.least("free", F.col("wanted") - F.col("offset")))
        .where("used > 0")
    )
    # In two steps, so that a very large room makes no single long list.
    starts = F.sequence(F.lit(0).cast("long"), F.col("used") - 1, F.lit(SLICE_ROWS).cast("long"))
    ends = F.least(F.col("start") + SLICE_ROWS, F.col("used"))
    return (
        free.withColumn("start", F.explode(starts))
        .withColumn("nth", F.explode(F.sequence(F.col("start") + 1, ends)))
        .select(*KIND, F.col("room_num").alias("to_room_num"), (F.col("offset") + F.col("nth")).alias("number"))
    )


def room_occupants(tables: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """The distinct visits of the census in each room."""
    return census_visits(tables, codes).select("room_num", *VISIT).distinct()


def relieve_full_rooms(
    tables: Tables, occupants: DataFrame, codes: Codes = DEFAULT_CODES
) -> DataFrame:
    """One row per occupant that an overfull or closed room gives up, and where to.

    ``occupants`` is the result of ``room_occupants``; it is read several times, so a written
    table saves work. A room gives up exactly as many as it has too many; ``to_room_num`` is
    NULL where the building has no free place of that type left.
    """
    counts = occupants.groupBy("room_num").agg(F.count(F.lit(1)).alias("occupants"))
    rooms = (
        room_places(tables, codes)
        .join(counts, "room_num", "left")
        .withColumn("occupants", F.coalesce("occupants", F.lit(0)))
    )
    full = (
        rooms.where("occupants > places")
        .withColumn("surplus", F.col("occupants") - F.col("places"))
        .withColumn("earlier", _before("surplus", KIND, "room_num"))
    )
    leaving = (
        _numbered(occupants.join(full, "room_num"))
        .where("move <= surplus")
        .withColumn("number", F.col("earlier") + F.col("move"))
    )
    wanted = full.groupBy(*KIND).agg(F.sum("surplus").alias("wanted"))
    return leaving.join(_free_places(rooms, wanted), [*KIND, "number"], "left").select(
        F.col("room_num").alias("from_room_num"), F.col("move").cast("long").alias("move"), *VISIT, "to_room_num"
    )
