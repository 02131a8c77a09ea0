"""Documents dealt to shards of nearly equal bytes, with equal texts kept together.

Longest-processing-time scheduling: groups sorted by size go, largest first, to the least
loaded shard, which a heap gives. Scheduling every small group that way would need all of
them in one place. Instead, only groups above a small share of all bytes are scheduled one by
one, and the rest travels in bundles, so the heap sees a bounded number of items whatever the
corpus size. A part of the bundles is much smaller and fills the last gaps.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.llm.common import quoted, stored

SHARDS = 40
# Groups of more than one part in this many of all bytes are scheduled one by one.
SINGLE_ITEMS = 10_000
BUNDLES = 4_000
SMALL_BUNDLES = 4_000
SMALL_BUNDLE_PERCENT = 2
# Bytes a record takes beside its text.
RECORD_BYTES = 16
BLOCK_ROWS = 10_000


def longest_first(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """The shard of each item, given as (item, size): largest first, to the least loaded."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def _sized(documents: DataFrame, id_column: str, text_column: str) -> list:
    """Size and group of each row. A null text is a group of its own."""
    text, key = quoted(text_column), quoted(id_column)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES
    group = F.when(text.isNull(), F.xxhash64(key, F.lit("none"))).otherwise(F.xxhash64(text))
    return [size, group]


def _bundle(group):
    """The bundle a small group travels in (negative, so that it never equals a place)."""
    small = F.pmod(F.xxhash64(group), F.lit(100)) < SMALL_BUNDLE_PERCENT
    place = F.xxhash64(group, F.lit(1))
    return F.when(small, F.pmod(place, F.lit(SMALL_BUNDLES)) + BUNDLES).otherwise(
        F.pmod(place, F.lit(BUNDLES))
    )


def with_shards(
    documents: DataFrame,
    shards: int = SHARDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_column: str = "shard",
) -> DataFrame:
    """``documents`` with the shard of each row in ``shard_column``, from 0.

    Rows with equal texts share a shard, so a text that fills more than a shard's part
    makes that shard larger. Null texts weigh ``RECORD_BYTES`` and are spread. A column that
    is already called ``shard_column`` is replaced. The rows themselves are not shuffled.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark = documents.sparkSession
    size, group = _sized(documents, id_column, text_column)
    groups = stored(
        documents.select(group.alias("group"), size.alias("size"))
        .groupBy("group")
        .agg(F.sum("size").alias("size")),
        "text-groups",
    )
    total = groups.agg(F.sum("size")).first()[0] or 0
    alone = F.col("size") * SINGLE_ITEMS > total
    single = [tuple(r) for r in groups.filter(alone).collect()]
    bundled = [
        tuple(r)
        for r in groups.filter(~alone)
        .groupBy(_bundle(F.col("group")).alias("bundle"))
        .agg(F.sum("size"))
        .collect()
    ]
    items = [(i, s) for i, (_, s) in enumerate(single)]
    items += [(len(single) + bundle, s) for bundle, s in bundled]
    placed = longest_first(items, shards)
    # Both tables are bounded by the constants above.
    of_single = spark.createDataFrame(
        [(g, placed[i]) for i, (g, _) in enumerate(single)], "`__group` long, `__single` int"
    )
    of_bundle = spark.createDataFrame(
        [(b, placed[len(single) + b]) for b, _ in bundled], "`__bundle` long, `__shared` int"
    )
    shard = F.coalesce("__single", "__shared")
    kept = [quoted(c) for c in documents.columns if c.lower() != shard_column.lower()]
    return (
        documents.withColumn("__group", group)
        .join(F.broadcast(of_single), "__group", "left")
        .withColumn("__bundle", _bundle(F.col("__group")).cast("long"))
        .join(F.broadcast(of_bundle), "__bundle", "left")
        .select(*kept, shard.alias(shard_column))
    )


def shard_slots(
    documents: DataFrame,
    shards: int = SHARDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Where each document goes: ``id_column``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` is the text's UTF-8 bytes plus ``RECORD_BYTES``. Slots number a shard's
    documents from 0 without gaps. They are counted in blocks whose number grows with the
    corpus, so no task holds a whole shard.
    """
    size, _ = _sized(documents, id_column, text_column)
    rows = stored(
        with_shards(documents, shards, id_column, text_column, "__shard").select(
            quoted(id_column).alias("id"),
            size.alias("size"),
            F.crc32(quoted(text_column).cast("binary")).alias("text_crc32"),
            F.col("__shard").alias("shard"),
        ),
        "shards",
    )
    blocks = rows.count() // (shards * BLOCK_ROWS) + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "block")
        .count()
        .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id")) - 1
    return (
        rows.withColumn("place", place)
        .join(starts, ["shard", "block"])
        .select(
            F.col("id").alias(id_column),
            "size",
            "text_crc32",
            "shard",
            (F.col("start") + F.col("place")).cast("long").alias("slot"),
        )
    )
