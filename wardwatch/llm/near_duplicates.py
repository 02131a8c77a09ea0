"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Documents are branched down random trees: at each node a document follows the one of its
shingles that a hash function of that tree and level ranks first. Two documents of
similarity s take the same branch with probability s, so near-duplicates keep meeting in
small nodes, where all members are compared on their full shingle sets. Several
independent trees bring the recall of every single link close to one.

* Only nodes with more than ``NODE_LIMIT`` members branch again, down to ``LEVELS``.
* What is still larger then is a large group of near copies, or of texts that share most of
  their words. It is dealt at random into parts of that size, and the members with the most
  links are compared with every part, which connects most near copies of one original.
* Members of a large node that are still apart are then dealt anew by what they are connected
  with, and every two parts are compared in a task of their own. So all members of a node
  meet unless they are already connected, whatever its size.
* Members of a small node leave it if no other one is near enough in size to be linked.
* Equal shingle sets are one member from the start, and later trees skip the nodes whose
  members are already connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.llm.common import (
    arrow_rows,
    mixed,
    quoted,
    respread,
    run_hashes,
    stored,
    text_slices,
    word_hashes,
)
from wardwatch.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
TREES = 8
EARLY_TREES = 2
LEVELS = 3
NODE_LIMIT = 256
PIVOTS = 4
MARKS = 2**26


def shingle_set(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of one text.

    Words are separated by ASCII white space and A-Z counts as a-z. A text of fewer words
    gives one shingle of all of them, a text without words none.
    """
    hashes = word_hashes(text.lower().split())
    return np.unique(run_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def _sketches(trees: int, levels: int, words: int):
    """Per document: the size and digest of its shingle set, and its branches."""
    factors = mixed(np.arange(1, trees * levels + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            sets = [shingle_set(t, words) for t in texts]
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            full = np.nonzero(sizes)[0]
            branches = np.zeros((len(sets), trees * levels), dtype=np.int64)
            if len(full):
                flat = np.concatenate([sets[i] for i in full])
                starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
                for k, factor in enumerate(factors):
                    ranked = np.minimum.reduceat(flat * factor, starts)
                    branches[full, k] = ranked.view(np.int64)
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(
                        np.arange(0, branches.size + 1, trees * levels, dtype=np.int32),
                        pa.array(branches.ravel()),
                    ),
                ],
                ["id", "n_shingles", "digest", "branches"],
            )

    return run


def _sets(words: int):
    """Per document: its shingle set, packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            packed = [shingle_set(t, words).tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(packed, pa.binary())], ["id", "shingles"]
            )

    return run


def linked_members(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare the members of one node on their full sets.

    Returns for each member the first member of its connected component, and how many
    members it is linked with directly.
    """
    count = len(sets)
    root, links = np.arange(count), np.zeros(count, dtype=np.int64)
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    marked = np.zeros(codes.max() + 1, dtype=np.int64)
    seen = np.zeros(count, dtype=bool)
    for first in range(count):
        if seen[first]:
            continue
        seen[first], waiting = True, [first]
        while waiting:
            member = waiting.pop()
            own = codes[starts[member] : starts[member] + sizes[member]]
            marked[own] = 1
            shared = np.add.reduceat(marked[codes], starts)
            marked[own] = 0
            linked = 100 * shared >= percent * (sizes + sizes[member] - shared)
            links[member] = linked.sum() - 1
            found = np.nonzero(linked & ~seen)[0]
            seen[found], root[found] = True, first
            waiting.extend(found.tolist())
    return root, links


def _compare(percent: int):
    """Links within each node; the rows of a node follow each other."""

    def rows_of(node: list[tuple[int, bytes, bool]]) -> list[tuple[int, int, int]]:
        ids = [n[0] for n in node]
        root, links = linked_members([np.frombuffer(n[1], np.uint64) for n in node], percent)
        return [(ids[i], ids[r], int(k)) for i, (r, k) in enumerate(zip(root, links)) if k]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node: list = []
        current = None
        for batch in batches:
            found = []
            columns = [batch.column(i).to_pylist() for i in range(4)]
            for key, part, member, shingles in zip(*columns):
                if (key, part) != current:
                    if len(node) > 1:
                        found += [(current[0], *row) for row in rows_of(node)]
                    current, node = (key, part), []
                node.append((member, shingles))
            yield _links(found)
        if len(node) > 1:
            yield _links([(current[0], *row) for row in rows_of(node)])

    return run


def links_across(
    left: list[np.ndarray], right: list[np.ndarray], groups: tuple[np.ndarray, np.ndarray], percent: int
) -> set[tuple[int, int]]:
    """The pairs of different ``groups`` that a link between a left and a right member joins."""
    own, other = groups
    sizes = np.array([len(s) for s in right])
    known, codes = np.unique(np.concatenate(right), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    marked = np.zeros(len(known), dtype=np.int64)
    joined: set[tuple[int, int]] = set()
    for shingles, group in zip(left, own):
        apart = other != group
        if not apart.any():
            continue
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        at = at[known[at] == shingles]
        marked[at] = 1
        shared = np.add.reduceat(marked[codes], starts)
        marked[at] = 0
        linked = apart & (100 * shared >= percent * (sizes + len(shingles) - shared))
        joined.update((int(group), int(g)) for g in np.unique(other[linked]))
    return joined


def _compare_parts(percent: int):
    """Links between the two parts of each task; the rows of a task follow each other."""

    def links(task: tuple, rows: list[tuple[int, int, bytes]]) -> list[tuple[int, int]]:
        _, low, high = task
        sides = [[r for r in rows if r[0] == part] for part in (low, high)]
        if not all(sides):
            return []
        left, right = ([np.frombuffer(r[2], np.uint64) for r in side] for side in sides)
        own, other = (np.array([r[1] for r in side], dtype=np.int64) for side in sides)
        return list(links_across(left, right, (own, other), percent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list = []
        current = None
        for batch in batches:
            found = []
            columns = [batch.column(i).to_pylist() for i in range(6)]
            for node, low, high, *row in zip(*columns):
                if (node, low, high) != current:
                    if rows:
                        found += links(current, rows)
                    current, rows = (node, low, high), []
                rows.append(tuple(row))
            yield _edges(found)
        if rows:
            yield _edges(links(current, rows))

    return run


def _edges(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = np.array(rows, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(columns[:, i]) for i in range(2)], ["a", "b"])


def _links(rows: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
    columns = np.array(rows, dtype=np.int64).reshape(-1, 4)
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[:, i]) for i in range(4)], ["node", "a", "b", "links"]
    )


def _compared(members: DataFrame, sets: DataFrame, percent: int, purpose: str) -> DataFrame:
    """Links among ``members`` (node, part, id), each with its shingle set."""
    placed = (
        members.join(sets, "id")
        .select("node", "part", "id", "shingles")
        .repartition("node", "part")
        .sortWithinPartitions("node", "part")
    )
    with arrow_rows(members.sparkSession, 1000):
        return stored(
            placed.mapInArrow(_compare(percent), "node long, a long, b long, links long"), purpose
        )


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = SIMILARITY_PERCENT,
    words: int = SHINGLE_WORDS,
    trees: int = TREES,
) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``id_column``, ``n_shingles`` (distinct shingles), ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (whether that is the
    document itself). Two documents are linked when their shingle sets share at least
    ``percent`` of their union. Null, empty and blank texts have no shingles and stay
    alone; further columns are ignored; repeated rows of an id count once.
    """
    texts = documents.select(
        quoted(id_column).cast("long").alias("id"), quoted(text_column).alias("text")
    )
    sketched = stored(
        texts.mapInArrow(
            _sketches(trees, LEVELS, words),
            "id long, n_shingles long, digest binary, branches array<long>",
        ),
        "shingle-sketches",
    )
    distinct = stored(
        sketched.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("branches").alias("branches"),
        ),
        "distinct-texts",
    )
    nodes = stored(_nodes(distinct, trees, percent), "join-nodes")
    with arrow_rows(documents.sparkSession, 2000):
        sets = stored(
            _probably_among(texts, nodes).mapInArrow(_sets(words), "id long, shingles binary"),
            "shingle-sets",
        ).dropDuplicates(["id"])

    early = _compared(
        nodes.filter(f"large or tree < {EARLY_TREES}").select("node", "part", "id"),
        sets,
        percent,
        "early-links",
    )
    joined = connected_components(early.select("a", "b"))
    pivots = _pivots(nodes.filter("large"), early)
    later = nodes.filter(f"not large and tree >= {EARLY_TREES}").select("node", "part", "id")
    open_members = _unconnected(
        later.union(pivots).distinct(), joined
    )
    late = _compared(open_members, sets, percent, "late-links")
    groups = connected_components(_edges_of(joined).union(late.select("a", "b")))
    across = _across_parts(nodes.filter("large").select("node", "id"), groups, sets, percent)
    if not across.isEmpty():
        groups = connected_components(_edges_of(groups).union(across))
    groups = groups.withColumnRenamed("node", "id")

    named = (
        distinct.select("digest", F.col("id"))
        .join(groups, "id", "left")
        .select("digest", F.coalesce("component", "id").alias("component"))
    )
    return (
        sketched.select("id", "n_shingles", "digest")
        .join(respread(named), "digest", "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.coalesce("component", "id").alias("component_id"),
            (F.col("id") == F.coalesce("component", "id")).alias("kept"),
        )
    )


def _probably_among(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is in ``members``, and few others; no text is shuffled.

    Each member marks one of ``MARKS`` bits. The bits are at most 2**20 words of 64, so every
    task can hold them, however many members there are. Others whose bit is marked by chance
    only cost their shingle set: they are in no node, so nothing is compared with them.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    word, place = F.shiftright(bit, 6).alias("word"), F.pmod(bit, F.lit(64)).cast("int").alias("place")
    marks = (
        members.select(word, place)
        .distinct()
        .groupBy("word")
        .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("marked"))
    )
    return (
        texts.select("id", "text", word, place)
        .join(F.broadcast(marks), "word")
        .where(F.getbit("marked", F.col("place")) == 1)
        .select("id", "text")
    )


def _of_like_size(rows: DataFrame, percent: int) -> DataFrame:
    """The members of small nodes that have another member near enough in size to be linked.

    Of two linked sets, the smaller has at least ``percent`` of the larger one's size. So the
    next smaller and the next larger member decide, and no link is lost.
    """
    by_size = Window.partitionBy("node").orderBy("n_shingles")
    size = F.col("n_shingles")
    smaller, larger = F.lag(size).over(by_size), F.lead(size).over(by_size)
    near = F.coalesce(100 * smaller >= percent * size, F.lit(False)) | F.coalesce(
        100 * size >= percent * larger, F.lit(False)
    )
    # Dealt anew, so that the join that ``rows`` comes from can still split a hot node.
    return rows.repartition("node").withColumn("near", near).filter("near")


def _nodes(distinct: DataFrame, trees: int, percent: int) -> DataFrame:
    """The nodes in which documents are compared: tree, node, part, id and large."""
    tree = F.explode(F.array(*[F.lit(t) for t in range(trees)])).alias("tree")
    rows = distinct.select("id", "n_shingles", "branches", tree)
    paths = []
    for level in range(LEVELS):
        before = F.col("tree") if level == 0 else paths[-1]
        paths.append(F.xxhash64(before, F.col("branches")[F.col("tree") * LEVELS + level]))
    rows = rows.select("id", "n_shingles", "tree", F.array(*paths).alias("path"))
    small = []
    for level in range(LEVELS):
        rows = rows.withColumn("node", F.col("path")[level])
        sizes = rows.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
        rows = rows.drop("size").join(respread(sizes), "node")
        if level == 0:
            rows = stored(rows, "first-branches")
        small.append(
            _of_like_size(rows.filter(f"size <= {NODE_LIMIT}"), percent).select(
                "tree", "node", F.lit(0).alias("part"), "id", F.lit(False).alias("large")
            )
        )
        rows = rows.filter(f"size > {NODE_LIMIT}")
    part = F.pmod(F.xxhash64("id", "tree"), F.ceil(F.col("size") / NODE_LIMIT)).cast("int")
    found = rows.select("tree", "node", part.alias("part"), "id", F.lit(True).alias("large"))
    for level_rows in small:
        found = found.union(level_rows)
    return found


def _pivots(large: DataFrame, links: DataFrame) -> DataFrame:
    """The parts of large nodes, each with the node's best-linked members added."""
    best = (
        links.groupBy("node", F.pmod(F.xxhash64("a"), F.lit(PIVOTS)).alias("seat"))
        .agg(F.max_by("a", "links").alias("id"))
        .select("node", "id")
    )
    parts = large.select("node", "part").distinct()
    return large.select("node", "part", "id").union(
        parts.join(best, "node").select("node", "part", "id")
    )


def _edges_of(components: DataFrame) -> DataFrame:
    """Known components as links to their smallest members."""
    return components.select(F.col("node").alias("a"), F.col("component").alias("b"))


def _across_parts(large: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the members of large nodes that ``groups`` does not connect.

    Members of one large component share parts of their own, which are never compared with
    each other; all others are dealt by component.
    """
    members = stored(
        large.join(respread(groups.withColumnRenamed("node", "id")), "id", "left").select(
            "node", "id", F.coalesce("component", "id").alias("component")
        ),
        "large-nodes",
    )
    sizes = members.groupBy("node", "component").agg(F.count("*").alias("size"))
    own = F.col("size") > NODE_LIMIT // 2
    rest = sizes.groupBy("node").agg(
        F.sum(F.when(own, 0).otherwise(F.col("size"))).alias("rest"), F.count("*").alias("components")
    )
    sizes = sizes.join(respread(rest.filter("components > 1")), "node")
    part = F.when(
        own,
        F.xxhash64("component", F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / NODE_LIMIT))),
    ).otherwise(F.pmod(F.xxhash64("component"), F.ceil(F.col("rest") / NODE_LIMIT)))
    dealt = stored(
        members.join(respread(sizes), ["node", "component"]).select(
            "node", part.alias("part"), "id", "component"
        ),
        "large-node-parts",
    )
    parts = dealt.groupBy("node", "part").agg(
        F.min("component").alias("least"), F.max("component").alias("most")
    )
    others = parts.select("node", *[F.col(c).alias(f"other_{c}") for c in ("part", "least", "most")])
    tasks = (
        parts.join(respread(others), "node")
        .filter("least(least, other_least) < greatest(most, other_most)")
        .select(
            "node",
            "part",
            F.least("part", "other_part").alias("low"),
            F.greatest("part", "other_part").alias("high"),
        )
    )
    placed = (
        dealt.join(sets, "id")
        .join(respread(tasks), ["node", "part"])
        .select("node", "low", "high", "part", "component", "shingles")
        .repartition("node", "low", "high")
        .sortWithinPartitions("node", "low", "high")
    )
    with arrow_rows(large.sparkSession, 1000):
        return stored(placed.mapInArrow(_compare_parts(percent), "a long, b long"), "part-links")


def _unconnected(members: DataFrame, joined: DataFrame) -> DataFrame:
    """The members of parts that hold more than one component so far."""
    known = (
        members.join(respread(joined.withColumnRenamed("node", "id")), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
        .select("node", "part", "id", "component")
    )
    still_open = (
        known.groupBy("node", "part")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .filter("low < high")
        .select("node", "part")
    )
    return known.select("node", "part", "id").join(respread(still_open), ["node", "part"])
