"""Near-duplicate embeddings by spherical-cap filters.

Each label's unit sphere is covered by random directions. A direction is a product code: the
vector is rotated and cut into blocks, each block has a small random codebook, and a
direction takes one codeword from every block. A vector belongs to the filters whose
direction it exceeds a threshold with; list decoding finds them by combining block scores,
without visiting all directions. Close vectors share many filters, others few; vectors that
share a filter are compared exactly.

A filter with many members is compared in blocks of at most ``BLOCK_ROWS``, each pair of
blocks in a task of its own. A pair counts in its first common filter only, so the
number of links is exact without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.common import arrow_rows, quoted, respread, stored
from wardwatch.llm.components import connected_components

COSINE = 0.93
BLOCKS = 2
CODEWORDS = 128
CAP = 2.8
# A vector also takes the filters that come this close to its best one, so that vectors far
# from all directions have enough filters too.
NEAR_BEST = 0.8
BLOCK_ROWS = 512
SEED = 20240501


class CapFilters:
    """Random product-code directions and the filters each vector exceeds."""

    def __init__(self, dimension: int, blocks: int, codewords: int, cap: float, seed: int = SEED):
        rng = np.random.default_rng(seed)
        self.blocks = max(1, min(blocks, dimension))
        rotation, _ = np.linalg.qr(rng.standard_normal((dimension, dimension)))
        self.rotation = rotation
        self.cuts = np.linspace(0, dimension, self.blocks + 1).astype(int)
        self.codebooks = []
        for low, high in zip(self.cuts[:-1], self.cuts[1:]):
            words = rng.standard_normal((high - low, codewords))
            words *= np.sqrt((high - low) / dimension) / np.linalg.norm(words, axis=0)
            self.codebooks.append(words)
        self.codewords = codewords
        self.threshold = cap / np.sqrt(dimension)

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and filter numbers of all filters that unit ``vectors`` exceed.

        Extends codes block by block and keeps those that the best remaining codewords can
        still lift over the threshold, or over ``NEAR_BEST`` of the best direction's score
        where that is lower.
        """
        turned = vectors @ self.rotation
        scores = [
            turned[:, low:high] @ book
            for low, high, book in zip(self.cuts[:-1], self.cuts[1:], self.codebooks)
        ]
        best = np.array([s.max(axis=1) for s in scores])
        reach = np.vstack([np.cumsum(best[::-1], axis=0)[::-1][1:], np.zeros(len(vectors))])
        rows = np.arange(len(vectors))
        needed = np.minimum(self.threshold, best.sum(axis=0) * NEAR_BEST)
        codes, total = np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        for block, score in enumerate(scores):
            summed = total[:, None] + score[rows]
            kept, word = np.nonzero(summed + reach[block][rows][:, None] >= needed[rows][:, None] - 1e-12)
            codes = codes[kept] * self.codewords + word
            total, rows = summed[kept, word], rows[kept]
        return rows, codes


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _decoded(blocks: int, codewords: int, cap: float):
    """Each vector with its list of filters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[int, CapFilters] = {}
        for batch in batches:
            ids, packed = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            sizes = np.array([len(p) // 8 for p in packed], dtype=np.int64)
            for size in np.unique(sizes).tolist():
                caps = made.setdefault(size, CapFilters(size, blocks, codewords, cap))
                chosen = np.nonzero(sizes == size)[0]
                for part in np.array_split(chosen, len(chosen) // 1000 + 1):
                    vectors = np.frombuffer(b"".join(packed[i] for i in part)).reshape(-1, size)
                    rows, codes = caps.decode(_unit(vectors))
                    ends = np.searchsorted(rows, np.arange(len(part) + 1)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[part]), pa.ListArray.from_arrays(ends, pa.array(codes))],
                        ["id", "filters"],
                    )

    return run


def links_between(
    left: np.ndarray, right: np.ndarray, here: int, cosine: float, same: bool, caps: CapFilters
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of close unit vectors for which filter ``here`` is the first common one."""
    near = left @ right.T >= cosine
    if same:
        near = np.triu(near, 1)
    a, b = np.nonzero(near)
    if not len(a):
        return a, b
    own, other = np.unique(a), np.unique(b)
    rows, codes = caps.decode(np.concatenate((left[own], right[other])))
    rows, codes = rows[codes < here], codes[codes < here]
    names, codes = np.unique(codes, return_inverse=True)
    holds = np.zeros((len(own) + len(other), len(names)), dtype=np.float32)
    holds[rows, codes] = 1
    common = holds[: len(own)] @ holds[len(own) :].T
    first = common[np.searchsorted(own, a), np.searchsorted(other, b)] == 0
    return a[first], b[first]


def _verify(cosine: float, blocks: int, codewords: int, cap: float):
    """Compares the rows of each (label, filter, block pair), which follow each other."""
    made: dict[int, CapFilters] = {}

    def links(key: tuple, rows: list[tuple]) -> list[tuple[int, int, int]]:
        _, here, low, high = key
        sizes = {len(r[1]) for r in rows}
        if len(sizes) > 1:
            return [x for n in sizes for x in links(key, [r for r in rows if len(r[1]) == n])]
        vectors = _unit(np.frombuffer(b"".join(r[1] for r in rows)).reshape(len(rows), -1))
        size = vectors.shape[1]
        if size not in made:
            made[size] = CapFilters(size, blocks, codewords, cap)
        side, weights = np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
        left, right = np.nonzero(side == low)[0], np.nonzero(side == high)[0]
        if not len(left) or not len(right):
            return []
        a, b = links_between(vectors[left], vectors[right], here, cosine, low == high, made[size])
        a, b = left[a], right[b]
        counts = np.bincount(a, weights[b], len(rows)) + np.bincount(b, weights[a], len(rows))
        root = _roots(len(rows), a, b)
        return [(rows[i][0], rows[root[i]][0], int(counts[i])) for i in np.nonzero(counts)[0]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list = []
        current = None
        for batch in batches:
            done = []
            columns = [batch.column(i).to_pylist() for i in range(8)]
            for label, here, low, high, *row in zip(*columns):
                if (label, here, low, high) != current:
                    if len(rows) > 1:
                        done += links(current, rows)
                    current, rows = (label, here, low, high), []
                rows.append(tuple(row))
            yield _edges(done)
        if len(rows) > 1:
            yield _edges(links(current, rows))

    return run


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row number that each row reaches over the given links."""
    root = np.arange(count)
    while len(a):
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            break
    return root


def _edges(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = np.array(rows, dtype=np.int64).reshape(-1, 3)
    return pa.RecordBatch.from_arrays([pa.array(columns[:, i]) for i in range(3)], ["a", "b", "links"])


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as packed doubles, so that equal ones compare as equal values."""
    for batch in batches:
        vectors = batch.column(2).to_pylist()
        packed = [(np.array(v, dtype=np.float64) + 0.0).tobytes() for v in vectors]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(packed, pa.binary())],
            ["id", "label", "vector"],
        )


def near_duplicate_vectors(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    cosine: float = COSINE,
    blocks: int = BLOCKS,
    codewords: int = CODEWORDS,
    cap: float = CAP,
) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``cosine``.

    Returns ``id_column``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id reachable over links, its own included) and ``kept`` (whether that is
    the vector itself). Vectors without a label, null, empty or zero vectors and vectors
    with null or non-finite components link with nothing, nor do vectors of different
    length. ``cap`` is the filter threshold in standard deviations of a random score; lower
    values raise recall and cost.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(
        quoted(id_column).cast("long").alias("id"),
        quoted(label_column).cast("string").alias("label"),
        quoted(vector_column).cast("array<double>").alias("vector"),
    )
    usable = F.coalesce(F.col("label").isNotNull() & _usable(F.col("vector")), F.lit(False))
    packed = stored(
        rows.filter(usable).mapInArrow(_packed, "id long, label string, vector binary"), "vectors"
    )
    distinct = stored(
        packed.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    decoded = stored(
        distinct.select("id", "vector").mapInArrow(
            _decoded(blocks, codewords, cap), "id long, filters array<long>"
        ),
        "vector-filters",
    )
    members = (
        decoded.join(distinct, "id")
        .select("label", F.explode("filters").alias("filter"), "id", "vector", "copies")
    )
    sizes = (
        members.groupBy("label", "filter").agg(F.count("*").alias("size")).filter("size > 1")
    )
    side = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = (
        members.join(respread(sizes), ["label", "filter"])
        .withColumn("parts", F.ceil(F.col("size") / BLOCK_ROWS))
        .withColumn("side", side)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)))
        .select(
            "label",
            "filter",
            F.least("side", "other").alias("low"),
            F.greatest("side", "other").alias("high"),
            "id",
            "vector",
            "side",
            "copies",
        )
        .repartition("label", "filter", "low", "high")
        .sortWithinPartitions("label", "filter", "low", "high")
    )
    with arrow_rows(spark, 2000):
        links = stored(
            dealt.mapInArrow(
                _verify(cosine, blocks, codewords, cap), "a long, b long, links long"
            ),
            "vector-links",
        )
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    named = (
        distinct.join(groups, "id", "left")
        .join(counts, "id", "left")
        .select(
            "label",
            "vector",
            F.coalesce("component", "id").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    linked = packed.join(respread(named), ["label", "vector"]).select("id", "component", "links")
    return (
        rows.select("id")
        .join(linked, "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("component", "id") == F.col("id")).alias("kept"),
        )
    )
