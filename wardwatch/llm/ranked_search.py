"""The best documents for each query text, by an exact score over shared words.

Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z are lower-cased.
A word counts the more, the fewer documents hold it, and the more often it occurs in the
document, with less and less gain and with an allowance for long documents:

    weight   w = floor(1000 * ln((2 N + 2) / (2 df + 1)))
    length   m = 75 + 25 n N / L
    score      = sum of w * (10^9 tf / (1000 tf + 12 m)) over the words of the query

N documents hold L words together, df of them hold the word, and the document has n words, tf
of them this one. Divisions round down. Scores are integers and equal on every machine.

A score is the inner product of a sparse query vector and a sparse document vector. Each task
puts its documents into ball trees: a node knows the centre of its documents and the radius
around it that holds them all, so that no document below it can score more than

    query * centre + |query| * radius

(rounded up). A query goes down the most promising branches first and leaves out those that
cannot reach its twentieth best score so far. At the leaves the true scores are computed. To
keep the balls small, words weigh their square root on both sides, which leaves the product as
it is but takes most of the length out of common words.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.llm.common import counted_words, stored, text_slices, word_characters

TOP = 20
SCALE = 1_000_000_000
# Queries are searched in blocks of about this many bytes, which the driver and every task hold.
QUERY_BYTES = 2_000_000
TREE_DOCUMENTS = 4096
LEAF_DOCUMENTS = 64
# Distances are rounded by less than this share of the squared lengths they are made from.
_ROUNDING = 1e-11

_WORDS = word_characters(digits=True)


class Queries(NamedTuple):
    """A block of queries: the number of each word, and each query's words with their counts."""

    numbers: dict[bytes, int]
    words: list[np.ndarray]
    counts: list[np.ndarray]


def read_queries(texts: list[str | None]) -> Queries:
    numbers: dict[bytes, int] = {}
    words, counts = [], []
    for text in texts:
        found = counted_words((text or "").encode(), _WORDS)
        words.append(np.array([numbers.setdefault(w, len(numbers)) for w in found], np.int64))
        counts.append(np.array(list(found.values()), np.int64))
    return Queries(numbers, words, counts)


def document_vectors(documents: DataFrame, queries: Queries) -> DataFrame:
    """The length of each document with words, and how often the words of the queries occur."""
    numbers = queries.numbers

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            lengths, words, counts = [], [], []
            for text in texts:
                found = counted_words(text, _WORDS)
                known = [(numbers[w], n) for w, n in found.items() if w in numbers]
                lengths.append(found.total())
                words.append([w for w, _ in known])
                counts.append([n for _, n in known])
            yield pa.record_batch(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(words, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))],
                ["doc_id", "n", "words", "counts"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n long, words array<int>, counts array<long>"
    return documents.select("doc_id", "text").mapInArrow(vectors, schema).where("n > 0")


class Documents(NamedTuple):
    """Sparse vectors row by row: row i has the entries from ``starts[i]`` to ``starts[i + 1]``."""

    ids: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Documents:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        entries = np.repeat(self.starts[rows] - starts[:-1], sizes) + np.arange(starts[-1])
        return Documents(self.ids[rows], starts, self.words[entries], self.values[entries])


class BallTree:
    """Documents in nested balls; each node covers a range of rows."""

    def __init__(self, documents: Documents, weights: np.ndarray):
        self.roots = np.sqrt(weights.astype(float))
        n = len(documents.ids)
        scaled = documents.values * self.roots[documents.words]
        owner = np.repeat(np.arange(n), np.diff(documents.starts))
        squares = np.bincount(owner, scaled**2, n)
        self.ranges, self.children, centres, self.radii, order = [], [], [], [], []

        def distances(rows: Documents, point: np.ndarray, of: np.ndarray) -> np.ndarray:
            """Squared distances of the rows from a point, rounded up."""
            values = rows.values * self.roots[rows.words] * point[rows.words]
            products = np.add.reduceat(values, rows.starts[:-1])
            norm = point @ point
            return np.maximum(squares[of] - 2 * products + norm, 0) + _ROUNDING * (squares[of] + norm)

        def dense(rows: Documents) -> np.ndarray:
            return np.bincount(rows.words, rows.values * self.roots[rows.words], len(weights))

        def grow(members: np.ndarray) -> int:
            rows = documents.take(members)
            node, begin = len(self.ranges), len(order)
            centre = dense(rows) / len(members)
            away = distances(rows, centre, members)
            self.ranges.append((begin, begin + len(members)))
            self.children.append(())
            centres.append(centre)
            self.radii.append(math.sqrt(away.max()))
            if len(members) <= LEAF_DOCUMENTS:
                order.extend(members)
                return node
            # Halve the members between the one farthest out and the one farthest from it.
            one = distances(rows, dense(rows.take(np.array([away.argmax()]))), members)
            other = distances(rows, dense(rows.take(np.array([one.argmax()]))), members)
            nearest = np.argsort(one - other, kind="stable")
            half = len(members) // 2
            self.children[node] = (grow(members[nearest[:half]]), grow(members[nearest[half:]]))
            return node

        grow(np.arange(n))
        self.documents = documents.take(np.array(order))
        self.centres, self.radii = np.array(centres), np.array(self.radii)

    def search(self, words: np.ndarray, values: np.ndarray, query: np.ndarray, best: Best) -> None:
        """Add to ``best`` every document that belongs there.

        ``query`` holds the ``values`` of the query's ``words`` at their places.
        """
        scaled = values / np.where(self.roots[words] > 0, self.roots[words], 1)
        bounds = self.centres[:, words] @ scaled + math.sqrt(scaled @ scaled) * self.radii
        bounds = bounds * (1 + 1e-9) + 1
        starts = self.documents.starts
        waiting = [(-bounds[0], 0)]
        while waiting and -waiting[0][0] >= best.least:
            _, node = heapq.heappop(waiting)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            begin, end = self.ranges[node]
            first, last = starts[begin], starts[end]
            products = query[self.documents.words[first:last]] * self.documents.values[first:last]
            scores = np.add.reduceat(products, starts[begin:end] - first)
            best.add(scores, self.documents.ids[begin:end])


class Best:
    """The highest scores so far, at most ``top``; of equal scores those of the smallest ids."""

    def __init__(self, top: int):
        self.top, self.least = top, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        order = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.top:
            self.least = self.scores[-1]


def _read_vectors(batches: Iterator[pa.RecordBatch], n_documents: int, n_words: int) -> Iterator[Documents]:
    """The documents of a task with the values that queries are multiplied by, tree by tree."""
    for batch in batches:
        for start in range(0, batch.num_rows, TREE_DOCUMENTS):
            part = batch.slice(start, TREE_DOCUMENTS)
            ids, lengths, words, counts = part.columns
            allowance = np.array([75 + 25 * n * n_documents // n_words for n in lengths.to_pylist()], np.int64)
            starts = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])
            tf = counts.flatten().to_numpy()
            values = SCALE * tf // (1000 * tf + 12 * np.repeat(allowance, np.diff(starts)))
            yield Documents(ids.to_numpy(), starts, words.flatten().to_numpy(), values)


def _search_block(documents: DataFrame, texts: list[str | None], top: int) -> DataFrame:
    """The best documents of every task for each text: query (its place), doc_id and score."""
    queries = read_queries(texts)
    vectors = stored(document_vectors(documents, queries), "word-vectors")
    n_documents, n_words = vectors.agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(queries.numbers), np.int64)
    for word, df in vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        weights[word] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in queries.words]
        query = np.zeros(len(weights), np.int64)
        for some in _read_vectors(batches, n_documents, n_words):
            tree = BallTree(some, weights)
            for words, counts, found in zip(queries.words, queries.counts, best):
                query[words] = weights[words] * counts
                tree.search(words, query[words], query, found)
                query[words] = 0
        for i, found in enumerate(best):
            yield pa.record_batch(
                [pa.array([i] * len(found.ids), pa.int32()), pa.array(found.ids), pa.array(found.scores)],
                ["query", "doc_id", "score"],
            )

    searched = vectors.where("size(words) > 0 AND doc_id IS NOT NULL").withColumn("doc_id", F.col("doc_id").cast("long"))
    return searched.mapInArrow(search, "query int, doc_id long, score long")


def ranked_search(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of each item, as item_id, rank, doc_id and score.

    Only scores above 0 count; equal ones are ranked by ascending doc_id. Every row of
    ``items`` is a query of its own, also when its id is NULL or occurs twice; items without
    words, or without any in the documents, have no rows. Documents without an id cannot be
    named in the result; they count in N, L and df only.
    """
    spark = items.sparkSession
    items = items.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // QUERY_BYTES
    results = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame(
            [(i, row.item_id) for i, row in enumerate(rows)],
            f"query int, item_id {items.schema['item_id'].dataType.simpleString()}",
        )
        found = _search_block(documents, [row.text for row in rows], top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        results.append(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)
