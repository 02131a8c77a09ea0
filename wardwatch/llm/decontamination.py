"""Benchmark text inside training documents, found with an FM-index per shard of documents.

Each shard of documents becomes one text of word numbers with an FM-index: the
Burrows-Wheeler transform in a wavelet matrix for rank queries, and a sample of suffix
positions. All benchmark phrases are searched backwards at once, their occurrences located
through the samples, and overlapping occurrences merged.

Words that no phrase contains can never match. They become one separator, and stretches
between separators that are shorter than every phrase are left out of the index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.common import quoted, row_key, stored, text_slices

PHRASE_WORDS = 13
# A document counts as contaminated when at least one word in this many is benchmark text.
CONTAMINATED_ONE_IN = 20
SAMPLE_EVERY = 8
# Phrases are searched in blocks of at most this many benchmark words, each in its own pass.
BLOCK_WORDS = 2_000_000

# ASCII letters and digits are parts of words, as is everything beyond ASCII.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256)
)


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(_FOLD).split()


class FMIndex:
    """A searchable text of the integers up to ``largest``, of which 0 is the end mark."""

    def __init__(self, text: np.ndarray, largest: int, sample_every: int = SAMPLE_EVERY):
        order = _suffix_order(text)
        transformed = text[order - 1]
        self.size = len(text)
        self.bits = max(1, largest.bit_length())
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=1 << self.bits))))
        self.levels, self.zeros = [], []
        current = transformed
        for bit in range(self.bits - 1, -1, -1):
            ones = (current >> bit) & 1
            self.levels.append(np.concatenate(([0], np.cumsum(ones))))
            self.zeros.append(len(ones) - int(ones.sum()))
            current = np.concatenate((current[ones == 0], current[ones == 1]))
        self.sampled = order % sample_every == 0
        self.positions = np.where(self.sampled, order, -1)

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each end."""
        start, end = np.zeros_like(ends), ends
        for level, (ones, zeros) in enumerate(zip(self.levels, self.zeros)):
            up = (symbols >> (self.bits - 1 - level)) & 1
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase (one row each, all as long)."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.size, dtype=np.int64)
        alive = np.arange(len(phrases))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbols = phrases[alive, column]
            first = self.before[symbols]
            low[alive] = first + self.rank(symbols, low[alive])
            high[alive] = first + self.rank(symbols, high[alive])
            alive = alive[low[alive] < high[alive]]
            if not len(alive):
                break
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to the next sampled one, count the steps."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        left = np.nonzero(~self.sampled[rows])[0]
        while len(left):
            symbols = self._symbols(rows[left])
            rows[left] = self.before[symbols] + self.rank(symbols, rows[left])
            steps[left] += 1
            left = left[~self.sampled[rows[left]]]
        return self.positions[rows] + steps

    def _symbols(self, at: np.ndarray) -> np.ndarray:
        """The symbols of the transform at the given places."""
        value = np.zeros_like(at)
        for ones, zeros in zip(self.levels, self.zeros):
            bit = ones[at + 1] - ones[at]
            at = np.where(bit, zeros + ones[at], at - ones[at])
            value = value * 2 + bit
        return value


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the length they are sorted to."""
    _, rank = np.unique(text, return_inverse=True)
    length, size = 1, len(text)
    while True:
        following = np.zeros(size, dtype=np.int64)
        following[: size - length] = rank[length:] + 1 if length < size else 0
        keys = rank.astype(np.int64) * (size + 1) + following
        order = np.argsort(keys, kind="stable")
        steps = np.concatenate(([0], np.cumsum(np.diff(keys[order]) != 0)))
        rank = np.empty(size, dtype=np.int64)
        rank[order] = steps
        if steps[-1] == size - 1:
            return order
        length *= 2


class Phrases:
    """The phrases of some benchmark items, and the items each belongs to."""

    def __init__(self, items: list[tuple[str, bytes]], words: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            # 0 ends a text and 1 separates, so words start at 2.
            numbers = [
                self.vocabulary.setdefault(w, len(self.vocabulary) + 2) for w in plain_words(text)
            ]
            length = min(words, len(numbers))
            for start in range(len(numbers) - length + 1 if length else 0):
                owners.setdefault(tuple(numbers[start : start + length]), set()).add(item)
        by_length: dict[int, list[tuple[int, ...]]] = {}
        for phrase in owners:
            by_length.setdefault(len(phrase), []).append(phrase)
        self.groups = [
            (length, np.array(group, dtype=np.int64), [owners[p] for p in group])
            for length, group in sorted(by_length.items())
        ]
        self.shortest = min(by_length, default=0)

    def find(self, texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray], list[set[str]]]:
        """Per text: its word count, the places of its hit words, and the items found."""
        numbers = [
            np.fromiter(map(self.vocabulary.get, words, _ones(words)), np.int64, len(words))
            for words in map(plain_words, texts)
        ]
        counts = np.array([len(n) for n in numbers], dtype=np.int64)
        starts = np.concatenate(([0], np.cumsum(counts + 1)))
        hits = np.zeros(starts[-1] + 1, dtype=np.int64)
        items: list[set[str]] = [set() for _ in texts]
        whole = np.ones(starts[-1], dtype=np.int64)
        for start, own in zip(starts, numbers):
            whole[start : start + len(own)] = own
        kept = self._long_stretches(whole)
        if self.groups and len(kept):
            index = FMIndex(np.concatenate((whole[kept], [0])), len(self.vocabulary) + 1)
            for length, phrases, owners in self.groups:
                low, high = index.search(phrases)
                found = np.nonzero(high > low)[0]
                if not len(found):
                    continue
                sizes = (high - low)[found]
                rows = np.repeat(low[found] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                places = kept[index.locate(rows)]
                np.add.at(hits, places, 1)
                np.add.at(hits, places + length, -1)
                texts_of = np.searchsorted(starts, places, side="right") - 1
                for text, phrase in set(zip(texts_of.tolist(), np.repeat(found, sizes).tolist())):
                    items[text] |= owners[phrase]
        covered = np.cumsum(hits) > 0
        return (
            counts,
            [np.nonzero(covered[s : s + c])[0] for s, c in zip(starts, counts)],
            items,
        )

    def _long_stretches(self, whole: np.ndarray) -> np.ndarray:
        """Places of all words in stretches a phrase can fit in, each with its separator."""
        gaps = np.nonzero(whole == 1)[0]
        sizes = np.diff(np.concatenate(([-1], gaps))) - 1
        return np.nonzero(np.repeat(sizes >= max(1, self.shortest), sizes + 1))[0]


def _ones(words: list[bytes]) -> Iterator[int]:
    return iter([1] * len(words))


def _search(phrases: Broadcast, again: bool, more: bool):
    """Searches each slice of documents as one shard.

    ``again`` tells that the documents come with the matches of other phrases, which are kept;
    with ``more`` the texts are passed on for the next phrases.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            counts, places, items = phrases.value.find(texts)
            if again:
                for i, (spans, names) in enumerate(
                    zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
                ):
                    known = [np.arange(s["start"], s["end"]) for s in spans]
                    places[i] = np.unique(np.concatenate([places[i], *known])).astype(np.int64)
                    items[i] = items[i] | set(names)
            spans = []
            for hit in places:
                cuts = np.nonzero(np.diff(hit) > 1)[0] + 1
                runs = [r for r in np.split(hit, cuts) if len(r)]
                spans.append([{"start": int(r[0]), "end": int(r[-1]) + 1} for r in runs])
            columns = {
                "id": batch.column(0),
                "n_words": pa.array(counts),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "items": pa.array([sorted(i - {None}) for i in items], pa.list_(pa.string())),
            }
            if more:
                columns["text"] = batch.column("text")
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, bytes]]]:
    """Benchmark items in blocks of bounded size."""
    block: list[tuple[str | None, bytes]] = []
    held = 0
    for item, text in benchmark.toLocalIterator():
        encoded = (text or "").encode()
        if not encoded:
            continue
        block.append((item, encoded))
        held += encoded.count(b" ") + 1
        if held >= BLOCK_WORDS:
            yield block
            block, held = [], 0
    if block:
        yield block


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    words: int = PHRASE_WORDS,
) -> DataFrame:
    """Where documents repeat ``words`` consecutive words of a benchmark item.

    An item with fewer words is searched as a whole; one without words is never found.
    Words are lower-cased (A-Z) runs of letters, digits and non-ASCII characters.

    Returns ``id_column``, ``n_words``, ``n_hit`` (words inside any occurrence), ``spans``
    (merged stretches of such words, by word number, end exclusive), ``items`` (found items
    as sorted strings) and ``contaminated`` (at least one word in 20 is hit). Null and empty
    texts have no words and no hits; further columns are ignored. Every row of ``documents``
    gives one row. Items without an id count as hits, but cannot be listed.

    A large benchmark is searched in blocks, one after the other, so that the executors never
    hold more than one.
    """
    spark = documents.sparkSession
    texts = documents.select(quoted(id_column).alias("id"), quoted(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = (
        f"id {kind}, n_words long, spans array<struct<start long, end long>>, items array<string>"
    )
    wanted = benchmark.select(quoted(item_column).cast("string"), quoted(item_text_column))
    blocks = _blocks(wanted)
    block, found, again = next(blocks, []), texts, False
    while block is not None:
        following = next(blocks, None)
        more = following is not None
        phrases = spark.sparkContext.broadcast(Phrases(block, words))
        found = found.mapInArrow(_search(phrases, again, more), schema + (", text string" if more else ""))
        if more:
            found = stored(found, "benchmark-matches")
            phrases.unpersist()
        block, again = following, True
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("n_hit", hit).select(
        F.col("id").alias(id_column),
        "n_words",
        "n_hit",
        "spans",
        "items",
        ((F.col("n_hit") > 0) & (F.col("n_hit") * CONTAMINATED_ONE_IN >= F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated by a benchmark, in their own columns."""
    keyed = documents.withColumn("__key", row_key("doc_id", "text"))
    bad = benchmark_matches(keyed, benchmark, "__key").filter("contaminated").select("__key")
    return keyed.join(bad, "__key", "left_anti").select(*map(quoted, documents.columns))
