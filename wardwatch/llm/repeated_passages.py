"""Passages of many words that repeat across documents, found by super-k-mer partitioning.

Every window of ``WINDOW_WORDS`` words has a minimiser: the run of ``SEED_WORDS`` words in it
that a hash ranks first. Neighbouring windows mostly share it, so they travel together, as
one packed string of words, to the bucket of their minimiser. Equal windows have equal
minimisers and meet there, where sorting finds the first document of each.

* Only minimisers that occur in two documents travel: no other window can repeat.
* Equal packed strings travel once, with the smallest document id.
* A minimiser with more than ``BUCKET_STRINGS`` different strings (a passage quoted all
  over the corpus) is not gathered in one task: its windows travel singly, by their hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.common import (
    arrow_rows,
    quoted,
    respread,
    run_hashes,
    stored,
    text_slices,
    word_hashes,
)

WINDOW_WORDS = 50
SEED_WORDS = 8
BUCKET_STRINGS = 2000


def super_kmers(
    hashes: np.ndarray, window: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and minimiser of each run of windows that share one."""
    seeds = run_hashes(hashes, seed)
    span = window - seed + 1
    if len(seeds) < span:
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(0, np.uint64)
    covered, least = 1, seeds
    while covered < span:
        step = min(covered, span - covered)
        least = np.minimum(least[: len(least) - step], least[step:])
        covered += step
    starts = np.concatenate(([0], np.nonzero(least[1:] != least[:-1])[0] + 1))
    counts = np.diff(np.concatenate((starts, [len(least)])))
    return starts, counts, least[starts]


def _scan(window: int, seed: int):
    """Per document: its word count, the digest of its words, and its super-k-mers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            counts, digests, runs = [], [], []
            for text in texts:
                words = text.split()
                counts.append(len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
                starts, sizes, minimisers = super_kmers(word_hashes(words), window, seed)
                runs.append((starts, sizes, minimisers.view(np.int64)))
            offsets = np.concatenate(([0], np.cumsum([len(r[0]) for r in runs]))).astype(np.int32)
            flat = [np.concatenate([r[i] for r in runs]) for i in range(3)]
            struct = pa.StructArray.from_arrays(
                [
                    pa.array(flat[0].astype(np.int32)),
                    pa.array(flat[1].astype(np.int32)),
                    pa.array(flat[2]),
                ],
                ["start", "windows", "minimiser"],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(digests),
                    pa.ListArray.from_arrays(offsets, struct),
                ],
                ["id", "n_words", "digest", "runs"],
            )

    return run


def _pack(window: int):
    """The packed strings of a document's listed super-k-mers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            rows: list[tuple] = []
            for doc, text, runs in zip(
                batch.column(0).to_pylist(), texts, batch.column(2).to_pylist()
            ):
                words = text.split()
                for run_ in runs:
                    start, windows = run_["start"], run_["windows"]
                    packed = b" ".join(words[start : start + windows + window - 1])
                    digest = hashlib.blake2b(packed, digest_size=16).digest()
                    rows.append((doc, start, run_["minimiser"], digest, packed))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)],
                ["id", "start", "minimiser", "digest", "packed"],
            )

    return run


def first_owners(strings: list[bytes], owners: list[int], window: int) -> list[np.ndarray]:
    """For each string, the smallest owner of each of its windows among all strings."""
    hashes = [run_hashes(word_hashes(s.split()), window) for s in strings]
    sizes = [len(h) for h in hashes]
    _, codes = np.unique(np.concatenate(hashes), return_inverse=True)
    least = np.full(codes.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, codes, np.repeat(np.array(owners, dtype=np.int64), sizes))
    return np.split(least[codes], np.cumsum(sizes)[:-1])


def _settle(window: int):
    """The first owner of every window of a bucket; a bucket's rows follow each other."""

    def settled(bucket: list[tuple[bytes, bytes, int]]) -> list[tuple[bytes, np.ndarray]]:
        digests, strings, owners = zip(*bucket)
        return list(zip(digests, first_owners(list(strings), list(owners), window)))

    def batch_of(rows: list[tuple[bytes, np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [
                pa.array([r[0] for r in rows], pa.binary()),
                pa.array([r[1] for r in rows], pa.list_(pa.int64())),
            ],
            ["digest", "owners"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket: list = []
        current = None
        for batch in batches:
            done = []
            for key, *row in zip(*[batch.column(i).to_pylist() for i in range(4)]):
                if key != current:
                    if bucket:
                        done += settled(bucket)
                    current, bucket = key, []
                bucket.append(tuple(row))
            yield batch_of(done)
        if bucket:
            yield batch_of(settled(bucket))

    return run


def _single_windows(window: int):
    """The windows of each string, each with a hash of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, strings, owners = [batch.column(i).to_pylist() for i in (1, 2, 3)]
            for digest, string, owner in zip(digests, strings, owners):
                hashes = run_hashes(word_hashes(string.split()), window).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([digest] * len(hashes), pa.binary()),
                        pa.array(np.arange(len(hashes), dtype=np.int32)),
                        pa.array(hashes),
                        pa.array(np.full(len(hashes), owner, dtype=np.int64)),
                    ],
                    ["digest", "place", "window", "owner"],
                )

    return run


def _removals(window: int):
    """Per document: how many words go, and the text and digest of the words that stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            removed, kept_texts, digests = [], [], []
            for doc, text, found in zip(
                batch.column(0).to_pylist(), texts, batch.column(2).to_pylist()
            ):
                words = text.split()
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                for part in found:
                    repeats = np.nonzero(np.array(part["owners"]) < doc)[0] + part["start"]
                    np.add.at(gone, repeats, 1)
                    np.add.at(gone, repeats + window, -1)
                stays = np.cumsum(gone)[:-1] == 0
                kept = b" ".join([w for w, s in zip(words, stays.tolist()) if s])
                removed.append(len(words) - int(stays.sum()))
                kept_texts.append(kept.decode())
                digests.append(hashlib.sha256(kept).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(removed, pa.int64()), pa.array(kept_texts, pa.string()), pa.array(digests, pa.string())],
                ["id", "n_removed", "kept_text", "kept_sha256"],
            )

    return run


def repeated_passages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW_WORDS,
    seed: int = SEED_WORDS,
    bucket_strings: int = BUCKET_STRINGS,
) -> DataFrame:
    """Remove from each document the passages that a document with a smaller id also has.

    A word goes when a window of ``window`` consecutive words covers it whose words also
    start in a document with a smaller id. Words are separated by ASCII white space.

    Returns ``id_column``, ``n_words``, ``n_removed``, ``kept_sha256`` (the kept words,
    joined by single spaces) and ``kept_text`` (that text where words went, else null: the
    document stays as it is). Null, empty and short texts lose nothing.
    """
    if not 0 < seed <= window:
        raise ValueError("seed must lie between 1 and window")
    spark = documents.sparkSession
    texts = documents.select(
        quoted(id_column).cast("long").alias("id"), quoted(text_column).alias("text")
    )
    scanned = stored(
        texts.mapInArrow(
            _scan(window, seed),
            "id long, n_words long, digest string,"
            " runs array<struct<start int, windows int, minimiser long>>",
        ),
        "super-k-mers",
    )
    runs = scanned.select("id", F.explode("runs").alias("run")).select("id", "run.*")
    shared = (
        runs.groupBy("minimiser")
        .agg(F.min("id").alias("low"), F.max("id").alias("high"))
        .filter("low < high")
        .select("minimiser")
    )
    travelling = (
        runs.join(respread(shared), "minimiser", "left_semi")
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "windows", "minimiser")).alias("runs"))
    )
    with arrow_rows(spark, 1000):
        packed = stored(
            texts.join(travelling, "id").select("id", "text", "runs").mapInArrow(
                _pack(window),
                "id long, start int, minimiser long, digest binary, packed binary",
            ),
            "packed-strings",
        )
    strings = stored(
        packed.groupBy("minimiser", "digest").agg(
            F.first("packed").alias("packed"), F.min("id").alias("owner")
        ),
        "distinct-strings",
    )
    crowded = (
        strings.groupBy("minimiser").count().filter(F.col("count") > bucket_strings).select("minimiser")
    )
    single = strings.join(respread(crowded), "minimiser", "left_semi")
    bucketed = strings.join(respread(crowded), "minimiser", "left_anti")
    columns = ["minimiser", "digest", "packed", "owner"]
    windows = single.select(columns).mapInArrow(
        _single_windows(window), "digest binary, place int, window long, owner long"
    )
    first = windows.groupBy("window").agg(F.min("owner").alias("first_owner"))
    with arrow_rows(spark, 2000):
        owners = stored(
            bucketed.select(columns)
            .repartition("minimiser")
            .sortWithinPartitions("minimiser")
            .mapInArrow(_settle(window), "digest binary, owners array<long>")
            .union(
                windows.join(respread(first), "window")
                .groupBy("digest")
                .agg(F.sort_array(F.collect_list(F.struct("place", "first_owner"))).alias("all"))
                .select("digest", F.col("all.first_owner"))
            ),
            "window-owners",
        )
        repeats = (
            packed.select("id", "start", "digest")
            .join(respread(owners), "digest")
            .filter(F.array_min("owners") < F.col("id"))
            .groupBy("id")
            .agg(F.collect_list(F.struct("start", "owners")).alias("found"))
        )
        cut = stored(
            texts.join(repeats, "id").select("id", "text", "found").mapInArrow(
                _removals(window),
                "id long, n_removed long, kept_text string, kept_sha256 string",
            ),
            "cut-texts",
        )
    return (
        scanned.select("id", "n_words", "digest")
        .join(cut, "id", "left")
        .select(
            F.col("id").alias(id_column),
            "n_words",
            F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
            F.coalesce("kept_sha256", "digest").alias("kept_sha256"),
            "kept_text",
        )
    )
