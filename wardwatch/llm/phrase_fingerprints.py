"""Fingerprints of documents from the phrases that a compressor would learn from them.

A text is read from left to right and cut into phrases: each is the shortest stretch that has
not been a phrase before (the dictionary of Lempel and Ziv). Texts that compress well together
share many phrases. The fingerprint is a minimum-hash signature of the phrase set: for each of
``SLOTS`` hash functions one byte of the smallest hash. The share of equal bytes, corrected for
chance, estimates which part of all phrases of two texts they have in common.

Equal texts have equal fingerprints. Texts without characters have no phrases; they are alike
with each other (1) and unlike all others (0).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.llm.common import mixed, stored, text_slices, word_hashes

SLOTS = 128
# Phrases hashed at once, so that a long text needs no more memory than a short one.
_PHRASES_AT_ONCE = 4096
_SEEDS = mixed(np.arange(1, SLOTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_NOTHING = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)


def learn_phrases(text: str, known: set[str], begun: str = "") -> tuple[list[str], str]:
    """The new phrases of ``text``, which are added to ``known``, and the unfinished last one.

    ``begun`` is the unfinished phrase of the text before.
    """
    new, text, start = [], begun + text, 0
    for end in range(len(begun) + 1, len(text) + 1):
        phrase = text[start:end]
        if phrase not in known:
            known.add(phrase)
            new.append(phrase)
            start = end
    return new, text[start:]


def smallest_hashes(phrases: list[str]) -> np.ndarray:
    """The smallest hash of the phrases under each hash function."""
    smallest = _NOTHING
    for start in range(0, len(phrases), _PHRASES_AT_ONCE):
        some = phrases[start : start + _PHRASES_AT_ONCE]
        hashes = word_hashes([p.encode() for p in some])
        smallest = np.minimum(smallest, mixed(hashes[:, None] ^ _SEEDS[None, :]).min(axis=0))
    return smallest


def fingerprint(smallest: np.ndarray) -> str:
    """The signature as hexadecimal text; empty for a text without phrases."""
    if np.array_equal(smallest, _NOTHING):
        return ""
    return (smallest & np.uint64(0xFF)).astype(np.uint8).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """The estimated share of common phrases of two fingerprinted texts, from 0 to 1."""
    if not a or not b:
        return float(a == b)
    equal = np.mean(np.frombuffer(bytes.fromhex(a), np.uint8) == np.frombuffer(bytes.fromhex(b), np.uint8))
    return max(0.0, float((equal - 1 / 256) / (1 - 1 / 256)))


class Prints(NamedTuple):
    """What is known of a text once it is read: its fingerprint and that of its edited text."""

    own: str
    edited: str
    edited_sha256: str


def edited_prints(text: str, following: str | None) -> Prints:
    """Fingerprint ``text`` and its edited text.

    The edited text has the last third replaced by the beginning of ``following``; None leaves
    it out. Both begin alike, so that part is read once.
    """
    cut = len(text) - len(text) // 3
    known: set[str] = set()
    phrases, begun = learn_phrases(text[:cut], known)
    shared = smallest_hashes(phrases)
    own_end, rest = learn_phrases(text[cut:], known, begun)
    # What is left at the end is a phrase that occurred before, so it adds nothing.
    own = fingerprint(np.minimum(shared, smallest_hashes(own_end)))
    if following is None:
        return Prints(own, "", "")
    known.difference_update(own_end)
    ending = following[: len(text) - cut]
    edited_end, _ = learn_phrases(ending, known, begun)
    edited = fingerprint(np.minimum(shared, smallest_hashes(edited_end)))
    return Prints(own, edited, hashlib.sha256((text[:cut] + ending).encode()).hexdigest())


_FIELDS = (
    "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
_NAMES = [field.split()[0] for field in _FIELDS.split(", ")]


def _measured(text: str, following: str, following_print: str) -> tuple:
    prints = edited_prints(text, following)
    return (
        len(text),
        prints.edited_sha256,
        prints.own,
        prints.edited,
        likeness(prints.own, prints.edited),
        likeness(prints.own, following_print),
    )


def _fingerprint_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint a run of neighbouring documents, in ascending order.

    Each document is compared with the one before it. The run's first document lacks it, so
    its text is passed on as ``first`` and, for the next run, that of the last one as ``last``.
    """
    run = TaskContext.get().partitionId()
    before = None
    for batch, texts in text_slices(batches):
        ids, rows = batch.column(0), []
        for text in texts:
            text = text.decode()
            if before is None:
                own = edited_prints(text, None).own
                rows.append((run, text, None, *[None] * len(_NAMES)))
            else:
                measured = _measured(text, *before)
                own = measured[2]
                rows.append((run, None, None, *measured))
            before = text, own
        yield _batch(ids, rows)
        last_id = ids[-1:]
    if before is not None:
        yield _batch(last_id, [(run, None, before[0], *[None] * len(_NAMES))])


def _batch(ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
    columns = [pa.array(values, t) for values, t in zip(zip(*rows), types)]
    return pa.record_batch([ids, *columns], ["doc_id", "run", "first", "last", *_NAMES])


def _fingerprint_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint the first document of each run, given the last one of the run before."""
    for batch in batches:
        ids, texts, followings = batch.columns
        for i, (text, following) in enumerate(zip(texts.to_pylist(), followings.to_pylist())):
            own = edited_prints(following, None).own
            columns = [pa.array([value]) for value in _measured(text, following, own)]
            yield pa.record_batch([ids[i : i + 1], *columns], ["doc_id", *_NAMES])


def phrase_fingerprints(documents: DataFrame) -> DataFrame:
    """The fingerprint of every document, and how alike it stays when its end is exchanged.

    The next document is the one with the next smaller doc_id; after the smallest comes the
    greatest. ``near_next`` is the likeness to it. The edited text has the last third of the
    characters replaced by the first as many (or all) of the next document, and ``near_edited``
    is the likeness to that. A null text is an empty one. A null doc_id counts as the smallest;
    documents with equal ids are ordered by their texts.

    The texts are put in order once and read in runs of neighbours. Only the texts at the ends
    of the runs travel a second time.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    ordered = (
        documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    runs = stored(
        ordered.mapInArrow(
            _fingerprint_run, f"doc_id {id_type}, run long, first string, last string, {_FIELDS}"
        ),
        "fingerprints",
    )
    lasts = runs.where("last IS NOT NULL").select("run", "last")
    firsts = runs.where("first IS NOT NULL").select("doc_id", "run", "first")
    order = Window.orderBy("run")
    # One number per run; the first run follows on the last one.
    followed = lasts.select("run").select(
        "run", F.coalesce(F.lag("run").over(order), F.max("run").over(Window.partitionBy())).alias("before")
    )
    pairs = (
        firsts.join(followed, "run")
        .join(lasts.select(F.col("run").alias("before"), "last"), "before")
        .select("doc_id", "first", "last")
    )
    completed = pairs.mapInArrow(_fingerprint_pairs, f"doc_id {id_type}, {_FIELDS}")
    return runs.where("n_chars IS NOT NULL").select("doc_id", *_NAMES).unionByName(completed)
