"""Pieces the corpus operators share: stored intermediates, column names, word hashes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.session import work_folder

# Texts are processed in slices of about this many bytes, so that the Python objects made
# for their words stay small whatever the size of an Arrow batch.
SLICE_BYTES = 4_000_000


def read_corpus(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Corpus table ``name`` below ``source_dir``, with the columns as stored."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder on the cluster's shared storage and read it back.

    This cuts the lineage: a lost executor repeats at most the step that reads the files.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def respread(df: DataFrame) -> DataFrame:
    """Deal rows out evenly, so that a following join shuffles them by its own key.

    An aggregate keeps its partitioning by key. Joined directly, its other side could not
    be split when one key is hot; after this step adaptive execution can split it.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts)


@contextmanager
def arrow_rows(spark: SparkSession, rows: int):
    """Hand Python at most ``rows`` rows at a time while the block runs its jobs."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def text_slices(
    batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their ``text`` column as UTF-8 bytes (null: none)."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index("text"))
        texts = texts.cast(pa.binary()).to_pylist()
        start = held = 0
        for i, text in enumerate(texts):
            held += len(text or b"")
            if held >= size or i == len(texts) - 1:
                yield batch.slice(start, i + 1 - start), [t or b"" for t in texts[start : i + 1]]
                start, held = i + 1, 0


def word_characters(digits: bool) -> bytes:
    """A translation table that lower-cases A-Z and blanks all ASCII but letters (and digits).

    Bytes from 128 on, which write all other characters, stay as they are.
    """
    kept = {c: c for c in range(128, 256)} | {c: c for c in b"abcdefghijklmnopqrstuvwxyz"}
    kept |= {c: c + 32 for c in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    if digits:
        kept |= {c: c for c in b"0123456789"}
    return bytes(kept.get(c, 32) for c in range(256))


def split_words(text: bytes, characters: bytes) -> Iterator[list[bytes]]:
    """The words of ``text``; those of a long text come in several lists."""
    blanked, start = text.translate(characters), 0
    while start < len(blanked):
        end = blanked.find(b" ", start + SLICE_BYTES)
        end = len(blanked) if end < 0 else end
        yield blanked[start:end].split()
        start = end


def counted_words(text: bytes, characters: bytes) -> Counter[bytes]:
    """How often each word of ``text`` occurs."""
    counts: Counter[bytes] = Counter()
    for words in split_words(text, characters):
        counts.update(words)
    return counts


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, equal on every machine."""
    if not words:
        return np.zeros(0, np.uint64)
    column = np.empty(len(words), dtype=object)
    column[:] = words
    return pd.util.hash_array(column, categorize=False)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finaliser of splitmix64)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive words.

    Doubles the covered length step by step: a run is hashed from the hashes of two
    shorter, overlapping runs, in the order of their positions.
    """
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    covered, current = 1, mixed(hashes + np.uint64(length))
    while covered < length:
        step = min(covered, length - covered)
        left, right = current[: len(current) - step], current[step:]
        current = mixed(left * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(32))))
        covered += step
    return current


def quoted(name: str) -> Column:
    """The column called exactly ``name``."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_key(id_column: str, text_column: str) -> Column:
    """The id as a string or, where it is null, a digest of the text."""
    digest = F.concat(F.lit("text "), F.sha2(quoted(text_column).cast("binary"), 256))
    return F.coalesce(quoted(id_column).cast("string"), digest)
