"""Token counts under a unigram model, worked out once per distinct word prefix.

Texts are split into pre-tokens. The distinct pre-tokens of a slice of documents go into a
trie, and the best segmentation is computed once per trie node: prefixes that several
pre-tokens share are scored once. The node where a pre-token ends holds its token count.

The vocabulary is a published list of byte sequences by rank. A token's probability follows
Zipf's law in its rank, which is close to how such vocabularies are used.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from wardwatch.llm.common import quoted, text_slices

PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_OFFSET = 2.7
# Log-probabilities are whole numbers of this fraction, so that sums compare exactly.
SCORE_UNITS = 1_000_000
# Pre-tokens of more bytes are scored one by one, not in the trie.
TRIE_BYTES = 48
_BASE = np.uint64(0x9E3779B97F4A7C15)


class UnigramVocabulary:
    """Byte sequences with their scores; every single byte should be one of them."""

    def __init__(self, ranks: dict[bytes, int]):
        weights = {t: 1.0 / (r + RANK_OFFSET) for t, r in ranks.items()}
        total = sum(weights.values())
        self.scores = {t: round(np.log(w / total) * SCORE_UNITS) for t, w in weights.items()}
        self.longest = max(map(len, self.scores), default=1)
        # An unknown byte is a token of its own, less likely than any other.
        self.unknown = min(self.scores.values(), default=0) - 10 * SCORE_UNITS
        hashes = np.array([_hash(t) for t in self.scores], dtype=np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.values = np.array(list(self.scores.values()), dtype=np.int64)[order]

    @classmethod
    def from_file(cls, path: str) -> UnigramVocabulary:
        """Read lines of a base64 byte sequence and its rank."""
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def count_one(self, word: bytes) -> int:
        """Tokens in the best segmentation of one byte sequence; the fewest if several are best."""
        best = [(0, 0)]
        for end in range(1, len(word) + 1):
            best.append(
                max(
                    (
                        best[start][0]
                        + self.scores.get(
                            word[start:end], self.unknown if end == start + 1 else -(1 << 60)
                        ),
                        best[start][1] - 1,
                    )
                    for start in range(max(0, end - self.longest), end)
                )
            )
        return -best[-1][1]

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens in each of many distinct byte sequences."""
        counts = np.zeros(len(words), dtype=np.int64)
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        for i in np.nonzero(sizes > TRIE_BYTES)[0]:
            counts[i] = self.count_one(words[i])
        short = np.nonzero((sizes > 0) & (sizes <= TRIE_BYTES))[0]
        if len(short):
            counts[short] = self._count_in_trie([words[i] for i in short], sizes[short])
        return counts

    def _count_in_trie(self, words: list[bytes], sizes: np.ndarray) -> np.ndarray:
        depth = int(sizes.max())
        letters = np.frombuffer(b"".join(w.ljust(depth, b"\0") for w in words), np.uint8)
        letters = letters.reshape(len(words), depth).astype(np.int64)
        # Per depth: the node of each word, and each node's hash, score and token count.
        nodes = [np.zeros(len(words), dtype=np.int64)]
        hashes = [np.zeros(1, np.uint64)]
        scores, tokens = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
        counts = np.zeros(len(words), dtype=np.int64)
        powers = [np.uint64(1)]
        with np.errstate(over="ignore"):
            for _ in range(self.longest):
                powers.append(powers[-1] * _BASE)
        alive = np.arange(len(words))
        for level in range(1, depth + 1):
            alive = alive[sizes[alive] >= level]
            keys = nodes[-1][alive] * 256 + letters[alive, level - 1]
            keys, first, place = np.unique(keys, return_index=True, return_inverse=True)
            here = np.zeros(len(words), dtype=np.int64)
            here[alive] = place
            example = alive[first]
            hashed = hashes[-1][keys >> 8] * _BASE + (keys & 255).astype(np.uint64) + np.uint64(1)
            best = np.full(len(keys), -(1 << 60), dtype=np.int64)
            fewest = np.zeros(len(keys), dtype=np.int64)
            for size in range(1, min(level, self.longest) + 1):
                before = nodes[level - size][example]
                token = hashed - hashes[level - size][before] * powers[size]
                found = np.minimum(np.searchsorted(self.hashes, token), len(self.hashes) - 1)
                known = self.hashes[found] == token
                value = np.where(known, self.values[found], self.unknown if size == 1 else -(1 << 60))
                value = value + scores[level - size][before]
                count = tokens[level - size][before] + 1
                better = (value > best) | ((value == best) & (count < fewest))
                best, fewest = np.where(better, value, best), np.where(better, count, fewest)
            nodes.append(here)
            hashes.append(hashed)
            scores.append(best)
            tokens.append(fewest)
            done = alive[sizes[alive] == level]
            counts[done] = fewest[here[done]]
        return counts


def _hash(token: bytes) -> int:
    value = 0
    for letter in token:
        value = (value * int(_BASE) + letter + 1) % (1 << 64)
    return value


def _count(vocabulary: Broadcast, pattern: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        for batch, texts in text_slices(batches):
            numbers: dict[str, int] = {}
            sizes, places = [], []
            for text in texts:
                found = split.findall(text.decode())
                sizes.append(len(found))
                places += [numbers.setdefault(w, len(numbers)) for w in found]
            counts = vocabulary.value.count([w.encode() for w in numbers])
            ends = np.cumsum([0, *sizes])
            running = np.concatenate(([0], np.cumsum(counts[np.array(places, dtype=np.int64)])))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.array(sizes, dtype=np.int64)),
                    pa.array((running[ends[1:]] - running[ends[:-1]]).astype(np.int64)),
                ],
                ["id", "n_pre_tokens", "n_tokens"],
            )

    return run


def token_counts(
    documents: DataFrame,
    vocabulary_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    pattern: str = PRE_TOKENS,
) -> DataFrame:
    """``id_column``, ``n_pre_tokens`` and ``n_tokens`` of every text (null and empty: 0).

    ``vocabulary_path`` names a file of base64 byte sequences with ranks, readable by the
    driver; by default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = documents.sparkSession.sparkContext.broadcast(UnigramVocabulary.from_file(path))
    texts = documents.select(quoted(id_column).alias("id"), quoted(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        _count(vocabulary, pattern), f"id {kind}, n_pre_tokens long, n_tokens long"
    ).withColumnRenamed("id", id_column)
