"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark whole documents, so words are labelled first: the fewest words that account for
the toxic documents of the sample and hardly occur in clean ones. The field learns from these
labelled words and their neighbours. Its forward-backward marginals give every word a
probability of being toxic; their sum and maximum are calibrated to a document score, and
words above one half are the offending spans. The first letters of a word count beside the word
itself, so that inflected forms of a marked stem are found too.

The model is fitted in one task, on at most ``SAMPLE_PER_CLASS`` labelled documents of each
class, chosen by a hash of their id; those of more than ``SAMPLE_BYTES`` are left out. Besides
the marking words it weighs the ``VOCABULARY`` most common ones of the sample. Every document is scored over its
whole text and by itself, so its score does not depend on the rows around it.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.common import quoted, text_slices
from wardwatch.llm.decontamination import plain_words

SAMPLE_PER_CLASS = 1_200
SAMPLE_BYTES = 32_000
VOCABULARY = 20_000
# Each text is cut into chains of this many words. Chains of about equal length are tagged side
# by side, filled up to the next of these lengths.
CHAIN_WORDS = 256
CHAIN_LENGTHS = (8, 32, 96, CHAIN_WORDS)
# The log-odds of an empty place: never toxic.
NO_WORD = -50.0
# A word may mark toxicity if it is this many times as frequent in toxic documents.
LEAST_LIFT = 20.0
LEAST_DOCUMENTS = 3
STEM_BYTES = 4
# So many marking words are looked for in each toxic document.
MARKS_PER_DOCUMENT = 3
STEPS = 60
STEP_SIZE = 0.3
RIDGE = 1e-4
REJECTED_FROM = 0.3


def is_held_out(id_column: Column) -> Column:
    """Whether a document's label is kept aside for measuring accuracy (one in four)."""
    return F.pmod(F.crc32(id_column.cast("string").cast("binary")), F.lit(4)) == 2


def stem_of(word: bytes) -> bytes:
    """The first letters of a word, marked so that they never equal a whole word."""
    return word[:STEM_BYTES] + b"*"


def marking_words(toxic: list[set[bytes]], clean: list[set[bytes]]) -> set[bytes]:
    """Few words or stems that cover the toxic documents and are rare in clean ones.

    Greedy: takes the word that occurs in most documents that still lack marking words. A
    group of copies is covered by its first few, so its other words are not taken for toxic.
    """
    counts = Counter(w for words in toxic for w in words)
    usual = {w for w, n in counts.items() if n >= LEAST_DOCUMENTS}
    del counts
    clean_counts = Counter(w for words in clean for w in words & usual)
    holders: dict[bytes, set[int]] = defaultdict(set)
    for i, words in enumerate(toxic):
        for word in words & usual:
            holders[word].add(i)
    frequent = {
        word: docs
        for word, docs in holders.items()
        if len(docs) * (len(clean) + 1) >= LEAST_LIFT * (clean_counts[word] + 0.05) * len(toxic)
    }
    chosen: set[bytes] = set()
    marked = Counter()
    while frequent:
        word = max(frequent, key=lambda w: (len(frequent[w]), len(holders[w]), w))
        marked.update(frequent.pop(word))
        covered = {i for i, marks in marked.items() if marks >= MARKS_PER_DOCUMENT}
        chosen.add(word)
        frequent = {
            w: left for w, docs in frequent.items() if len(left := docs - covered) >= LEAST_DOCUMENTS
        }
    return chosen


def marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once; one chain per column, one word per row.

    ``scores`` are the log-odds each word gives for toxic, ``moves[i, j]`` the score of going
    from state i to j. Returns the marginals and the forward and backward log-odds.
    """
    ahead, back = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, len(scores)):
        last = ahead[t - 1]
        ahead[t] = (
            scores[t]
            + np.logaddexp(moves[0, 1], last + moves[1, 1])
            - np.logaddexp(moves[0, 0], last + moves[1, 0])
        )
    for t in range(len(scores) - 2, -1, -1):
        following = scores[t + 1] + back[t + 1]
        back[t] = np.logaddexp(moves[1, 0], moves[1, 1] + following) - np.logaddexp(
            moves[0, 0], moves[0, 1] + following
        )
    return 1 / (1 + np.exp(-np.clip(ahead + back, -500, 500))), ahead, back


def _chains(sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """How the words of texts with these ``sizes``, put in a row, are dealt into chains.

    For each chain length a table with one chain per column: the places of the words, and
    whether there is one. The last row is empty, so that every chain ends alike.
    """
    starts, lengths, at = [], [], 0
    for size in sizes:
        for begin in range(0, size, CHAIN_WORDS):
            starts.append(at + begin)
            lengths.append(min(CHAIN_WORDS, size - begin))
        at += size
    starts, lengths, tables, shorter = np.array(starts, np.int64), np.array(lengths, np.int64), [], 0
    for height in CHAIN_LENGTHS:
        chosen = (lengths > shorter) & (lengths <= height)
        shorter = height
        if chosen.any():
            rows = np.arange(height + 1)[:, None]
            filled = rows < lengths[chosen]
            tables.append((np.where(filled, starts[chosen] + rows, 0), filled))
    return tables


@dataclass
class ToxicityModel:
    """Weights of words and stems, moves between states, and calibration."""

    vocabulary: dict[bytes, int]
    weights: np.ndarray
    moves: np.ndarray
    calibration: np.ndarray

    def numbers(self, texts: list[list[bytes]]) -> np.ndarray:
        """Numbers of each word and its stem, the texts one after the other."""
        get = self.vocabulary.get
        words = [w for t in texts for w in t]
        return np.array(
            [[get(w, 0) for w in words], [get(w[:STEM_BYTES] + b"*", 0) for w in words]], np.int32
        )

    def word_scores(self, numbers: np.ndarray) -> np.ndarray:
        return self.weights[numbers[0]] + self.weights[numbers[1]]

    def tag(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """The probability of each word to be toxic."""
        sizes = [len(t) for t in texts]
        flat = np.zeros(sum(sizes))
        if len(flat):
            scores = self.word_scores(self.numbers(texts))
            for places, filled in _chains(sizes):
                found, _, _ = marginals(np.where(filled, scores[places], NO_WORD), self.moves)
                flat[places[filled]] = found[filled]
        return np.split(flat, np.cumsum(sizes)[:-1]) if texts else []

    def score(self, tagged: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_features(tagged) @ self.calibration, -500, 500)))


def _features(tagged: list[np.ndarray]) -> np.ndarray:
    """Per document: a constant, the log of expected toxic words, and the surest word."""
    return np.array(
        [(1.0, np.log1p(p.sum()), p.max()) if len(p) else (1.0, 0.0, 0.0) for p in tagged]
    ).reshape(-1, 3)


def fit_field(texts: list[bytes], toxic: list[bool], toxic_share: float) -> ToxicityModel:
    """Fit the field and its calibration on labelled texts.

    ``toxic_share`` is the share of toxic documents among all labelled ones; the score is
    calibrated to it. Without both classes the score is that share everywhere.
    """
    # One object per distinct word and stem, however often it occurs.
    pool: dict[bytes, bytes] = {}
    words = [[pool.setdefault(w, w) for w in plain_words(t)] for t in texts]
    stems = {w: stem_of(w) for w in pool}
    pool |= {s: s for s in stems.values()}
    sets = [{*w, *(pool[stems[x]] for x in w)} for w in map(set, words)]
    marks = marking_words(
        [s for s, y in zip(sets, toxic) if y], [s for s, y in zip(sets, toxic) if not y]
    )
    prior = float(np.clip(toxic_share, 1e-4, 1 - 1e-4))
    constant = np.array([np.log(prior / (1 - prior)), 0.0, 0.0])
    if not marks or all(toxic):
        return ToxicityModel({}, np.array([-10.0]), np.zeros((2, 2)), constant)
    counts = Counter(w for s in sets for w in s)
    common = [w for w, n in counts.most_common(VOCABULARY) if n >= 10 and w not in marks]
    vocabulary = {w: i + 1 for i, w in enumerate([*sorted(marks), *common])}
    labels = np.concatenate(
        [
            np.array([y and (w in marks or stems[w] in marks) for w in t], dtype=np.int8)
            for t, y in zip(words, toxic)
        ]
    )
    del sets, counts, pool, stems
    model = ToxicityModel(vocabulary, np.zeros(len(vocabulary) + 1), np.zeros((2, 2)), constant)
    _train(model, model.numbers(words), labels, _chains([len(t) for t in words]))

    features, target = _features(model.tag(words)), np.array(toxic, dtype=float)
    share = target.mean()
    weight = np.where(target == 1, prior / share, (1 - prior) / (1 - share))
    model.calibration = _logistic(features, target, weight)
    return model


def _train(
    model: ToxicityModel,
    numbers: np.ndarray,
    labels: np.ndarray,
    chains: list[tuple[np.ndarray, np.ndarray]],
) -> None:
    """Raise the likelihood of the labelled words with adaptive gradient steps."""
    width = len(model.weights)
    pairs = np.zeros((2, 2))
    for places, filled in chains:
        states = np.where(filled, labels[places], 0)
        np.add.at(pairs, (states[:-1].ravel(), states[1:].ravel()), 1)
    seen = [np.zeros_like(model.weights) + 1e-8, np.zeros((2, 2)) + 1e-8]
    for _ in range(STEPS):
        scores = model.word_scores(numbers)
        miss, moved = labels.astype(float), np.zeros((2, 2))
        for places, filled in chains:
            table = np.where(filled, scores[places], NO_WORD)
            found, ahead, back = marginals(table, model.moves)
            miss[places[filled]] -= found[filled]
            moved += _expected_moves(ahead[:-1], table[1:] + back[1:], model.moves)
        slope = sum(np.bincount(i, miss, width) for i in numbers) - RIDGE * model.weights
        move_slope = pairs - moved - RIDGE * model.moves
        for values, change, total in (
            (model.weights, slope, seen[0]),
            (model.moves, move_slope, seen[1]),
        ):
            total += change**2
            values += STEP_SIZE * change / np.sqrt(total)


def _expected_moves(ahead: np.ndarray, following: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """How often each move between states is expected over all chains."""
    moved = np.zeros((2, 2))
    for here, onward in zip(ahead, following):
        logs = np.array(
            [
                [np.full_like(here, moves[0, 0]), moves[0, 1] + onward],
                [here + moves[1, 0], here + moves[1, 1] + onward],
            ]
        )
        joint = np.exp(logs - logs.max(axis=(0, 1)))
        moved += (joint / joint.sum(axis=(0, 1))).sum(axis=2)
    return moved


def _logistic(features: np.ndarray, target: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression with a small ridge, by Newton's method."""
    ridge = np.diag([1e-3, 1.0, 1.0]) * 0.5
    found = np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ found))
        slope = features.T @ (weight * (target - p)) - ridge @ found
        curve = (features.T * (weight * p * (1 - p))) @ features + ridge
        step = np.linalg.solve(curve, slope)
        found += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return found


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    per_class: int = SAMPLE_PER_CLASS,
) -> ToxicityModel:
    """Fit on the labelled documents that are not held out, at most ``per_class`` of each class.

    Rows with a null label or text are not used.
    """
    known = (
        labels.select(quoted(id_column).alias("id"), quoted(label_column).cast("int").alias("toxic"))
        .filter("toxic in (0, 1)")
        .filter(~is_held_out(F.col("id")))
    )
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    total = sum(counts.values())
    share = counts.get(1, 0) / total if total else 0.0
    texts = documents.select(quoted(id_column).alias("id"), quoted(text_column).alias("text"))
    short = texts.filter(F.octet_length("text") <= SAMPLE_BYTES)
    chosen = [
        known.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("id"), "id").limit(per_class)
        for toxic in (0, 1)
    ]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("text", pa.binary()), ("toxic", pa.int32())]))
        toxic = [y == 1 for y in table["toxic"].to_pylist()]
        model = pickle.dumps(fit_field(table["text"].to_pylist(), toxic, share))
        yield pa.record_batch([pa.array([model], pa.binary())], ["model"])

    sample = (
        short.join(F.broadcast(chosen[0].union(chosen[1])), "id")
        .select("id", F.encode("text", "UTF-8").alias("text"), "toxic")
        .repartition(1)
        .sortWithinPartitions("id", "text")
        .select("text", "toxic")
    )
    fitted = sample.mapInArrow(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else fit_field([], [], share)


_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def toxic_spans(text: str, probabilities: np.ndarray) -> list[dict[str, int]]:
    """Stretches of words that are more likely toxic than not, as code point offsets."""
    spans: list[dict[str, int]] = []
    last = -2
    for i, word in enumerate(_WORD.finditer(text)):
        if probabilities[i] > 0.5:
            if last == i - 1:
                spans[-1]["end"] = word.end()
            else:
                spans.append({"start": word.start(), "end": word.end()})
            last = i
    return spans


def _score(model: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            tagged = model.value.tag([plain_words(t) for t in texts])
            spans = [
                toxic_spans(t.decode(), p) if len(p) and p.max() > 0.5 else []
                for t, p in zip(texts, tagged)
            ]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.value.score(tagged)), pa.array(spans, kind)],
                ["id", "score", "spans"],
            )

    return run


def toxicity_scores(
    documents: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``id_column``, ``score`` (0 to 1) and the toxic ``spans`` of every document.

    Null, empty and wordless texts get the score of a text without toxic words.
    """
    texts = documents.select(quoted(id_column).alias("id"), quoted(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return texts.mapInArrow(
        _score(shared), f"id {kind}, score double, spans array<struct<start long, end long>>"
    ).withColumnRenamed("id", id_column)


def without_toxic(
    documents: DataFrame, labels: DataFrame, text_column: str = "text"
) -> DataFrame:
    """The documents with a score below ``REJECTED_FROM``, in their own columns.

    Each row is judged where it lies, so rows without an id and repeated ids are no exception.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        fit_toxicity(documents, labels, text_column=text_column)
    )
    place = documents.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = pa.record_batch([batch.column(place)], ["text"])
            scores = [model.score(model.tag([plain_words(t) for t in some])) for _, some in text_slices([texts])]
            yield batch.filter(pa.array(np.concatenate([*scores, []]) < REJECTED_FROM))

    return documents.mapInArrow(keep, documents.schema)
