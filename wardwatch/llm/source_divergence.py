"""How the word use of each source differs from that of the others in its language.

Every language keeps the terms that occur in at least ``MIN_DOCUMENTS`` of its documents. A
source gives each kept term a smoothed share p of its own words, in billionths, and the
distance of p from another share q is f = (p - q)^2 / q. Two questions are answered:

* ``pair``: how far is the source from each other source, all terms together?
* ``term``: which terms does the source use most above the language's average?

For the pairs, terms with equal counts in all sources are counted together, and the rest is
put in an order in which equal counts of a source lie next to each other. Each source's
column then shrinks to runs of equal counts; for two sources only the stretches between run
borders are looked at, f times the length of each. Every block of the vocabulary gives its
part of the sums, so no task holds all terms.

Null texts, languages and sources count as empty ones. All arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.llm.common import split_words, stored, text_slices, word_characters

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SHARE = 1_000_000_000

_LETTERS = word_characters(digits=False)
# Counts are passed on when a task holds this many, to keep its memory bounded.
_HELD_TERMS = 300_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term of the rows seen so far."""
    occurrences, documents = defaultdict(Counter), defaultdict(Counter)
    held = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in occurrences.items():
            terms = pa.array(list(counts), pa.binary()).cast(pa.string())
            yield pa.record_batch(
                [
                    pa.array([lang] * len(counts), pa.string()),
                    pa.array([source] * len(counts), pa.string()),
                    terms,
                    pa.array(list(counts.values()), pa.int64()),
                    pa.array([documents[lang, source][term] for term in counts], pa.int64()),
                ],
                ["lang", "source", "term", "n", "documents"],
            )
        occurrences.clear()
        documents.clear()

    for batch, texts in text_slices(batches):
        groups = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        for group, text in zip(groups, texts):
            n, seen = occurrences[group], documents[group]
            before = len(n)
            distinct: set[bytes] = set()
            for words in split_words(text, _LETTERS):
                n.update(words)
                distinct.update(words)
            seen.update(distinct)
            held += len(n) - before
        if held >= _HELD_TERMS:
            yield from flush()
            held = 0
    yield from flush()


def term_counts(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The kept terms of each language with their occurrences per source (0: left out)."""
    counted = documents.select(
        F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text"
    ).mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    return (
        counted.repartition("lang", "term")  # serves both steps
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .groupBy("lang", "term")
        .agg(
            F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"),
            F.sum("documents").alias("documents"),
        )
        .where(F.col("documents") >= min_documents)
        .select("lang", "term", "counts")
    )


def _shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(SHARE * (count + 1) / total), three digits at a time so that nothing overflows."""
    rest = counts.astype(np.int64) + 1
    share = np.zeros_like(rest)
    for _ in range(3):
        rest *= 1000
        share = share * 1000 + rest // total
        rest %= total
    return share + 1


def _runs(column: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))


def _pair_sums(counts: np.ndarray, terms: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The sum of f for each ordered pair of sources over one block of the vocabulary.

    ``counts`` has a row per kind of term and a column per source; ``terms`` says how many
    terms are of each kind; ``totals`` are the denominators of the sources' shares.
    """
    # Columns with the fewest different counts lead the order: they keep the longest runs.
    variety = [len(np.unique(column)) for column in counts.T]
    order = np.lexsort(counts.T[np.argsort(variety)[::-1]])
    counts, ends = counts[order], np.concatenate([[0], np.cumsum(terms[order])])
    starts = [_runs(column) for column in counts.T]
    shares = [_shares(column[s], int(t)) for column, s, t in zip(counts.T, starts, totals)]
    sums = np.zeros((len(totals), len(totals)), np.int64)
    for a in range(len(totals)):
        for b in range(a):
            borders = np.union1d(starts[a], starts[b])
            lengths = np.diff(ends[np.append(borders, len(counts))])
            p = shares[a][np.searchsorted(starts[a], borders, "right") - 1]
            q = shares[b][np.searchsorted(starts[b], borders, "right") - 1]
            squares = (p - q) ** 2
            sums[a, b] = np.sum(squares // q * lengths)
            sums[b, a] = np.sum(squares // p * lengths)
    return sums


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for lang in pc.unique(batch["lang"]).to_pylist():
        yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _entries(counts: pa.ListArray, names: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, the source's place in ``names`` and the count of every entry of the lists."""
    rows = np.repeat(np.arange(len(counts)), counts.value_lengths().to_numpy())
    flat = counts.flatten()
    places = pc.index_in(flat.field("source"), pa.array(names, pa.string()))
    return rows, places.to_numpy(), flat.field("n").to_numpy()


_RESULT = "lang string, source string, item string, value long"


def _result(lang: str, sources: list[str], items: list[str], values: np.ndarray) -> pa.RecordBatch:
    columns = [[lang] * len(items), sources, items]
    return pa.record_batch(
        [*[pa.array(c, pa.string()) for c in columns], pa.array(values, pa.int64())],
        ["lang", "source", "item", "value"],
    )


def source_divergence(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """The distances of every source from the others, and the terms that mark it.

    One row per lang, source, part (``pair`` or ``term``) and item, with the value and its
    rank. A source without kept terms has pairs, but no marking terms; in a language without
    kept terms all distances are 0.

    The names and totals of the sources pass through the driver. The result holds a row for
    every two of them, so that they are few next to it.
    """
    kept = stored(term_counts(documents, min_documents), "term-counts")
    per_source = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    in_lang = F.aggregate("counts", F.lit(0).cast("long"), lambda total, entry: total + entry["n"])
    per_lang = kept.groupBy("lang").agg((F.sum(in_lang) + F.count("*")).alias("total"))
    groups = (
        documents.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"))
        .distinct()
        .join(vocabulary, "lang", "left")
        .join(per_source, ["lang", "source"], "left")
        .select("lang", "source", (F.coalesce("n", F.lit(0)) + F.coalesce("terms", F.lit(0))).alias("total"))
    )
    groups = stored(groups, "term-totals")
    sources: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.orderBy("lang", "source").collect():
        sources[row.lang][row.source] = row.total
    # Each source's total counts the language's terms once, and so does the language's.
    lang_totals = {row.lang: row.total for row in per_lang.collect()}

    def block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in (found for batch in batches for found in _by_language(batch)):
            names, totals = list(sources[lang]), np.array(list(sources[lang].values()))
            counts = np.zeros((len(batch), len(names)), np.int64)
            rows, places, n = _entries(batch["counts"], names)
            counts[rows, places] = n
            sums = _pair_sums(counts, batch["terms"].to_numpy(), totals)
            a, b = np.nonzero(sums)
            yield _result(lang, [names[i] for i in a], [names[i] for i in b], sums[a, b])

    def marking_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The terms of a block that a source uses above average, if they can be among its top."""
        for lang, batch in (found for batch in batches for found in _by_language(batch)):
            names, totals = list(sources[lang]), np.array(list(sources[lang].values()))
            rows, places, n = _entries(batch["counts"], names)
            q = _shares(np.bincount(rows, n, len(batch)).astype(np.int64), lang_totals[lang])[rows]
            for place, total in enumerate(totals):
                mine = np.flatnonzero(places == place)
                p, average = _shares(n[mine], max(int(total), 1)), q[mine]
                above = p > average
                mine, values = mine[above], ((p - average) ** 2 // average)[above]
                if len(values) > top_terms:
                    enough = values >= np.partition(values, -top_terms)[-top_terms]
                    mine, values = mine[enough], values[enough]
                terms = batch["term"].take(pa.array(rows[mine])).to_pylist()
                yield _result(lang, [names[place]] * len(terms), terms, values)

    kinds = kept.groupBy("lang", "counts").agg(F.count("*").alias("terms"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> item")
    sums = (
        kinds.mapInArrow(block_sums, _RESULT)
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")
    )

    marking = kept.mapInArrow(marking_terms, _RESULT).select(
        "lang", "source", F.lit("term").alias("part"), "item", "value"
    )

    def ranked(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.withColumn("rank", F.row_number().over(order))

    return ranked(pairs).unionByName(ranked(marking).where(F.col("rank") <= top_terms))
