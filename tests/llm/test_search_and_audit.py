"""Ranked search, phrase fingerprints and the audit of sources against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from wardwatch.llm import phrase_fingerprints, ranked_search, source_divergence

LONG = "many words follow one another " * 3000


def made_up_texts(seed: int, n: int) -> list[str | None]:
    """Random texts over a small vocabulary, with copies and odd rows (made up for the test)."""
    rng = random.Random(seed)
    vocabulary = ["the", "The", "ward", "bed", "Über", "x1", "a-b", "日本", "night", "nurse", "42", "don't"]
    vocabulary += [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.randrange(1, 60))) for _ in range(n)]
    return texts + texts[:5] + [None, "", "  \n", "!!! ???", LONG]


def brute_search(documents, items, top=20):
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))

    counted = [(i, words(text)) for i, text in documents]
    counted = [(i, c) for i, c in counted if c]
    n_documents, n_words = len(counted), sum(c.total() for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    rows = []
    for item, text in items:
        scored = []
        for i, c in counted:
            m = 100 - 25 + 25 * c.total() * n_documents // n_words
            score = sum(
                k * math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df[w] + 1)))
                * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * m))
                for w, k in words(text).items() if w in c
            )
            if score > 0 and i is not None:
                scored.append((-score, i))
        rows += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:top], 1)]
    return rows


@pytest.mark.parametrize("blocks", [1, 4])
def test_search_equals_scoring_every_document(spark, monkeypatch, blocks):
    texts = made_up_texts(1, 400)
    documents = list(enumerate(texts)) + [(None, "ward night")]
    items = [(f"q{i}", text) for i, text in enumerate(made_up_texts(2, 12))] + [(None, "bed bed nurse"), ("q0", "日本")]
    if blocks > 1:
        monkeypatch.setattr(ranked_search, "QUERY_BYTES", sum(len((t or "").encode()) for _, t in items) // (blocks - 1))
    monkeypatch.setattr(ranked_search, "LEAF_DOCUMENTS", 8)
    frame = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, score int").repartition(3)
    queries = spark.createDataFrame(items, "item_id string, text string")
    got = ranked_search.ranked_search(frame, queries).collect()
    assert Counter(map(tuple, got)) == Counter(brute_search(documents, items))


def test_ball_tree_leaves_out_hopeless_documents():
    rng = np.random.default_rng(3)
    starts = np.arange(0, 4001, 4)
    # Two groups of similar documents without common words.
    words = np.concatenate([np.tile([0, 1, 2, 3], 500), np.tile([10, 11, 12, 13], 500)])
    documents = ranked_search.Documents(np.arange(1000), starts, words, rng.integers(900, 1000, 4000))
    tree = ranked_search.BallTree(documents, np.full(20, 500))
    seen = []

    class Watched(ranked_search.Best):
        def add(self, scores, ids):
            seen.extend(ids)
            super().add(scores, ids)

    query = np.zeros(20, np.int64)
    query[3] = 500
    tree.search(np.array([3]), query[[3]], query, Watched(20))
    assert len(seen) < 520


def test_search_in_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "ward")], "item_id string, text string")
    assert ranked_search.ranked_search(none, items).count() == 0
    some = spark.createDataFrame([(1, "ward")], "doc_id long, text string")
    assert ranked_search.ranked_search(some, items.limit(0)).count() == 0


def test_phrases_are_the_shortest_new_stretches():
    assert phrase_fingerprints.learn_phrases("abababcab", set()) == (["a", "b", "ab", "abc"], "ab")
    known = set()
    first, begun = phrase_fingerprints.learn_phrases("ababa", known)
    second, rest = phrase_fingerprints.learn_phrases("bcab", known, begun)
    assert (first + second, rest) == (["a", "b", "ab", "abc"], "ab")


def test_fingerprints_of_documents_and_their_edited_texts(spark):
    texts = made_up_texts(4, 60)
    documents = [(7 * i, t, "kept out") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(documents, "doc_id long, text string, run string").repartition(5)
    rows = {r.doc_id: r for r in phrase_fingerprints.phrase_fingerprints(frame).collect()}
    assert len(rows) == len(documents)
    by_text = {}
    for at, (i, text, _) in enumerate(documents):
        text, following = text or "", documents[at - 1][1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        row = rows[i]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == phrase_fingerprints.edited_prints(text, None).own
        assert row.edited_fingerprint == phrase_fingerprints.edited_prints(edited, None).own
        assert row.near_edited == phrase_fingerprints.likeness(row.fingerprint, row.edited_fingerprint)
        assert row.near_next == phrase_fingerprints.likeness(row.fingerprint, rows[documents[at - 1][0]].fingerprint)
        assert by_text.setdefault(text, row.fingerprint) == row.fingerprint


def test_likeness_estimates_the_common_share_of_phrases():
    rng = random.Random(6)
    base = "".join(rng.choices("abcdefgh ", k=6000))
    for kept in (6000, 4000, 2000, 0):
        other = base[:kept] + "".join(rng.choices("abcdefgh ", k=6000 - kept))
        a, b = set(phrase_fingerprints.learn_phrases(base, set())[0]), set(phrase_fingerprints.learn_phrases(other, set())[0])
        prints = [phrase_fingerprints.edited_prints(t, None).own for t in (base, other)]
        assert abs(phrase_fingerprints.likeness(*prints) - len(a & b) / len(a | b)) < 0.15


def test_fingerprints_of_few_documents(spark):
    def run(rows):
        return phrase_fingerprints.phrase_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()

    assert run([]) == []
    (alone,) = run([(1, "abcdef")])
    assert alone.edited_sha256 == hashlib.sha256(b"abcdab").hexdigest() and alone.near_next == 1
    assert len(run([(1, "a"), (1, "b"), (None, "c"), (None, None)])) == 4


def brute_divergence(documents, min_documents=3, top=200):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in documents:
        words = Counter(re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in term.findall(text or ""))
        counts[lang or "", source or ""].update(words)
        holders[lang or ""].update(words.keys())
    rows = []
    for lang in {g[0] for g in counts}:
        kept = [w for w, n in holders[lang].items() if n >= min_documents]
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        groups_and_all = groups | {None: sum(groups.values(), Counter())}
        share = {
            s: {w: 1 + 10**9 * (c[w] + 1) // (sum(c[v] for v in kept) + len(kept)) for w in kept}
            for s, c in groups_and_all.items()
        }
        for s, c in groups.items():
            pairs = [(o, sum((share[s][w] - share[o][w]) ** 2 // share[o][w] for w in kept)) for o in groups if o != s]
            terms = [
                (w, (share[s][w] - share[None][w]) ** 2 // share[None][w])
                for w in kept if c[w] > 0 and share[s][w] > share[None][w]
            ]
            for part, items in (("pair", pairs), ("term", terms)):
                items = sorted(items, key=lambda x: (-x[1], x[0].encode()))
                items = items if part == "pair" else items[:top]
                rows += [(lang, s, part, item, value, r) for r, (item, value) in enumerate(items, 1)]
    return rows


def test_divergence_equals_counting_term_by_term(spark):
    rng = random.Random(8)
    documents = [
        (t, rng.choice(["en", "en", "en", "de", None]), rng.choice(["a", "b", "c", "d", None]))
        for t in made_up_texts(7, 300)
    ] + [("!!", "en", "silent"), ("rare", "xx", "one"), ("rare", "xx", "two")]
    frame = spark.createDataFrame(documents, "text string, lang string, source string").repartition(4)
    for top in (200, 5):
        got = source_divergence.source_divergence(frame, top_terms=top).collect()
        assert Counter(map(tuple, got)) == Counter(brute_divergence(documents, top=top))
    assert source_divergence.source_divergence(frame.limit(0)).count() == 0
