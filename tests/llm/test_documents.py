"""The document operators on small rows, against brute force or worked-out results.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from wardwatch.llm.decontamination import benchmark_matches
from wardwatch.llm.near_duplicates import near_duplicates
from wardwatch.llm.personal_data import KINDS, personal_data, redacted
from wardwatch.llm.repeated_passages import repeated_passages

SCHEMA = "doc_id long, text string, digest string, component string"


def words(rng: random.Random, count: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=3)) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Odd rows, exact copies, near copies of one original, and a shared passage."""
    rng = random.Random(5)
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one two", 4: "One  TWO", 5: "é𝄞 ß"}
    original, passage = words(rng, 120), words(rng, 60)
    for i in range(10, 50):
        copy = list(original)
        for _ in range(i % 4):
            copy[rng.randrange(120)] = "changed"
        found[i] = " ".join(copy)
    for i in range(50, 60):
        found[i] = " ".join([*words(rng, rng.randrange(80)), *passage, *words(rng, rng.randrange(80))])
    found[60] = "x" * 100_000
    found[61] = " ".join(words(rng, 20_000))
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "-", "-") for i, t in texts.items()], SCHEMA)


def test_near_duplicate_groups_match_brute_force(documents, texts):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[b] < group[a]:
                    group[a], changed = group[b], True
    got = {r["doc_id"]: r for r in near_duplicates(documents).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (i == group[i]) for i, r in got.items())


def test_large_groups_of_near_copies_hold_together(spark, monkeypatch):
    from wardwatch.llm import near_duplicates as module

    monkeypatch.setattr(module, "NODE_LIMIT", 16)
    rng = random.Random(6)
    original = words(rng, 100)
    rows = [(0, " ".join(original))]
    for i in range(1, 150):
        copy = list(original)
        copy[rng.randrange(100)] = f"new{i}"
        rows.append((i, " ".join(copy)))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates(frame).collect()} == {0}



def test_sizes_at_the_limit_of_similarity_are_linked(spark):
    # A text of n words has n - 4 shingles; each pair holds 85 of 100 shingles or one fewer.
    rows = []
    for i in range(12):
        shared = [f"w{i}x{j}" for j in range(104)]
        rows += [(10 * i, " ".join(shared)), (10 * i + 1, " ".join(shared[: 89 - i % 2]))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(frame).collect()}
    assert got == {d: d - d % 10 if d // 10 % 2 == 0 else d for d, _ in rows}


def test_pairs_inside_a_large_family_of_similar_texts(spark, monkeypatch):
    from wardwatch.llm import near_duplicates as module

    monkeypatch.setattr(module, "NODE_LIMIT", 8)
    rng = random.Random(7)
    shared = words(rng, 180)
    rows = []
    for i in range(0, 400, 2):
        own = words(rng, 20)
        rows += [(i, " ".join(shared + own)), (i + 1, " ".join([*shared, *own[:-8], *words(rng, 8)]))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(frame).collect()}
    assert got == {i: i - i % 2 for i in range(400)}


@pytest.mark.parametrize("bucket_strings", [2000, 1])
def test_repeated_passages_match_brute_force(documents, texts, bucket_strings):
    first, want = {}, {}
    for i, text in sorted(texts.items()):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(w[k : k + 50]) for k in range(len(w) - 49)]
        gone = {p for k, x in enumerate(windows) if first.get(x, i) < i for p in range(k, k + 50)}
        for x in windows:
            first.setdefault(x, i)
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    cut = repeated_passages(documents, bucket_strings=bucket_strings).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in cut} == want


def test_benchmark_matches_match_brute_force(spark, documents, texts, monkeypatch):
    from wardwatch.llm import decontamination

    def plain(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    items = {7: " ".join(texts[50].split()[-40:]), 8: "Two!", 9: None, 10: "...", 11: texts[10], 12: texts[10]}
    phrases: dict[tuple, set] = {}
    for item, text in items.items():
        w = plain(text)
        size = min(13, len(w))
        for k in range(len(w) - size + 1 if size else 0):
            phrases.setdefault(tuple(w[k : k + size]), set()).add(str(item))
    want = {}
    for i, text in texts.items():
        w, hit, found = plain(text), set(), set()
        for size in {len(p) for p in phrases}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in phrases:
                    hit |= set(range(k, k + size))
                    found |= phrases[tuple(w[k : k + size])]
        want[i] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for block_words in (2_000_000, 1):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
        rows = benchmark_matches(documents, benchmark).collect()
        assert {
            r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in rows
        } == want


def test_benchmark_blocks_agree_on_repeated_and_missing_ids(spark, monkeypatch):
    from wardwatch.llm import decontamination

    words = [f"w{i}" for i in range(60)]
    phrase, other = " ".join(words[:13]), " ".join(words[20:33])
    rows = [(1, phrase + " x"), (1, "y " + other), (None, phrase), (None, "z"), (2, f"{phrase} {other}")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, phrase), ("b", other), ("c", " ".join([*words[1:13], "x"]))], "item_id string, text string")
    want = sorted([(14, 13, ["b"]), (14, 14, ["c"]), (13, 13, []), (1, 0, []), (26, 26, ["b"])])
    for block_words in (2_000_000, 1):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
        found = benchmark_matches(documents, benchmark).collect()
        assert sorted((r["n_words"], r["n_hit"], r["items"]) for r in found) == want


def test_personal_data_formats_and_offsets(spark):
    rows = [
        (1, "é𝄞 a.b@c.org, 4111 1111-1111 1111 and 4111 1111 1111 1112"),
        (2, "+1 (269) 555-3296 from 10.0.0.255 not 10.0.0.256"),
        (3, None),
        (4, ""),
        (5, "x@y.z-a@b.c"),
        (6, "41 11 11 11 11 11 11 11"),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data(frame)
    got = {
        r["doc_id"]: [(KINDS[s["kind"]], dict(rows)[r["doc_id"]][s["start"] : s["end"]]) for s in r["base"]]
        for r in found.collect()
    }
    assert got == {
        1: [("email", "a.b@c.org"), ("card", "4111 1111-1111 1111")],
        2: [("phone", "+1 (269) 555-3296"), ("ip", "10.0.0.255")],
        3: [],
        4: [],
        5: [("email", "x@y.z-a")],
        6: [("card", "41 11 11 11 11 11 11 11")],
    }
    clean = frame.join(found, "doc_id").select("doc_id", redacted(F.col("text"), F.col("base")).alias("t"))
    assert {r["doc_id"]: r["t"] for r in clean.collect()}[2] == "[phone] from [ip] not 10.0.0.256"


# Texts with loosely written personal data or look-alikes, all made up for the test.
LOOSE = {
    "email": ["please contact |mary.jones (at) web (dot) net", "mail |bob[at]clinic[dot]org"],
    "ip": ["the server |10[.]20[.]30[.]4"],
    "card": ["my card is |4111.1111.1111.1111", "credit card |4111 / 1111 / 1111 / 1111"],
    "phone": ["please call |(269) 555-3296", "phone |269-555-3296"],
}
LOOK_ALIKES = ["in version 12.14.15", "on 2024-03-12 we", "they came home at last. Then", "years 2011-2012-2013-2014"]


def test_loosely_written_data_is_weighed(spark):
    rows = [(kind, text) for kind, texts in LOOSE.items() for text in texts] + [(None, t) for t in LOOK_ALIKES]
    frame = spark.createDataFrame(
        [(7, i, (t + " today").replace("|", "")) for i, (_, t) in enumerate(rows)], "doc_id long, n long, text string"
    )
    alone = {}
    for i, (kind, text) in enumerate(rows):
        start = text.find("|")
        alone[i] = [] if kind is None else [(start, KINDS.index(kind), len(text) - 1)]
    got = {r["n"]: [tuple(s) for s in r["spans"]] for r in personal_data(frame, "n").collect()}
    assert got == alone
    few = personal_data(frame.filter("n = 5"), "n").first()
    assert [tuple(s) for s in few["spans"]] == alone[5]


def test_base_spans_match_the_plain_patterns(spark):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def holds(kind, hit):
        digits = [int(c) for c in hit if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in hit.split("."))
        if kind == "card":
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    rng = random.Random(12)
    pieces = ["a", "b@c", ".d", "@", ".", "1", "4111", "11 11", "-", " ", "+", "(2", ")", "255", "256", "é", "𝄞", "%"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(1500)]
    texts += ["a@b" + ".c" * 60_000, "1 " * 60_000, "+1" + "2" * 60_000, "a " * 60_000 + "at b", "(" * 90_000]
    texts += ["4111 1111-1111 1111" * 50, "1." * 900, "12-" * 900, "1[.]" * 900, "x at y dot " * 900]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data(frame).collect():
        want = sorted(
            (m.start(), k, m.end())
            for k, kind in enumerate(KINDS)
            for m in re.finditer(plain[kind], texts[row["doc_id"]])
            if holds(kind, m.group())
        )
        assert [tuple(s) for s in row["base"]] == want, texts[row["doc_id"]][:80]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(empty).count() == 0
    assert repeated_passages(empty).count() == 0
    assert benchmark_matches(empty, benchmark).count() == 0
    assert personal_data(empty).count() == 0


def test_texts_stay_in_place_when_members_of_nodes_are_picked(spark, monkeypatch):
    from wardwatch.llm import near_duplicates as module

    texts = spark.range(5000).selectExpr("id", "concat('text ', id) AS text")
    members = spark.range(3, 5000, 7).union(spark.range(3, 5000, 14))
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plans, wanted = [], {r.id for r in members.collect()}
        write = module.stored

        def watched(df, purpose):
            if purpose == "shingle-sets":
                plans.append(df._jdf.queryExecution().executedPlan().toString())
            return write(df, purpose)

        monkeypatch.setattr(module, "stored", watched)
        assert near_duplicates(texts, "id").count() == 5000
        assert "SortMergeJoin" not in plans[0] and "BroadcastHashJoin" in plans[0]
        picked = {r.id: r.text for r in module._probably_among(texts, members).collect()}
    finally:
        spark.conf.set(key, before)
    assert wanted <= picked.keys() and len(picked) < len(wanted) + 50
    assert picked[3] == "text 3"
