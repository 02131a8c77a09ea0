"""Toxicity, embeddings, pages, tokens, mixing and shards on small rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wardwatch.llm.decontamination import without_contaminated
from wardwatch.llm.main_text import extract, main_text
from wardwatch.llm.mixing import mix_deviations, mixed_sample, mixing_weights
from wardwatch.llm.sharding import longest_first, shard_slots, with_shards
from wardwatch.llm.token_counts import UnigramVocabulary
from wardwatch.llm.toxicity import fit_field, fit_toxicity, is_held_out, toxicity_scores, without_toxic
from wardwatch.llm.vector_duplicates import near_duplicate_vectors


def test_trie_counts_match_word_by_word_counts():
    rng = random.Random(1)
    ranks = {bytes([i]): i for i in range(256)}
    ranks |= {bytes(rng.choices(b"abc", k=rng.randint(2, 5))): 256 + i for i in range(200)}
    vocabulary = UnigramVocabulary(ranks)
    words = list({bytes(rng.choices(b"abcd", k=rng.randint(0, 60))) for _ in range(500)})
    assert vocabulary.count(words).tolist() == [vocabulary.count_one(w) for w in words]


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(2)
    plain = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(300)]
    rows, labels = [], []
    for i in range(400):
        text = rng.choices(plain, k=60)
        if i % 5 == 0:
            text[rng.randrange(60)] = rng.choice(["vilexa", "vilexo", "grunch"])
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 5 == 0)))
    rows += [(1000, None), (1001, ""), (1002, "?!")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (2000, None)], "doc_id long, toxic int")
    scores = toxicity_scores(documents, fit_toxicity(documents, marks))
    found = {r["doc_id"]: r for r in scores.withColumn("held", is_held_out(scores.doc_id)).collect()}
    held = [i for i, _ in labels if found[i]["held"]]
    assert len(held) > 50
    assert np.mean([(found[i]["score"] >= 0.3) == (i % 5 == 0) for i in held]) > 0.95
    assert all(0 <= r["score"] < 0.3 for i, r in found.items() if i >= 1000)
    span = found[0]["spans"][0]
    assert dict(rows)[0][span["start"] : span["end"]] in ("vilexa", "vilexo", "grunch")


def test_documents_without_an_id_are_rejected_too(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(["abc", "bcd", "cde", "def"], k=30))) for i in range(200)]
    rows = [(i, f"{t} vilexa" if i % 4 == 0 else t) for i, t in rows]
    rows += [(None, "abc vilexa bcd"), (None, "abc bcd cde"), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([(1, "abc vilexa bcd")], "item_id long, text string")
    for kept in (without_toxic(documents, labels), without_contaminated(documents, benchmark)):
        left = {r["text"] for r in kept.filter("doc_id is null").collect()}
        assert left == {"abc bcd cde", None}


def test_a_score_does_not_depend_on_the_texts_around_it():
    # Made-up texts; "vile" and "awful" stand for toxic words.
    rng = random.Random(3)
    plain = [f"word{i}" for i in range(200)]
    texts = [" ".join(rng.choices(plain + ["vile", "awful"] * 20 * (i % 2), k=rng.randrange(5, 700))) for i in range(200)]
    model = fit_field([t.encode() for t in texts], [i % 2 == 1 for i in range(200)], 0.5)
    words = [t.encode().split() for t in texts] + [[]]
    together = model.score(model.tag(words))
    alone = [model.score(model.tag([w]))[0] for w in words]
    backwards = model.score(model.tag(words[::-1]))[::-1]
    assert np.allclose(together, alone, atol=1e-12) and np.allclose(together, backwards, atol=1e-12)
    assert all((s >= 0.3) == (i % 2 == 1) for i, s in enumerate(together[:-1]))


def test_toxicity_without_labels(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity_scores(documents, fit_toxicity(documents, none)).where("score >= 0.3").isEmpty()


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    for centre in rng.standard_normal((20, 16)):
        vectors += [(centre + 0.08 * rng.standard_normal(16)).tolist() for _ in range(6)]
    vectors += vectors[10:14]
    labels = [None if i % 40 == 7 else i % 2 for i in range(len(vectors))]
    frame = spark.createDataFrame(
        list(zip(range(len(vectors)), vectors, labels)), "vec_id long, embedding array<double>, label int"
    )
    usable = {
        i: np.array(v) / np.linalg.norm(v)
        for i, v in enumerate(vectors)
        if v and None not in v and np.isfinite(v).all() and any(v) and labels[i] is not None
    }
    near = {
        i: [
            j for j in usable if i in usable and j != i and labels[i] == labels[j]
            and len(usable[i]) == len(usable[j]) and usable[i] @ usable[j] >= 0.93
        ]
        for i in range(len(vectors))
    }
    group = {i: i for i in near}
    for _ in near:
        group = {i: min([group[i], *(group[j] for j in near[i])]) for i in near}
    got = {r["vec_id"]: r for r in near_duplicate_vectors(frame).collect()}
    assert {i: r["n_links"] for i, r in got.items()} == {i: len(n) for i, n in near.items()}
    assert {i: r["component_id"] for i, r in got.items()} == group


PAGE = """<!doctype html><html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body>
<header>Site</header><nav><ul><li>Menu</ul></nav><div class="sidebar-left">Aside</div>
<div class="post-{n}"><h1>Head &amp; line</h1><p>First <b>bo</b>ld<br>text&nbsp;here <p>Second
 para</p><div class="ad">Buy</div><form>Mail</form></div>
<section id="comments"><p>A reader writes a long comment, longer than the article itself is, by far.</p></section>
<footer>End</footer><!-- gone --><p"""


@pytest.mark.parametrize(
    "begin, end",
    [
        ('<div class="site has-sidebar">', "</div>"),
        ('<div id="content-with-comments">', "</div>"),
        ('<article class="post legal">', "</article>"),
        ('<main class="layout share-enabled">', "</main>"),
        ('<section title="the hidden valley">', "</section>"),
        ('<div class="elementor-widget"><main>', "</main></div>"),
        ('<div class="widget"><div class="text" data-x="hidden">', "</div></div>"),
    ],
)
def test_wrappers_keep_their_article(begin, end):
    article = "<h1>Title</h1><p>" + "The article goes on. " * 30 + "</p>"
    beside = (
        '<div class="site-banner"><h1>Logo</h1></div><div class="cookie-notice">Accept?</div>'
        '<aside>Aside</aside><div class="widget-area">Links</div><div hidden>Unseen</div>'
        '<div style="display: none">Unseen</div><div class="ad slot">Buy</div>'
    )
    comments = '<div id="comments"><article class="comment"><p>' + "I disagree. " * 200 + "</p></article></div>"
    want = " ".join(["Title", *["The article goes on."] * 30])
    assert extract(f"<body>{begin}{article}{end}", None) == want
    assert extract(f"<body>{begin}{article}{comments}{end}{beside}", None) == want
    assert extract(f"<body>{beside}{begin}{beside}{article}{end}{comments}", None) == want


def test_main_text_of_pages(spark):
    want = "Head & line First bold text here Second para"
    assert extract(PAGE, None) == want
    rows = [(i, f"http://h.example/{i}", PAGE.replace("{n}", str(i))) for i in range(5)]
    rows += [(10, None, None), (11, "http://h.example/e", ""), (12, "x", "plain &lt; text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text(pages).collect()}
    assert found == {**{i: want for i in range(5)}, 10: "", 11: "", 12: "plain < text"}


def test_mixing_reaches_its_targets(spark):
    rng = random.Random(4)
    rows = [
        (i, "w " * rng.randint(1, 300), rng.choice("aab"), rng.choice(["en", "en", "fr", None]))
        for i in range(600)
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    targets = {"source": {"a": 0.5, "b": 0.5}, "lang": 0.5, "topic": 1.0}
    found = mixing_weights(documents, targets).toPandas()
    assert len(found) == 600 and found.probability.between(0, 1).all()
    expected = (found.tokens * found.probability).groupby(found.source).sum()
    assert expected["a"] / expected.sum() == pytest.approx(0.5, abs=0.005)
    assert mixing_weights(documents.limit(0)).count() == 0


def test_a_tiny_source_does_not_shrink_the_sample(spark):
    rows = [(i if i % 2 else None, f"{i} " + "w " * 4000, "large", "en") for i in range(400)]
    rows.append((1000, "w " * 20, "tiny", "en"))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    targets = {"source": 0.5, "lang": 1.0}
    found = mixing_weights(documents, targets)
    chances = found.toPandas()
    assert (chances.tokens * chances.probability).sum() / chances.tokens.sum() == pytest.approx(0.5)
    assert chances[chances.source == "tiny"].probability.tolist() == [pytest.approx(1.0)]
    report = {(r["target"], r["value"]): r for r in mix_deviations(found, targets).collect()}
    assert report["source", "tiny"]["expected"] < report["source", "tiny"]["wanted"]
    kept = [r["doc_id"] for r in mixed_sample(documents, targets).collect()]
    assert 60 < sum(i is None for i in kept) < 140 and 1000 in kept
    assert len(kept) == chances.sampled.sum()


def test_shards(spark):
    assert longest_first([(1, 5), (2, 4), (3, 3), (4, 2)], 2) == {1: 0, 2: 1, 3: 1, 4: 0}
    rng = random.Random(5)
    texts = ["x" * rng.randint(0, 500) for _ in range(900)] + [None] * 100
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    placed = shard_slots(documents, 4).toPandas()
    loads = placed.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() < 0.02 * loads.mean()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    by_text = placed.merge(documents.toPandas().dropna(), on="doc_id").groupby("text").shard.nunique()
    assert by_text.max() == 1
    clash = documents.withColumnRenamed("doc_id", "doc_id").selectExpr("*", "1 AS shard", "2 AS size")
    assert with_shards(clash, 4).columns == ["doc_id", "text", "size", "shard"]
    assert with_shards(documents.limit(0), 4).count() == 0
