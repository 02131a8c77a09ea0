"""The corpus jobs: each takes a session and the folder with the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm import (
    decontamination,
    main_text,
    mixing,
    near_duplicates,
    personal_data,
    phrase_fingerprints,
    ranked_search,
    repeated_passages,
    sharding,
    source_divergence,
    token_counts,
    toxicity,
    vector_duplicates,
)
from wardwatch.llm.common import read_corpus


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document under a unigram model over a published vocabulary."""
    return token_counts.token_counts(read_corpus(spark, source_dir, "documents"))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_corpus(spark, source_dir, "pages")
    return main_text.main_text(pages).select("page_id", "url", "text", "n_chars", "path")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which one of each group to keep."""
    return near_duplicates.near_duplicates(read_corpus(spark, source_dir, "documents"))


def _listed(spans: str) -> Column:
    """Spans as comma-separated kind:start:end."""
    kinds = F.array(*[F.lit(k) for k in personal_data.KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ","
    )


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts of the strict formats and all spans."""
    found = personal_data.personal_data(read_corpus(spark, source_dir, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)],
        F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
    )


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels that are not held out."""
    documents = read_corpus(spark, source_dir, "documents")
    model = toxicity.fit_toxicity(documents, read_corpus(spark, source_dir, "labels"))
    return toxicity.toxicity_scores(documents, model).select(
        "doc_id",
        toxicity.is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.REJECTED_FROM).cast("int").alias("predicted"),
        "spans",
    )


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links between close embeddings of one label, and the groups they form."""
    return vector_duplicates.near_duplicate_vectors(read_corpus(spark, source_dir, "embeddings"))


def repeated_document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier documents, and what stays."""
    cut = repeated_passages.repeated_passages(read_corpus(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256")


def document_mixing_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weight of every document in the mix, and whether it is sampled."""
    return mixing.mixing_weights(read_corpus(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = decontamination.benchmark_matches(
        read_corpus(spark, source_dir, "documents"), read_corpus(spark, source_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of every document, by nearly equal bytes per shard."""
    placed = sharding.shard_slots(read_corpus(spark, source_dir, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search.ranked_search(
        read_corpus(spark, source_dir, "documents"), read_corpus(spark, source_dir, "benchmark")
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrase fingerprint of every document and how it reacts to an edited ending."""
    return phrase_fingerprints.phrase_fingerprints(read_corpus(spark, source_dir, "documents"))


def source_divergences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each source's word use is from the others', and its marking terms."""
    return source_divergence.source_divergence(read_corpus(spark, source_dir, "documents"))
