"""From raw documents to training shards, stage by stage.

Every stage takes the documents its predecessor kept and returns those it keeps, with the
same columns; the last one adds their shard. Between stages the documents are written as
Parquet, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardwatch.llm.common import quoted, read_corpus, stored
from wardwatch.llm.decontamination import without_contaminated
from wardwatch.llm.mixing import mixed_sample
from wardwatch.llm.near_duplicates import near_duplicates
from wardwatch.llm.sharding import with_shards
from wardwatch.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return without_toxic(docs, read_corpus(spark, source_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    dropped = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*map(quoted, docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold benchmark text."""
    return without_contaminated(docs, read_corpus(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sample documents towards the target shares of sources, languages and topics."""
    return mixed_sample(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the shard of every document."""
    return with_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``source_dir``."""
    docs = read_corpus(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
