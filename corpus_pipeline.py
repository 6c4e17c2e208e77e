"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. Every stage except the last returns the same columns as its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.basics import named
from tidemark.llm.decontamination import decontaminate
from tidemark.llm.mixing import mix_sources
from tidemark.llm.queries import SHARDS, load, plan_source_mix
from tidemark.llm.sharding import shard_documents
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.llm.toxicity import drop_toxic, fit_toxicity_model
from tidemark.storage import generate_unique_path, releasing_intermediates, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on `labels`. Null and empty texts are kept."""
    return drop_toxic(docs, fit_toxicity_model(docs, load(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each SimHash group. Texts with no words form one group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source (including null) to its target share. Copies keep their original IDs."""
    return mix_sources(docs, plan_source_mix(docs)).select(*map(named, docs.columns))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size`, `shard` and `slot`. Identical texts, such as upsampled copies, share a shard."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, retaining only each stage's output in shared storage."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with releasing_intermediates():
            docs = write_table(
                stage(spark, docs, sf_dir), generate_unique_path(spark, name)
            )
    return docs
