"""Queries that run each corpus operator on a directory's full tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    crc32,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from tidemark.llm import licenses, mixing, toxicity, warc
from tidemark.llm.decontamination import find_leaks
from tidemark.llm.embedding_dedup import group_similar_vectors
from tidemark.llm.frames import document_key, repartition_if_small
from tidemark.llm.license_templates import BASE_PHRASES
from tidemark.llm.sharding import shard_documents
from tidemark.llm.simhash import group_near_duplicates
from tidemark.llm.substring_dedup import remove_repeated_text
from tidemark.llm.suffix_tree import fit_suffix_tree
from tidemark.storage import generate_unique_path

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 8


def load(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Allocate the total word count across sources, cycling through `SOURCE_WEIGHTS`."""
    sources = mixing.compute_source_sizes(docs, mixing.word_count(col("text")))
    return mixing.plan_mix(mixing.with_cyclic_weights(sources, SOURCE_WEIGHTS))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    docs = load(spark, sf_dir, "documents")
    doc_sizes = docs.select(
        "doc_id", "source", mixing.word_count(col("text")).alias("size")
    )
    mixed = mixing.mix_sources(doc_sizes, plan_source_mix(docs), keep_skipped=True)
    group_cols = ["doc_id", "size", "source_size", "target"]
    copy_counts = mixed.groupBy(*group_cols, "source").agg(
        count("copy_no").alias("copies")
    )
    sampled_words = col("size") * col("copies")
    return copy_counts.select(
        *group_cols, sampled_words.alias("taken"), "source", "copies"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = load(spark, sf_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = toxicity.fit_toxicity_model(
        docs, load(spark, sf_dir, "labels").filter(~held_out)
    )
    score = toxicity.toxicity_score(col("text"), model).alias("score")
    scores = repartition_if_small(docs).select(
        "doc_id", held_out.alias("held_out"), score
    )
    return scores.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and strongest match."""
    docs = load(spark, sf_dir, "documents")
    evidence = struct(
        "overlap", "has_answer", "cosine", "item_id", "start_word", "stop_word"
    )
    leaks = find_leaks(docs, load(spark, sf_dir, "benchmark")).groupBy("document")
    leaks = leaks.agg(count("*").alias("n_items"), F.max(evidence).alias("clearest"))
    keys = docs.select("doc_id", document_key("doc_id", "text").alias("document"))
    return keys.join(leaks, "document", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "clearest.*",
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balanced by bytes. Null text counts as empty."""
    docs = load(spark, sf_dir, "documents")
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    return shard_documents(docs.select("doc_id", "text", checksum), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label and pick one representative per group."""
    return group_similar_vectors(load(spark, sf_dir, "embeddings"), within="label")


def deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each text and report the removed spans.

    `changed` and `removed_chars` cover duplicate passages only. Short lines can repeat by chance,
    so those additional removals are reported separately in `short_spans` and `short_chars`.
    """
    deduplicated = remove_repeated_text(
        load(spark, sf_dir, "documents").select("doc_id", "text")
    )

    def sum_span_lengths(spans_column: str) -> Column:
        zero = lit(0).cast("long")
        return aggregate(
            spans_column, zero, lambda acc, span: acc + span.end - span.start
        )

    metrics = {
        "removed_chars": sum_span_lengths("removed_spans"),
        "changed": size("removed_spans") > 0,
        "short_chars": sum_span_lengths("short_spans"),
    }
    return deduplicated.withColumns(metrics)


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and the positions of base phrases."""
    docs = load(spark, sf_dir, "documents")
    is_base = col("template") < len(BASE_PHRASES)
    base_start = when(is_base, col("first_word"))
    matches = licenses.find_license_spans(docs).groupBy("document")
    matches = matches.agg(
        count_if(is_base).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        collect_set(when(is_base, col("label"))).alias("base_labels"),
        collect_set("label").alias("labels"),
        F.max("similarity").alias("score"),
    )
    word_counts = docs.select(
        "doc_id",
        document_key("doc_id", "text").alias("document"),
        licenses.count_word_tokens(col("text")).alias("n_words"),
    )
    return word_counts.join(matches, "document", "left").select(
        "doc_id",
        "n_words",
        coalesce("n_base", lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        *(
            concat_ws(",", sort_array(name)).alias(name)
            for name in ("base_labels", "labels")
        ),
        coalesce("score", lit(0.0)).alias("score"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = group_near_duplicates(load(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files and return each page's record metadata."""
    warc_dir = generate_unique_path(spark, "warc")
    warc.write_warc(warc.chunk_pages(load(spark, sf_dir, "pages")), warc_dir)
    records = warc.read_warc(spark, warc_dir).filter("is_last")
    records = records.withColumn("record_type", warc.warc_field("WARC-Type"))

    def get_payload_field(column: str, header_value: Column) -> Column:
        return when(col("record_type") == "revisit", header_value).otherwise(
            col(column)
        )

    length = warc.warc_field(warc.PAYLOAD_LENGTH).cast("long")
    digest = substring_index(warc.warc_field("WARC-Payload-Digest"), ":", -1)
    return records.select(
        warc.warc_field(warc.PAGE_ID).cast("long").alias("page_id"),
        get_payload_field("bytes_so_far", length).alias("payload_bytes"),
        get_payload_field("sha256_so_far", digest).alias("payload_digest"),
        "record_type",
        warc.warc_field(warc.REFERS_TO_PAGE_ID).cast("long").alias("refers_to"),
        (col("chunk_no") + 1).alias("n_chunks"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's log probability with a suffix tree trained with a 10% holdout."""
    docs = load(spark, sf_dir, "documents")
    held_out = _assign_fold(10) == 0
    tree = fit_suffix_tree(docs.filter(~held_out))
    return tree.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
