"""Test each pipeline stage, and run every query on empty tables."""

import inspect
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    generate_text,
    records,
)
from tests.support import assert_equals_sql, check_concurrently
from tidemark.jobs.catalog import expected_sql, discover_jobs
from tidemark.llm import queries

TABLES = ("documents", "labels", "benchmark", "embeddings", "pages")
QUERIES = [
    query
    for query in discover_jobs(queries).values()
    if list(inspect.signature(query).parameters) == ["spark", "sf_dir"]
]


def test_each_stage_produces_expected_output(spark, tmp_path):
    # The insult and its obfuscated spelling are synthetic test data.
    toxic = {
        doc_id: f"{generate_text(doc_id, 40)} idiot" for doc_id in range(200, 220)
    } | {220: "you 1d10t"}
    clean = {doc_id: generate_text(doc_id, 300) for doc_id in range(10, 130)} | dict(
        enumerate(EDGE_CASE_TEXTS)
    )
    duplicates = {
        300: clean[10],
        301: clean[11].replace(" ", "\n"),
        302: clean[12] + " more",
    }
    benchmark_item = generate_text(-1, 30)
    texts = (
        toxic | clean | duplicates | {400: f"{generate_text(400, 90)} {benchmark_item}"}
    )
    extra_cols = dict.fromkeys(CONFLICTING_COLUMN_NAMES, "untouched")
    tables = {
        "documents": [
            {
                "doc_id": doc_id,
                "text": text,
                "source": ("a", "b", None)[doc_id % 3],
                **extra_cols,
            }
            for doc_id, text in [*texts.items(), (13, clean[13])]
        ],
        "labels": [
            {"doc_id": doc_id, "toxic": int(doc_id in toxic)} for doc_id in range(220)
        ],
        "benchmark": [{"item_id": 0, "text": benchmark_item}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")

    docs = queries.load(spark, str(tmp_path), "documents")
    input_cols, id_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        id_counts[name] = Counter(row["doc_id"] for row in records(docs))
        assert docs.columns == input_cols + ["size", "shard", "slot"] * (
            name == "sharding"
        )

    deduped_ids = clean.keys() - {1, 2}
    assert id_counts["toxicity"].keys() == texts.keys() - toxic.keys()
    assert id_counts["simhash_near_dedup"] == Counter([*deduped_ids, 400])
    assert id_counts["benchmark_decontamination"] == Counter(deduped_ids)
    assert (
        id_counts["source_mixing"].keys() < deduped_ids
        and max(id_counts["source_mixing"].values()) == 2
    )
    assert id_counts["sharding"] == id_counts["source_mixing"]
    assert_conflicting_columns_unchanged(records(docs))


def test_empty_tables_produce_empty_results(spark, corpus_dir, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(f"{corpus_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    jobs = [corpus_pipeline.run, *QUERIES]
    assert (
        check_concurrently(jobs, lambda job: job(spark, str(tmp_path)).collect())
        == [[]] * 11
    )


@pytest.mark.parametrize("query", [query for query in QUERIES if expected_sql(query)])
def test_query_matches_reference_sql(spark, corpus_dir, query):
    assert_equals_sql(
        query(spark, corpus_dir).toArrow(), expected_sql(query), corpus_dir
    )
