"""Test latent-space leak detection against exact SVD, and its recall against brute force."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    collect_by_id,
    create_docs_df,
    generate_text,
    records,
    table,
)
from tidemark.llm.decontamination import (
    LeakDetectionConfig,
    common_subsequence_length,
    decontaminate,
    find_leaks,
)
from tidemark.llm.latent import Passages, fit_latent_space, fit_term_weights
from tidemark.llm.queries import benchmark_leaks

BENCHMARK_SCHEMA = "item_id long, text string"


def replace_random_words(text, probability, seed):
    rng = random.Random(seed)
    return " ".join(
        generate_text(rng.random(), 1) if rng.random() < probability else w
        for w in text.split()
    )


def pairs(leaks_df):
    return {(row["document"]["id"], row["item_id"]) for row in records(leaks_df)}


@given(*[st.lists(st.integers(0, 4), max_size=25)] * 2)
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    row = [0] * (len(second) + 1)
    for element in first:
        prev_row, row = row, [0]
        for j, other in enumerate(second):
            row.append(
                prev_row[j] + 1 if element == other else max(row[-1], prev_row[j + 1])
            )
    assert common_subsequence_length(first, second) == row[-1]


def test_randomized_svd_approximates_exact_svd(spark):
    texts = [generate_text(seed, 90) for seed in range(60)]
    items = [generate_text(-n, 25) for n in range(1, 13)]
    corpus = table(spark, "text string", zip(texts))
    weights = fit_term_weights(corpus)
    space = fit_latent_space(
        corpus, Passages.of(pa.array(items)), weights, 12, power_iterations=1
    )
    identity = np.eye(len(space.terms))
    matrices = [
        weights.unit_vectors(Passages.of(pa.array(dataset)).counts, space.terms)
        @ identity
        for dataset in (texts, items)
    ]
    _, singular_values, vt = np.linalg.svd(
        np.vstack([m / np.sqrt(len(m)) for m in matrices])
    )
    assert space.singular_values == pytest.approx(singular_values[:12], rel=1e-3)
    assert np.linalg.norm(vt[:12] @ space.basis, axis=1) == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize(
    "rules",
    [LeakDetectionConfig(), LeakDetectionConfig(benchmark_bytes_per_pass=25_000)],
)
def test_paraphrase_recall_against_brute_force(spark, rules):
    items = [generate_text(-1 - seed, 12 + seed % 50) for seed in range(200)]
    passages = [
        replace_random_words(item, i % 4 / 10, i) for i, item in enumerate(items)
    ]
    texts = [
        f"{generate_text(n, n)} {text} {generate_text(n + 500, 70)}"
        for n, text in enumerate(passages)
    ]
    docs = create_docs_df(
        spark, enumerate([*texts, *(generate_text(1000 + i, 300) for i in range(200))])
    )
    actual = pairs(
        find_leaks(docs, table(spark, BENCHMARK_SCHEMA, enumerate(items)), rules=rules)
    )
    expected = {
        (doc_id, item_id)
        for doc_id, passage in enumerate(map(str.split, passages))
        for item_id, item in enumerate(map(str.split, items))
        if common_subsequence_length(item, passage) >= rules.min_overlap * len(item)
    }
    assert len(expected) > 150
    assert len(actual & expected) / len(expected) >= 0.97
    assert all(doc_id == item_id for doc_id, item_id in actual)


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    words = generate_text(-5, 30).split()
    paraphrase = " ".join(
        "other" if i % 5 in (1, 3) else word for i, word in enumerate(words)
    )
    texts = [
        f"{generate_text(1, 50)} {paraphrase} {answer} {generate_text(2, 50)}"
        for answer in ("Forty-two.", "Who knows?")
    ]
    benchmark = table(
        spark, f"{BENCHMARK_SCHEMA}, answer string", [(7, " ".join(words), "forty two")]
    )
    docs = create_docs_df(
        spark,
        enumerate([*texts, *(generate_text(seed, 100) for seed in range(10, 60))]),
    )
    assert pairs(find_leaks(docs, benchmark)) == {(0, 7)}


def test_flags_excerpts_of_long_benchmark_item(spark):
    words = generate_text(-7, 200).split()
    excerpts = [words[20:120], words[:32], words[75:107], words[75:100]]
    texts = [
        f"{generate_text(n, 70)} {' '.join(excerpt)} {generate_text(n + 5, 70)}"
        for n, excerpt in enumerate(excerpts)
    ]
    docs = create_docs_df(
        spark,
        enumerate([*texts, *(generate_text(seed, 400) for seed in range(10, 60))]),
    )
    benchmark = table(spark, BENCHMARK_SCHEMA, [(7, " ".join(words))])
    assert pairs(find_leaks(docs, benchmark)) == {(0, 7), (1, 7), (2, 7)}


def test_handles_edge_case_rows(spark):
    item = generate_text(-1, 40)
    common_phrase = "To be, or not to be, that is it"
    benchmark = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "one"),
        (None, common_phrase),
    ]
    contaminated = [
        (None, item.upper()),
        (7, f"{generate_text(3, 200_000)} {item}"),
        *[(8, item)] * 2,
    ]
    contaminated += [
        (100 + i, f"{generate_text(i, 40)} {common_phrase} {generate_text(-i - 9, 40)}")
        for i in range(30)
    ]
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (8, "shares its id with a leak"),
        (9, item[: len(item) // 3]),
    ]
    docs = create_docs_df(spark, contaminated + clean)
    actual = records(decontaminate(docs, table(spark, BENCHMARK_SCHEMA, benchmark)))
    assert sorted((row["doc_id"], row["text"]) for row in actual) == clean
    assert_conflicting_columns_unchanged(actual)
    assert decontaminate(docs, table(spark, BENCHMARK_SCHEMA, [])).count() == len(
        contaminated + clean
    )


def test_benchmark_leaks_flags_all_verbatim_matches(spark, corpus_dir, documents):
    items = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist()
    actual = collect_by_id(benchmark_leaks(spark, corpus_dir))
    assert {doc_id: row["contaminated"] for doc_id, row in actual.items()} == {
        row["doc_id"]: any(item in row["text"] for item in items) for row in documents
    }
