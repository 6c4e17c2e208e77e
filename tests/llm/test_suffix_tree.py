"""Test the suffix tree against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    generate_text,
    records,
)
from tidemark.llm import suffix_tree
from tidemark.llm.key_filter import KeyFilter
from tidemark.llm.packed import unpack_column
from tidemark.llm.queries import language_model_scores
from tidemark.llm.suffix_tree import SuffixTreeConfig, _Scorer, fit_suffix_tree

END = None


class ReferenceSuffixTree:
    def __init__(self, texts, rules):
        self.rules = rules
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.followers[history[start:]][token] += 1
        self.words = self.followers[()]
        self.root_total = self.words.total() + rules.smoothing * (len(self.words) + 1)
        self.listed = {}
        self.escapes = {}
        self.states = set()
        for context in sorted(filter(None, self.followers), key=len):
            self.consider(context)

    def events(self, text):
        tokens = (END, *(text or "").encode().lower().split(), END)
        depth = self.rules.max_depth
        return [
            (tokens[max(0, i - depth) : i], tokens[i]) for i in range(1, len(tokens))
        ]

    def consider(self, context):
        counts = self.followers[context]
        rules = self.rules
        total = counts.total()
        frequent_tokens = (
            token for token, count in counts.items() if count >= rules.min_count
        )
        probs = {
            token: (counts[token] - rules.discount) / total for token in frequent_tokens
        }
        if probs:
            parent_probs = {
                token: self.probability(context[1:], token) for token in probs
            }
            backoff_mass = 1 - sum(probs.values())
            self.listed[context], self.escapes[context] = probs, backoff_mass / (
                1 - sum(parent_probs.values())
            )
            divergence = sum(
                probs[token] * math.log(probs[token] / parent_probs[token])
                for token in probs
            )
            divergence += backoff_mass * math.log(self.escapes[context])
            if total * divergence >= rules.min_gain * len(probs):
                self.states.update(context[start:] for start in range(len(context)))

    def probability(self, context, token):
        if not context:
            return (self.words[token] + self.rules.smoothing) / self.root_total
        prob = self.listed[context].get(token)
        return prob or self.escapes[context] * self.probability(context[1:], token)

    def figures(self, text):
        events = self.events(text)

        def find_state(history):
            return (
                history
                if not history or history in self.states
                else find_state(history[1:])
            )

        return {
            "n_tokens": len(events),
            "n_known": sum(token in self.words for _, token in events),
            "base_score": sum(
                math.log10(self.probability((), token)) for _, token in events
            ),
            "score": sum(
                math.log10(self.probability(find_state(history), token))
                for history, token in events
            ),
        }


def test_query_matches_reference_tree(spark, corpus_dir, documents):
    held_out_ids = {
        row["doc_id"]
        for row in documents
        if zlib.crc32(b"%d" % row["doc_id"]) % 10 == 0
    }
    training_texts = [
        row["text"] for row in documents if row["doc_id"] not in held_out_ids
    ]
    reference = ReferenceSuffixTree(training_texts, SuffixTreeConfig())
    actual = collect_by_id(language_model_scores(spark, corpus_dir))
    assert {len(state) for state in reference.states} == {1, 2, 3}
    assert len(reference.states) < len(reference.listed)
    for row in documents:
        doc_id = row["doc_id"]
        metadata = {
            "doc_id": doc_id,
            "held_out": doc_id in held_out_ids,
            "train_tokens": reference.words.total(),
        }
        assert actual[doc_id] == pytest.approx(
            metadata | reference.figures(row["text"]), rel=1e-9
        )
    assert (
        sum(
            actual[doc_id]["score"] - actual[doc_id]["base_score"]
            for doc_id in held_out_ids
        )
        > 0
    )


def test_phrase_seen_twice_scores_above_unigram_baseline(spark):
    phrase = "quartz herons juggle velvet anchors"
    training_texts = [phrase, phrase, *(generate_text(seed, 100) for seed in range(20))]
    tree = fit_suffix_tree(create_docs_df(spark, enumerate(training_texts)))
    (row,) = records(tree.score(create_docs_df(spark, [(0, phrase)])))
    assert row["score"] > row["base_score"] + 5


def test_multi_pass_fit_matches_reference_and_cleans_up_temp_tables(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("tidemark.storage.shared_root", lambda _: str(tmp_path))
    monkeypatch.setattr(suffix_tree, "TEXT_BYTES_PER_BLOCK", 1 << 15)
    texts = [
        f"{generate_text(seed % 40, 30)} {generate_text(-seed, 60)}"
        for seed in range(120)
    ]
    reference = ReferenceSuffixTree(texts[:100], SuffixTreeConfig())
    tree = fit_suffix_tree(create_docs_df(spark, enumerate(texts[:100])))
    assert {path.name.rpartition("-")[0] for path in tmp_path.glob("tidemark/*")} == {
        "suffix-tree"
    }
    assert tree.entries.filter("log_escape is not null").count() == len(
        reference.states
    )

    monkeypatch.setattr(suffix_tree, "_MAX_FILTERED_SEQUENCES", 0)
    actual = collect_by_id(tree.score(create_docs_df(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id] == pytest.approx(
            {"doc_id": doc_id} | reference.figures(text), rel=1e-9
        )


def test_block_lookup_requests_are_independent_of_row_order():
    match_all_filter = KeyFilter(np.full(1 << 12, 255, np.uint8), 15)
    scorer = _Scorer(SuffixTreeConfig(), 1.0, match_all_filter, shards=3)
    block = pa.table(
        {"text": [generate_text(seed, seed) for seed in range(9)], "block": [0] * 9}
    )
    assert scorer.ask(block) == scorer.ask(block.sort_by("text"))


def test_lookup_requests_use_under_four_bytes_per_key():
    block = pa.table(
        {"text": [generate_text(seed, 500) for seed in range(100)], "block": [0] * 100}
    )
    requests = _Scorer(SuffixTreeConfig(), 1.0, None, shards=3).ask(block)
    assert requests["key"].nbytes < 4 * len(unpack_column(requests, "key"))


@pytest.mark.parametrize("dropped_bits", [0, 24, 56])
def test_truncated_key_collisions_do_not_affect_scores(
    spark, monkeypatch, dropped_bits
):
    monkeypatch.setattr(suffix_tree, "_plan_passes", lambda _: [range(4)])
    monkeypatch.setattr(_Scorer, "dropped_bits", dropped_bits)
    texts = [
        f"{generate_text(seed % 10, 20)} {generate_text(-seed, 30)}"
        for seed in range(60)
    ]
    reference = ReferenceSuffixTree(texts[:50], SuffixTreeConfig())
    tree = fit_suffix_tree(create_docs_df(spark, enumerate(texts[:50])))
    actual = collect_by_id(tree.score(create_docs_df(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id] == pytest.approx(
            {"doc_id": doc_id} | reference.figures(text), rel=1e-9
        )


@pytest.mark.parametrize(
    "training", [[], [*EDGE_CASE_TEXTS, "", *["x a b, y a c, x a b, Y a c"] * 20]]
)
def test_handles_edge_case_rows(spark, training):
    rules = SuffixTreeConfig(max_depth=2, min_count=2, min_gain=1)
    texts = [*EDGE_CASE_TEXTS, "x a b,", "x a c,", generate_text(0, 250_000)]
    rows = [*enumerate(texts), (3, "one"), (None, "y a")]
    reference = ReferenceSuffixTree(training, rules)
    tree = fit_suffix_tree(create_docs_df(spark, enumerate(training)), rules=rules)
    actual = records(tree.score(create_docs_df(spark, rows)))
    assert len(actual) == len(rows)
    for row in actual:
        assert row == pytest.approx(
            reference.figures(dict(rows)[row.pop("doc_id")]), rel=1e-9
        )
    for state in reference.states:
        total_prob = sum(
            reference.probability(state, token)
            for token in [*reference.words, "unknown"]
        )
        assert total_prob == pytest.approx(1)
