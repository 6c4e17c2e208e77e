"""Test substring deduplication against brute-force line and word n-gram references."""

import cProfile
import pstats
import re
from collections import Counter

import pyarrow as pa

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    collect_by_id,
    create_docs_df,
    generate_text,
    records,
)
from tidemark.llm import substring_dedup
from tidemark.llm.queries import deduplicated_texts, load
from tidemark.llm.substring_dedup import UnitConfig, remove_repeated_text

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def covered(spans):
    return {pos for span in spans for pos in range(span["start"], span["end"])}


def test_line_dedup_matches_reference(spark, corpus_dir, documents):
    seen, expected = set(), {}
    for row in sorted(documents, key=lambda row: row["doc_id"]):
        expected[row["doc_id"]] = ""
        for line in re.findall(r"[^\n]*\n?", row["text"]):
            words = tuple(WORD_PATTERN.findall(line.lower()))
            if not words or words not in seen:
                expected[row["doc_id"]] += line
            seen.add(words)
    config = UnitConfig(min_words=1, passage_words=None)
    actual = collect_by_id(
        remove_repeated_text(load(spark, corpus_dir, "documents"), rules=config)
    )
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == expected


def test_query_removes_all_long_duplicates_and_keeps_unique_text(
    spark, corpus_dir, documents
):
    actual = collect_by_id(deduplicated_texts(spark, corpus_dir))
    seen_ngrams, seen_lines = set(), set()
    for row in sorted(documents, key=lambda row: row["doc_id"]):
        text, result = row["text"], actual[row["doc_id"]]
        removed, short_removed = covered(result["removed_spans"]), covered(
            result["short_spans"]
        )
        all_removed = removed | short_removed
        assert result["text"] == "".join(
            char for pos, char in enumerate(text) if pos not in all_removed
        )
        assert result["removed_chars"] == len(removed)
        assert result["short_chars"] == len(short_removed)

        duplicate_line_positions = set()
        for line in re.finditer(r"[^\n]*\n?", text):
            line_words = tuple(WORD_PATTERN.findall(line[0].lower()))
            if line_words and line_words in seen_lines:
                duplicate_line_positions.update(range(*line.span()))
            seen_lines.add(line_words)
        assert (
            duplicate_line_positions - removed <= short_removed
            and not short_removed & removed
        )
        assert not any(
            WORD_PATTERN.match(text[pos])
            for pos in short_removed - duplicate_line_positions
        )

        matches = list(WORD_PATTERN.finditer(text))
        words = [match[0].lower() for match in matches]
        is_removed = [match.start() in removed for match in matches]
        duplicate_starts = {20: set(), 50: set()}
        for length, starts in duplicate_starts.items():
            for start in range(len(words) - length + 1):
                ngram_hash = hash(tuple(words[start : start + length]))
                if ngram_hash in seen_ngrams:
                    starts.add(start)
                seen_ngrams.add(ngram_hash)
        assert all(
            all(is_removed[start : start + 50]) for start in duplicate_starts[50]
        )
        duplicate_word_indices = {
            start + offset for start in duplicate_starts[20] for offset in range(20)
        }
        assert {
            i for i, was_removed in enumerate(is_removed) if was_removed
        } <= duplicate_word_indices
    assert 100 < sum(row["changed"] for row in actual.values()) < 300


def test_removes_duplicate_passage_within_line(spark):
    passage = generate_text(0, 80)
    texts = [
        f"{generate_text(seed, 33)} {passage} {generate_text(-seed, 21)}"
        for seed in range(1, 4)
    ]
    actual = collect_by_id(
        remove_repeated_text(create_docs_df(spark, enumerate(texts)))
    )
    assert actual[0]["text"] == texts[0] and actual[0]["n_repeated"] > 0
    for doc_id in (1, 2):
        (span,) = actual[doc_id]["removed_spans"]
        removed = texts[doc_id][span["start"] : span["end"]]
        assert removed == passage


def test_removed_span_covers_full_overlap_with_any_earlier_document(spark):
    words = [f"w{i}" for i in range(200)]
    word_ranges = [
        (60, 120),
        (53, 127),
        (56, 124),
        (0, 200),
        (0, 50),
        (150, 200),
        (3, 197),
    ]
    texts = [" ".join(words[start:stop]) for start, stop in word_ranges]
    texts[2], texts[4], texts[5] = f"a {texts[2]} b", f"{texts[4]} c", f"d {texts[5]}"
    actual = collect_by_id(
        remove_repeated_text(create_docs_df(spark, enumerate(texts)))
    )
    assert [actual[doc_id]["text"].split() for doc_id in range(len(texts))] == [
        words[60:120],
        words[53:60] + words[120:127],
        ["a", "b"],
        words[:53] + words[127:],
        ["c"],
        ["d"],
        [],
    ]


def test_removes_short_duplicate_lines_and_documents(spark):
    short_doc = f"{generate_text(1, 15)}\n\n{generate_text(2, 15)}."
    texts = [
        f"Read more\n{generate_text(3, 30)}",
        f"{generate_text(4, 30)}\nREAD MORE!\nend",
        short_doc,
        short_doc,
    ]
    actual = collect_by_id(
        remove_repeated_text(create_docs_df(spark, enumerate(texts)))
    )
    assert [actual[doc_id]["text"] for doc_id in range(4)] == [
        texts[0],
        f"{generate_text(4, 30)}\nend",
        short_doc,
        "",
    ]
    assert actual[1]["removed_spans"] == [] and actual[1]["n_repeated"] == 0
    assert (
        len(covered(actual[1]["short_spans"])) == 11
        and actual[1]["n_short_repeated"] == 1
    )
    assert actual[3]["removed_spans"] and actual[3]["n_repeated"] == 1


def test_removal_avoids_per_unit_python_calls(spark, monkeypatch):
    original_text_function = substring_dedup.text_function

    def profiled_text_function(function, return_type, *columns):
        def append_call_count(texts, units):
            with cProfile.Profile() as profile:
                deduped_texts, *spans = function(texts, units).flatten()
            call_count = pstats.Stats(profile).total_calls
            annotated_texts = pa.array(
                [
                    f"{deduped_text}{call_count}"
                    for deduped_text in deduped_texts.to_pylist()
                ]
            )
            return pa.StructArray.from_arrays(
                [annotated_texts, *spans], ["text", "spans", "short_spans"]
            )

        return original_text_function(append_call_count, return_type, *columns)

    monkeypatch.setattr(substring_dedup, "text_function", profiled_text_function)
    docs_df = create_docs_df(spark, [(0, "again\n" * 20_000)])
    (row,) = records(
        remove_repeated_text(docs_df, rules=UnitConfig(passage_words=None))
    )
    deduped_text, call_count = row["text"].splitlines()
    assert deduped_text == "again" and row["short_spans"] == [
        {"start": 6, "end": 120_000}
    ]
    assert int(call_count) < 2000


def test_paragraph_dedup_ignores_line_wrapping(spark):
    texts = [
        "One two\nthree.\n\nFour five",
        "Six 東京\n \nONE, two three\n\nFour\nfive\nseven",
    ]
    config = UnitConfig(paragraphs=True, min_words=2, passage_words=None)
    actual = collect_by_id(
        remove_repeated_text(create_docs_df(spark, enumerate(texts)), rules=config)
    )
    assert [actual[doc_id]["text"] for doc_id in (0, 1)] == [
        texts[0],
        "Six 東京\n \nFour\nfive\nseven",
    ]


def test_handles_edge_case_rows(spark):
    line = generate_text(1, 25)
    long_text = generate_text(2, 200_000)
    unchanged = [*enumerate(EDGE_CASE_TEXTS), (7, line), (7, line)]
    changed = {
        (None, line): "",
        (8, f"🙂 İ\n{line.upper()}\nend"): "🙂 İ\nend",
        (9, f"{long_text}\n{line}"): f"{long_text}\n",
        (10, f"{generate_text(3, 20)}\n" * 3): f"{generate_text(3, 20)}\n",
        **{(100 + i, line): "" for i in range(300)},
    }
    actual = records(
        remove_repeated_text(create_docs_df(spark, [*unchanged, *changed]))
    )
    expected = [
        *unchanged,
        *((doc_id, deduped_text) for (doc_id, _), deduped_text in changed.items()),
    ]
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(expected)
    assert_conflicting_columns_unchanged(actual)
