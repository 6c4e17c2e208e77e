"""Test license detection against a naive phrase search and on modified license notices."""

import re
from itertools import combinations

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    generate_text,
    records,
    table,
)
from tidemark.llm.license_templates import BASE_PHRASES, NOTICES, Template
from tidemark.llm.licenses import find_license_spans
from tidemark.llm.queries import license_labels


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_base_phrase_stats(text):
    words = reference_tokenize(text)
    phrases = [
        (template.label, reference_tokenize(template.text)) for template in BASE_PHRASES
    ]
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases
        if words[start : start + len(phrase)] == phrase
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": matches[0][0] if matches else None,
        "last_word": matches[-1][0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def test_license_labels_match_naive_phrase_search(spark, documents, tmp_path):
    texts = [
        *(row["text"] for row in documents),
        *EDGE_CASE_TEXTS,
        "cc by CC-BY cc\nby by cc",
        "MIT_LICENSE, Apache   license; GNU General Public License v3",
        "gnu general public general public license, émit license, MİT license, mit license",
        f"{generate_text(0, 100_000)} mit license",
    ]
    table(spark, "doc_id long, text string", enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = license_labels(spark, str(tmp_path))
    actual = collect_by_id(result_df)
    for doc_id, text in enumerate(texts):
        expected = reference_base_phrase_stats(text)
        assert {name: actual[doc_id][name] for name in expected} == expected
        assert set(expected["base_labels"].split(",")) <= {
            "",
            *actual[doc_id]["labels"].split(","),
        }
        assert actual[doc_id]["score"] == bool(actual[doc_id]["labels"])
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_merges_nearby_alignment_diagonals_into_one_span(spark):
    notice = next(template for template in NOTICES if template.label == "mit")
    words = reference_tokenize(notice.text)
    edited = [
        *words[:10],
        "really",
        "truly",
        *words[10:25],
        *words[27:38],
        "alter",
        *words[39:],
    ]
    texts = [
        f"{generate_text(1, 40)} {' '.join(edited)} {generate_text(2, 40)}",
        f"{notice.text} {notice.text}",
        " ".join(words[: len(words) // 2]),
        " ".join([*words[25:], *words[:25]]),
    ]
    docs = create_docs_df(spark, [*enumerate(texts), (1, texts[1])])
    spans = sorted(
        (row["document"]["id"], row["first_word"], row["last_word"], row["similarity"])
        for row in records(find_license_spans(docs, [notice]))
    )
    num_words = len(words)
    assert spans == [
        (0, 40, 40 + num_words - 1, 1 - 5 / num_words),
        (1, 0, num_words - 1, 1.0),
        (1, num_words, 2 * num_words - 1, 1.0),
    ]


def test_similarity_includes_words_outside_matched_ngrams(spark):
    notice = next(template for template in NOTICES if template.label == "bsd")
    words = reference_tokenize(notice.text)
    # The corrupted notices are synthetic test data.
    edits = [*combinations(range(len(words)), 3), (2, 5, 8, 11, 14, 17)]
    texts = [
        ["x" if i in edit else word for i, word in enumerate(words)] for edit in edits
    ]
    texts.append([*words[:2], "x", *words[2:-2], "x", *words[-2:]])
    docs = create_docs_df(
        spark, enumerate(f"some {' '.join(text)} more" for text in texts)
    )
    spans = records(find_license_spans(docs, [notice]))
    expected = [
        *(1 - len(edit) / len(words) for edit in edits),
        1 - 2 / (len(words) + 2),
    ]
    actual = sorted((row["document"]["id"], row["similarity"]) for row in spans)
    assert actual == list(enumerate(expected))


def test_long_gap_between_matched_ngrams_does_not_split_span(spark):
    notice = next(template for template in NOTICES if template.label == "mit")
    words = reference_tokenize(notice.text)
    # The corrupted notices are synthetic test data.
    with_substitutions = [
        "x" if i in range(9, 42, 3) else word for i, word in enumerate(words)
    ]
    with_insertion = [*words[:40], *["x"] * 7, *words[40:]]
    docs = create_docs_df(
        spark, enumerate(map(" ".join, [with_substitutions, with_insertion]))
    )
    actual = collect_by_id(
        find_license_spans(docs, [notice]).select("document.id", "similarity"), "id"
    )
    assert set(actual) == {0, 1} and actual[0]["similarity"] == 1 - 11 / len(words)


def test_handles_short_and_overlapping_templates(spark):
    templates = [
        Template("one", "WTFPL"),
        Template("echo", "la la la la"),
        Template("none", "--"),
    ]
    docs = create_docs_df(spark, [(None, "la la la la la wtfpl")])
    spans = records(find_license_spans(docs, templates))
    assert sorted((row["label"], row["first_word"]) for row in spans) == [
        ("echo", 0),
        ("echo", 1),
        ("one", 5),
    ]
