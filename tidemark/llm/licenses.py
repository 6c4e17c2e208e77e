"""License name and notice detection by diagonal voting, using only built-in Spark functions.

Each word n-gram of a text is joined to its occurrences in the templates. A match votes for its
diagonal: the text position minus the template position. A verbatim notice puts all its votes on
one diagonal, and each inserted or deleted word shifts the rest to an adjacent one. Nearby diagonals
are merged into a span, which is then verified against the template. Each match carries enough
surrounding words to cover the template, so verification does not shuffle the full texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    decode,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    levenshtein,
    lit,
    lpad,
    map_from_arrays,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    xxhash64,
)

from tidemark.errors import DefinitionError
from tidemark.functions.basics import literal_table, named
from tidemark.llm.frames import document_key, repartition_if_small
from tidemark.llm.license_templates import TEMPLATES, Template
from tidemark.operators.joins import broadcast_if_few

NGRAM_SIZE = 3
MAX_DRIFT = 6

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def tokenize_words(text: Column) -> Column:
    """Lowercase A-Z and split the text into words on non-alphanumeric ASCII characters."""
    lowered = translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    return coalesce(regexp_extract_all(lowered, lit(_WORD_PATTERN), 0), array())


def count_word_tokens(text: Column) -> Column:
    """Count the words that `tokenize_words` would return, at lower cost."""
    return coalesce(regexp_count(text, lit(_WORD_PATTERN)), lit(0)).cast("long")


def find_license_spans(
    docs_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    ngram_size: int = NGRAM_SIZE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return one row per occurrence of a template in a document.

    The output has the `document` (see `document_key`), the `template` index and `label`, the span's
    `first_word` and `last_word` (zero-based indexes into `tokenize_words`), its `votes`, and its
    `similarity`: 1 - word-level edit distance / max(span length, template length). A span is
    returned if it meets the template's `min_similarity`. Each span is the most similar word range
    around its votes, with ties going to the shortest.

    Diagonals up to `max_drift` apart are merged, limited by the number of edits the template
    allows. Each occurrence of an exact phrase therefore gets its own row, even when occurrences
    overlap. Null and empty texts produce no rows, and duplicate rows are counted once.
    """
    if ngram_size < 1 or not templates:
        raise DefinitionError(
            "a scan needs templates, and k-grams of at least one word"
        )
    template_rows = [(idx, *template) for idx, template in enumerate(templates)]
    schema = "template int, label string, text string, min_similarity double"
    length = F.size("words")
    tolerance = 1 - col("min_similarity")
    templates_df = (
        literal_table(docs_df.sparkSession, template_rows, schema)
        .withColumn("words", tokenize_words(col("text")))
        .filter(length > 0)
        .withColumn("width", least(length, lit(ngram_size)))
        .withColumn("drift", least(tolerance * length, lit(max_drift)).cast("int"))
    )
    maybe_broadcast = partial(
        broadcast_if_few, at_most=sum(len(t.text) for t in templates)
    )

    texts_df = docs_df.select(document_key(id_column, text_column), named(text_column))
    spans_df = _merge_diagonals(
        _find_ngram_matches(
            repartition_if_small(texts_df.toDF("document", "text")),
            templates_df,
            maybe_broadcast,
        )
    )
    overlap_count = F.size(
        F.filter("found", lambda word: array_contains("words", word))
    )
    verified_df = (
        spans_df.join(maybe_broadcast(templates_df), "template")
        # Prune early: word overlap with the template gives an upper bound on similarity.
        .filter(1 - (length - overlap_count) / length >= col("min_similarity"))
        .select("*", inline(_best_matching_span()))
        .filter(col("similarity") >= col("min_similarity"))
    )
    # Deduplicate: both halves of a notice with a long insertion may expand to the same occurrence.
    window = Window.partitionBy("document", "template").orderBy("first_word")
    is_new_occurrence = (
        col("first_word") - lag("first_word").over(window) > tolerance * length
    )
    best_span = F.max(struct("similarity", "votes", "first_word", "last_word")).alias(
        "best"
    )
    return (
        verified_df.withColumn("place", count_if(is_new_occurrence).over(window))
        .groupBy("document", "template", "label", "place")
        .agg(best_span)
        .select("*", "best.*")
        .select(
            "document",
            "template",
            "label",
            "first_word",
            "last_word",
            "votes",
            "similarity",
        )
    )


def _find_ngram_matches(
    texts_df: DataFrame,
    templates_df: DataFrame,
    maybe_broadcast: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join texts to templates on n-gram hashes. A template shorter than n is a single n-gram."""
    widths = sorted({row.width for row in templates_df.select("width").collect()}) or [
        1
    ]

    def hash_ngrams(position: Column) -> Column:
        words = [get("words", position + i) for i in range(widths[-1])]
        return array(*(xxhash64(lit(width), *words[:width]) for width in widths))

    template_pos = col("place")
    width = col("width")
    position = col("position")
    ngram_hash = map_from_arrays(lit(widths), hash_ngrams(template_pos))[width].alias(
        "hash"
    )
    ngrams_df = templates_df.withColumn(
        "place", explode(sequence(lit(0), F.size("words") - width))
    )
    ngrams_df = ngrams_df.select(
        ngram_hash,
        "template",
        width,
        "drift",
        template_pos,
        F.size("words").alias("size"),
    )
    diagonal = position - template_pos
    drift = col("drift")
    start = greatest(diagonal - drift, lit(0))
    stop = diagonal + col("size") + drift
    segment = struct(
        start.alias("start"), F.slice("words", start + 1, stop - start).alias("words")
    )
    return (
        texts_df.select("document", tokenize_words(col("text")).alias("words"))
        # Plain posexplode would add a filter that tokenizes every text a second time.
        .select("*", posexplode_outer("words").alias("position", "word"))
        .withColumn("hash", explode(hash_ngrams(position)))
        .join(maybe_broadcast(ngrams_df), "hash")
        .withColumns({"diagonal": diagonal, "piece": segment})
    )


def _merge_diagonals(matches_df: DataFrame) -> DataFrame:
    """Merge nearby diagonals into spans, each with its `votes` and words (`found`) from `start`.

    The matched n-grams cover word positions `first_voted` through `last_voted`.
    """
    group_keys = "document", "template", "width", "drift"
    diagonals_df = matches_df.groupBy(*group_keys, "diagonal").agg(
        collect_set("position").alias("positions"), F.first("piece").alias("piece")
    )
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    is_new_span = col("diagonal") - lag("diagonal").over(window) > col("drift")
    segments = col("pieces")
    positions = col("positions")

    def trim_overlap(segment: Column, idx: Column) -> Column:
        count = get(segments, idx + 1)["start"] - segment["start"]
        return F.slice(segment["words"], 1, coalesce(count, F.size(segment["words"])))

    return (
        diagonals_df.withColumn("span", count_if(is_new_span).over(window))
        .groupBy(*group_keys, "span")
        .agg(
            flatten(collect_list(positions)).alias("positions"),
            sort_array(collect_list("piece")).alias("pieces"),
        )
        .select(
            "document",
            "template",
            F.size(positions).alias("votes"),
            array_min(positions).alias("first_voted"),
            (array_max(positions) + col("width") - 1).alias("last_voted"),
            segments[0]["start"].alias("start"),
            flatten(transform(segments, trim_overlap)).alias("found"),
        )
    )


def _best_matching_span() -> Column:
    """Return a one-element array with the best-matching span of `found` that covers all votes."""
    start = col("start")
    span_starts = sequence(start, col("first_voted"))
    span_ends = sequence(col("last_voted"), start + F.size("found") - 1)

    def score_span(encoded: Column, first: Column, last: Column) -> Column:
        size = last - first + 1
        distance = levenshtein(
            encoded["found"].substr(first - start + 1, size), encoded["words"]
        )
        return struct(
            (1 - distance / greatest(F.size("words"), size)).alias("similarity"),
            (-size).alias("shortness"),
            first.cast("long").alias("first_word"),
            last.cast("long").alias("last_word"),
        )

    def find_best_span(encoded: Column) -> Column:
        def find_best_span_from(first: Column) -> Column:
            return array_max(
                transform(span_ends, lambda last: score_span(encoded, first, last))
            )

        return array_max(transform(span_starts, find_best_span_from))

    # Bind the encoded strings to a lambda argument so they are computed once, not per candidate.
    encoded_words = struct(
        *(_encode_words_as_chars(col(name)).alias(name) for name in ("found", "words"))
    )
    return transform(array(encoded_words), find_best_span)


def _encode_words_as_chars(words: Column) -> Column:
    """Encode each word as one character, by its first template position, for `F.levenshtein`."""

    def encode_word(word: Column) -> Column:
        code_point = array_position(col("words"), word) + 0x10000
        return decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")

    return array_join(transform(words, encode_word), "")
