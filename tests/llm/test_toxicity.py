"""Test deobfuscation against exhaustive search and the toxicity model on held-out data."""

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    collect_by_id,
    create_docs_df,
    generate_text,
    records,
    table,
)
from tidemark.llm.deobfuscation import count_letters, build_lattice
from tidemark.llm.queries import toxicity_scores
from tidemark.llm.toxicity import drop_toxic, fit_toxicity_model, toxicity_score

# Synthetic test data: insults and their obfuscated spellings.
INSULTS = ("idiot", "stupid", "loser", "worthless")
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "L0S3R": "loser",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "l 0 s 3 r": "loser",
    "stuuuuupiddd": "stupid",
    "w0rthle$$$$$": "worthless",
    "id-iot": "idiot",
}


@pytest.fixture(scope="module")
def model(spark):
    insult_by_id = {
        doc_id: INSULTS[doc_id // 5 % 4] * (doc_id % 5 == 0) for doc_id in range(400)
    }
    rows = [
        (n, f"{generate_text(n, 20)} {word} a book {generate_text(-n, 9)}")
        for n, word in insult_by_id.items()
    ]
    labels = [(doc_id, int(bool(word))) for doc_id, word in insult_by_id.items()]
    labels = table(
        spark, "doc_id long, toxic int", [*labels, labels[0], (1, None), (None, 1)]
    )
    return fit_toxicity_model(
        create_docs_df(spark, [*rows, (None, "who"), (500, None)]), labels
    )


def test_restores_obfuscated_words(model):
    texts = pa.array([f"What a Book, {obfuscated}!" for obfuscated in OBFUSCATED_WORDS])
    expected = [f"what a book, {word}!" for word in OBFUSCATED_WORDS.values()]
    assert model.characters.restore(texts).to_pylist() == expected


def test_unobfuscated_text_is_unchanged(model):
    texts = [
        "a good book!!! 1000 + 2 = 1 0 0 2",
        generate_text(7, 300),
        "größe 東京 🙂",
        "",
    ]
    assert model.characters.restore(pa.array([*texts, None])).to_pylist() == [
        *texts,
        "",
    ]


@pytest.mark.parametrize("span", ["1d10t", "b 0 0 k", "l1||", "booook", "a-b3", "55"])
def test_viterbi_finds_minimum_cost_path(model, span):
    def compute_character_cost(candidate):
        counts = np.zeros(len(model.characters.costs), np.float32)
        count_letters(counts, pa.record_batch({"text": [candidate]}))
        return counts @ model.characters.costs

    costs = {}
    for path in product(*build_lattice(span)):
        candidate = "".join(arc[0] for arc in path)
        cost = compute_character_cost(candidate) + sum(arc[1] for arc in path)
        costs[candidate] = min(cost, costs.get(candidate, cost))
    assert costs[model.characters.decode(span)] == pytest.approx(min(costs.values()))


def test_detects_obfuscated_insults_at_any_position(spark, model):
    toxic_texts = [
        f"{generate_text(900, 30)} {word} {generate_text(901, 30)}"
        for word in OBFUSCATED_WORDS
    ]
    toxic_texts.append(f"{generate_text(902, 250_000)} 1d10t")
    clean_texts = [*EDGE_CASE_TEXTS, generate_text(903, 250_000), "a 1 " * 2000]
    docs_df = create_docs_df(
        spark,
        [*((1, text) for text in toxic_texts), *((None, text) for text in clean_texts)],
    )
    scores = records(
        docs_df.select("doc_id", toxicity_score(col("text"), model).alias("score"))
    )
    assert all(
        row["score"] > 0.9 if row["doc_id"] else 0 < row["score"] < 0.1
        for row in scores
    )
    non_toxic_rows = records(drop_toxic(docs_df, model))
    assert [row["text"] for row in non_toxic_rows] == clean_texts
    assert_conflicting_columns_unchanged(non_toxic_rows)


def test_held_out_precision_and_recall(spark, samples_root):
    data_dir = samples_root / "sf0.1"
    predictions = collect_by_id(toxicity_scores(spark, str(data_dir)))
    labels = pq.read_table(data_dir / "labels.parquet").to_pylist()
    held_out = [
        row | predictions[row["doc_id"]]
        for row in labels
        if predictions[row["doc_id"]]["held_out"]
    ]
    true_positives = sum(row["toxic"] and row["predicted"] for row in held_out)
    assert len(predictions) == 10_000
    assert true_positives / sum(row["toxic"] for row in held_out) > 0.85
    assert true_positives / sum(row["predicted"] for row in held_out) > 0.85
