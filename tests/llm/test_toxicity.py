"""The classifier chain is evaluated on held-out documents. The insults here are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from donorlens.llm import queries
from donorlens.llm.toxicity import drop_rejected, score_documents, train_chain
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    create_dataframe,
    generate_random_words,
)
from tests.support import collect_sorted_rows, sample_dir

RNG = random.Random(8)
PLAIN = generate_random_words(RNG, 300)
INSULTS = generate_random_words(RNG, 12)


def text(*extra_words):
    return " ".join([*RNG.choices(PLAIN, k=40), *extra_words])


@pytest.fixture(scope="module")
def chain(spark):
    """Train a chain where every insult word is labelled `insult`, but only the first half are labelled `toxic`."""
    rows = [(n, text(INSULTS[n % 12])) for n in range(240)] + [
        (n, text()) for n in range(240, 900)
    ]
    labels = [
        (n, int(n < 240), int(n < 240) if n % 12 < 6 else None) for n in range(900)
    ]
    labels += [(0, 0, 0), (None, 1, 1), (5000, 1, 1), (901, None, None), (902, 0, 0)]
    docs = create_dataframe(
        spark, [*rows, rows[0], (None, "x"), (901, "y"), (902, None)]
    )
    return train_chain(
        docs,
        spark.createDataFrame(labels, "doc_id long, insult int, toxic int"),
        ["insult", "toxic"],
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_sample_data(spark):
    docs, labels = (
        queries.read_corpus_table(spark, sample_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    labels = labels.join(
        docs.select("doc_id", (F.xxhash64("text") % 4 == 0).alias("held_out")), "doc_id"
    )
    train_labels = labels.where("NOT held_out").withColumn("spam", 1 - F.col("quality"))
    trained_chain = train_chain(docs, train_labels, ["spam", "toxic"])
    scored = (
        score_documents(docs, trained_chain, ["toxic"])
        .join(labels.where("held_out"), "doc_id")
        .toPandas()
    )
    assert scored[scored["toxic"] == 1]["rejected"].mean() > 0.9
    assert scored[scored["toxic"] == 0]["rejected"].mean() < 0.005


def test_downstream_model_uses_upstream_predictions(spark, chain):
    docs = create_dataframe(
        spark, [(n, text(word)) for n, word in enumerate(INSULTS[6:] + PLAIN[:6])]
    )
    scored = score_documents(docs, chain, ["toxic"])
    assert collect_sorted_rows(scored.select("doc_id", "rejected")) == [
        (n, n < 6) for n in range(12)
    ]


def test_overfitted_upstream_model_gets_low_weight(spark):
    rng = random.Random(9)
    words = generate_random_words(rng, 3000)
    docs = create_dataframe(
        spark, [(n, " ".join(rng.choices(words, k=40))) for n in range(400)]
    )
    random_labels = [rng.randrange(2) for _ in range(400)]
    labels = spark.createDataFrame(
        [(n, label, label) for n, label in enumerate(random_labels)],
        "doc_id long, a int, b int",
    )
    trained_chain = train_chain(docs, labels, ["a", "b"])
    in_sample_predictions = (
        score_documents(docs, trained_chain, ["a"])
        .orderBy("doc_id")
        .toPandas()["rejected"]
    )
    assert (in_sample_predictions == np.array(random_labels)).mean() > 0.9
    # If trained on those in-sample probabilities, the second model would give them a large positive weight.
    assert trained_chain.models[1].weights[len(trained_chain.vocabulary)] < 0.5


def test_edge_case_rows_are_scored_on_full_text(spark, chain):
    clean_rows = [(None, "hello"), (1, None), (2, ""), (3, "😀"), (3, "😀")]
    long_text = " ".join(["zz"] * 200_000 + [INSULTS[0].upper() + "!"] * 3000)
    filtered = drop_rejected(
        create_dataframe(
            spark, [*clean_rows, (4, long_text), (None, text(INSULTS[1]))]
        ),
        chain,
        ["toxic"],
    )
    assert collect_sorted_rows(filtered) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in clean_rows
    ]
    assert (
        score_documents(create_dataframe(spark, []), chain, ["toxic"]).collect() == []
    )


def test_chain_trained_without_labels_rejects_nothing(spark):
    docs = create_dataframe(spark, [(1, "a")])
    trained_chain = train_chain(
        docs, spark.createDataFrame([], "doc_id long, a int, b int"), ["a", "b"]
    )
    assert collect_sorted_rows(score_documents(docs, trained_chain, ["a", "b"])) == [
        (1, 0.0, 0.0, False)
    ]
