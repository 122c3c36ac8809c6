"""Hierarchical token budgets match hand-computed values, and sampling fills them exactly."""

import random
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from donorlens.llm import mixing, queries
from donorlens.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    allocate_leaf_budgets,
    mix_documents,
    plan_mixture,
)
from tests.llm.support import create_dataframe
from tests.support import collect_sorted_rows, sample_dir

SIZED_DOCS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "lang": pa.string(),
        "source": pa.string(),
        "size": pa.int64(),
    }
)
LEVELS = (MixtureLevel("lang", {"en": 3, "xx": 0}), MixtureLevel("source", {"en/a": 2}))
AVAILABLE_SIZE_BY_GROUP = {
    ("en", "a"): 100,
    ("en", "b"): 1000,
    ("en", "c"): 300,
    ("de", "a"): 5000,
    ("xx", "a"): 900,
}


@pytest.mark.parametrize(
    ("total", "epochs", "expected"),
    [
        (160, 1, [60, 30, 30, 40]),
        (800, 1, [100, 250, 250, 200]),
        (1600, 1, [100, 800, 300, 400]),
        (4000, 1, [100, 1000, 300, 2600]),
        (4000, 2.5, [250, 2000, 750, 1000]),
        (10**6, 1, [100, 1000, 300, 5000]),
    ],
    ids=[
        "ample",
        "one_source_short",
        "two_sources_short",
        "language_short",
        "epochs",
        "all_short",
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    spark, total, epochs, expected
):
    leaves = [(list(leaf), tokens) for leaf, tokens in AVAILABLE_SIZE_BY_GROUP.items()]
    available_tokens = spark.createDataFrame(
        leaves, "leaf array<string>, leaf_tokens long"
    )
    budgets = allocate_leaf_budgets(
        available_tokens, MixtureConfig(LEVELS, total, max_epochs=epochs)
    ).collect()
    assert {tuple(row.leaf): row.budget for row in budgets} == dict(
        zip(AVAILABLE_SIZE_BY_GROUP, expected, strict=False)
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = [
        (
            n,
            rng.choice(["en", "de", "de", None, "xx"]),
            rng.choice("aabc"),
            rng.randint(1, 90),
        )
        for n in range(600)
    ]
    return create_dataframe(
        spark,
        [*rows, (None, "en", None, 5), (700, "en", None, 7), (700, "en", None, 7)],
        SIZED_DOCS_SCHEMA,
    )


def test_samples_are_a_prefix_of_seeded_epoch_order(docs):
    config = MixtureConfig(LEVELS, total_tokens=12_345, max_epochs=3)
    samples = plan_mixture(docs, config, F.col("size")).toPandas()
    assert samples["tokens_taken"].sum() == 12_345 and samples["epoch"].max() == 2
    for _, leaf in samples.sort_values("position").groupby(samples["leaf"].map(str)):
        assert (leaf["position"] == leaf["n_tokens"].cumsum() - leaf["n_tokens"]).all()
        assert (
            leaf["epoch"].is_monotonic_increasing
            and not leaf.duplicated(["doc_id", "epoch"]).any()
        )

    def collect_samples(**overrides):
        plan = plan_mixture(
            docs.repartition(3), replace(config, **overrides), F.col("size")
        )
        return set(plan.select("doc_id", "epoch", "position").collect())

    assert (
        collect_samples(total_tokens=5000)
        < collect_samples()
        != collect_samples(seed=1)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_mixed_documents_match_plan(docs, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(mixing, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    config = MixtureConfig(LEVELS, share=0.6, max_epochs=2)
    mixed = mix_documents(docs, config, F.col("size"))
    planned_counts = Counter(
        row.doc_id for row in plan_mixture(docs, config, F.col("size")).collect()
    )
    assert Counter(row.doc_id for row in mixed.collect()) == planned_counts + Counter(
        {700: 2}
    )
    assert mixed.columns == docs.columns and set(collect_sorted_rows(mixed)) <= set(
        collect_sorted_rows(docs)
    )


def test_empty_input_null_token_counts_or_zero_budget_return_no_samples(spark, docs):
    assert (
        mix_documents(
            create_dataframe(spark, [], SIZED_DOCS_SCHEMA),
            MixtureConfig(LEVELS),
            F.col("size"),
        ).collect()
        == []
    )
    assert (
        plan_mixture(docs, MixtureConfig(LEVELS), F.lit(None).cast("long")).collect()
        == []
    )
    assert (
        plan_mixture(
            docs, MixtureConfig(LEVELS, total_tokens=0), F.col("size")
        ).collect()
        == []
    )


def test_sample_data_mixture_matches_target_weights(spark):
    samples = queries.source_mixture(spark, sample_dir("sf0.01")).toPandas()
    shares = (
        samples.groupby("domain")["tokens_taken"].sum() / samples["tokens_taken"].sum()
    )
    assert shares.to_dict() == pytest.approx(
        queries.MIXTURE.levels[0].weights, abs=1e-5
    )
