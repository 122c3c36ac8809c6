"""Tests for regex-based and randomness-based secret detection. All keys here are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from donorlens.llm import queries
from donorlens.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value
from donorlens.llm.secret_scan import compute_rejection_thresholds, find_secrets
from tests.llm.support import (
    append_parquet_file,
    create_dataframe,
    uses_python_udf,
    load_sample_rows,
)
from tests.support import sort_rows, collect_sorted_rows

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    '😀é PassWord\' = "abcdefgh" token=short secret:token=12345678 ſecret=abcdefghij',
    "token=token = abcdefghij apikey:1234567\nAPI_KEY  :  12345678",
    "AKIA12345678901 AKIAAKIA12345678 xAKIA1234567890123y",
    f"{'a' * 31} {'b' * 32}F{'0' * 33}",
    "token=abcdefgh " * 20_000,
    "x1" * 300_000,
]
NON_SECRET_STRINGS = [
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameAndAttribute",
    "usr/local/lib/python3/site-packages",
    "0123456789abcdef0123456789ABCDEF",
    "abcdefghijklmnopqrstuvwxyz012345",
    "A1A1A1A1A1A1A1A1A1A1A1A1",
    "2024-01-27_backup_of_the_database",
    "Donaudampfschifffahrtsgesellschaft",
    "31415926535897932384626433832795"[:30],
]


def compute_expected_findings(doc_id, text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def generate_random_keys(seed, count, length):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ENCODINGS.values()
        for _ in range(count)
    ]


def test_known_secret_formats_match_reference_regexes(spark, tmp_path):
    rows = [(row["doc_id"], row["text"]) for row in load_sample_rows("documents")]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, EDGE_CASE_TEXTS[2]),
        (2, EDGE_CASE_TEXTS[2]),
    ]
    append_parquet_file(tmp_path / "documents.parquet", rows)
    findings = queries.secret_findings(spark, str(tmp_path))
    assert collect_sorted_rows(findings.drop("spans")) == sort_rows(
        compute_expected_findings(*row) for row in rows
    )
    for row in findings.collect():
        pattern_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("random:")
        )
        assert hashlib.sha256(pattern_spans.encode()).hexdigest() == row.base_sha256


@pytest.mark.parametrize("length", [24, 200])
def test_p_values_of_random_keys_are_nearly_uniform(spark, length):
    result = create_dataframe(
        spark, enumerate(generate_random_keys(1, 400, length))
    ).select(randomness_p_value(F.col("text")))
    p_values = result.toArrow()[0].to_numpy()
    assert (p_values < 0.01).mean() < 0.02 and not uses_python_udf(result)
    assert [(p_values < alpha).mean() for alpha in (0.1, 0.5)] == pytest.approx(
        [0.1, 0.5], abs=0.04
    )


def test_infers_encoding_with_smallest_matching_alphabet(spark):
    tokens = create_dataframe(spark, enumerate([*ENCODINGS.values(), "a+b_c"])).orderBy(
        "doc_id"
    )
    assert [
        row[0] for row in tokens.select(infer_encoding(F.col("text"))["name"]).collect()
    ] == [*ENCODINGS, None]


def test_flags_unlabelled_keys_but_not_non_random_tokens(spark):
    keys = generate_random_keys(2, 25, 28) + generate_random_keys(3, 25, 60)
    tokens = dict(enumerate(keys + NON_SECRET_STRINGS * 40))
    findings = find_secrets(
        create_dataframe(spark, [(n, f"é {token}.") for n, token in tokens.items()])
    ).collect()
    flagged = {
        tokens[row.doc_id]
        for row in findings
        if ("random", 2, 2 + len(tokens[row.doc_id])) in row.spans
    }
    assert flagged <= set(keys) and len(flagged) >= 0.97 * len(keys)


def test_benjamini_hochberg_threshold_is_computed_per_length_class(spark):
    rng = random.Random(6)
    scores_by_class = {
        size: rng.choices(range(110), k=size) + [400] * num_significant
        for size, num_significant in ((50, 200), (90, 3))
    }
    rows = [
        (length_class, score)
        for length_class, scores in {**scores_by_class, 7: [0, 5]}.items()
        for score in scores
    ]

    def compute_threshold(scores):
        ranked = enumerate(sorted(scores, reverse=True), start=1)
        return min(
            score
            for rank, score in ranked
            if 2 ** (-score / 16) <= 0.05 * rank / len(scores)
        )

    expected = {
        length_class: compute_threshold(scores)
        for length_class, scores in scores_by_class.items()
    }
    assert (
        compute_rejection_thresholds(
            spark.createDataFrame(rows, "length_class long, surprise long"), 0.05
        )
        == expected
    )
    assert len(set(expected.values())) == 2


def test_empty_input_has_no_findings(spark):
    assert find_secrets(create_dataframe(spark, [])).collect() == []
