"""Bucket lengths minimize padding, batches stay within their token budget, and packing preserves every token."""

import base64
import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from donorlens.llm import queries
from donorlens.llm.packing import (
    BatchShape,
    materialize_batches,
    optimal_bucket_lengths,
    plan_batches,
)
from donorlens.llm.tokens import SPLIT_PATTERN, Tokenizer
from tests.llm.support import create_dataframe, generate_random_words, load_sample_rows
from tests.support import collect_sorted_rows, sample_dir

TOKENIZER = Tokenizer.load()
RANKS = {
    base64.b64decode(token): int(rank)
    for token, rank in map(bytes.split, TOKENIZER.rank_lines.splitlines())
}
REFERENCE_ENCODING = tiktoken.Encoding(
    "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)


def encode(text):
    return [*REFERENCE_ENCODING.encode_ordinary(text or ""), 50256]


def padding(histogram, lengths):
    return sum(
        count * (min(n for n in lengths if n >= length) - length)
        for length, count in histogram.items()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_lengths_minimize_padding(histogram, max_buckets):
    lengths = optimal_bucket_lengths(histogram, max_buckets)
    candidates = [
        (*subset, max(histogram))
        for size in range(max_buckets)
        for subset in combinations(histogram, size)
    ]
    assert len(lengths) <= max_buckets and lengths == sorted(set(lengths))
    assert padding(histogram, lengths) == min(
        padding(histogram, candidate) for candidate in candidates
    )


def test_word_deduplicating_encoder_matches_reference():
    rng = random.Random(1)
    encode_batch = TOKENIZER.encoder()
    texts = [
        "".join(rng.choices("asT't1é.😀я@[    \n\t\x1c\x85\xa0\u2003", k=30))
        for _ in range(5000)
    ] + [None, ""]
    assert encode_batch(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
        map(encode, texts)
    )
    assert encode_batch(pa.array(["Hello world"])).to_pylist() == [[15496, 995, 50256]]
    assert encode_batch(pa.array(["", None])).to_pylist() == [[50256], [50256]]
    assert len(encode_batch(pa.array([" " * 1_200_000]))[0]) == 1_200_001


def test_materialized_batches_contain_every_token_exactly_once(spark):
    rng = random.Random(2)
    shape = BatchShape(max_length=32, buckets=4, batch_tokens=100)
    rows = [
        (n, " ".join(generate_random_words(rng, rng.randrange(30)))) for n in range(80)
    ]
    rows += [
        (100, None),
        (101, ""),
        (None, "a"),
        (None, "b c"),
        (102, "é " * 3000),
        (103, "x"),
        (103, "y y"),
    ]
    rows += [(104, "again <|endoftext|>")] * 70
    docs = create_dataframe(spark, rows)
    plan = plan_batches(docs, TOKENIZER, shape)
    batches = {
        row.batch_id: row
        for row in materialize_batches(plan, docs, TOKENIZER, shape).collect()
    }

    tokens_by_doc = defaultdict(list)
    for row in sorted(plan.collect(), key=lambda row: row.token_start):
        batch = batches[row.batch_id]
        tokens, length = batch.input_ids[row.batch_row], batch.lengths[row.batch_row]
        assert (
            tokens[length:] == [50256] * row.padding
            and len(tokens) == row.bucket_length
        )
        tokens_by_doc[row.doc_id, row.text_key, row.copy_no] += tokens[:length]
    expected = Counter((doc_id, *encode(text)) for doc_id, text in rows)
    assert (
        Counter((key[0], *tokens) for key, tokens in tokens_by_doc.items()) == expected
    )
    assert sorted(batches) == list(range(len(batches)))
    assert all(sum(map(len, batch.input_ids)) <= 100 for batch in batches.values())
    assert collect_sorted_rows(
        plan_batches(docs.repartition(5), TOKENIZER, shape)
    ) == collect_sorted_rows(plan)


def test_sample_data_packs_into_full_batches_without_token_loss(spark):
    plan = queries.packed_sequences(spark, sample_dir("sf0.01")).toPandas()
    expected = {
        row["doc_id"]: len(encode(row["text"])) for row in load_sample_rows("documents")
    }
    assert plan.groupby("doc_id")["n_tokens"].sum().to_dict() == expected
    assert plan["padding"].sum() < padding(
        Counter(plan["n_tokens"]), range(128, 2049, 128)
    )
    for length, bucket in plan.groupby("bucket_length"):
        *full_batch_sizes, last_batch_size = bucket.groupby("batch_id").size()
        assert (
            set(full_batch_sizes) <= {65_536 // length}
            and last_batch_size <= 65_536 // length
        )


def test_empty_input_has_no_batches_and_invalid_shape_raises(spark):
    docs = create_dataframe(spark, [])
    assert (
        materialize_batches(plan_batches(docs, TOKENIZER), docs, TOKENIZER).collect()
        == []
    )
    with pytest.raises(ValueError):
        BatchShape(max_length=10, batch_tokens=9)
