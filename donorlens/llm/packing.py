"""Build training batches using length buckets that minimise padding.

Documents are split into sequences of at most ``max_length`` tokens, and each sequence is padded to its bucket
length. Bucket lengths are chosen by dynamic programming over the sequence length histogram. Within a bucket,
sequences are shuffled and assigned to batches of at most ``batch_tokens`` tokens, including padding.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.llm.expressions import select_id_and_text
from donorlens.llm.joins import salted_join, with_cumulative_offset
from donorlens.llm.tokens import TOKENIZED_BYTES, Tokenizer
from donorlens.llm.words import lengths_to_offsets, concat_ranges, slice_batches
from donorlens.operators.skew import deduplicate_with_counts, explode_duplicates
from donorlens.sources.scratch import materialize


@dataclass(frozen=True)
class BatchShape:
    """Limits on sequence length, number of length buckets and tokens per batch."""

    max_length: int = 2048
    buckets: int = 16
    batch_tokens: int = 65_536

    def __post_init__(self) -> None:
        if not 1 <= self.max_length <= self.batch_tokens or self.buckets < 1:
            raise ValueError(
                "There must be a bucket, and a batch must hold a sequence of the greatest length"
            )


def optimal_bucket_lengths(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return up to ``max_buckets`` ascending bucket lengths that minimise padding for a sequence length histogram.

    Ties are broken in favour of shorter buckets.
    """
    lengths = sorted(histogram)
    cumulative_counts = lengths_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    ).astype(float)
    max_buckets = min(max_buckets, len(lengths))
    # costs[k, j]: the minimum token count, including padding, for the j shortest lengths in k buckets.
    costs = np.full((max_buckets + 1, len(lengths) + 1), np.inf)
    costs[0, 0] = 0
    split_points = np.zeros(costs.shape, np.int64)
    for end, length in enumerate(lengths, start=1):
        candidate_costs = costs[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        costs[1:, end], split_points[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)

    bucket_lengths, end = [], len(lengths)
    for n_buckets in range(max_buckets, 0, -1):
        bucket_lengths.append(lengths[end - 1])
        end = split_points[n_buckets, end]
    return bucket_lengths[::-1]


def _text_key() -> Column:
    return F.xxhash64("text").alias("text_key")


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    shape: BatchShape = BatchShape(),
    seed: int = 0,
) -> DataFrame:
    """Split rows of ``doc_id`` and ``text`` into sequences and return one batch assignment per sequence.

    A sequence is ``n_tokens`` tokens starting at ``token_start`` in the text identified by ``doc_id`` and
    ``text_key``. It occupies row ``batch_row`` of batch ``batch_id``, both zero-based and contiguous, and ``padding``
    fills it to ``bucket_length``. Only the last batch of a ``bucket`` can be partially filled.

    No tokens are dropped: a long text yields multiple sequences, and a null or empty text yields one end-of-text
    token. Null ids are treated like any other id. Duplicate rows are all packed and distinguished by ``copy_no``.
    Other columns are ignored, and empty input gives an empty plan. Only the histogram, at most ``max_length`` rows,
    is collected to the driver.
    """
    token_counts = materialize(
        select_id_and_text(docs).select(
            "doc_id", _text_key(), tokenizer.count("text").alias("doc_tokens")
        )
    )

    def split_into_sequences(df: DataFrame) -> DataFrame:
        starts = F.explode(
            F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(shape.max_length))
        )
        n_tokens = F.least(
            F.col("doc_tokens") - F.col("token_start"), F.lit(shape.max_length)
        )
        return (
            df.withColumn("token_start", starts)
            .withColumn("n_tokens", n_tokens)
            .drop("doc_tokens")
        )

    histogram = dict(
        split_into_sequences(token_counts).groupBy("n_tokens").count().collect()
    )
    lengths = optimal_bucket_lengths(histogram, shape.buckets) or [shape.max_length]
    batch_sizes = [shape.batch_tokens // length for length in lengths]
    n_sequences = np.bincount(
        np.searchsorted(lengths, list(histogram)),
        list(histogram.values()),
        len(lengths),
    )
    batch_offsets = accumulate(
        (-(-int(n) // size) for n, size in zip(n_sequences, batch_sizes, strict=True)),
        initial=0,
    )

    def get_for_bucket(values: list[int]) -> Column:
        return F.lit(values).cast("array<long>")[F.col("bucket")]

    key_cols = ["doc_id", "text_key", "copy_no", "token_start"]
    bucket = sum((F.col("n_tokens") > length).cast("int") for length in lengths)
    bucketed = split_into_sequences(
        explode_duplicates(deduplicate_with_counts(token_counts))
    ).withColumn("bucket", bucket)
    ranked = with_cumulative_offset(
        bucketed,
        "rank",
        ["bucket"],
        F.xxhash64(F.lit(seed), *key_cols),
        key_cols,
        F.lit(1),
    )
    return ranked.select(
        *key_cols,
        "n_tokens",
        "bucket",
        get_for_bucket(lengths).alias("bucket_length"),
        (get_for_bucket(lengths) - F.col("n_tokens")).alias("padding"),
        (
            get_for_bucket(list(batch_offsets))
            + F.floor(F.col("rank") / get_for_bucket(batch_sizes))
        ).alias("batch_id"),
        (F.col("rank") % get_for_bucket(batch_sizes)).alias("batch_row"),
    )


def materialize_batches(
    plan: DataFrame,
    docs: DataFrame,
    tokenizer: Tokenizer,
    shape: BatchShape = BatchShape(),
) -> DataFrame:
    """Build the batches for a plan created from ``docs``: ``batch_id``, ``input_ids`` and unpadded ``lengths``.

    ``input_ids`` is a rectangular array of tokens, padded with the tokenizer's ``end_of_text``.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for batch in slice_batches(batches, TOKENIZED_BYTES):
            tokens = encode(batch["text"])
            offsets = tokens.offsets.to_numpy()
            counts = -(-np.diff(offsets) // shape.max_length)
            row_indices = np.repeat(np.arange(len(batch)), counts)
            starts = concat_ranges(0, counts) * shape.max_length
            sequences = pa.ListArray.from_arrays(
                np.append(offsets[row_indices] + starts, offsets[-1]), tokens.values
            )
            doc_keys = batch.select(["doc_id", "text_key"]).take(row_indices)
            yield doc_keys.append_column("token_start", pa.array(starts)).append_column(
                "tokens", sequences
            )

    join_key = F.struct("doc_id", "text_key", "token_start").alias("sequence")
    texts = select_id_and_text(docs).distinct().select("*", _text_key())
    sequences = texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, text_key long, token_start long, tokens array<int>",
    )
    joined = salted_join(
        plan.select("*", join_key),
        sequences.select(join_key, "tokens"),
        "sequence",
        ["copy_no"],
        "inner",
    )
    padded = F.concat(
        "tokens",
        F.array_repeat(F.lit(tokenizer.end_of_text), F.col("padding").cast("int")),
    )
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("batch_row", "n_tokens", padded.alias("padded")))
    )
    return (
        joined.groupBy("batch_id")
        .agg(sorted_rows.alias("rows"))
        .select(
            "batch_id",
            F.col("rows.padded").alias("input_ids"),
            F.col("rows.n_tokens").alias("lengths"),
        )
    )
