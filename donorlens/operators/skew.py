"""Utilities for large tables and skewed keys that would overload a task, such as the shared walk-in donor ID."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions.numbers import sum_or_zero
from donorlens.session import get_shuffle_partitions
from donorlens.sources.scratch import materialize

HASH_BUCKETS = 32_768
MIN_CROWDED_ROWS = 20_000
MAX_ORDINARY_ROWS = 5_000_000
TASK_BYTES = 128 * 2**20
_MIN_CHUNK_ROWS = 10_000
_PREVIEW_ROWS = 10_000
_LIKELY_CROWDED_SHARE = 0.01


def spread_by_size(
    rows: DataFrame, keys: Sequence[str], row_bytes: Column
) -> DataFrame:
    """Repartition by ``keys``, targeting ``TASK_BYTES`` per partition with at least one partition per core.

    ``row_bytes`` is the in-memory size of a row; summing it costs one scan. By default, Spark sizes
    partitions by compressed bytes and caps their number at the session's shuffle partition count.
    """
    total_bytes = rows.agg(sum_or_zero(row_bytes)).first()[0]
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / TASK_BYTES),
    )
    return rows.repartition(num_partitions, *keys)


def _bucket(key: Column | str) -> Column:
    return F.pmod(F.xxhash64(key), HASH_BUCKETS)


def _find_skewed_buckets(bucket_counts_df: DataFrame) -> list[int]:
    large_bucket = F.when(
        F.col("count") > MIN_CROWDED_ROWS, F.struct("bucket", "count")
    )
    total_rows, large_buckets = bucket_counts_df.agg(
        F.sum("count"), F.collect_list(large_bucket)
    ).first()
    return [
        bucket
        for bucket, size in large_buckets
        if size > min(2 * total_rows / HASH_BUCKETS, MAX_ORDINARY_ROWS)
    ]


def split_skewed_keys(
    rows: DataFrame, key: Column | str, skewed_buckets: list[int] | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows by key into non-skewed and skewed DataFrames; the second is None if there is no skew.

    Rows are counted per hash bucket of the key, which scans only the key and bounds the result size.
    A bucket above ``MIN_CROWDED_ROWS`` is skewed if it exceeds twice the mean or ``MAX_ORDINARY_ROWS``, so the
    latter caps a non-skewed key regardless of table size. Rows with the same key always stay together.
    Pass precomputed ``skewed_buckets`` to skip the count.
    """
    bucket = _bucket(key)
    if skewed_buckets is None:
        skewed_buckets = _find_skewed_buckets(
            rows.groupBy(bucket.alias("bucket")).count()
        )
    if not skewed_buckets:
        return rows, None
    return rows.filter(~bucket.isin(skewed_buckets)), rows.filter(
        bucket.isin(skewed_buckets)
    )


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and record each row's occurrence count in ``copies``."""
    return rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))


def split_and_deduplicate_skewed(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame | None]:
    """Apply ``split_skewed_keys`` and deduplicate the skewed rows with counts, usually without an extra scan.

    The counting pass materializes one row per bucket, but keeps all distinct rows for buckets that are frequent in
    a sample of the first rows. Sampling is only an optimization: the full count determines which buckets are
    skewed, and the input is rescanned if the sample missed one.
    """
    bucket = _bucket(key)
    sample_counts = Counter(row[0] for row in rows.select(bucket).take(_PREVIEW_ROWS))
    candidates = [
        b
        for b, size in sample_counts.items()
        if size > _LIKELY_CROWDED_SHARE * _PREVIEW_ROWS
    ]
    skewed_buckets = None
    if candidates:
        masked_cols = [
            F.when(bucket.isin(candidates), F.col(name)).alias(name)
            for name in rows.columns
        ]
        counts_df = materialize(
            deduplicate_with_counts(rows.select(bucket.alias("_bucket"), *masked_cols))
        )
        skewed_buckets = _find_skewed_buckets(
            counts_df.groupBy("_bucket").sum("copies").toDF("bucket", "count")
        )
        if skewed_buckets and set(skewed_buckets) <= set(candidates):
            non_skewed_df, _ = split_skewed_keys(rows, key, skewed_buckets)
            return non_skewed_df, counts_df.filter(
                F.col("_bucket").isin(skewed_buckets)
            ).drop("_bucket")

    non_skewed_df, skewed_df = split_skewed_keys(rows, key, skewed_buckets)
    return non_skewed_df, (
        None if skewed_df is None else deduplicate_with_counts(skewed_df)
    )


def deduplicate_high_cardinality(rows: DataFrame, row_bytes: Column) -> DataFrame:
    """Apply ``deduplicate_with_counts`` to mostly distinct rows, keeping partitions small with ``spread_by_size``.

    Map-side aggregation would hold an entire input split in memory while barely reducing the shuffle.
    Only heavily duplicated rows are pre-aggregated, since their copies would all land in one partition.
    """
    non_skewed_df, skewed_df = split_skewed_keys(rows, F.struct(*rows.columns))
    deduped_df = deduplicate_with_counts(
        spread_by_size(non_skewed_df, rows.columns, row_bytes)
    )
    return (
        deduped_df
        if skewed_df is None
        else deduped_df.unionByName(deduplicate_with_counts(skewed_df))
    )


def explode_duplicates(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, with a zero-based index in ``copy_no``.

    Rows are split into chunks and repartitioned before they are fully exploded. The partition count
    is explicit so that Spark does not coalesce the small partitions.
    """
    chunk_size = F.greatest(F.lit(_MIN_CHUNK_ROWS), F.ceil(F.sqrt("copies")))
    chunks_df = rows.withColumn(
        "chunk_start", F.explode(F.sequence(F.lit(0), F.col("copies") - 1, chunk_size))
    )
    chunk_end = F.least(F.col("chunk_start") + chunk_size, F.col("copies")) - 1
    return (
        chunks_df.repartition(
            get_shuffle_partitions(rows.sparkSession), *chunks_df.columns
        )
        .withColumn("copy_no", F.explode(F.sequence("chunk_start", chunk_end)))
        .drop("copies", "chunk_start")
    )
