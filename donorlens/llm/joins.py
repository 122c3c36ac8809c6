"""Skew-resistant joins and cumulative sums."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.numbers import bit_mask, sum_preceding
from donorlens.llm.expressions import unique_column_name
from donorlens.session import get_shuffle_partitions

ROWS_PER_SALT = 64
_HOT_KEYS_PER_PARTITION = 4
_FILTER_ADDRESS_BITS = 20
_FILTER_BITS_PER_KEY = 4


def salted_join(
    df: DataFrame, table: DataFrame, key: str, salt_by: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a table with one row per key, salting hot keys to distribute them across tasks.

    ``salt_by`` lists columns that distinguish rows with the same join key. Only the most frequent keys are broadcast,
    four per shuffle partition, so any other key has less than a quarter of an average partition's rows.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_salts_col = unique_column_name("salts", df, table)
    salt_col = unique_column_name("salt", df, table)
    hot_keys = F.broadcast(
        df.groupBy(key)
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias(n_salts_col))
        .filter(F.col(n_salts_col) > 1)
        .orderBy(F.desc(n_salts_col), key)
        .limit(_HOT_KEYS_PER_PARTITION * n_partitions)
    )
    n_salts = F.when(F.isnull(key), n_partitions).otherwise(
        F.least(F.coalesce(n_salts_col, F.lit(1)), F.lit(n_partitions))
    )
    left = df.join(hot_keys, key, "left").withColumn(
        salt_col, F.pmod(F.xxhash64(*salt_by), n_salts)
    )
    right = table.join(hot_keys, key, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        left.drop(n_salts_col)
        .join(right.drop(n_salts_col), [key, salt_col], how)
        .drop(salt_col)
    )


def _bloom_filter_bits(key: Column) -> tuple[Column, Column]:
    """Return the key's word index in the Bloom filter and its bit mask within that word."""
    key_hash = F.xxhash64(key)
    masks = [
        bit_mask(F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int"))
        for n in range(_FILTER_BITS_PER_KEY)
    ]
    return F.shiftrightunsigned(key_hash, 64 - _FILTER_ADDRESS_BITS), reduce(
        lambda a, b: a.bitwiseOR(b), masks
    )


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys`` and rows whose key definitely is not.

    ``keys`` has one column of the same type as ``key``. It is broadcast as a Bloom filter capped at 2**20 words.
    Beyond roughly ten million keys, the false positive rate rises, leaving more rows for an exact join to filter out.
    """
    address_col = unique_column_name("address", df)
    word_col = unique_column_name("word", df)
    key_address, key_mask = _bloom_filter_bits(keys[0])
    bloom_filter = keys.groupBy(key_address.alias(address_col)).agg(
        F.bit_or(key_mask).alias(word_col)
    )
    row_address, row_mask = _bloom_filter_bits(key)
    probed_df = df.join(
        F.broadcast(bloom_filter), row_address == F.col(address_col), "left"
    )
    might_match = key.isNotNull() & F.col(word_col).bitwiseAND(row_mask).eqNullSafe(
        row_mask
    )
    return probed_df.filter(might_match).drop(address_col, word_col), probed_df.filter(
        ~might_match
    ).drop(address_col, word_col)


def bloom_semi_join(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return rows whose key is in the single-column ``keys``. Only Bloom filter matches are shuffled."""
    join_key_col = unique_column_name("wanted", df)
    # Use an inner join: Spark would push a semi join below the Bloom filter and shuffle every row.
    return (
        split_by_bloom_filter(df, key, keys)[0]
        .join(keys.toDF(join_key_col).distinct(), key == F.col(join_key_col))
        .drop(join_key_col)
    )


def bloom_anti_join(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return rows whose key is not in the single-column ``keys``. Only Bloom filter matches are shuffled."""
    join_key_col = unique_column_name("unwanted", df)
    candidates, unmatched_df = split_by_bloom_filter(df, key, keys)
    # Use a left join: Spark would also push an anti join below the Bloom filter.
    joined_df = candidates.join(
        keys.toDF(join_key_col).distinct(), key == F.col(join_key_col), "left"
    )
    return unmatched_df.union(
        joined_df.filter(F.isnull(join_key_col)).drop(join_key_col)
    )


def with_cumulative_offset(
    df: DataFrame,
    output_col: str,
    group: Sequence[str],
    sort_hash: Column,
    tie_breakers: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over the preceding rows in the same group.

    Rows are ordered by ``sort_hash``, a uniformly distributed 64-bit hash, then by ``tie_breakers``. The hash's leading
    bits split each group into blocks, and only block totals are combined across blocks. The result does not depend on
    the number of blocks.
    """
    block_col = unique_column_name("cell", df)
    offset_col = unique_column_name("start", df)
    block_id = F.shiftright(
        sort_hash, 64 - get_shuffle_partitions(df.sparkSession).bit_length()
    )
    keyed_df = df.withColumn(
        block_col, F.struct(F.struct(*group).alias("group"), block_id.alias("block"))
    )
    block_offset = sum_preceding(
        "total", Window.partitionBy(f"{block_col}.group").orderBy(f"{block_col}.block")
    )
    offsets_df = (
        keyed_df.groupBy(block_col)
        .agg(F.sum(amount).alias("total"))
        .select(block_col, block_offset.alias(offset_col))
    )
    local_offset = sum_preceding(
        amount, Window.partitionBy(block_col).orderBy(sort_hash, *tie_breakers)
    )
    return (
        keyed_df.join(offsets_df, block_col)
        .withColumn(output_col, F.col(offset_col) + local_offset)
        .drop(block_col, offset_col)
    )
