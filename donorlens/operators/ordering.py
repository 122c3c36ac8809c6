"""Global row numbering and previous-value lookups that avoid sorting a whole table or skewed key in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from donorlens.functions.numbers import sum_preceding
from donorlens.operators.skew import split_skewed_keys
from donorlens.sources.scratch import materialize


def global_calendar_window() -> WindowSpec:
    """Return an unpartitioned window. Use only on data already aggregated to a few rows per day, month or year."""
    return Window.partitionBy()


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort, adding a partition ID (``_block``) and a row ID (``_row``) consecutive within it.

    Spark samples the data to choose range boundaries, so the result is materialized to keep them stable across reads.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {"_block": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def with_global_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global row number as ``position``. Ties share a partition, so use a tiebreaker to avoid skew."""
    partitioned = _range_partition(df, order_by)
    partition_stats = partitioned.groupBy("_block").agg(
        F.count("*").alias("size"), F.min("_row").alias("first_row")
    )
    offset = sum_preceding("size", Window.orderBy("_block")) - F.col("first_row") + 1
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    partition_offsets = F.broadcast(
        partition_stats.select("_block", offset.alias("_shift"))
    )
    position = F.col("_row") + F.col("_shift")
    return partitioned.join(partition_offsets, "_block").select(
        *df.columns, position.alias("position")
    )


def _last_non_null_before(value_col: str, window: WindowSpec) -> Column:
    return F.last(value_col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def with_previous_value(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value_col`` from preceding rows with the same non-null key.

    Non-skewed keys use a regular window. Skewed keys are range-partitioned, and only each
    partition's last non-null value is carried forward to later partitions.
    """
    non_skewed, skewed = split_skewed_keys(df, key)
    result = non_skewed.withColumn(
        output_col,
        _last_non_null_before(value_col, Window.partitionBy(key).orderBy(*order_by)),
    )
    if skewed is None:
        return result

    partitioned = _range_partition(skewed, [key, *order_by])
    seeds = (
        partitioned.groupBy(key, "_block")
        .agg(
            F.max_by(
                value_col, F.when(F.col(value_col).isNotNull(), F.col("_row"))
            ).alias("_last")
        )
        .select(
            key,
            "_block",
            _last_non_null_before(
                "_last", Window.partitionBy(key).orderBy("_block")
            ).alias("_seed"),
        )
    )
    local_previous = _last_non_null_before(
        value_col, Window.partitionBy(key, "_block").orderBy("_row")
    )
    skewed_result = partitioned.join(seeds, [key, "_block"]).withColumn(
        output_col, F.coalesce(local_previous, "_seed")
    )
    return result.unionByName(skewed_result.select(result.columns))
