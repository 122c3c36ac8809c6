"""Tests for the shared join helpers, cumulative sums and connected components."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from donorlens.llm import joins
from donorlens.llm.components import connected_components
from donorlens.llm.expressions import prefix_sums
from donorlens.sources.scratch import materialize
from tests.llm.support import find_connected_components
from tests.support import collect_sorted_rows, setting


@pytest.mark.usefixtures("many_partitions")
def test_salted_join_distributes_hot_and_null_keys(spark):
    df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined = (
            joins.salted_join(df, lookup, "key", ["id"])
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert joined["task"].value_counts().max() < 2500
    assert collect_sorted_rows(
        joins.salted_join(df, lookup, "key", ["id"])
    ) == collect_sorted_rows(df.join(lookup, "key", "left"))


@pytest.mark.parametrize("address_bits", [1, 20], ids=["saturated", "sparse"])
def test_bloom_joins_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, address_bits
):
    monkeypatch.setattr(joins, "_FILTER_ADDRESS_BITS", address_bits)
    df = spark.range(3000).selectExpr("nullif(id, 3) AS id")
    keys = spark.range(0, 4000, 3)
    assert collect_sorted_rows(joins.bloom_anti_join(df, F.col("id"), keys)) == [
        (None,),
        *[(n,) for n in range(3000) if n % 3],
    ]
    assert collect_sorted_rows(
        joins.bloom_semi_join(df, F.col("id"), keys.union(keys))
    ) == [(n,) for n in range(0, 3000, 3) if n != 3]
    assert joins.split_by_bloom_filter(df, F.col("id"), keys)[0].count() == (
        999 if address_bits == 20 else 2999
    )


def test_offsets_are_running_totals_in_sort_key_order(spark):
    df = spark.range(500).selectExpr(
        "id", "nullif(id % 3, 0) AS group", "xxhash64(id DIV 2) AS draw"
    )
    result = joins.with_cumulative_offset(
        df, "offset", ["group"], F.col("draw"), ["id"], F.col("id")
    ).collect()
    for group in (None, 1, 2):
        group_rows = sorted(
            (row.draw, row.id, row.offset) for row in result if row.group == group
        )
        assert [offset for *_, offset in group_rows] == list(
            accumulate((n for _, n, _ in group_rows), initial=0)
        )[:-1]


def test_prefix_sums_carry_across_block_boundaries(spark):
    arrays = [list(range(length)) for length in (0, 1, 256, 257, 1000)]
    result = spark.createDataFrame(
        [(values,) for values in arrays], "v array<int>"
    ).select(prefix_sums(F.col("v")))
    assert [row[0] for row in result.collect()] == [
        list(accumulate(values, initial=0)) for values in arrays
    ]


def test_connected_components_converge_quickly_on_chains_stars_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [*pairwise(range(-300, 300)), *pairwise(rng.sample(range(1000, 1600), 600))]
    edges += [(2999, n) for n in range(2000, 2999)] + [(5000, 5000), (2, 1), (1, 2)]
    edges += [
        (rng.randrange(6000, 8000), rng.randrange(6000, 8000)) for _ in range(1200)
    ]
    checkpoints = []

    def record_checkpoint(df):
        checkpoints.append(materialize(df))
        return checkpoints[-1]

    result = connected_components(
        spark.createDataFrame([*edges, (None, 4)], "a long, b long"), record_checkpoint
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(result) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
    assert len(checkpoints) <= 14


def test_empty_edge_list_has_no_components(spark):
    assert (
        collect_sorted_rows(
            connected_components(
                spark.createDataFrame([], "a long, b long"), materialize
            )
        )
        == []
    )
