"""Shard assignment is proportional to the weights, and rebalancing moves only the necessary rows."""

import zlib
from collections import Counter

import pytest

from donorlens.llm import queries
from donorlens.llm.sharding import ShardTree, assign_shards, with_slots, write_shards
from tests.llm.support import create_dataframe, uses_python_udf, load_sample_rows
from tests.support import collect_sorted_rows, sample_dir, setting

NUM_ROWS = 40_000


def get_shard_assignments(spark, tree):
    return (
        assign_shards(spark.range(NUM_ROWS), tree, "id")
        .orderBy("id")
        .toArrow()["shard"]
        .to_pylist()
    )


def count_shard_moves(spark, before, after):
    pairs = zip(
        get_shard_assignments(spark, before),
        get_shard_assignments(spark, after),
        strict=True,
    )
    return Counter((old, new) for old, new in pairs if old != new)


def build_unbalanced_tree(shard0_weight=1.0, shard1_weight=3.0):
    return ShardTree(
        {
            "east": {"a": {0: shard0_weight, 1: shard1_weight}, "b": {2: 2, 3: 0}},
            "west": {"c": {4: 4}, "d": {5: 0}},
        }
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shares = {
        shard: count / NUM_ROWS
        for shard, count in Counter(
            get_shard_assignments(spark, build_unbalanced_tree())
        ).items()
    }
    assert shares == pytest.approx({0: 0.1, 1: 0.3, 2: 0.2, 4: 0.4}, abs=0.01)


def test_reweighting_within_rack_moves_rows_only_within_that_rack(spark):
    assert count_shard_moves(
        spark, build_unbalanced_tree(), build_unbalanced_tree(2, 2)
    ) == {(1, 0): pytest.approx(NUM_ROWS / 10, rel=0.1)}


def test_increasing_shard_weight_moves_rows_only_into_its_region(spark):
    moves = count_shard_moves(
        spark, build_unbalanced_tree(), build_unbalanced_tree(5, 3)
    )
    assert not {(0, 1), (0, 2), (1, 2)} & moves.keys() and 4 not in {
        new for _, new in moves
    }


@pytest.mark.parametrize(
    ("before", "after", "share"),
    [
        (ShardTree.even(40), ShardTree.even(41), 1 / 41),
        (
            build_unbalanced_tree(),
            build_unbalanced_tree().with_region("new", {"e": {40: 10}}),
            0.5,
        ),
    ],
)
def test_adding_region_moves_only_its_share_of_rows(spark, before, after, share):
    moves = count_shard_moves(spark, before, after)
    assert {new for _, new in moves} == {40}
    assert moves.total() == pytest.approx(NUM_ROWS * share, rel=0.1)


def test_sample_data_has_expected_sizes_checksums_and_contiguous_slots(spark):
    result = queries.document_shards(spark, sample_dir("sf0.01"))
    rows = result.collect()
    texts = {
        row["doc_id"]: row["text"].encode() for row in load_sample_rows("documents")
    }
    assert {row[:3] for row in rows} == {
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    shard_sizes = Counter(row.shard for row in rows)
    assert sorted((r.shard, r.slot) for r in rows) == [
        (shard, n) for shard in range(40) for n in range(shard_sizes[shard])
    ]
    assert all(
        row.grown_shard in (row.shard, 40) for row in rows
    ) and not uses_python_udf(result)
    with setting(spark, "spark.sql.shuffle.partitions", "37"):
        assert sorted(
            queries.document_shards(spark, sample_dir("sf0.01")).collect()
        ) == sorted(rows)


def test_null_and_duplicate_keys_get_unique_slots_and_are_written(spark, tmp_path):
    docs = create_dataframe(spark, [(None, None), (None, "a"), (7, "b"), (7, "b")])
    sharded = with_slots(
        assign_shards(docs.selectExpr("*", "'x' AS shard"), ShardTree.even(1))
    )
    assert collect_sorted_rows(sharded.select("shard", "slot")) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (0, 3),
    ]
    write_shards(sharded, str(tmp_path / "out"))
    written = spark.read.parquet(
        str(tmp_path / "out" / "region=region-0" / "rack=rack-0" / "shard=0")
    )
    assert collect_sorted_rows(written.drop("slot")) == collect_sorted_rows(docs)
    assert (
        with_slots(
            assign_shards(create_dataframe(spark, []), build_unbalanced_tree())
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "racks", [{}, {"a": {0: 0}}, {"a": {0: -1}}, {"a": {0: 1}, "b": {0: 1}}]
)
def test_invalid_shard_tree_raises(racks):
    with pytest.raises(ValueError):
        ShardTree({"region": racks})
