"""Placing rows in shards by weighted hash draws down a tree of regions, racks and shards.

At each level every child draws an exponential number from a hash of the row's key and the child's name, divided
by the child's weight, and the smallest draw wins. A child therefore wins in proportion to its weight, and its draw
does not depend on its siblings: when a weight changes, rows move only into or out of the subtrees above that
shard. Built-in functions only.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.llm.joins import with_cumulative_offset

Rack = Mapping[int, float]
Region = Mapping[str, Rack]

_LEVELS = ("region", "rack", "shard")


def _subtree_weight(node: Mapping | float) -> float:
    return (
        math.fsum(map(_subtree_weight, node.values()))
        if isinstance(node, Mapping)
        else node
    )


@dataclass(frozen=True)
class ShardTree:
    """The weight of each numbered shard, by region and rack. A shard of weight 0 gets no rows."""

    regions: Mapping[str, Region]

    def __post_init__(self) -> None:
        shards = [
            shard
            for region in self.regions.values()
            for rack in region.values()
            for shard in rack.items()
        ]
        if len(dict(shards)) < len(shards):
            raise ValueError("A shard can stand in only one rack")
        if not all(
            0 <= weight < math.inf for _, weight in shards
        ) or not _subtree_weight(self.regions):
            raise ValueError(
                "Weights must be finite and not negative, and one must be positive"
            )

    @classmethod
    def even(
        cls, shards: int, shards_per_rack: int = 5, racks_per_region: int = 2
    ) -> "ShardTree":
        """Shards of equal weight, numbered from 0, that fill one rack and one region after the other."""
        regions: dict[str, dict[str, dict[int, float]]] = {}
        for shard in range(shards):
            rack = shard // shards_per_rack
            regions.setdefault(f"region-{rack // racks_per_region}", {}).setdefault(
                f"rack-{rack}", {}
            )[shard] = 1.0
        return cls(regions)

    def with_region(self, name: str, racks: Region) -> "ShardTree":
        """The tree with a new region. It takes its share from all others, and no row moves between the old shards.

        A shard added to an existing rack makes that rack heavier, so its neighbours also exchange some rows.
        """
        if name in self.regions:
            raise ValueError(f"There already is a region '{name}'")
        return ShardTree({**self.regions, name: racks})


def _choose_weighted_child(children: Mapping, key: Column, level: str) -> Column:
    """The name of the child with the smallest weighted draw."""

    def entry(name: str | int, weight: float) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{level}/{name}")), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            (-F.log(uniform) / weight).alias("draw"), F.lit(name).alias("name")
        )

    entries = [
        entry(name, _subtree_weight(child))
        for name, child in children.items()
        if _subtree_weight(child)
    ]
    return F.array_min(F.array(entries))["name"]


def _choose_within_child(
    children: Mapping, chosen: str, choose: Callable[[Mapping], Column]
) -> Column:
    """``choose`` for the child named in the column ``chosen``. No draws are made below the other children."""
    return F.coalesce(
        *[
            F.when(F.col(chosen) == name, choose(child))
            for name, child in children.items()
            if _subtree_weight(child)
        ]
    )


def assign_shards(
    rows: DataFrame, tree: ShardTree, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``region``, ``rack`` and ``shard``, replacing columns of these names. Nothing is shuffled.

    Only the key's text, the tree and the seed decide, so equal keys stay together. Null is a key like any other.
    Other columns pass through unread, whatever they hold, and an empty table stays empty.
    """
    if key in _LEVELS:
        raise ValueError(f"The key cannot be the result column '{key}'")
    hashed = F.xxhash64(F.lit(seed), F.col(key).cast("string"))

    def rack_in(racks: Region) -> Column:
        return _choose_weighted_child(racks, hashed, "rack")

    def shard_in(racks: Region) -> Column:
        return _choose_within_child(
            racks,
            "rack",
            lambda shards: _choose_weighted_child(shards, hashed, "shard"),
        )

    return (
        rows.withColumn(
            "region", _choose_weighted_child(tree.regions, hashed, "region")
        )
        .withColumn("rack", _choose_within_child(tree.regions, "region", rack_in))
        .withColumn("shard", _choose_within_child(tree.regions, "region", shard_in))
    )


def with_slots(placed: DataFrame, row_id: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``slot``, which numbers the rows of each ``shard`` from 0 without gaps, in a seeded random order.

    Rows with the same id, or with none, take consecutive slots. No task holds a whole shard.
    """
    return with_cumulative_offset(
        placed,
        "slot",
        ["shard"],
        F.xxhash64(F.lit(f"slot/{seed}"), row_id),
        [row_id],
        F.lit(1),
    )


def write_shards(slotted: DataFrame, folder: str) -> None:
    """Write the rows to a new folder with a subfolder per region, rack and shard, whose files are in slot order."""
    in_order = slotted.repartitionByRange(*_LEVELS, "slot").sortWithinPartitions(
        *_LEVELS, "slot"
    )
    in_order.write.partitionBy(*_LEVELS).parquet(folder)
