"""Exact near-duplicate detection for embeddings, using a cover tree self-join.

Spark builds the top of each label's tree level by level, until no leaf has more than ``leaf_size`` points. When a
node splits, points within half its radius go to a child with the same centre, and the rest are assigned to the
nearest new centre. Joins then traverse the tree in node pairs. Measured radii are used to prune distant pairs and
link close ones in bulk, so a large cluster of near-duplicates needs no pairwise comparisons. Each remaining
candidate pair of leaves is resolved in a single task (see ``cover_tree``).

Pruning depends on how well the data clusters. For uniformly distributed high-dimensional vectors, most leaf pairs
remain candidates and total work is quadratic in the number of vectors per label, although task size stays bounded.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.llm.components import connected_components
from donorlens.llm.cover_tree import (
    MARGIN,
    CoverTree,
    build_tree,
    cosine_to_distance,
    greedy_cover,
    link_trees,
)
from donorlens.llm.expressions import let
from donorlens.llm.joins import salted_join
from donorlens.operators.combine import union_by_name
from donorlens.session import get_shuffle_partitions
from donorlens.sources.scratch import Materializer, materialize, working_tables

_MAX_CHILDREN = 16
_CENTRE_CANDIDATES = 128
# From this depth on, nodes are split by hash so that the build terminates even if distance cannot separate the points.
_MAX_GEOMETRIC_DEPTH = 24
_TALLY_SCHEMA = "point binary, vec_id long, partners long, linked_id long"


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def _euclidean_distance(left: Column, right: Column) -> Column:
    return _l2_norm(F.zip_with(left, right, lambda x, y: x - y))


def _l2_normalize(vector: Column) -> Column:
    """Scale the vector to unit length, first dividing by its largest absolute value to avoid overflow when squaring."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor, lambda denominator: F.transform(values, lambda x: x / denominator)
        )

    scaled = divide(vector, F.greatest(F.array_max(vector), -F.array_min(vector)))
    return let(scaled, lambda values: divide(values, _l2_norm(values)))


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)


def _compute_node_splits(
    points: DataFrame, oversized_nodes: DataFrame, min_radius: float
) -> DataFrame:
    """Compute each oversized node's halved radius and select new ``centres`` from the points outside it.

    A node with a radius of at most ``min_radius`` gets no centres and is later hash-partitioned into ``n_children``.
    """

    def select_centres(sample: pa.Table) -> pa.Table:
        distances = sample["distance"].to_numpy()
        n_children = sample["n_children"][0].as_py()
        child_radius, centres = 0.0, []
        if distances.max() > min_radius:
            mantissa, exponent = math.frexp(distances.max())
            child_radius = math.ldexp(1, exponent - 1 - (mantissa == 0.5))
            uncovered = _to_vector_matrix(
                sample.filter(distances > child_radius).sort_by("point")
            )
            centres = uncovered[
                np.unique(greedy_cover(uncovered, child_radius))[:n_children]
            ].tolist()
        centres = pa.array([centres], pa.list_(pa.list_(pa.float64())))
        split = sample[:1].select(["node", "n_children"])
        return split.append_column("halved", [[child_radius]]).append_column(
            "centres", centres
        )

    distance_window = Window.partitionBy("node").orderBy(
        F.ceil(F.log2("distance")).desc_nulls_last(), "point"
    )
    sample = points.withColumn("rank", F.row_number().over(distance_window)).filter(
        F.col("rank") <= _CENTRE_CANDIDATES
    )
    schema = "node string, n_children long, halved double, centres array<array<double>>"
    return (
        sample.join(oversized_nodes, "node")
        .groupBy("node")
        .applyInArrow(select_centres, schema)
    )


def _assign_to_children(points: DataFrame, splits: DataFrame) -> DataFrame:
    """Assign the points of split nodes to child nodes. Other points keep their node and are flagged ``in_leaf``."""

    def build_candidate(distance: Column, child: Column) -> Column:
        tie_break = F.xxhash64("point", "node", child)
        return F.struct(
            distance.alias("distance"),
            tie_break.alias("tie"),
            child.cast("long").alias("child"),
        )

    distance = F.col("distance")
    candidates = F.transform(
        "centres",
        lambda centre, i: build_candidate(
            _euclidean_distance(F.col("vector"), centre), i + 1
        ),
    )
    best_child = (
        F.when(
            F.size("centres") == 0,
            build_candidate(
                distance, F.pmod(F.xxhash64("point", "node"), F.col("n_children"))
            ),
        )
        .when(distance <= F.col("halved"), build_candidate(distance, F.lit(0)))
        .otherwise(F.array_min(candidates))
    )
    return (
        salted_join(points, splits, "node", ["point"])
        .withColumn("best", best_child)
        .withColumns(
            {
                "node": F.concat_ws("/", "node", "best.child"),
                "distance": F.col("best.distance"),
            }
        )
        .select(*points.columns, F.isnull("centres").alias("in_leaf"))
    )


def _build_partition_tree(
    points: DataFrame, leaf_size: int, max_distance: float, store: Materializer
) -> tuple[list[DataFrame], DataFrame]:
    """Return the nodes at each depth and the points with their assigned leaf. Node ids are paths, like ``root/3/0``."""
    nodes_by_depth, leaf_points = [], []
    for depth in count():
        nodes = store(
            points.groupBy("node").agg(
                (F.count("*") <= leaf_size).alias("is_leaf"),
                F.least(
                    F.ceil(2 * F.count("*") / leaf_size), F.lit(_MAX_CHILDREN)
                ).alias("n_children"),
                F.sum("weight").alias("weight"),
                F.min("vec_id").alias("vec_id"),
                # Distances are to the node's centre. If the centre is not one of its points, use the nearest point.
                F.min_by("vector", F.struct("distance", "point")).alias("centre"),
                (F.min("distance") + F.max("distance")).alias("radius"),
            )
        )
        nodes_by_depth.append(nodes)
        oversized_nodes = nodes.filter(~F.col("is_leaf")).select("node", "n_children")
        if not oversized_nodes.count():
            break
        splits = _compute_node_splits(
            points,
            oversized_nodes,
            max_distance / 4 if depth < _MAX_GEOMETRIC_DEPTH else math.inf,
        )
        assigned_df = store(_assign_to_children(points, splits))
        leaf_points.append(assigned_df.filter("in_leaf").drop("in_leaf"))
        points = assigned_df.filter(~F.col("in_leaf")).drop("in_leaf")
    return nodes_by_depth, union_by_name([*leaf_points, points]).drop("distance")


def _find_node_pairs(
    nodes_by_depth: list[DataFrame], max_distance: float, store: Materializer
) -> DataFrame:
    """Return node pairs (``a``, ``b``) that are either fully linked (``all_linked``) or candidate leaf pairs."""
    summary = F.struct("node", "weight", "vec_id")
    bounding_ball = F.struct(summary.alias("summary"), "centre", "radius")
    pairs = nodes_by_depth[0].select(
        summary.alias("a"), summary.alias("b"), F.lit(False).alias("all_linked")
    )
    linked_pairs = []
    for depth, nodes in enumerate(nodes_by_depth[1:], start=1):
        # Treat a leaf as its own child so that traversal can continue on the other side of the pair.
        children = union_by_name(
            [nodes.withColumn("parent", F.substring_index("node", "/", depth))]
            + [
                level_df.filter("is_leaf").withColumn("parent", F.col("node"))
                for level_df in nodes_by_depth[:depth]
            ]
        ).select("parent", bounding_ball)
        excess = (
            _euclidean_distance(F.col("a.centre"), F.col("b.centre")) - max_distance
        )
        slack = F.col("a.radius") + F.col("b.radius") + MARGIN
        child_pairs = store(
            pairs.select(
                F.col("a.node").alias("above_a"), F.col("b.node").alias("above_b")
            )
            .join(children.toDF("above_a", "a"), "above_a")
            .join(children.toDF("above_b", "b"), "above_b")
            .filter(
                (F.col("above_a") != F.col("above_b"))
                | (F.col("a.summary.node") <= F.col("b.summary.node"))
            )
            .filter(excess <= slack)
            .select(
                F.col("a.summary").alias("a"),
                F.col("b.summary").alias("b"),
                (excess < -slack).alias("all_linked"),
            )
        )
        linked_pairs.append(child_pairs.filter("all_linked"))
        pairs = child_pairs.filter(~F.col("all_linked"))
    return union_by_name([*linked_pairs, pairs])


def _with_leaf_trees(points: DataFrame) -> DataFrame:
    """Build a cover tree per leaf and add each point's ``position`` and ``level`` in that tree."""

    def build_leaf_tree(leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by("point")
        order, levels = build_tree(_to_vector_matrix(leaf))
        return (
            leaf.take(order)
            .append_column("position", [np.arange(len(order))])
            .append_column("level", [levels])
        )

    schema = f"{points.schema.toNullable().toDDL()}, position long, level long"
    return points.groupBy("node").applyInArrow(build_leaf_tree, schema)


def _leaf_tallies(pairs: DataFrame, trees: DataFrame, min_cosine: float) -> DataFrame:
    """Return each linked point's neighbour count (``partners``) and a connected id, per candidate leaf pair."""

    def to_cover_tree(leaf: pa.Table) -> CoverTree:
        return CoverTree(
            _to_vector_matrix(leaf), leaf["weight"].to_numpy(), leaf["level"].to_numpy()
        )

    def link_leaf_pair(points: pa.Table) -> pa.Table:
        points = points.sort_by([("node", "ascending"), ("position", "ascending")])
        n_left = pc.sum(pc.equal(points["node"], points["node"][0])).as_py()
        left = to_cover_tree(points[:n_left])
        neighbour_counts, roots = link_trees(
            left,
            to_cover_tree(points[n_left:]) if n_left < len(points) else left,
            min_cosine,
        )
        neighbour_counts = neighbour_counts[: len(points)]
        linked_ids = points["vec_id"].take(roots[: len(points)])
        link_counts = points.select(["point", "vec_id"]).append_column(
            "partners", [neighbour_counts]
        )
        return link_counts.append_column("linked_id", linked_ids).filter(
            neighbour_counts > 0
        )

    leaf_pairs = pairs.select(
        F.array_distinct(F.array("a.node", "b.node")).alias("pair")
    )
    points = leaf_pairs.withColumn("node", F.explode("pair")).join(trees, "node")
    # An explicit partition count stops AQE from coalescing partitions that are small but compute-heavy.
    repartitioned_df = points.repartition(
        get_shuffle_partitions(trees.sparkSession), "pair"
    )
    return repartitioned_df.groupBy("pair").applyInArrow(link_leaf_pair, _TALLY_SCHEMA)


def _count_node_links(pairs: DataFrame, trees: DataFrame) -> DataFrame:
    """Count links for the points under fully linked node pairs, using the same schema as ``_leaf_tallies``."""
    reversed_pairs = pairs.filter(F.col("a") != F.col("b")).select(
        F.col("b").alias("a"), F.col("a").alias("b")
    )
    counts_by_node = (
        union_by_name([pairs.select("a", "b"), reversed_pairs])
        .groupBy(F.col("a.node").alias("ancestor"))
        .agg(F.sum("b.weight").alias("partners"), F.min("a.vec_id").alias("linked_id"))
    )
    path_segments = F.split("node", "/")
    ancestors = F.transform(
        path_segments,
        lambda _, depth: F.array_join(F.slice(path_segments, 1, depth + 1), "/"),
    )
    leaf_ancestors = trees.filter(F.col("position") == 0).select(
        "node", F.explode(ancestors).alias("ancestor")
    )
    counts_by_leaf = (
        salted_join(leaf_ancestors, counts_by_node, "ancestor", ["node"], "inner")
        .groupBy("node")
        .agg(F.sum("partners").alias("partners"), F.min("linked_id").alias("linked_id"))
    )
    return trees.join(counts_by_leaf, "node").select(
        "point", "vec_id", "partners", "linked_id"
    )


def group_similar_vectors(
    vectors: DataFrame, min_cosine: float = 0.93, leaf_size: int = 2048
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) that share a label and meet the cosine similarity threshold.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in the connected component) and ``kept`` (whether that is the row's own id).
    ``leaf_size`` limits task size and does not affect the result.

    A row is never linked if its id, label or vector is null, or if the vector is empty, all zeros, or contains a null
    or non-finite value. Vectors of different dimensions never link. Duplicate rows link to each other and get the same
    result; different vectors with the same id may merge their components. The threshold is inclusive. Other columns
    are ignored, and empty input returns no rows.
    """
    if not -1 < min_cosine < 1 or leaf_size < 1:
        raise ValueError(
            "min_cosine must lie between -1 and 1, and leaf_size must be positive"
        )
    vector = F.col("embedding").cast("array<double>")
    max_distance = float(cosine_to_distance(min_cosine))
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & is_finite
        & F.exists(vector, lambda x: x != 0)
    )
    keyed_df = vectors.select(
        F.col("vec_id").cast("long"),
        F.when(
            is_valid, F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
        ).alias("point"),
        F.sha2(F.to_json(F.struct("label", F.size(vector))), 256).alias("node"),
        vector.alias("vector"),
    )
    with working_tables(vectors.sparkSession) as store:
        # Deduplicate identical vectors into one weighted point. Each root is the unit sphere centred on the origin.
        points = store(
            keyed_df.filter(F.isnotnull("point"))
            .groupBy("point", "node")
            .agg(
                F.min("vec_id").alias("vec_id"),
                F.count("*").alias("weight"),
                F.first("vector").alias("vector"),
            )
            .withColumns(
                {"vector": let(F.col("vector"), _l2_normalize), "distance": F.lit(1.0)}
            )
        )
        nodes_by_depth, leaf_points = _build_partition_tree(
            points, leaf_size, max_distance, store
        )
        trees = store(_with_leaf_trees(leaf_points))
        pairs = _find_node_pairs(nodes_by_depth, max_distance, store)
        linked_pairs = pairs.filter("all_linked")
        candidate_pairs = pairs.filter(~F.col("all_linked"))
        link_counts = store(
            union_by_name(
                [
                    _leaf_tallies(candidate_pairs, trees, min_cosine),
                    _count_node_links(linked_pairs, trees),
                ]
            )
        )
        edges = link_counts.select("vec_id", "linked_id").union(
            linked_pairs.select("a.vec_id", "b.vec_id")
        )
        linked_points = (
            link_counts.groupBy("point", F.col("vec_id").alias("node"))
            .agg((F.sum("partners") - 1).alias("n_links"))
            .filter(F.col("n_links") > 0)
            .join(connected_components(edges, store), "node", "left")
        )
        component_id = F.coalesce("component", "node", "vec_id")
        return materialize(
            salted_join(
                keyed_df.select("vec_id", "point"), linked_points, "point", ["vec_id"]
            ).select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )
