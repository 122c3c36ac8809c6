"""Tests that cover trees find exactly the same similar pairs as a brute-force comparison."""

import numpy as np
import pyarrow as pa
import pytest

from donorlens.llm import embedding_dedup, queries
from donorlens.llm.cover_tree import LAST_LEVEL, CoverTree, build_tree, link_trees
from donorlens.llm.embedding_dedup import group_similar_vectors
from tests.llm.support import (
    find_connected_components,
    create_dataframe,
    load_sample_rows,
)
from tests.support import sort_rows, collect_sorted_rows, sample_dir

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(seed, count, dimensions):
    """Generate vectors around a few cluster centres, ranging from near-duplicates to barely similar."""
    rng = np.random.default_rng(seed)
    centres = l2_normalize(rng.normal(size=(8, dimensions)))[rng.integers(0, 8, count)]
    noise_scale = rng.choice([0.001, 0.05, 0.25, 0.4, 2], (count, 1))
    return centres + noise_scale * l2_normalize(rng.normal(size=(count, dimensions)))


def brute_force_embedding_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (vec_id, int(match_count) - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, match_count in zip(ids.tolist(), adjacency.sum(1), strict=True)
    ]


def tree_of(vectors):
    order, levels = build_tree(vectors)
    return CoverTree(vectors[order], np.ones(len(order), np.int64), levels)


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_levels_are_nested_covers_with_halving_radii(dimensions):
    tree = tree_of(l2_normalize(generate_clustered_vectors(1, 400, dimensions)))
    for level in range(1, LAST_LEVEL):
        parents = tree.levels[level - 1]
        nodes = tree.levels[level]
        assert (
            set(parents.start) <= set(nodes.start)
            and nodes.radius.max() <= 2.0 ** (1 - level) + 1e-7
        )
        for parent_index in range(len(parents.start)):
            centres = tree.vectors[
                tree.children(parents[[parent_index]], level - 1).start
            ]
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(len(centres), 1)
            ]
            assert (distances > 2.0 ** (1 - level) - 1e-7).all()


@pytest.mark.parametrize("dimensions", [2, 5, 64])
@pytest.mark.parametrize("min_cosine", [-0.2, 0.93, 0.99999])
def test_link_trees_matches_brute_force(dimensions, min_cosine):
    left, right = map(
        tree_of,
        np.split(l2_normalize(generate_clustered_vectors(2, 500, dimensions)), [200]),
    )
    adjacency = left.vectors @ right.vectors.T >= min_cosine
    match_counts, roots = link_trees(left, right, min_cosine)
    assert match_counts.tolist() == [*adjacency.sum(1), *adjacency.sum(0)]
    assert roots.tolist() == list(
        find_connected_components(
            range(500), (np.argwhere(adjacency) + [0, 200]).tolist()
        ).values()
    )


def test_tree_with_many_leaves_matches_brute_force(spark):
    vectors_by_dim = {
        dim: generate_clustered_vectors(dim, 700, dim) * 3 for dim in (3, 24)
    }
    tables = [
        [(1000 * dim - i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
        for dim, vectors in vectors_by_dim.items()
    ]
    tables[0] += [(50_000 + i, tables[0][i % 5][1], 0) for i in range(200)]
    result = group_similar_vectors(
        create_dataframe(spark, tables[0] + tables[1], EMBEDDINGS_SCHEMA), leaf_size=40
    )
    assert collect_sorted_rows(result) == sorted(
        brute_force_embedding_dedup(tables[0]) + brute_force_embedding_dedup(tables[1])
    )


def test_dense_cluster_is_grouped_without_leaf_comparisons(spark, monkeypatch):
    pair_counts = []
    original_leaf_tallies = embedding_dedup._leaf_tallies

    def spy_leaf_tallies(pairs, *args):
        pair_counts.append(pairs.count())
        return original_leaf_tallies(pairs, *args)

    monkeypatch.setattr(embedding_dedup, "_leaf_tallies", spy_leaf_tallies)
    rows = [
        (i, v.tolist(), 1)
        for i, v in enumerate(1 + np.random.default_rng(3).normal(0, 0.01, (900, 16)))
    ]
    result = group_similar_vectors(
        create_dataframe(spark, rows, EMBEDDINGS_SCHEMA), leaf_size=100
    )
    assert (collect_sorted_rows(result), pair_counts) == (
        [(i, 899, 0, i == 0) for i in range(900)],
        [0],
    )


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [-float("inf"), 1.0],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid + invalid)] + [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
    ]
    rows += [(None, [1.0, 1.0], 1), (22, [1.0, 1.0, 0.0], 1), (23, [1.0, 1.0], 2)]
    duplicates = [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (32, [2.0, 2.0], 1),
        (32, [2.0, 2.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (vec_id, 3, 30, vec_id == 30) for vec_id, *_ in duplicates
    ]
    assert collect_sorted_rows(
        group_similar_vectors(
            create_dataframe(spark, rows + duplicates, EMBEDDINGS_SCHEMA)
        )
    ) == sort_rows(expected)
    assert (
        group_similar_vectors(create_dataframe(spark, [], EMBEDDINGS_SCHEMA)).collect()
        == []
    )


def test_sample_data_matches_brute_force(spark):
    expected = brute_force_embedding_dedup(
        [tuple(row.values()) for row in load_sample_rows("embeddings")]
    )
    assert collect_sorted_rows(
        queries.similar_embeddings(spark, sample_dir("sf0.01"))
    ) == sorted(expected)
