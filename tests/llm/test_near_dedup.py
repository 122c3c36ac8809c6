"""Sketches estimate Jaccard similarity, and near-duplicate groups match a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from donorlens.llm import near_dedup, queries
from donorlens.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from donorlens.llm.shingles import (
    hash_shingle_sets,
    find_similar_pairs,
    compute_similarity_sketches,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    create_dataframe,
    links_of,
    generate_random_words,
    load_sample_rows,
    brute_force_shingle_dedup,
    shingles_of,
)
from tests.support import sort_rows, collect_sorted_rows, sample_dir


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=40),
        min_size=1,
        max_size=8,
    )
)
def test_shingle_counts_and_similar_pairs_match_reference(texts):
    texts = [*texts, f"{texts[0]} a"]
    shingle_sets = dict(enumerate(map(shingles_of, texts)))
    array = pa.array(["skipped", *texts])[1:]
    assert np.bincount(
        hash_shingle_sets(array, 5)[0], minlength=len(texts)
    ).tolist() == list(map(len, shingle_sets.values()))
    assert list(zip(*find_similar_pairs(array, 5, 75), strict=True)) == links_of(
        shingle_sets
    )


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(0, 2**63, (200, size), np.uint64)
    full_sketches, subset_sketches = (
        compute_similarity_sketches(
            np.repeat(np.arange(200), n), elements[:, :n].reshape(-1), 200, 240
        )
        for n in (size, size * 3 // 4)
    )
    match_rate = (full_sketches == subset_sketches).mean(axis=1)
    assert (subset_sketches < np.iinfo(np.uint64).max).all()
    assert match_rate.mean() == pytest.approx(0.75, abs=0.01)
    assert match_rate.std() < 1.15 * (0.75 * 0.25 / 240) ** 0.5


def test_sample_data_groups_match_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in load_sample_rows("documents")]
    assert collect_sorted_rows(
        queries.near_duplicates(spark, sample_dir("sf0.01"))
    ) == brute_force_shingle_dedup(rows)


def test_dense_clusters_match_brute_force(spark):
    rng = random.Random(5)
    base = generate_random_words(rng, 100)
    shared_prefix = generate_random_words(rng, 80)
    chain = generate_random_words(rng, 400)

    def mutate_words(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"{word}{rng.randrange(2)}" if i in positions else word
            for i, word in enumerate(words)
        ]

    texts = [mutate_words(base, rng.randrange(6)) for _ in range(250)] + [
        chain[n : n + 60] for n in range(0, 340, 7)
    ]
    texts += [
        shared_prefix + generate_random_words(rng, rng.randint(12, 40))
        for _ in range(200)
    ]
    texts += [mutate_words(words, 2) for words in rng.sample(texts, 100)]
    rows = list(
        zip(rng.sample(range(5000), len(texts)), map(" ".join, texts), strict=True)
    )
    assert collect_sorted_rows(
        group_near_duplicates(
            create_dataframe(spark, rows), SimilarityConfig(block_texts=4)
        )
    ) == brute_force_shingle_dedup(rows)


def test_pages_sharing_a_template_are_not_compared_pairwise(spark, monkeypatch):
    text_counts = []
    original_confirmed_links = near_dedup._confirmed_links

    def confirmed_links_spy(tasks, *args):
        text_counts.append(tasks.count())
        return original_confirmed_links(tasks, *args)

    monkeypatch.setattr(near_dedup, "_confirmed_links", confirmed_links_spy)
    rng = random.Random(6)
    template = generate_random_words(rng, 84)
    rows = [
        (n, " ".join(template + generate_random_words(rng, 20))) for n in range(400)
    ] + [(400, " ".join(template))]
    groups = group_near_duplicates(
        create_dataframe(spark, rows), SimilarityConfig(block_texts=4)
    )
    assert collect_sorted_rows(groups.select("component_id").distinct()) == [(0,)]
    # Each page is compared once with the template-only document. Comparing all block pairs would take 40,000 texts.
    assert text_counts[1] <= 600


def test_edge_case_rows_and_threshold_boundary(spark):
    words = generate_random_words(random.Random(1), 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, " \n"),
        (5, "One two"),
        (6, "one\tTWO "),
        (7, "É"),
        (8, "é"),
        (8, "é"),
    ]
    rows += [
        (10, "a b c d e f g"),
        (11, "a b c d e f g h"),
        (12, " ".join(words[:78])),
        (13, " ".join(words[:103])),
    ]
    rows += enumerate(
        map(" ".join, [words, words[:230_000], words[:150_000] + words[:150_000:-1]]),
        start=20,
    )
    docs = create_dataframe(spark, [*rows, (None, "one two")])
    assert collect_sorted_rows(group_near_duplicates(docs)) == sort_rows(
        [*brute_force_shingle_dedup(rows), (None, 1, None, True)]
    )


def test_drop_near_duplicates_keeps_min_id_per_group_and_all_columns(spark):
    rows = [(None, "a b"), (1, None), (2, None), (3, "a b"), (4, "A  b"), (5, "a b")]
    assert collect_sorted_rows(drop_near_duplicates(create_dataframe(spark, rows))) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in rows[:4]
    ]
    assert drop_near_duplicates(create_dataframe(spark, [])).collect() == []
