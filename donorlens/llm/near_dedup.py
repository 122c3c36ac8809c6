"""Near-duplicate detection using word shingles and locality-sensitive hashing (LSH).

1. Compute a similarity sketch for each text and split it into LSH bands. Exact duplicates are collapsed.
2. Texts that share a band form a bucket. Buckets with the same smallest id, the pivot, are merged into one
   neighbourhood, so a text is shuffled once per neighbourhood rather than once per bucket or pair.
3. Each task compares the full shingle sets in a neighbourhood and emits one edge per text. Oversized neighbourhoods
   are split into blocks that each include the pivot, which connects most of a large duplicate group.
4. Texts in oversized neighbourhoods are then matched exactly by prefix filtering, across the groups found so far.
   Texts that only share a passage or a template are pruned without being compared.

Candidates are never capped or sampled. A false negative occurs only when no band matches: with the default bands,
about two in a million pairs at the threshold, and far fewer above it.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions.numbers import sum_or_zero
from donorlens.llm.components import connected_components, local_connected_components
from donorlens.llm.expressions import select_id_and_text
from donorlens.llm.joins import (
    salted_join,
    bloom_semi_join,
    split_by_bloom_filter,
    bloom_anti_join,
)
from donorlens.llm.shingles import (
    lsh_band_keys,
    hash_shingle_sets,
    find_similar_pairs,
    compute_similarity_sketches,
)
from donorlens.llm.words import (
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    configure_arrow_batch_size,
)
from donorlens.session import get_shuffle_partitions
from donorlens.sources.scratch import Materializer, materialize, working_tables

_MAX_BINS = 2047
_FREQUENCY_CELLS = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold, LSH banding and block size limits for near-duplicate detection."""

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    bins_per_band: int = 5
    block_texts: int = 256
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if (
            min(vars(self).values()) < 1
            or self.min_percent > 100
            or self.bands * self.bins_per_band > _MAX_BINS
        ):
            raise ValueError(
                f"Settings must be positive, with at most 100 percent and {_MAX_BINS} bins"
            )


def _compute_text_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle count, digest, load (fraction of a block's capacity) and LSH buckets."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            row_indices, shingles = hash_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            sketches = compute_similarity_sketches(
                row_indices,
                shingles,
                len(batch),
                similarity.bands * similarity.bins_per_band,
            )
            band_keys = lsh_band_keys(sketches, similarity.bands).reshape(-1)
            byte_lengths = pc.binary_length(batch["text"]).to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.bincount(row_indices, minlength=len(batch)),
                    "digest": [
                        hashlib.sha256(text.as_buffer()).digest()
                        for text in pc.ascii_lower(batch["text"])
                    ],
                    "load": np.clip(
                        byte_lengths / similarity.block_bytes,
                        1 / similarity.block_texts,
                        1,
                    ),
                    "buckets": pa.ListArray.from_arrays(
                        np.arange(len(batch) + 1) * similarity.bands, band_keys
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, load double, buckets array<long>",
    )


def _find_candidate_neighbourhoods(texts: DataFrame, store: Materializer) -> DataFrame:
    """Return the ``doc_id``, ``load`` and ``group`` of texts in buckets that span multiple groups, per ``pivot``.

    ``is_early`` is true if any of those buckets is among the text's first ``n_early``.
    """
    entries = texts.select(
        "doc_id",
        "load",
        "group",
        "n_early",
        F.posexplode("buckets").alias("place", "bucket"),
    )
    pivots = store(
        entries.groupBy("bucket")
        .agg(
            F.min("doc_id").alias("pivot"),
            (F.min("group") < F.max("group")).alias("is_mixed"),
        )
        .filter("is_mixed")
        .drop("is_mixed")
    )
    members, _ = split_by_bloom_filter(
        entries, F.col("bucket"), pivots.select("bucket")
    )
    return store(
        salted_join(members, pivots, "bucket", ["doc_id"], "inner")
        .groupBy("pivot", "doc_id", "load", "group")
        .agg(F.bool_or(F.col("place") < F.col("n_early")).alias("is_early"))
    )


def _confirmed_links(
    tasks: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare full shingle sets within each ``task`` and link each text to the smallest id in its local component."""

    def verify_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        pairs = find_similar_pairs(
            block["text"].combine_chunks(),
            similarity.shingle_words,
            similarity.min_percent,
        )
        doc_ids = block["doc_id"].to_numpy()
        component_ids = doc_ids[local_connected_components(len(doc_ids), *pairs)]
        return pa.table({"node": doc_ids, "component": component_ids}).filter(
            doc_ids != component_ids
        )

    with_texts = salted_join(tasks, texts.distinct(), "doc_id", ["task"], "inner")
    repartitioned = with_texts.repartition(
        get_shuffle_partitions(tasks.sparkSession), "task"
    )
    return repartitioned.groupBy("task").applyInArrow(
        verify_block, "node long, component long"
    )


def _build_pivot_tasks(members: DataFrame) -> DataFrame:
    """Hash each member into one of its neighbourhood's ``n_blocks`` blocks and replicate the pivot to all of them."""
    hash_block = F.array(F.pmod(F.xxhash64("doc_id", "pivot"), F.col("n_blocks")))
    blocks = F.when(
        F.col("doc_id") == F.col("pivot"), F.sequence(F.lit(0), F.col("n_blocks") - 1)
    ).otherwise(hash_block)
    return members.withColumn("block", F.explode(blocks)).select(
        F.array("pivot", "block").alias("task"), "doc_id"
    )


def _build_cross_group_tasks(members: DataFrame) -> DataFrame:
    """Build block-pair tasks covering every pair of neighbourhood members that could form a new edge.

    A pair qualifies if at least one member is outside the largest group and at least one has ``is_early`` set. Each
    block holds one of the four combinations of these flags, and blocks are paired only if together they set both.
    """
    group_loads = members.groupBy("pivot", "group").agg(
        F.sum("load").alias("load"),
        sum_or_zero("load", where=~F.col("is_early")).alias("late"),
        sum_or_zero("load", where=F.col("is_early")).alias("early"),
    )
    largest_group = F.max(F.struct("load", "group", "late", "early"))
    loads = [
        load
        for name in ("late", "early")
        for load in (largest_group[name], F.sum(name) - largest_group[name])
    ]
    n_blocks = F.array([F.ceil(load) for load in loads]).alias("n_blocks")
    layout = group_loads.groupBy("pivot").agg(
        largest_group["group"].alias("largest"), n_blocks
    )

    flags = (F.col("group") != F.col("largest")).cast("int") + 2 * F.col(
        "is_early"
    ).cast("int")
    block = flags + 4 * F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")[flags])

    def get_partner_blocks(count: Column, other_flags: Column) -> Column:
        should_compare = (flags.bitwiseOR(other_flags) == 3) & (count > 0)
        return F.when(
            should_compare, F.sequence(other_flags, 4 * count - 1, F.lit(4))
        ).otherwise(F.array())

    return (
        salted_join(members, layout, "pivot", ["doc_id"], "inner")
        .withColumn(
            "partner",
            F.explode(
                F.array_remove(
                    F.flatten(F.transform("n_blocks", get_partner_blocks)), block
                )
            ),
        )
        .select(
            F.array(
                "pivot", F.least(block, "partner"), F.greatest(block, "partner")
            ).alias("task"),
            "doc_id",
        )
    )


def _shingle_frequencies(texts: DataFrame, similarity: SimilarityConfig) -> np.ndarray:
    """Estimate shingle frequencies by counting them in a fixed number of hash buckets."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_FREQUENCY_CELLS, np.int64)
        for batch in slice_batches(batches):
            np.add.at(
                counts,
                hash_shingle_sets(batch["text"], similarity.shingle_words)[1]
                % _FREQUENCY_CELLS,
                1,
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    cells, sums = (
        texts.select("text")
        .mapInArrow(count_shingles, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    frequencies = np.zeros(_FREQUENCY_CELLS, np.float32)
    frequencies[cells.to_numpy()] = sums.to_numpy()
    return frequencies


def _with_prefix_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Use each text's rarest shingles as its prefix-filter ``buckets``. Similar texts must share at least one.

    If two sets overlap in ``k`` elements, their prefixes of length ``size - k + 1`` intersect under any global
    ordering. Approximate frequencies are therefore enough: the ordering only has to put shared passages late, so
    that a text with enough unique content produces no candidate pairs.

    The smaller of two similar sets needs a proportionally larger overlap, so the shared shingle must be among its
    first ``n_early`` (Xiao et al., 2008). This prunes pages that share a template but stay below the threshold.
    """
    frequencies = _shingle_frequencies(texts, similarity)
    min_percent = similarity.min_percent

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            row_indices, shingles = hash_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            sorted_shingles = shingles[
                np.lexsort(
                    (shingles, frequencies[shingles % _FREQUENCY_CELLS], row_indices)
                )
            ]
            set_sizes = np.bincount(row_indices, minlength=len(batch))
            prefix_lengths = np.minimum(
                set_sizes * (100 - min_percent) // 100 + 1, set_sizes
            )
            prefixes = sorted_shingles[
                concat_ranges(lengths_to_offsets(set_sizes)[:-1], prefix_lengths)
            ].view(np.int64)
            buckets = pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_lengths), prefixes
            )
            n_early = pa.array(
                set_sizes * (100 - min_percent) // (100 + min_percent) + 1
            )
            yield batch.drop_columns("text").append_column(
                "n_early", n_early
            ).append_column("buckets", buckets)

    return texts.mapInArrow(
        extract_prefixes,
        "doc_id long, load double, group long, n_early long, buckets array<long>",
    )


def _find_duplicate_components(
    distinct_sketches: DataFrame,
    all_texts: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Find the connected components of the similarity graph over distinct texts."""
    singletons = distinct_sketches.withColumns(
        {"group": F.col("doc_id"), "n_early": F.lit(similarity.bands)}
    )
    members = _find_candidate_neighbourhoods(singletons, store)
    block_counts = members.groupBy("pivot").agg(F.ceil(F.sum("load")).alias("n_blocks"))
    members = store(salted_join(members, block_counts, "pivot", ["doc_id"], "inner"))
    texts = store(bloom_semi_join(all_texts, F.col("doc_id"), members.select("doc_id")))
    components = connected_components(
        store(_confirmed_links(_build_pivot_tasks(members), texts, similarity)), store
    )

    oversized = members.filter(F.col("n_blocks") > 1)
    if not oversized.count():
        return components
    unresolved = store(
        oversized.groupBy("doc_id")
        .agg(F.max("load").alias("load"))
        .join(components.toDF("doc_id", "component"), "doc_id", "left")
        .join(
            split_by_bloom_filter(texts, F.col("doc_id"), oversized.select("doc_id"))[
                0
            ].distinct(),
            "doc_id",
        )
        .select(
            "doc_id", "load", F.coalesce("component", "doc_id").alias("group"), "text"
        )
    )
    tasks = store(
        _build_cross_group_tasks(
            _find_candidate_neighbourhoods(
                store(_with_prefix_buckets(unresolved, similarity)), store
            )
        )
    )
    edges = store(
        _confirmed_links(tasks, unresolved.select("doc_id", "text"), similarity)
    )
    return connected_components(components.union(edges), store)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group rows of ``doc_id`` and ``text`` that are directly or transitively linked by similar shingle sets.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and
    ``kept`` (whether that is the row's own id). Words are split on ASCII whitespace, and only A to Z are lowercased.
    A text shorter than a shingle counts as one shingle. Rows with a null text, no words or a null id match nothing
    and are kept. Duplicate rows get the same result; different texts with the same id may merge their groups.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = select_id_and_text(docs)
    with working_tables(docs.sparkSession) as store:
        is_matchable = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
        sketches = store(
            _compute_text_sketches(texts, similarity).withColumn(
                "digest", F.when(is_matchable, F.col("digest"))
            )
        )
        distinct_sketches = store(
            sketches.filter(F.isnotnull("digest"))
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.first("load").alias("load"),
                F.first("buckets").alias("buckets"),
            )
        )
        groups = distinct_sketches.select("digest", F.col("doc_id").alias("node")).join(
            _find_duplicate_components(distinct_sketches, texts, similarity, store),
            "node",
            "left",
        )
        component = F.coalesce("component", "node", "doc_id")
        return materialize(
            salted_join(sketches, groups, "digest", ["doc_id"]).select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep rows whose id is null or the smallest in its ``group_near_duplicates`` group, preserving all columns.

    Rows that share an id are kept or dropped together.
    """
    ids = (
        group_near_duplicates(docs, similarity)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"))
    )
    return bloom_anti_join(
        docs,
        F.col("doc_id").cast("long"),
        materialize(ids.filter(~F.col("kept")).select("doc_id")),
    )
