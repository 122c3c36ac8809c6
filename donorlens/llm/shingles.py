"""Compute similarity sketches and exact overlaps of word shingle sets within a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from donorlens.llm.words import (
    Words,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_FRACTION_BITS = 52
_MAX_MATRIX_CELLS = 1 << 22


def _shingle_counts(words: Words, width: int) -> np.ndarray:
    return np.maximum(words.counts - width + 1, words.counts > 0)


def _iter_shingle_word_ids(words: Words, width: int) -> Iterator[np.ndarray]:
    """Yield, for each shingle position, the one-based word id in every shingle. Short texts are padded with 0."""
    padded_counts = np.maximum(words.counts, width)
    offsets = lengths_to_offsets(padded_counts)
    padded_ids = np.zeros(offsets[-1], np.int64)
    padded_ids[concat_ranges(offsets[:-1], words.counts)] = words.indices + 1
    starts = concat_ranges(offsets[:-1], _shingle_counts(words, width))
    return (padded_ids[position:][starts] for position in range(width))


def _deduplicate_shingles(
    shingles: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate shingles within each text and return parallel arrays of text indices and shingles."""
    for text_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    text_indices = np.repeat(np.arange(len(counts)), counts)
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return text_indices[is_first], shingles[is_first]


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle sets as parallel arrays of text indices and 64-bit hashes. Hashes are stable across tasks."""
    words = Words.of(texts)
    counts = _shingle_counts(words, width)
    word_hashes = np.concatenate(
        [np.zeros(1, np.uint64), hash_strings(words.vocabulary)[0]]
    )
    shingles = np.zeros(counts.sum(), np.uint64)
    for word_ids in _iter_shingle_word_ids(words, width):
        shingles = splitmix64(shingles ^ word_hashes[word_ids])
    return _deduplicate_shingles(shingles, counts)


def _index_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle sets like ``hash_shingle_sets``, but with collision-free zero-based ids instead of hashes."""
    words = Words.of(texts)
    counts = _shingle_counts(words, width)
    base = len(words.vocabulary) + 1
    shingles = np.zeros(counts.sum(), np.int64)
    for word_ids in _iter_shingle_word_ids(words, width):
        if shingles.max(initial=0) >= 2**62 // base:
            shingles = np.unique(shingles, return_inverse=True)[1]
        shingles = shingles * base + word_ids
    return _deduplicate_shingles(np.unique(shingles, return_inverse=True)[1], counts)


def compute_similarity_sketches(
    set_indices: np.ndarray, shingles: np.ndarray, n_sets: int, n_bins: int
) -> np.ndarray:
    """Compute ``n_bins`` values per set using the fast similarity sketch of Dahlgaard, Knudsen and Thorup (2017).

    Each round assigns every element a bin and a hash value, and each bin keeps the minimum value from the earliest
    round. The first ``n_bins`` rounds choose the bin by hash; round ``n_bins + b`` assigns all elements to bin b, so
    every bin of a non-empty set gets filled. A set is skipped once all its bins are filled, after about
    ``size + n_bins * log(n_bins)`` steps. Two sketches match in a bin with probability equal to the sets' Jaccard
    similarity, and the number of matching bins satisfies the same Chernoff bounds as independent MinHash values.
    """
    sketches = np.full((n_sets, n_bins), _EMPTY_BIN)
    active_sets = np.flatnonzero(np.bincount(set_indices, minlength=n_sets))
    for round_index, seed in enumerate(
        splitmix64(np.arange(2 * n_bins, dtype=np.uint64))
    ):
        if not len(active_sets):
            break
        hashes = splitmix64(shingles ^ seed)
        bins = (
            ((hashes & 0xFFFFFFFF) * n_bins >> 32).view(np.int64)
            if round_index < n_bins
            else round_index - n_bins
        )
        values = hashes >> (64 - _FRACTION_BITS) | np.uint64(
            round_index << _FRACTION_BITS
        )
        np.minimum.at(sketches.reshape(-1), set_indices * n_bins + bins, values)
        has_empty_bin = (sketches[active_sets] == _EMPTY_BIN).any(axis=1)
        if not has_empty_bin.all():
            active_sets = active_sets[has_empty_bin]
            is_active = np.isin(set_indices, active_sets, kind="table")
            set_indices = set_indices[is_active]
            shingles = shingles[is_active]
    return sketches


def lsh_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each sketch into equal-sized LSH bands and hash each band to a signed 64-bit key."""
    keys = splitmix64(np.arange(n_bands, dtype=np.uint64))
    for values in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = splitmix64(keys ^ values)
    return keys.view(np.int64)


def find_similar_pairs(
    texts: pa.Array, width: int, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of texts whose shingle sets have exact Jaccard similarity of at least ``min_percent``."""
    text_indices, shingles = _index_shingle_sets(texts, width)
    sizes = np.bincount(text_indices, minlength=len(texts))
    is_shared = np.bincount(shingles) > 1
    text_indices = text_indices[is_shared[shingles]]
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]

    overlaps = np.zeros((len(texts), len(texts)), np.int64)
    chunk_size = max(1, min(_MAX_MATRIX_CELLS // len(texts), is_shared.sum()))
    for start in range(0, is_shared.sum(), chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        membership = np.zeros((len(texts), chunk_size), np.float32)
        membership[text_indices[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (membership @ membership.T).astype(np.int64)
    is_similar = (overlaps > 0) & (
        100 * overlaps >= min_percent * (sizes[:, None] + sizes - overlaps)
    )
    return np.nonzero(np.triu(is_similar, 1))
