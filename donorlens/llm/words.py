"""Vectorized tokenization and hashing of text within a Spark task, in size-bounded batches."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to ``BATCH_BYTES``, unless the session already sets a limit.

    Each running task holds several copies of its batch outside the executor heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``, not counting each slice's first row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(np.cumsum(sizes, dtype=np.int64) // max_bytes, prepend=-1)
        )
        for start, length in zip(
            starts, np.diff(starts, append=len(sizes)), strict=True
        ):
            yield batch.slice(start, length)
    # Python workers are reused across tasks and would otherwise retain the memory freed by Arrow and NumPy.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_text_arrays(
    batches: Iterable[pa.Array], max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Apply ``slice_batches`` to plain text arrays."""
    return (
        batch["text"]
        for batch in slice_batches(
            (pa.record_batch({"text": texts}) for texts in batches), max_bytes
        )
    )


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes, and their start offsets followed by the final end offset."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a deterministic pseudorandom permutation of the unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def hash_strings(strings: pa.Array, prefix_lengths: Iterable[int] = ()) -> np.ndarray:
    """Return a matrix of 64-bit hashes: one row for the full strings, then one per prefix length (in bytes)."""
    data, offsets = utf8_bytes(strings)
    lengths, starts = np.diff(offsets), offsets[:-1]
    indexed_bytes = concat_ranges(0, lengths) << 8 | data
    sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(splitmix64(indexed_bytes.view(np.uint64)))]
    )
    spans = [
        lengths,
        *(np.minimum(lengths, prefix_length) for prefix_length in prefix_lengths),
    ]
    return np.stack(
        [
            splitmix64(sums[starts + span] - sums[starts] + np.uint64(row))
            for row, span in enumerate(spans)
        ]
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens: their ``indices`` into ``vocabulary``, and the token ``counts`` per text."""

    vocabulary: pa.Array
    indices: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters and tokenize on ASCII whitespace. Null text produces no tokens."""
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        tokens = token_lists.flatten()
        is_word = pc.not_equal(tokens, "")
        encoded = tokens.filter(is_word).dictionary_encode()
        text_indices = token_lists.value_parent_indices().filter(is_word).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.bincount(text_indices, minlength=len(texts)),
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
