"""Tokenize text with a published byte-pair encoding (BPE) vocabulary."""

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from donorlens.llm.words import slice_text_arrays, utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used by the 50k BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Batch size in bytes. Larger batches have a higher share of repeated words, which are encoded only once.
TOKENIZED_BYTES = 8 << 20
# The encoder fails on very long runs of a single character class, so longer fragments are encoded in chunks.
_MAX_FRAGMENT_LENGTH = 20_000


def _split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries and return the fragments and each text's offset into them.

    Tokenization is unaffected because splits occur only where ``SPLIT_PATTERN`` also splits: before a space followed
    by a letter, and between an ASCII letter and a digit, punctuation mark or space.
    """
    content, offsets = utf8_bytes(texts.fill_null(""))
    is_letter = (content | 0x20) - ord("a") < 26
    # No whitespace character starts with one of these UTF-8 bytes.
    starts_word = is_letter | ((content >= 0xC3) & (content <= 0xE0))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[:-2] = (content[:-1] == ord(" ")) & starts_word[1:]
    is_boundary[1:-1] |= is_letter[:-1] & (content[1:] < ord("A"))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    fragments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
    )
    return fragments, np.searchsorted(boundaries, offsets)


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer whose vocabulary has one base64 token and its rank per line.

    The vocabulary is serialized with the job, so executors do not need access to the file.
    """

    rank_lines: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a rank file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )

    @property
    def end_of_text(self) -> int:
        """The token id appended to every text: the highest vocabulary rank plus one."""
        return max(map(int, self.rank_lines.split()[1::2])) + 1

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes each text as token ids followed by ``end_of_text``.

        Null or empty text yields only ``end_of_text``.
        """
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_lines.splitlines())
        }
        encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        end_of_text = self.end_of_text

        def encode_fragments(fragments: pa.Array) -> pa.ListArray:
            tokens, offsets = [], [0]
            for fragment in fragments.to_numpy(zero_copy_only=False):
                for start in range(0, len(fragment), _MAX_FRAGMENT_LENGTH):
                    tokens += encoding.encode_ordinary(
                        fragment[start : start + _MAX_FRAGMENT_LENGTH]
                    )
                offsets.append(len(tokens))
            return pa.ListArray.from_arrays(
                np.array(offsets), np.array(tokens, np.int32)
            )

        def encode(texts: pa.Array) -> pa.ListArray:
            fragments, starts = _split_into_fragments(texts)
            dict_encoded = fragments.dictionary_encode()
            tokens = encode_fragments(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
            offsets = tokens.offsets.to_numpy()[starts]
            terminated_tokens = np.insert(
                tokens.values.to_numpy(), offsets[1:], end_of_text
            )
            return pa.ListArray.from_arrays(
                offsets + np.arange(len(offsets)), terminated_tokens
            )

        return encode

    def count(self, text: Column | str) -> Column:
        """Count the tokens in each text, including ``end_of_text``."""

        @F.arrow_udf("long")
        def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoder()
            for texts in slice_text_arrays(batches, TOKENIZED_BYTES):
                yield encode(texts).value_lengths().cast(pa.int64())

        return token_count(text)
