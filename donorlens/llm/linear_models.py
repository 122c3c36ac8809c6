"""Sparse word feature extraction and logistic regression over a bounded feature set."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from donorlens.llm.words import Words, hash_strings

# Word prefix lengths in bytes. Prefixes are a language-independent approximation of stemming.
_PREFIX_BYTES = (4, 5, 6, 7)
_L1_PENALTY, _L2_PENALTY = 0.3, 0.02
_MAX_SWEEPS, _TOLERANCE = 60, 1e-3


def _hash_word_features(words: Words) -> np.ndarray:
    """Hash the alphanumeric form, prefixes and punctuation pattern of each distinct word, one column per word."""
    alphanumerics = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", ""
    )
    punctuation = pc.replace_substring_regex(words.vocabulary, r"[\pL\pN]+", "_")
    return np.vstack(
        [hash_strings(alphanumerics, _PREFIX_BYTES), hash_strings(punctuation)]
    ).view(np.int64)


def feature_sets(texts: pa.Array) -> pa.ListArray:
    """Return the distinct feature hashes of each text."""
    words = Words.of(texts)
    word_hashes = _hash_word_features(words)
    features, feature_indices = np.unique(word_hashes, return_inverse=True)
    packed_keys = np.sort(
        words.owners << 32
        | feature_indices.reshape(word_hashes.shape)[:, words.indices],
        axis=None,
    )
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
    offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets, features[packed_keys & 0xFFFFFFFF])


@dataclass(frozen=True)
class Matrix:
    """A sparse matrix in coordinate (COO) format with ``height`` rows."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, vocabulary: np.ndarray) -> "Matrix":
        """Build a feature matrix with one row per text and one column per vocabulary feature.

        Values are square roots of feature counts with mild length normalisation, so that neither a repeated word
        nor a single occurrence in a long text dominates the prediction.
        """
        words = Words.of(texts)
        hashes = _hash_word_features(words)
        vocab_ids = (
            pc.index_in(hashes.reshape(-1), pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
            .reshape(hashes.shape)
        )
        in_vocab = (vocab_ids >= 0).any(axis=0)[words.indices]
        columns = vocab_ids[:, words.indices[in_vocab]].astype(np.int64)
        keys, counts = np.unique(
            (words.owners[in_vocab] << 32 | columns)[columns >= 0], return_counts=True
        )
        rows = keys >> 32
        return cls(
            len(texts),
            rows,
            keys & 0xFFFFFFFF,
            np.sqrt(counts) * (300 / (words.counts[rows] + 50)) ** 0.25,
        )

    def with_column(self, column: int, values: np.ndarray) -> "Matrix":
        """Return a copy of the matrix with a dense column added."""
        rows = np.arange(self.height)
        columns = np.full(self.height, column)
        return Matrix(
            self.height,
            np.r_[self.rows, rows],
            np.r_[self.columns, columns],
            np.r_[self.values, values],
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class Logistic:
    """A binary logistic regression model."""

    weights: np.ndarray
    intercept: float

    def predict(self, matrix: Matrix) -> np.ndarray:
        """Return the positive-class probability for each row."""
        scores = np.bincount(
            matrix.rows, matrix.values * self.weights[matrix.columns], matrix.height
        )
        return _sigmoid(scores + self.intercept)

    @classmethod
    def fit(
        cls,
        matrix: Matrix,
        labels: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
    ) -> "Logistic":
        """Fit a model with bounded weights to the rows labelled 0 or 1, ignoring NaN labels.

        Uses coordinate descent with an elastic-net penalty. With no positive labels, the model always predicts 0.
        """
        weights = np.zeros(len(lower_bounds))
        is_labelled = ~np.isnan(labels)
        if not (labels == 1).any():
            return cls(weights, -np.inf)
        active = np.flatnonzero(
            is_labelled[matrix.rows] & (lower_bounds < upper_bounds)[matrix.columns]
        )
        active = active[np.argsort(matrix.columns[active], kind="stable")]
        columns, starts = np.unique(matrix.columns[active], return_index=True)
        entries = [
            (matrix.rows[indices], matrix.values[indices])
            for indices in np.split(active, starts)[1:]
        ]

        intercept = float(np.log((labels == 1).sum() / max((labels == 0).sum(), 0.5)))
        logits = np.full(matrix.height, intercept)
        for _ in range(_MAX_SWEEPS):
            previous_weights = weights.copy()
            for column, (rows, values) in zip(columns, entries, strict=True):
                probs = _sigmoid(logits[rows])
                weight = weights[column]
                curvature = (values * values) @ (probs * (1 - probs)) + _L2_PENALTY
                target = (
                    weight
                    - (values @ (probs - labels[rows]) + _L2_PENALTY * weight)
                    / curvature
                )
                target = np.sign(target) * max(abs(target) - _L1_PENALTY / curvature, 0)
                # Clip the Newton step, since the quadratic approximation only holds locally.
                weights[column] = min(
                    max(target, weight - 1, lower_bounds[column]),
                    weight + 1,
                    upper_bounds[column],
                )
                logits[rows] += (weights[column] - weight) * values
            probs = _sigmoid(logits[is_labelled])
            step = np.clip(
                (labels[is_labelled] - probs).sum()
                / (probs @ (1 - probs) + _L2_PENALTY),
                -1,
                1,
            )
            intercept = intercept + float(step)
            logits = logits + step
            if np.abs(weights - previous_weights).max(initial=abs(step)) < _TOLERANCE:
                break
        return cls(weights, intercept)
