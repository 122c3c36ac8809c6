"""Multi-label toxicity scoring with a classifier chain (Read et al., 2011).

Each category has a logistic regression model whose inputs are the text's word features and the predicted
probabilities of all earlier categories. Training uses out-of-fold probabilities: each row is held out of both
feature selection and fitting. This way, later models learn how reliable the earlier ones are on unseen text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.llm.expressions import select_id_and_text, unique_column_name
from donorlens.llm.linear_models import Logistic, Matrix, feature_sets
from donorlens.llm.words import (
    slice_batches,
    slice_text_arrays,
    configure_arrow_batch_size,
)
from donorlens.sources.scratch import working_tables


@dataclass(frozen=True)
class ClassifierChain:
    """A chain with one model per category. Input columns are the ``vocabulary`` features, then the categories."""

    categories: Sequence[str]
    vocabulary: np.ndarray
    models: Sequence[Logistic]

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct of per-category probabilities for the full text. Null text is treated as empty."""

        @F.arrow_udf(", ".join(f"`{name}` double" for name in self.categories))
        def chain_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in slice_text_arrays(batches):
                matrix = Matrix.of_texts(texts, self.vocabulary)
                predictions = []
                for column, model in enumerate(self.models, start=len(self.vocabulary)):
                    predictions.append(model.predict(matrix))
                    matrix = matrix.with_column(column, predictions[-1])
                yield pa.StructArray.from_arrays(predictions, list(self.categories))

        return chain_probabilities(text)


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limit: int,
    folds: int,
) -> DataFrame:
    """Sample up to ``limit`` labelled documents by id hash, returning ``doc_id``, ``labels``, ``text`` and ``fold``."""
    binary_labels = F.array(
        [F.max((F.col(name).cast("double") > 0).cast("double")) for name in categories]
    )
    labelled = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        binary_labels.alias("labels")
    )
    texts = select_id_and_text(docs)
    eligible = labelled.where(F.exists("labels", F.isnotnull)).join(
        texts.select("doc_id").distinct(), "doc_id"
    )
    sampled = eligible.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    examples = (
        texts.join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "labels")
        .agg(F.max("text").alias("text"))
    )
    # Assign folds by text hash so that duplicates cannot leak between training and held-out folds.
    return examples.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(folds)))


def _select_top_features(
    examples: DataFrame, n_categories: int, folds: int, features_per_model: int
) -> pa.Table:
    """Select the top positively associated features by chi-squared for each ``category`` and ``held_out`` fold.

    Fold index ``folds`` is empty, so holding it out selects features from the full training set.
    """

    @F.arrow_udf("array<long>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(feature_sets, slice_text_arrays(batches))

    def count_alias(category: int, fold: int, label: int) -> str:
        return f"n_{category}_{fold}_{label}"

    count_aggs = [
        F.count_if(
            (F.col("fold") == fold) & (F.col("labels")[category] == label)
        ).alias(count_alias(category, fold, label))
        for category in range(n_categories)
        for fold in range(folds)
        for label in (0, 1)
    ]
    totals = examples.agg(*count_aggs).first()

    def score_feature(category: int, held_out: int) -> Column:
        aliases_by_label = [
            [
                count_alias(category, fold, label)
                for fold in range(folds)
                if fold != held_out
            ]
            for label in (0, 1)
        ]
        negatives, positives = (
            sum(totals[alias] for alias in aliases) for aliases in aliases_by_label
        )
        neg_doc_freq, pos_doc_freq = (
            sum(map(F.col, aliases)) for aliases in aliases_by_label
        )
        marginal_product = (neg_doc_freq + pos_doc_freq + 1) * (
            negatives + positives - neg_doc_freq - pos_doc_freq + 1
        )
        score = (pos_doc_freq * negatives - neg_doc_freq * positives) / F.sqrt(
            marginal_product
        )
        return F.struct(
            F.lit(category).alias("category"),
            F.lit(held_out).alias("held_out"),
            score.alias("score"),
        )

    scores = F.array(
        [
            score_feature(category, held_out)
            for category in range(n_categories)
            for held_out in range(folds + 1)
        ]
    )
    rank_window = Window.partitionBy("category", "held_out").orderBy(
        F.desc("score"), "feature"
    )
    return (
        examples.select(
            "fold", "labels", F.explode(extract_features("text")).alias("feature")
        )
        .groupBy("feature")
        .agg(F.count("*").alias("n_texts"), *count_aggs)
        .where(F.col("n_texts") > 1)
        .select("feature", F.inline(scores))
        .where(F.col("score") > 0)
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= features_per_model)
        .toArrow()
    )


def _build_training_matrix(
    examples: DataFrame, doc_ids: np.ndarray, vocabulary: np.ndarray
) -> Matrix:
    """Build the sparse feature matrix with one row per id in ``doc_ids``, which must be sorted."""

    def to_sparse_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            matrix = Matrix.of_texts(batch["text"], vocabulary)
            yield pa.record_batch(
                [batch["doc_id"].take(matrix.rows), matrix.columns, matrix.values],
                ["id", "at", "value"],
            )

    entries = (
        examples.select("doc_id", "text")
        .mapInArrow(to_sparse_entries, "id long, at long, value double")
        .toArrow()
    )
    ids, columns, values = (
        column.to_numpy()
        for column in entries.sort_by([("id", "ascending"), ("at", "ascending")])
    )
    return Matrix(len(doc_ids), np.searchsorted(doc_ids, ids), columns, values)


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
    features_per_model: int = 500,
    folds: int = 3,
) -> ClassifierChain:
    """Train a chain over ``categories`` in order. ``labels`` has ``doc_id`` and a 0/1 column per category.

    Training uses at most ``max_examples`` labelled documents, without truncation. Feature selection runs in Spark
    over all their features, and only the selected ones are collected to the driver. Word weights are constrained
    to be non-negative, so benign padding cannot offset toxic content.

    A null label excludes the row from that category only. For duplicate ids, conflicting labels resolve to 1 and
    the lexicographically greatest text is used. A category with no positive examples always gets probability 0.
    """
    if not categories or folds < 2:
        raise ValueError("A chain needs a category and at least two folds")
    configure_arrow_batch_size(docs.sparkSession)
    with working_tables(docs.sparkSession) as store:
        examples = store(
            _sample_training_examples(docs, labels, categories, max_examples, folds)
        )
        selected = _select_top_features(
            examples, len(categories), folds, features_per_model
        ).to_pandas()
        vocabulary = np.unique(selected["feature"].to_numpy(np.int64))
        rows = examples.drop("text").toArrow().sort_by("doc_id")
        matrix = _build_training_matrix(examples, rows["doc_id"].to_numpy(), vocabulary)
    targets = np.array(rows["labels"].to_pylist(), float).reshape(-1, len(categories))
    fold_ids = rows["fold"].to_numpy()
    lower_bounds = np.r_[np.zeros(len(vocabulary)), np.full(len(categories), -np.inf)]

    def fit(inputs: Matrix, category: int, held_out: int) -> Logistic:
        features = selected["feature"][
            (selected["category"] == category) & (selected["held_out"] == held_out)
        ]
        upper_bounds = np.r_[
            np.where(np.isin(vocabulary, features), np.inf, 0),
            np.full(len(categories), np.inf),
        ]
        return Logistic.fit(
            inputs,
            np.where(fold_ids == held_out, np.nan, targets[:, category]),
            lower_bounds,
            upper_bounds,
        )

    models = [fit(matrix, 0, folds)]
    for prev_category in range(len(categories) - 1):
        fold_preds = np.stack(
            [fit(matrix, prev_category, fold).predict(matrix) for fold in range(folds)]
        )
        matrix = matrix.with_column(
            len(vocabulary) + prev_category,
            fold_preds[fold_ids, np.arange(matrix.height)],
        )
        models.append(fit(matrix, prev_category + 1, folds))
    return ClassifierChain(tuple(categories), vocabulary, models)


def score_documents(
    docs: DataFrame,
    chain: ClassifierChain,
    reject_categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Score each input row, returning ``doc_id``, a ``CATEGORY_probability`` per category, and ``rejected``.

    A row is rejected if any of ``reject_categories`` scores at or above the threshold. Scores depend only on the
    full text, and null text is treated as empty. Null ids and duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    scored = docs.select("doc_id", chain.probabilities("text").alias("found"))
    columns = [
        F.col("found")[name].alias(f"{name}_probability") for name in chain.categories
    ]
    return scored.select(
        "doc_id",
        *columns,
        _is_rejected(F.col("found"), reject_categories, threshold).alias("rejected"),
    )


def drop_rejected(
    docs: DataFrame,
    chain: ClassifierChain,
    reject_categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Filter out the rows that ``score_documents`` would reject, keeping all columns. Requires no shuffle."""
    scores_col = unique_column_name("found", docs)
    scored = docs.withColumn(scores_col, chain.probabilities("text"))
    return scored.where(
        ~_is_rejected(F.col(scores_col), reject_categories, threshold)
    ).drop(scores_col)


def _is_rejected(
    probabilities: Column, reject_categories: Sequence[str], threshold: float
) -> Column:
    return (
        F.array_max(F.array([probabilities[name] for name in reject_categories]))
        >= threshold
    )
