"""Sample documents to match a hierarchy of target weights, such as domain, language and source.

The token budget is allocated top-down. Siblings split their parent's budget by weight, capped at their capacity.
Any shortfall is redistributed among siblings, and moves up a level only when all of them are exhausted.
Each leaf then samples its documents in a seeded random order, reshuffled every epoch, until its budget is met.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.numbers import sum_preceding
from donorlens.llm.expressions import unique_column_name
from donorlens.llm.joins import salted_join, with_cumulative_offset
from donorlens.sources.scratch import materialize

_MAX_BROADCAST_BYTES = 8 << 20


@dataclass(frozen=True)
class MixtureLevel:
    """One hierarchy level: a SQL ``expression`` that assigns documents to branches, and the branch weights.

    Weights are relative to the siblings present in the data. They are keyed by branch name or by full path, such as
    ``web/en``, which takes precedence. Other branches, including null, get ``default``. Weight 0 excludes a branch.
    """

    expression: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError("Weights must be finite and not negative")

    def weight_of(self, path: Column) -> Column:
        """Look up the weight of the branch identified by ``path``."""
        entries = [
            F.lit(part)
            for name, weight in self.weights.items()
            for part in (name, float(weight))
        ]
        weights = F.create_map(*entries).cast("map<string, double>")
        keys = (F.array_join(path, "/", ""), F.element_at(path, -1))
        return F.coalesce(
            *[F.try_element_at(weights, key) for key in keys],
            F.lit(float(self.default))
        )


@dataclass(frozen=True)
class MixtureConfig:
    """The weight hierarchy, token budget and epoch limit of a data mixture.

    The budget is ``total_tokens`` if set, otherwise the fraction ``share`` of the available tokens. It is capped at
    what the hierarchy can supply within ``max_epochs``.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or min(self.total_tokens or 0, self.share, self.max_epochs) < 0
        ):
            raise ValueError(
                "A recipe needs a level, and neither its budget nor its epochs can be negative"
            )

    def leaf(self) -> Column:
        """Return a document's leaf path as an array of branch names."""
        return F.array(
            [F.expr(level.expression).cast("string") for level in self.levels]
        )

    def turn(self, epoch: Column) -> Column:
        """Return the sort key for sampling within a leaf: epoch, seeded hash and document id."""
        doc_id = F.col("doc_id").cast("long")
        sample_hash = F.xxhash64(F.lit(self.seed), epoch.cast("long"), doc_id)
        return F.struct(
            epoch.cast("long").alias("epoch"),
            sample_hash.alias("draw"),
            doc_id.alias("doc_id"),
        )


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each ``parent``'s ``to_divide`` by ``weight`` into a ``budget`` per ``path``, capped at ``capacity``."""
    by_parent = Window.partitionBy("parent")
    asc_window = by_parent.orderBy(F.col("capacity") / F.col("weight"), "path")
    desc_window = by_parent.orderBy(
        F.desc(F.col("capacity") / F.col("weight")), F.desc("path")
    )
    remaining_weight = sum_preceding("weight", desc_window) + F.col("weight")
    fair_share = (F.col("to_divide") - sum_preceding("capacity", asc_window)) * (
        F.col("weight") / remaining_weight
    )
    flagged = children.withColumn("is_exhausted", F.col("capacity") <= fair_share)

    # Children with spare capacity split the remainder. Round the running total so that the shares sum exactly.
    remainder = F.col("to_divide") - F.sum(
        F.when(F.col("is_exhausted"), F.col("capacity")).otherwise(0)
    ).over(by_parent)
    active_weight = F.when(F.col("is_exhausted"), 0.0).otherwise(F.col("weight"))
    totals = flagged.withColumns(
        {"rest": remainder, "weight_so_far": F.sum(active_weight).over(asc_window)}
    )
    running_share = F.try_divide(
        "weight_so_far", F.max("weight_so_far").over(by_parent)
    )
    rounded = totals.withColumn(
        "so_far",
        F.coalesce(F.round(F.col("rest") * running_share).cast("long"), F.lit(0)),
    )
    allocation = F.col("so_far") - F.lag("so_far", 1, 0).over(asc_window)
    return rounded.select(
        "path",
        F.least("capacity", F.when(~F.col("is_exhausted"), allocation)).alias("budget"),
    )


def allocate_leaf_budgets(leaf_totals: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a token ``budget`` to rows of ``leaf`` and ``leaf_tokens``, dropping excluded leaves."""
    paths = [F.slice("leaf", 1, depth) for depth in range(len(config.levels) + 1)]
    eligible = leaf_totals.withColumn(
        "capacity", F.floor(F.col("leaf_tokens") * config.max_epochs)
    )
    for level, path in zip(config.levels, paths[1:], strict=True):
        eligible = eligible.filter(level.weight_of(path) > 0)

    total = (
        F.floor(F.sum("leaf_tokens") * config.share)
        if config.total_tokens is None
        else F.lit(config.total_tokens)
    )
    budgets = leaf_totals.groupBy(paths[0].alias("path")).agg(
        total.cast("long").alias("budget")
    )
    for level, parent, path in zip(config.levels, paths[:-1], paths[1:], strict=True):
        children = eligible.groupBy(parent.alias("parent"), path.alias("path")).agg(
            F.sum("capacity").alias("capacity")
        )
        weighted = children.withColumn("weight", level.weight_of(F.col("path")))
        budgets = _allocate_child_budgets(
            weighted.join(budgets.toDF("parent", "to_divide"), "parent")
        )
    return leaf_totals.join(budgets.toDF("leaf", "budget"), "leaf")


def plan_mixture(docs: DataFrame, config: MixtureConfig, n_tokens: Column) -> DataFrame:
    """Build a sampling plan with one row per sampled document and epoch.

    The columns are ``doc_id``, ``leaf``, ``epoch``, ``n_tokens``, ``position``, ``tokens_taken`` and ``budget``.
    ``position`` is the cumulative token offset within the leaf. Only a leaf's last sample can have ``tokens_taken``
    below ``n_tokens``, so that the total matches ``budget`` exactly. A larger budget only appends samples to a leaf.

    Rows of a leaf with the same id, including null, are sampled as one document. Documents without tokens are never
    sampled. Null is a separate branch. Other columns are ignored, and empty input gives an empty plan. No task
    holds an entire leaf.
    """
    counts = docs.select(
        F.col("doc_id").cast("long"),
        config.leaf().alias("leaf"),
        n_tokens.alias("n_tokens"),
    )
    doc_totals = materialize(
        counts.groupBy("leaf", "doc_id")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .filter("n_tokens > 0")
    )
    leaf_totals = materialize(
        doc_totals.groupBy("leaf").agg(F.sum("n_tokens").alias("leaf_tokens"))
    )
    budgets = materialize(
        allocate_leaf_budgets(leaf_totals, config).filter(F.col("budget") > 0)
    )

    epochs = F.sequence(F.lit(0), F.floor((F.col("budget") - 1) / F.col("leaf_tokens")))
    candidates = salted_join(
        doc_totals, budgets, "leaf", ["doc_id"], "inner"
    ).withColumn("epoch", F.explode(epochs))
    sort_key = config.turn(F.col("epoch"))["draw"]
    ordered = with_cumulative_offset(
        candidates, "offset", ["leaf", "epoch"], sort_key, ["doc_id"], F.col("n_tokens")
    )
    return (
        ordered.withColumn(
            "position", F.col("epoch") * F.col("leaf_tokens") + F.col("offset")
        )
        .withColumn(
            "tokens_taken", F.least("n_tokens", F.col("budget") - F.col("position"))
        )
        .filter(F.col("tokens_taken") > 0)
        .select(
            "doc_id", "leaf", "epoch", "n_tokens", "position", "tokens_taken", "budget"
        )
    )


def mix_documents(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column
) -> DataFrame:
    """Return the rows sampled by ``plan_mixture``, untruncated and with all columns, once per sampled epoch.

    Every row counts as at least one token. Rows are filtered using each leaf's last sample as a cutoff, which
    avoids shuffling the texts unless there are too many leaves to broadcast.
    """
    leaf_col, cutoff_col, epoch_col = (
        unique_column_name(base_name, docs) for base_name in ("leaf", "last", "epoch")
    )
    plan = plan_mixture(docs, config, F.greatest(n_tokens, F.lit(1)))
    cutoffs = materialize(
        plan.groupBy(F.col("leaf").alias(leaf_col)).agg(
            F.max(config.turn(F.col("epoch"))).alias(cutoff_col)
        )
    )
    estimated_bytes = (
        cutoffs.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    with_leaves = docs.withColumn(leaf_col, config.leaf())
    if estimated_bytes <= _MAX_BROADCAST_BYTES:
        with_cutoffs = with_leaves.join(F.broadcast(cutoffs), leaf_col)
    else:
        with_cutoffs = salted_join(with_leaves, cutoffs, leaf_col, ["doc_id"], "inner")
    candidates = with_cutoffs.withColumn(
        epoch_col, F.explode(F.sequence(F.lit(0), F.col(cutoff_col)["epoch"]))
    )
    return candidates.filter(config.turn(F.col(epoch_col)) <= F.col(cutoff_col)).drop(
        leaf_col, cutoff_col, epoch_col
    )
