"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PREFIX_SUM_BLOCK_SIZE = 256


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate every reference."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(values: Column) -> Column:
    """Return the prefix sums of an integer array, with a leading 0.

    Each append copies the array, so the sums are computed in small blocks and then concatenated.
    """

    def append_block_sums(sums: Column, block: Column) -> Column:
        initial = F.array(F.element_at(sums, -1))
        block_sums = F.aggregate(
            block,
            initial,
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )
        return F.concat(sums, F.slice(block_sums, 2, _PREFIX_SUM_BLOCK_SIZE))

    def compute_sums(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_PREFIX_SUM_BLOCK_SIZE))
        zero = F.array(F.lit(0)).cast("array<int>")
        return F.aggregate(
            starts,
            zero,
            lambda acc, start: append_block_sums(
                acc, F.slice(array, start, _PREFIX_SUM_BLOCK_SIZE)
            ),
        )

    return let(values, compute_sums)
