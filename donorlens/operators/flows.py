"""Year-over-year changes in the donor base."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.numbers import sum_or_zero
from donorlens.operators.patterns import (
    GivingPatterns,
    entry_year,
    pattern_value_for_year,
)


def tier_labels(thresholds: Sequence[int]) -> dict[int, str]:
    """Map each tier's lower bound to its label, such as ``0``, ``1-2``, ``3-5`` or ``6+``."""
    tiers = sorted({0, 1, *thresholds})
    labels = {
        low: str(low) if high == low + 1 else f"{low}-{high - 1}"
        for low, high in pairwise(tiers)
    }
    return {**labels, tiers[-1]: f"{tiers[-1]}+"}


def _tier_label(tier_col: str, thresholds: Sequence[int]) -> Column:
    labels = tier_labels(thresholds)
    return F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))[
        F.col(tier_col)
    ]


def count_donors_by_status(
    df: DataFrame, years: Column, donor_count: Column
) -> DataFrame:
    """Count new and returning donors per year. Each input row represents ``donor_count`` donors active in ``years``."""
    is_new = F.col("year") == F.col("first_year")
    return (
        df.select(
            F.array_min(years).alias("first_year"),
            donor_count.alias("donors"),
            F.explode(years).alias("year"),
        )
        .groupBy("year")
        .agg(
            sum_or_zero("donors", where=is_new).alias("new_donors"),
            sum_or_zero("donors", where=~is_new).alias("returning_donors"),
        )
    )


def new_vs_returning(patterns: GivingPatterns) -> DataFrame:
    """Count distinct donors per year as new (in their first calendar year) or returning (in any later year)."""
    return count_donors_by_status(
        patterns.table, F.map_keys("by_year"), F.col("donors")
    )


def returning_donors_by_year(patterns: GivingPatterns) -> DataFrame:
    """Count distinct donors per year who also donated in an earlier year, omitting years with none."""
    return (
        new_vs_returning(patterns)
        .select("year", F.col("returning_donors").alias("donors"))
        .filter(F.col("donors") > 0)
    )


def yearly_tier_transitions(
    patterns: GivingPatterns, last_year: Column | int
) -> DataFrame:
    """Explode each pattern into one row per year from its first year to ``last_year``, including inactive years.

    Returns ``year``, ``tier``, ``previous_tier``, ``is_first`` (true in the first year) and ``donors``.
    """
    year = F.col("year")
    return (
        patterns.table.withColumns(
            {"first_year": entry_year(), "last_year": F.lit(last_year)}
        )
        .withColumn(
            "year",
            F.explode(F.sequence(F.least("first_year", "last_year"), "last_year")),
        )
        .filter(year >= F.col("first_year"))
        .select(
            "year",
            pattern_value_for_year(year).alias("tier"),
            pattern_value_for_year(year - 1).alias("previous_tier"),
            (year == F.col("first_year")).alias("is_first"),
            "donors",
        )
    )


def donor_flows_by_year(patterns: GivingPatterns) -> DataFrame:
    """Count active donors per year, split into new, retained and reactivated, plus those lost since the prior year."""
    is_active = F.col("tier") > 0
    was_active = F.col("previous_tier") > 0
    is_first = F.col("is_first")
    conditions = {
        "active_donors": is_active,
        "new_donors": is_first,
        "retained_donors": is_active & was_active,
        "reactivated_donors": is_active & ~was_active & ~is_first,
        "lost_donors": was_active & ~is_active,
    }
    return (
        yearly_tier_transitions(patterns, patterns.last_active_year)
        .groupBy("year")
        .agg(
            *[
                sum_or_zero("donors", where=condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )


def frequency_transitions(patterns: GivingPatterns) -> DataFrame:
    """Compute the count and share of donors moving from each tier in ``year`` to each tier in the next year."""
    return (
        yearly_tier_transitions(patterns, patterns.last_active_year)
        .filter(~F.col("is_first"))
        .groupBy(
            (F.col("year") - 1).alias("year"),
            _tier_label("previous_tier", patterns.thresholds).alias("from_tier"),
            _tier_label("tier", patterns.thresholds).alias("to_tier"),
        )
        .agg(F.sum("donors").alias("donors"))
        .withColumn(
            "share",
            F.col("donors")
            / F.sum("donors").over(Window.partitionBy("year", "from_tier")),
        )
    )
