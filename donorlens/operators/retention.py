"""Cohort retention: the share of donors from one period who donate again in later periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions.dates import to_month_index
from donorlens.functions.messages import format_retention_note
from donorlens.functions.numbers import percent, rounded_percent
from donorlens.operators.donors import filter_valid_visits
from donorlens.operators.ordering import global_calendar_window
from donorlens.operators.patterns import (
    VISIT_THRESHOLDS,
    GivingPatterns,
    entry_year,
    pattern_value_for_year,
)


def _compute_retention_by_threshold(
    members: DataFrame, thresholds: Sequence[int], max_offset: Column
) -> DataFrame:
    """Compute retention for each visit threshold from patterns labeled with ``cohort_year`` and ``tier``.

    Every year from ``lowest`` to ``highest`` gets a cohort, even if it is empty. Donor counts per cohort year,
    tier and activity year are collected into a single row, whose size is bounded by the range of years.
    """
    cells = F.collect_list(F.struct("cohort_year", "tier", "year", "donors")).alias(
        "cells"
    )
    cohorts = (
        members.withColumn("year", F.explode(F.map_keys("by_year")))
        .filter(F.col("year") >= F.col("cohort_year"))
        .groupBy("cohort_year", "tier", "year")
        .agg(F.sum("donors").alias("donors"))
        .agg(cells, F.min("year").alias("lowest"), F.max("year").alias("highest"))
        .withColumn("cohort_year", F.explode(F.sequence("lowest", "highest")))
        .withColumn(
            "cells",
            F.filter("cells", lambda cell: cell["cohort_year"] == F.col("cohort_year")),
        )
        .withColumn("min_visits", F.explode(F.lit(list(thresholds))))
        .withColumn("year_offset", F.explode(F.sequence(F.lit(0), max_offset)))
    )

    def count_active(offset: Column | int) -> Column:
        year = F.col("cohort_year") + offset
        matching_cells = F.filter(
            "cells",
            lambda cell: (cell["year"] == year) & (cell["tier"] >= F.col("min_visits")),
        )
        return F.aggregate(
            matching_cells,
            F.lit(0).cast("long"),
            lambda acc, cell: acc + cell["donors"],
        )

    return cohorts.withColumns(
        {"cohort_size": count_active(0), "retained": count_active(F.col("year_offset"))}
    ).select(
        "min_visits",
        "cohort_year",
        "year_offset",
        "cohort_size",
        "retained",
        rounded_percent("retained", "cohort_size").alias("retention_pct"),
        (F.col("cohort_year") + F.col("year_offset") <= F.col("highest")).alias(
            "is_observed"
        ),
    )


def cohort_retention(patterns: GivingPatterns) -> DataFrame:
    """Compute the percentage of donors with at least ``min_visits`` visits in a year who donate N years later.

    A donor belongs to the cohort of every year in which they qualify. The result is a dense square matrix over
    the log's years; ``cohort_size`` and ``is_observed`` distinguish a true 0 from an empty cohort or future year.
    """
    members = patterns.logged.select(
        "by_year", "donors", F.explode("by_year").alias("cohort_year", "tier")
    )
    return _compute_retention_by_threshold(
        members, patterns.thresholds, F.col("highest") - F.col("lowest")
    )


def compute_first_year_cohort_retention(patterns: GivingPatterns) -> DataFrame:
    """Compute retention with each donor assigned only to the cohort of their first donation year."""
    members = patterns.table.withColumn("cohort_year", entry_year()).withColumn(
        "tier", pattern_value_for_year(F.col("cohort_year"))
    )
    retention = _compute_retention_by_threshold(
        members, patterns.thresholds, F.col("highest") - F.col("cohort_year")
    )
    return retention.filter(F.col("cohort_size") > 0).drop("is_observed")


def retention_matrix(retention: DataFrame) -> DataFrame:
    """Format ``cohort_retention`` output as one row per cohort, e.g. ``100|33||67``. Zeros are left blank."""
    percentages = F.sort_array(
        F.collect_list(F.struct("year_offset", "retention_pct"))
    )["retention_pct"]
    labels = F.transform(
        percentages, lambda pct: F.when(pct == 0, "").otherwise(pct.cast("string"))
    )
    return retention.groupBy("min_visits", "cohort_year", "cohort_size").agg(
        F.array_join(labels, "|").alias("cells")
    )


def retention_summary(
    retention: DataFrame,
    cohort_year: int,
    year_offset: int = 1,
    thresholds: Sequence[int] = VISIT_THRESHOLDS,
) -> DataFrame:
    """Return one ``cohort_retention`` cell per threshold, with a sentence explaining how to read it."""
    lookup_keys = retention.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(thresholds))).alias("min_visits"),
        F.lit(cohort_year).alias("cohort_year"),
        F.lit(year_offset).alias("year_offset"),
    )
    cells = lookup_keys.join(retention, lookup_keys.columns, "left").select(
        *lookup_keys.columns, "retention_pct"
    )
    sentence = format_retention_note(
        cells.min_visits, cells.cohort_year, cells.year_offset, cells.retention_pct
    )
    return cells.withColumn("sentence", sentence)


def compute_monthly_cohort_retention(visits: DataFrame) -> DataFrame:
    """Compute monthly retention by first donation month, through the last month of the visit log."""
    active_counts = (
        filter_valid_visits(visits)
        .groupBy("donor_id")
        .agg(
            F.trunc(F.min("visit_date"), "month").alias("cohort_month"),
            F.collect_set(to_month_index("visit_date")).alias("months"),
        )
        .select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", "month")
        .count()
    )
    cohorts = active_counts.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias("giving"),
        F.max(F.max("month")).over(global_calendar_window()).alias("last_month"),
    )
    first_month = to_month_index("cohort_month")
    retained = F.coalesce(
        F.try_element_at("giving", first_month + F.col("month_offset")), F.lit(0)
    )
    return (
        cohorts.withColumn(
            "month_offset",
            F.explode(F.sequence(F.lit(0), F.col("last_month") - first_month)),
        )
        .withColumns(
            {"cohort_size": F.col("giving")[first_month], "retained": retained}
        )
        .withColumn("retention_pct", percent("retained", "cohort_size"))
        .drop("giving", "last_month")
    )
