"""Change detection between two full snapshots of the visit log.

Snapshots are unioned and aggregated rather than joined, so duplicate rows and skewed keys are
partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions.numbers import sum_or_zero
from donorlens.operators.combine import union_by_name
from donorlens.operators.donors import filter_valid_visits, visit_year
from donorlens.operators.patterns import has_visit_kind, build_visit_kind_patterns


def _union_snapshots(earlier: DataFrame, current: DataFrame) -> DataFrame:
    return union_by_name(
        [
            earlier.withColumn("is_current", F.lit(False)),
            current.withColumn("is_current", F.lit(True)),
        ]
    )


def snapshot_totals(visits: DataFrame) -> DataFrame:
    """Compute a snapshot's control totals per year, with undated rows under year -1."""
    return visits.groupBy(
        F.coalesce(F.year("visit_date"), F.lit(-1)).alias("year")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("donor_id").alias("donors"),
        sum_or_zero("birth_date").alias("birth_year_sum"),
    )


def diff_snapshots(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ between snapshots. An update appears as a removal and an addition."""
    earlier_count = F.col("earlier_copies")
    current_count = F.col("current_copies")
    return (
        _union_snapshots(earlier, current)
        .groupBy(current.columns)
        .agg(
            F.count_if(~F.col("is_current")).alias("earlier_copies"),
            F.count_if("is_current").alias("current_copies"),
        )
        .filter(earlier_count != current_count)
        .withColumn(
            "change",
            F.when(current_count > earlier_count, "added").otherwise("removed"),
        )
    )


def merge_action() -> Column:
    """Return the merge action that turns ``old_count`` into ``new_count``. A null count means the row is absent."""
    old_count = F.col("old_count")
    new_count = F.col("new_count")
    return (
        F.when(old_count.isNull(), "inserted")
        .when(new_count.isNull(), "deleted")
        .when(old_count != new_count, "updated")
        .otherwise("unchanged")
    )


def donor_year_changes(stored: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the changes that sync a stored ``donor_years`` table with the log. A null count marks a delete."""
    counts = union_by_name(
        [
            stored,
            filter_valid_visits(visits).select(
                "donor_id", visit_year(), F.lit(1).alias("visit")
            ),
        ]
    )
    return (
        counts.groupBy("donor_id", "year")
        .agg(
            F.sum("donation_count").alias("old_count"),
            F.sum("visit").alias("donation_count"),
        )
        .filter(~F.col("old_count").eqNullSafe(F.col("donation_count")))
        .drop("old_count")
    )


def donor_count_restatement(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Count new and returning donors per year in both snapshots, plus donors gained, lost or reclassified."""
    patterns = build_visit_kind_patterns(
        _union_snapshots(earlier, current), F.col("is_current").cast("int")
    )

    def get_active_years(snapshot: int) -> Column:
        return F.map_keys(
            F.map_filter(
                "by_year", lambda _, snapshots: has_visit_kind(snapshots, snapshot)
            )
        )

    def is_new(years_col: str) -> Column:
        """Return true if the donor is new in the year, false if returning and null if absent."""
        return F.when(
            F.array_contains(years_col, F.col("year")),
            F.col("year") == F.array_min(years_col),
        )

    is_new_before = is_new("years_before")
    is_new_after = is_new("years_after")
    conditions = {
        "new_before": is_new_before,
        "returning_before": ~is_new_before,
        "new_after": is_new_after,
        "returning_after": ~is_new_after,
        "gained": is_new_before.isNull(),
        "lost": is_new_after.isNull(),
        "reclassified": is_new_before != is_new_after,
    }
    return (
        patterns.table.withColumns(
            {"years_before": get_active_years(0), "years_after": get_active_years(1)}
        )
        .withColumn("year", F.explode(F.map_keys("by_year")))
        .groupBy("year")
        .agg(
            *[
                sum_or_zero("donors", where=condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
