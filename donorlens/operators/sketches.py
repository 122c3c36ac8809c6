"""Approximate aggregations using bounded-size sketches, for queries that do not need exact results."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.dates import month_start
from donorlens.functions.numbers import percent
from donorlens.operators.donors import (
    filter_known_donors,
    filter_valid_visits,
    visit_year,
)
from donorlens.operators.ordering import global_calendar_window
from donorlens.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8%.
HLL_LG_REGISTERS = 14
# 2^16 retained hashes give a standard error of 0.4% on the yearly distinct donor count.
THETA_LG_ENTRIES = 16
# A percentage estimated from this many donors has a standard error of at most 0.5 percentage points.
DONOR_SAMPLE_SIZE = 10_000
_NUM_MERGE_GROUPS = 256


def _merge_group_id() -> Column:
    """Return a group ID for merging per-partition sketches in two stages, which keeps each merge small."""
    return F.spark_partition_id() % _NUM_MERGE_GROUPS


def build_monthly_donor_sketches(visits: DataFrame) -> DataFrame:
    """Return the exact visit count and a HyperLogLog sketch of donor IDs for each month."""
    return (
        filter_valid_visits(visits)
        .withColumns(
            {"month_start": month_start("visit_date"), "group": _merge_group_id()}
        )
        .groupBy("month_start", "group")
        .agg(
            F.count("*").alias("visits"),
            F.hll_sketch_agg("donor_id", HLL_LG_REGISTERS).alias("sketch"),
        )
        .groupBy("month_start")
        .agg(F.sum("visits").alias("visits"), F.hll_union_agg("sketch").alias("sketch"))
    )


def active_donors_from_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up visits and estimated distinct donors by month, by year and overall, without reading the visit log."""
    month = F.col("month_start").cast("string")
    periods = F.array(
        F.left(month, F.length(month) - 3),
        F.left(month, F.length(month) - 6),
        F.lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("visits").alias("visits"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("donors"),
        )
    )


def _estimate_cohort_sizes(donor_years: DataFrame) -> DataFrame:
    return (
        donor_years.withColumn("group", _merge_group_id())
        .groupBy("year", "group")
        .agg(F.theta_sketch_agg("donor", THETA_LG_ENTRIES).alias("sketch"))
        .groupBy("year")
        .agg(
            F.theta_sketch_estimate(
                F.theta_union_agg("sketch", THETA_LG_ENTRIES)
            ).alias("cohort_size")
        )
    )


def build_yearly_donor_sketches(
    visits: DataFrame, sample_size: int = DONOR_SAMPLE_SIZE
) -> DataFrame:
    """Return each year's estimated ``cohort_size`` and the active years of a bottom-k hash ``sample`` of its donors.

    Sampling is stratified by cohort, so small cohorts are estimated as accurately as large ones. A hash
    threshold derived from the cohort size prefilters the donors, so only sample candidates are shuffled.
    """
    donor_years = filter_valid_visits(visits).select(
        F.xxhash64("donor_id").alias("donor"), visit_year()
    )
    cohort_sizes = materialize(_estimate_cohort_sizes(donor_years))
    is_candidate = F.col("donor") / 2.0**64 + 0.5 <= (2 * sample_size + 20) / F.col(
        "cohort_size"
    )
    sampled = materialize(
        donor_years.join(F.broadcast(cohort_sizes), "year")
        .filter(is_candidate)
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("year").orderBy("donor"))
        )
        .filter(F.col("rank") <= sample_size)
    )
    active_years = F.collect_set("year").alias("years")
    histories = (
        donor_years.join(sampled, "donor", "left_semi")
        .groupBy("donor")
        .agg(active_years)
    )
    return (
        sampled.join(histories, "donor")
        .groupBy("year", "cohort_size")
        .agg(F.collect_list("years").alias("sample"))
    )


def estimate_retention(yearly_sketches: DataFrame) -> DataFrame:
    """Estimate the share of each year's donors who donated in each later year, without reading the visit log."""
    later_years = F.collect_list("year").over(
        global_calendar_window().orderBy(F.desc("year"))
    )
    retained = F.size(
        F.filter("sample", lambda years: F.array_contains(years, F.col("later_year")))
    )
    return (
        yearly_sketches.withColumn("later_years", later_years)
        .withColumn("later_year", F.explode("later_years"))
        .select(
            F.col("year").alias("cohort_year"),
            (F.col("later_year") - F.col("year")).alias("year_offset"),
            "cohort_size",
            percent(retained, F.size("sample")).alias("retention_pct"),
        )
    )


def find_heavy_hitter_donor_ids(
    visits: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return every donor ID with at least ``min_share`` of the rows, and none with less than half that share.

    Uses a single pass with a frequent-items sketch and no shuffle by donor. The sketch is sized to keep
    the error below a tenth of ``min_share``, and the cutoff is the midpoint of the two bounds.
    """
    max_items_tracked = F.lit(math.ceil(40 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    sketch = (
        filter_known_donors(visits)
        .withColumn("group", _merge_group_id())
        .groupBy("group")
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col("donor_id"), max_items_tracked
            ).alias("sketch"),
        )
        # Group by a constant so that empty input, which has no sketches to combine, produces no rows.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("rows").alias("total_rows"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
        )
    )
    return (
        sketch.select(
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
            "total_rows",
        )
        .toDF("donor_id", "estimated_rows", "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
    )
