"""Donor return rates and time to return. A return is a visit on a later date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.dates import DAYS_PER_YEAR
from donorlens.functions.numbers import percent
from donorlens.operators.donors import donor_days, max_visit_date, visit_year


def _get_first_returns(visits: DataFrame) -> DataFrame:
    """Compute each donor's ``first_day`` and ``days_to_return``, which is null if they have not returned."""
    first_day = F.get("days", 0)
    second_day = F.get("days", 1)
    return donor_days(visits).select(
        first_day.alias("first_day"),
        F.datediff(second_day, first_day).alias("days_to_return"),
    )


def first_return_rate(
    visits: DataFrame, horizons: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Compute the percentage of all donors who return within each horizon, in years since their first donation."""

    def count_returns_within(years: int) -> Column:
        returned = F.count_if(F.col("days_to_return") <= DAYS_PER_YEAR * years)
        return F.struct(
            F.lit(years).alias("horizon_years"),
            F.count("*").alias("donors"),
            returned.alias("returned"),
        )

    return (
        _get_first_returns(visits)
        .agg(
            F.array([count_returns_within(years) for years in horizons]).alias(
                "horizons"
            )
        )
        .select(F.inline("horizons"))
        .withColumn("return_pct", percent("returned", "donors"))
    )


def compute_return_survival_curve(visits: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier probability of not having returned after ``wait_days``, by first donation year.

    Donors who have not returned are right-censored at the latest date in the visit log.
    """
    duration = F.coalesce(
        "days_to_return", F.datediff(max_visit_date(visits), "first_day")
    )
    duration_counts = (
        _get_first_returns(visits)
        .withColumns({"first_year": F.year("first_day"), "wait_days": duration})
        .groupBy("first_year", "wait_days")
        .agg(F.count("*").alias("donors"), F.count("days_to_return").alias("returned"))
    )
    cohort_window = Window.partitionBy("first_year")
    at_risk = F.sum("donors").over(cohort_window.orderBy(F.desc("wait_days")))
    conditional_survival = 1 - F.col("returned") / F.col("at_risk")
    return (
        duration_counts.select(
            "first_year", "wait_days", at_risk.alias("at_risk"), "returned"
        )
        .filter(F.col("returned") > 0)
        .withColumn(
            "still_away",
            F.product(conditional_survival).over(cohort_window.orderBy("wait_days")),
        )
    )


def compute_gap_quantiles(
    visits: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute quantiles of the gaps between a donor's consecutive visit dates, by the year each gap ended.

    Gaps are whole days, so a histogram is as compact as a quantile sketch and gives exact results.
    """
    gap_days = F.datediff("visit_date", F.get("days", F.col("index") - 1))
    histogram = (
        donor_days(visits)
        .select("days", F.posexplode("days").alias("index", "visit_date"))
        .filter(F.col("index") > 0)
        .groupBy(visit_year(), gap_days.alias("gap_days"))
        .count()
    )
    year_window = Window.partitionBy("year")
    return (
        histogram.withColumn("gaps", F.sum("count").over(year_window))
        .withColumn("no_longer", F.sum("count").over(year_window.orderBy("gap_days")))
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .filter(F.col("no_longer") * 100 >= F.col("gaps") * F.col("percentile"))
        .groupBy("year", "percentile", "gaps")
        .agg(F.min("gap_days").alias("gap_days"))
    )
