"""Enrichment of each visit with the donor's visit history.

A donor's rows are ordered by date, then birth year, nulls last. Non-skewed donor IDs need only a single
window. Rows for a skewed ID are first deduplicated by date and birth year, and the duplicates are
restored only after the rows have been redistributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from donorlens.functions.ages import age_at_visit
from donorlens.functions.dates import DAYS_PER_YEAR
from donorlens.functions.numbers import sum_or_zero
from donorlens.operators.donors import (
    filter_dated_visits,
    donor_days,
    donor_status,
    filter_known_donors,
    filter_valid_visits,
)
from donorlens.operators.ordering import with_global_position
from donorlens.operators.skew import (
    deduplicate_with_counts,
    split_and_deduplicate_skewed,
    explode_duplicates,
    split_skewed_keys,
)


def donor_visit_window(visits: DataFrame) -> WindowSpec:
    """Return a window partitioned by donor and ordered chronologically."""
    sort_columns = [
        F.asc_nulls_last(name)
        for name in ("visit_date", "birth_date")
        if name in visits.columns
    ]
    return Window.partitionBy("donor_id").orderBy(*sort_columns)


def _with_history_dates(visits: DataFrame) -> DataFrame:
    donor_window = donor_visit_window(visits)
    unbounded_window = donor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return visits.withColumns(
        {
            "previous_visit_date": F.lag("visit_date").over(donor_window),
            "first_donation": F.min("visit_date").over(unbounded_window),
            "last_donation": F.max("visit_date").over(unbounded_window),
        }
    )


def link_visits(visits: DataFrame) -> DataFrame:
    """Return all rows for known donors with ``previous_visit_date``, ``first_donation`` and ``last_donation``."""
    non_skewed, skewed = split_and_deduplicate_skewed(
        filter_known_donors(visits), "donor_id"
    )
    linked_visits = _with_history_dates(non_skewed)
    if skewed is None:
        return linked_visits
    previous_date = F.when(
        F.col("copy_no") == 0, F.col("previous_visit_date")
    ).otherwise(F.col("visit_date"))
    exploded = explode_duplicates(_with_history_dates(skewed))
    return linked_visits.unionByName(
        exploded.withColumn("previous_visit_date", previous_date).drop("copy_no")
    )


def link_visit_counts(visits: DataFrame) -> DataFrame:
    """Link visits as in ``link_visits``, for count-only analyses. Each row represents ``copies`` visits on its date."""
    non_skewed, skewed = split_skewed_keys(
        filter_known_donors(visits).select("donor_id", "visit_date"), "donor_id"
    )
    weighted = non_skewed.withColumn("copies", F.lit(1).cast("long"))
    return _with_history_dates(
        weighted
        if skewed is None
        else weighted.unionByName(deduplicate_with_counts(skewed))
    )


def get_latest_visits_with_previous(visits: DataFrame) -> DataFrame:
    """Return each donor's latest visit date, the lowest birth year recorded on it and the previous visit date."""
    return donor_days(visits).select(
        "donor_id",
        F.array_max("days").alias("visit_date"),
        F.col("last_birth_date").alias("birth_date"),
        F.try_element_at("days", F.lit(-2)).alias("previous_visit_date"),
        F.get("days", 0).alias("first_donation"),
    )


def days_since_previous() -> Column:
    """Return the number of days from ``previous_visit_date`` to ``visit_date``."""
    return F.datediff("visit_date", "previous_visit_date")


def add_history_columns(linked_visits: DataFrame) -> DataFrame:
    """Derive the history columns for visits that already have ``previous_visit_date`` and ``first_donation``."""
    year = F.year("visit_date")
    previous_year = F.year("previous_visit_date")
    first_year = F.year("first_donation")
    return linked_visits.select(
        "donor_id",
        "visit_date",
        "birth_date",
        first_year.alias("first_year"),
        donor_status(year, first_year).alias("donor_status"),
        "previous_visit_date",
        days_since_previous().alias("days_between_visits"),
        previous_year.alias("previous_visit_year"),
        (year - previous_year).alias("years_between_visits"),
        age_at_visit().alias("age_at_visit"),
    )


def visit_history(visits: DataFrame) -> DataFrame:
    """Return all rows for known donors with donor status, previous visit, gaps and age. Duplicates are kept."""
    return add_history_columns(link_visits(visits))


def repeat_visit_gaps(visits: DataFrame) -> DataFrame:
    """Return the gap in days before each visit except a donor's first. Same-day repeat visits have a gap of 0."""
    return gaps_from_linked_visits(
        link_visits(filter_valid_visits(visits).select("donor_id", "visit_date"))
    )


def gaps_from_linked_visits(linked_visits: DataFrame) -> DataFrame:
    """Compute ``repeat_visit_gaps`` from the output of ``link_visits``."""
    return (
        filter_dated_visits(linked_visits)
        .filter(F.col("previous_visit_date").isNotNull())
        .select(
            "donor_id",
            "visit_date",
            "previous_visit_date",
            days_since_previous().alias("days_between_visits"),
        )
    )


def _is_after_first_year() -> Column:
    return F.year("visit_date") > F.year("first_donation")


def returning_visits(visits: DataFrame) -> DataFrame:
    """Return visits after each donor's first calendar year, with the time since the previous visit."""
    return returns_from_linked_visits(link_visits(filter_valid_visits(visits)))


def returns_from_linked_visits(linked_visits: DataFrame) -> DataFrame:
    """Compute ``returning_visits`` from the output of ``link_visits``."""
    gap_years = days_since_previous() / DAYS_PER_YEAR
    return (
        linked_visits.filter(_is_after_first_year())
        .select("donor_id", "visit_date", "birth_date", "previous_visit_date")
        .withColumns(
            {
                "years_since_previous": gap_years,
                "within_1_year": gap_years <= 1,
                "within_2_years": gap_years <= 2,
            }
        )
    )


def count_visits_within(years: int) -> Column:
    """Count the visits in a ``link_visit_counts`` row that fall within ``years`` years of the previous visit.

    Among same-day duplicates, only the first can exceed the horizon or have no previous visit.
    """
    is_within_horizon = F.coalesce(
        days_since_previous() <= DAYS_PER_YEAR * years, F.lit(False)
    )
    return F.col("copies") - (~is_within_horizon).cast("long")


def return_rate(visits: DataFrame, horizons: Sequence[int] = (1, 2)) -> DataFrame:
    """Compute returning visits per donor within each horizon (years since the previous visit). The rate can exceed 1."""

    def aggregate_horizon(years: int) -> Column:
        return_visits = sum_or_zero(
            count_visits_within(years), where=_is_after_first_year()
        )
        return F.struct(
            F.lit(years).alias("horizon_years"), return_visits.alias("return_visits")
        )

    linked_visits = link_visit_counts(visits)
    horizon_totals = F.array([aggregate_horizon(years) for years in horizons])
    return (
        linked_visits.withColumn(
            "is_first_row", F.row_number().over(donor_visit_window(linked_visits)) == 1
        )
        .agg(
            horizon_totals.alias("horizons"), F.count_if("is_first_row").alias("donors")
        )
        .select(F.inline("horizons"), "donors")
        .withColumn("rate", F.try_divide("return_visits", "donors"))
    )


def sorted_visit_log(visits: DataFrame, tie_break: Column) -> DataFrame:
    """Add a global ``position`` to each row, ordered by donor, visit date descending, then birth year, nulls last.

    ``tie_break`` distributes a large group of identical rows across several tasks. It must be
    deterministic across task retries, such as the row's index within its file.
    """
    sort_columns = [
        F.asc_nulls_last("donor_id"),
        F.desc_nulls_last("visit_date"),
        F.asc_nulls_last("birth_date"),
    ]
    numbered = with_global_position(
        visits.withColumn("tie_break", tie_break), [*sort_columns, "tie_break"]
    )
    return numbered.select("position", *visits.columns)
