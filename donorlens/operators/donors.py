"""Visit log aggregations at donor and donor-year grain, and the counts derived from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_known_donors(visits: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``donor_id``."""
    return visits.filter(F.col("donor_id").isNotNull())


def filter_dated_visits(visits: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``visit_date``."""
    return visits.filter(F.col("visit_date").isNotNull())


def filter_valid_visits(visits: DataFrame) -> DataFrame:
    """Keep rows with both a ``donor_id`` and a ``visit_date``."""
    return filter_dated_visits(filter_known_donors(visits))


def visit_year() -> Column:
    """Return the visit's calendar ``year``."""
    return F.year("visit_date").alias("year")


def donor_status(year: Column, first_year: Column) -> Column:
    """Return ``New`` throughout the donor's first calendar year and ``Returning`` otherwise."""
    return F.when(year == first_year, "New").otherwise("Returning")


def max_visit_date(visits: DataFrame) -> Column:
    """Return the latest visit date across all known donors as a scalar subquery."""
    return filter_known_donors(visits).agg(F.max("visit_date")).scalar()


def donor_calendars(visits: DataFrame) -> DataFrame:
    """Return one row per known donor with their sorted visit ``days`` and ``last_birth_date``.

    Dates are deduplicated, so the array size is bounded by the date range. If the last visit date has
    several birth years, the lowest is used.
    """
    sort_key = F.struct("visit_date", -F.col("birth_date").cast("long"))
    return (
        filter_known_donors(visits)
        .groupBy("donor_id")
        .agg(
            F.sort_array(F.collect_set("visit_date")).alias("days"),
            F.max_by("birth_date", sort_key).alias("last_birth_date"),
        )
    )


def donor_days(visits: DataFrame) -> DataFrame:
    """Return ``donor_calendars`` for donors with at least one dated visit."""
    return donor_calendars(visits).filter(F.size("days") > 0)


def get_last_visits(visits: DataFrame) -> DataFrame:
    """Return each donor's latest dated visit, breaking ties by lowest birth year.

    The date and birth year are packed into a single long to avoid sort-based or object hash aggregation.
    """
    inverted_birth_year = F.coalesce(2**31 - F.col("birth_date").cast("long"), F.lit(0))
    packed_key = (
        F.shiftleft(F.unix_date("visit_date").cast("long"), 33) + inverted_birth_year
    )
    return (
        filter_valid_visits(visits)
        .groupBy("donor_id")
        .agg(
            F.max("visit_date").alias("visit_date"),
            F.max_by("birth_date", packed_key).alias("birth_date"),
        )
    )


def donor_years(visits: DataFrame) -> DataFrame:
    """Compute ``donation_count`` per donor and year. Duplicate rows count as separate visits."""
    return (
        filter_valid_visits(visits)
        .groupBy("donor_id", visit_year())
        .agg(F.count("*").alias("donation_count"))
    )


def activity_span(visits: DataFrame) -> DataFrame:
    """Return each donor's first and last donation dates and the difference between their calendar years."""
    first_date = F.min("visit_date")
    last_date = F.max("visit_date")
    return (
        filter_known_donors(visits)
        .groupBy("donor_id")
        .agg(
            first_date.alias("first_donation"),
            last_date.alias("last_donation"),
            F.year(first_date).alias("first_year"),
            F.year(last_date).alias("last_year"),
            (F.year(last_date) - F.year(first_date)).alias("years_active"),
        )
    )


def donor_profiles(visits: DataFrame) -> DataFrame:
    """Return each donor's first and last donation dates, visit count and latest recorded birth year.

    Supports both batch and streaming input.
    """
    birth_year_record = F.when(
        F.col("birth_date").isNotNull(), F.struct("visit_date", "birth_date")
    )
    return (
        filter_valid_visits(visits)
        .groupBy("donor_id")
        .agg(
            F.min("visit_date").alias("first_donation"),
            F.max("visit_date").alias("last_donation"),
            F.count("*").alias("visits"),
            F.max(birth_year_record)["birth_date"].alias("birth_year"),
        )
    )


def first_time_donors(visits: DataFrame) -> DataFrame:
    """Count first-time donors per year."""
    return (
        activity_span(filter_valid_visits(visits))
        .groupBy(F.col("first_year").alias("year"))
        .agg(F.count("*").alias("donors"))
    )


def active_donors_by_year(visits: DataFrame) -> DataFrame:
    """Return the exact distinct donor count for each year with a visit."""
    return (
        filter_dated_visits(visits)
        .groupBy(visit_year())
        .agg(F.count_distinct("donor_id").alias("donors"))
    )


def visit_days_per_donor(visits: DataFrame) -> DataFrame:
    """Count distinct visit dates per donor. Donors with no dated visits get 0."""
    return donor_calendars(visits).select(
        "donor_id", F.size("days").cast("long").alias("visit_days")
    )


def frequent_donors(visits: DataFrame, min_visits: int = 6) -> DataFrame:
    """Return the donor-years with at least ``min_visits`` visits."""
    return donor_years(visits).filter(F.col("donation_count") >= min_visits)


def preview(df: DataFrame, key_columns: list[str], limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows ordered by a unique key, with row numbers. Each task keeps only its top N."""
    position = F.row_number().over(Window.orderBy(*key_columns))
    return df.orderBy(*key_columns).limit(limit).select(position.alias("position"), "*")


def top_donors_by_year(visits: DataFrame, limit: int = 10) -> DataFrame:
    """Return each year's top donors by visit count and their share of its visits, breaking ties by lowest ID.

    Spark applies the limit within each task before shuffling by year, so no task processes an entire year.
    """
    rank_window = Window.partitionBy("year").orderBy(
        F.desc("donation_count"), "donor_id"
    )
    top_donors = (
        donor_years(visits)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= limit)
    )
    year_totals = filter_valid_visits(visits).groupBy(visit_year()).count()
    share = F.col("donation_count") / F.col("count") * 100
    return top_donors.join(year_totals, "year").select(
        "year", "position", "donor_id", "donation_count", share.alias("share_pct")
    )
