"""National trends from the published daily counts.

The state tables contain both detail and total rows, so summing all rows double-counts. National figures
use only the total rows; the two row types are never substituted for each other.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions.dates import in_years, month_label, month_start
from donorlens.functions.messages import format_daily_update
from donorlens.functions.numbers import lenient_number, sum_or_zero
from donorlens.operators.ordering import global_calendar_window

TOTAL_LABEL = "ALL"


def is_total_row(total_label: str = TOTAL_LABEL) -> Column:
    """Return a null-safe predicate for total rows. A row with a null state is a detail row."""
    return F.col("state").eqNullSafe(total_label)


def filter_national_rows(
    state_df: DataFrame, total_label: str = TOTAL_LABEL
) -> DataFrame:
    """Return total rows with a non-null date. A date can have several, which sum to the national figure."""
    return state_df.filter(is_total_row(total_label) & F.col("date").isNotNull())


def sum_national_by_day(
    donations_df: DataFrame, total_label: str = TOTAL_LABEL
) -> DataFrame:
    """Sum national ``donations`` by date."""
    return (
        filter_national_rows(donations_df, total_label)
        .groupBy("date")
        .agg(sum_or_zero("daily").alias("donations"))
    )


def daily_digest(
    donations_df: DataFrame, today: date, total_label: str = TOTAL_LABEL
) -> DataFrame:
    """Return one row with donation totals for the latest reported day and current year, plus the message to post."""
    stats_df = sum_national_by_day(donations_df, total_label).agg(
        F.max("date").alias("latest_date"),
        F.coalesce(F.max_by("donations", "date"), F.lit(0)).alias("latest_count"),
        F.lit(today.year).alias("year"),
        sum_or_zero("donations", where=F.year("date") == today.year).alias(
            "year_total"
        ),
    )
    message = format_daily_update(
        stats_df.latest_date, stats_df.latest_count, stats_df.year, stats_df.year_total
    )
    return stats_df.withColumn("message", message)


def new_donors_by_year(
    new_donors_df: DataFrame,
    first_year: int,
    last_year: int,
    total_label: str = TOTAL_LABEL,
) -> DataFrame:
    """Sum national new donors by year, ignoring non-numeric counts.

    ``data_as_of`` is the latest reported date across all years, so the year filter is applied after aggregation.
    """
    return (
        filter_national_rows(new_donors_df, total_label)
        .groupBy(F.year("date").alias("year"))
        .agg(
            sum_or_zero(lenient_number(F.col("total"))).alias("new_donors"),
            F.max("date").alias("data_as_of"),
        )
        .withColumn("data_as_of", F.max("data_as_of").over(global_calendar_window()))
        .filter(F.col("year").between(first_year, last_year))
    )


def sum_national_by_month(
    donations_df: DataFrame,
    first_year: int,
    last_year: int,
    total_label: str = TOTAL_LABEL,
) -> DataFrame:
    """Compute national ``total_donations`` by ``month_start``. Months without total rows are omitted."""
    return (
        filter_national_rows(donations_df, total_label)
        .filter(in_years("date", first_year, last_year))
        .groupBy(month_start("date").alias("month_start"))
        .agg(sum_or_zero("daily").alias("total_donations"))
    )


def monthly_trend(
    donations_df: DataFrame,
    first_year: int,
    last_year: int,
    total_label: str = TOTAL_LABEL,
) -> DataFrame:
    """Return the national monthly series with chart labels and a flag for the latest month."""
    return sum_national_by_month(
        donations_df, first_year, last_year, total_label
    ).select(
        "month_start",
        month_label("month_start").alias("month_label"),
        "total_donations",
        (
            F.col("month_start") == F.max("month_start").over(global_calendar_window())
        ).alias("is_latest"),
    )


def monthly_by_year(
    donations_df: DataFrame,
    first_year: int,
    last_year: int,
    total_label: str = TOTAL_LABEL,
) -> DataFrame:
    """Return the national monthly series keyed by year and month number for year-over-year comparison."""
    return sum_national_by_month(
        donations_df, first_year, last_year, total_label
    ).select(
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        F.monthname("month_start").alias("month_name"),
        "total_donations",
    )
