"""Data quality checks for the published daily counts: profiling, reconciliation, gaps and outliers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions.dates import month_start
from donorlens.functions.numbers import lenient_number, percent, sum_or_zero
from donorlens.operators.combine import with_pushdown_barrier, union_by_name
from donorlens.operators.donors import activity_span, filter_valid_visits
from donorlens.operators.places import (
    pack_daily_sums_by_month,
    get_reporting_streaks,
    explode_packed_months,
)
from donorlens.operators.trends import (
    TOTAL_LABEL,
    is_total_row,
    sum_national_by_day,
    filter_national_rows,
)
from donorlens.sources.schemas import require_columns


def _profile_table(table_name: str, df: DataFrame, count_distinct: bool) -> DataFrame:
    def profile_column(position: int, column: str, data_type: str) -> Column:
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            *(
                [F.count_distinct(column).alias("distinct_count")]
                if count_distinct
                else []
            ),
        )

    column_profiles = [
        profile_column(position, *field)
        for position, field in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(column_profiles).alias("columns")).select(F.inline("columns"))


def profile_tables(
    tables: Mapping[str, DataFrame], count_distinct: bool = True
) -> DataFrame:
    """Profile each column's type, row count, null count and optional distinct count, in one scan per table."""
    return union_by_name(
        _profile_table(table_name, df, count_distinct)
        for table_name, df in tables.items()
    )


def distinct_values(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Count rows per distinct value of ``column``. Nulls and spelling variants are counted separately."""
    require_columns(df, table_name, column)
    return (
        df.groupBy(F.col(column).alias("value"))
        .agg(F.count("*").alias("row_count"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "value",
            "row_count",
        )
    )


def get_distinct_locations(daily_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct states or hospitals in each daily table."""
    return union_by_name(
        distinct_values(df, table_name, df.columns[1])
        for table_name, df in daily_tables.items()
    )


def reconcile_totals(
    donations_state: DataFrame, total_label: str = TOTAL_LABEL
) -> DataFrame:
    """Compare the published total with the sum of the detail rows for each date."""
    is_total = is_total_row(total_label)
    reported_total = sum_or_zero("daily", where=is_total)
    detail_total = sum_or_zero("daily", where=~is_total)
    return (
        donations_state.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            reported_total.alias("reported_total"),
            detail_total.alias("detail_total"),
            (reported_total - detail_total).alias("difference"),
            (reported_total == detail_total).alias("is_match"),
            F.bool_or(is_total).alias("has_total_row"),
        )
    )


def reconcile_facility_totals(
    donations_state: DataFrame,
    donations_facility: DataFrame,
    total_label: str = TOTAL_LABEL,
) -> DataFrame:
    """Compare the national total with the sum across hospitals for each date in either table."""
    national_totals = sum_national_by_day(
        donations_state, total_label
    ).withColumnRenamed("donations", "national_total")
    facility_totals = (
        explode_packed_months(pack_daily_sums_by_month(donations_facility, "hospital"))
        .groupBy("date")
        .agg(
            F.sum("donations").alias("facility_total"),
            F.count("hospital").alias("hospitals"),
        )
    )
    difference = F.col("national_total") - F.col("facility_total")
    return (
        national_totals.join(facility_totals, "date", "full")
        .fillna({"hospitals": 0})
        .withColumns({"difference": difference, "is_match": difference.eqNullSafe(0)})
    )


def compute_visit_log_coverage(
    visits: DataFrame,
    donations_state: DataFrame,
    newdonors_state: DataFrame,
    total_label: str = TOTAL_LABEL,
) -> DataFrame:
    """Compare monthly donation and new donor counts in the visit log with the published national counts."""
    sources = [
        visits.select(
            F.col("visit_date").alias("date"), F.lit(1).alias("logged_visits")
        ),
        activity_span(filter_valid_visits(visits)).select(
            F.col("first_donation").alias("date"), F.lit(1).alias("logged_new_donors")
        ),
        filter_national_rows(donations_state, total_label).select(
            "date", F.col("daily").alias("published_donations")
        ),
        filter_national_rows(newdonors_state, total_label).select(
            "date", lenient_number(F.col("total")).alias("published_new_donors")
        ),
    ]
    counts = union_by_name(sources).filter(F.col("date").isNotNull())
    return (
        counts.groupBy(month_start("date").alias("month_start"))
        .agg(*[sum_or_zero(measure).alias(measure) for measure in counts.columns[1:]])
        .withColumn("coverage_pct", percent("logged_visits", "published_donations"))
    )


def find_reporting_gaps(donations_facility: DataFrame) -> DataFrame:
    """Find missing date ranges between each hospital's reports. A count of 0 is reported; null is missing."""
    streaks = get_reporting_streaks(donations_facility.dropna(), "hospital")
    return (
        streaks.withColumn("next_starts", F.slice("starts", 2, F.size("starts")))
        .select(
            "hospital",
            F.inline(F.arrays_zip("stops", "next_starts")).alias("stop", "next_start"),
        )
        .filter(F.col("next_start").isNotNull())
        .select(
            "hospital",
            F.date_from_unix_date("stop").alias("gap_start"),
            F.date_from_unix_date(F.col("next_start") - 1).alias("gap_end"),
            (F.col("next_start") - F.col("stop")).alias("missing_days"),
        )
    )


def _median(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1)) / 2
        + F.get(sorted_values, F.shiftright(size, 1)) / 2
    )


def daily_outliers(
    donations_facility: DataFrame, mad_threshold: float = 6
) -> DataFrame:
    """Find daily totals more than ``mad_threshold`` median absolute deviations from the hospital's yearly median.

    Both medians are exact. Each hospital-year is collected into an array of at most 366 daily totals.
    """
    abs_deviations = F.transform("counts", lambda count: F.abs(count - F.col("usual")))
    yearly_stats = (
        pack_daily_sums_by_month(donations_facility.dropna(), "hospital")
        .groupBy("hospital", F.year("month_start"))
        .agg(F.collect_list(F.struct("month_start", "day_sums")).alias("months"))
        .withColumn(
            "counts", F.sort_array(F.array_compact(F.flatten("months.day_sums")))
        )
        .withColumn("usual", _median(F.col("counts")))
        .withColumn("distances", F.sort_array(abs_deviations))
        .withColumn("spread", _median(F.col("distances")))
    )
    months = with_pushdown_barrier(yearly_stats, "usual", "spread").select(
        "hospital", "usual", "spread", F.inline("months")
    )
    max_deviation = F.when(F.col("spread") > 0, F.col("spread") * mad_threshold)
    return (
        explode_packed_months(months)
        .filter(F.abs(F.col("donations") - F.col("usual")) > max_deviation)
        .select("hospital", "date", "donations", "usual", "spread")
    )
