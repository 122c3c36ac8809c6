"""Donation aggregates by state and hospital. Location names are matched exactly and may have high cardinality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.dates import in_years, to_month_index, month_start
from donorlens.functions.numbers import (
    bit_mask,
    lenient_number,
    percent,
    format_share_label,
    sum_preceding,
    sum_or_zero,
)
from donorlens.operators.combine import union_by_name
from donorlens.operators.ordering import with_global_position
from donorlens.operators.trends import TOTAL_LABEL


def filter_valid_place_rows(daily_table: DataFrame, location_col: str) -> DataFrame:
    """Keep rows with a non-null date and location."""
    return daily_table.filter(
        F.col("date").isNotNull() & F.col(location_col).isNotNull()
    )


def pack_daily_sums_by_month(donations: DataFrame, location_col: str) -> DataFrame:
    """Pack daily totals into a 31-element ``day_sums`` array per location and month, with null for missing days.

    One row per month shuffles far less data than one row per day, which repeats the location name each time.
    """
    dated_rows = (
        donations.filter(F.col("date").isNotNull())
        .fillna({"daily": 0})
        .withColumn("day", F.day("date"))
    )
    day_sums = F.array(
        [F.sum(F.when(F.col("day") == day, F.col("daily"))) for day in range(1, 32)]
    )
    return dated_rows.groupBy(
        location_col, month_start("date").alias("month_start")
    ).agg(day_sums.alias("day_sums"))


def explode_packed_months(packed_months: DataFrame) -> DataFrame:
    """Explode ``pack_daily_sums_by_month`` output into one row per reported ``date``, with its ``donations``."""
    return (
        packed_months.select("*", F.posexplode("day_sums").alias("index", "donations"))
        .filter(F.col("donations").isNotNull())
        .withColumn("date", F.date_add("month_start", "index"))
        .drop("month_start", "day_sums", "index")
    )


def get_reporting_streaks(donations: DataFrame, location_col: str) -> DataFrame:
    """Return each location's ``total`` and its streaks of consecutive reported days, in date order.

    ``starts`` (inclusive) and ``stops`` (exclusive) hold the streak boundaries as days since the Unix epoch.
    Days are shuffled as 64-day bitmaps, and only the boundaries are collected per location.
    """
    epoch_day = F.unix_date("date")
    offset = F.col("offset")
    bitmaps = (
        filter_valid_place_rows(donations, location_col)
        .groupBy(location_col, (epoch_day - F.pmod(epoch_day, 64)).alias("first_day"))
        .agg(
            F.bit_or(bit_mask(F.pmod(epoch_day, 64))).alias("reported"),
            sum_or_zero("daily").alias("total"),
        )
    )

    def get_reported_bit(bit_index: Column) -> Column:
        return F.when(
            bit_index.between(0, 63), F.getbit("reported", bit_index)
        ).otherwise(0)

    def collect_boundaries(step: int) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("step") == step, F.col("first_day") + offset))
        )

    # A streak that crosses into the next bitmap emits a stop and a start on the same day; array_except removes both.
    return (
        bitmaps.withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(64))))
        .withColumn("step", get_reported_bit(offset) - get_reported_bit(offset - 1))
        .filter((F.col("step") != 0) | (offset == 0))
        .groupBy(location_col)
        .agg(
            sum_or_zero("total", where=offset == 0).alias("total"),
            F.array_except(collect_boundaries(1), collect_boundaries(-1)).alias(
                "starts"
            ),
            F.array_except(collect_boundaries(-1), collect_boundaries(1)).alias(
                "stops"
            ),
        )
    )


def sum_donations_by_location_year(
    donations: DataFrame, location_col: str
) -> DataFrame:
    """Sum ``donations`` by location and ``year``."""
    return (
        filter_valid_place_rows(donations, location_col)
        .groupBy(location_col, F.year("date").alias("year"))
        .agg(sum_or_zero("daily").alias("donations"))
    )


def state_months(donations_state: DataFrame) -> DataFrame:
    """Sum donations by state and month, with the source row count and latest date.

    Supports batch and streaming input. National total rows are aggregated like any other state.
    """
    return (
        filter_valid_place_rows(donations_state, "state")
        .groupBy("state", month_start("date").alias("month_start"))
        .agg(
            sum_or_zero("daily").alias("total_donations"),
            F.count("*").alias("row_count"),
            F.max("date").alias("data_as_of"),
        )
    )


def state_years(
    donations_state: DataFrame,
    first_year: int,
    last_year: int,
    total_label: str = TOTAL_LABEL,
) -> DataFrame:
    """Sum ``donations`` by state and year within the given range, excluding national total rows."""
    predicate = in_years("date", first_year, last_year) & (
        F.col("state") != total_label
    )
    return sum_donations_by_location_year(donations_state.filter(predicate), "state")


def pivot_state_years(
    yearly_totals: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Pivot ``state_years`` output into one zero-filled column per year (e.g. ``y2019``), plus a ``total``."""
    years = range(first_year, last_year + 1)
    return yearly_totals.groupBy("state").agg(
        *[
            sum_or_zero("donations", where=F.col("year") == year).alias(f"y{year}")
            for year in years
        ],
        F.sum("donations").alias("total"),
    )


def state_contribution(
    yearly_totals: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Pivot ``state_years`` output, adding each state's share of the grand total and position by ascending total."""
    pivoted = pivot_state_years(yearly_totals, first_year, last_year)
    ranked = with_global_position(pivoted, ["total", "state"])
    grand_total = ranked.agg(F.sum("total")).scalar()
    return ranked.withColumn("share_pct", percent("total", grand_total)).select(
        *pivoted.columns,
        "share_pct",
        format_share_label("total", "share_pct").alias("label"),
        "position",
    )


def compute_facility_contribution(donations_facility: DataFrame) -> DataFrame:
    """Return each hospital's yearly donations, with its share and rank in that year. Ties share a rank.

    The window ranks distinct totals rather than hospitals. Reaching d distinct totals takes about
    d^2/2 donations, so its input stays small regardless of the number of hospitals.
    """
    hospital_totals = sum_donations_by_location_year(donations_facility, "hospital")
    year_window = Window.partitionBy("year")
    year_total = F.sum(F.col("donations") * F.col("count")).over(year_window)
    num_higher = sum_preceding("count", year_window.orderBy(F.desc("donations")))
    ranks = (
        hospital_totals.groupBy("year", "donations")
        .count()
        .withColumns(
            {
                "share_pct": percent("donations", year_total),
                "year_rank": (num_higher + 1).cast("int"),
            }
        )
    )
    return hospital_totals.join(ranks, ["year", "donations"]).select(
        *hospital_totals.columns, "share_pct", "year_rank"
    )


def compute_state_year_over_year(donations_state: DataFrame) -> DataFrame:
    """Compare each state's monthly donations with the same month of the prior year, if it was reported."""
    prior_year_window = (
        Window.partitionBy("state")
        .orderBy(to_month_index("month_start"))
        .rangeBetween(-12, -12)
    )
    return (
        state_months(donations_state)
        .select("state", "month_start", F.col("total_donations").alias("donations"))
        .withColumn("year_ago", F.first("donations").over(prior_year_window))
        .withColumn(
            "change_pct", percent(F.col("donations") - F.col("year_ago"), "year_ago")
        )
    )


def compute_state_running_totals(donations_state: DataFrame) -> DataFrame:
    """Return daily, year-to-date and rolling seven-calendar-day totals for each state and reported date."""
    date_window = Window.partitionBy("state").orderBy(F.unix_date("date"))
    ytd_window = Window.partitionBy("state", F.year("date")).orderBy("date")
    packed_months = pack_daily_sums_by_month(
        filter_valid_place_rows(donations_state, "state"), "state"
    )
    return (
        explode_packed_months(packed_months.repartition("state"))
        .withColumn(
            "last_7_days", F.sum("donations").over(date_window.rangeBetween(-6, 0))
        )
        .withColumn("year_to_date", F.sum("donations").over(ytd_window))
        .select(
            "state",
            "date",
            F.col("donations").alias("day_count"),
            "year_to_date",
            "last_7_days",
        )
    )


def compute_new_donor_share(
    donations: DataFrame, new_donors: DataFrame, location_col: str
) -> DataFrame:
    """Return new donors per 100 donations by location and year. A sum is null only if it has no source rows."""
    counts = union_by_name(
        [
            donations.withColumn("donations", F.coalesce("daily", F.lit(0))),
            new_donors.withColumn(
                "new_donors", F.coalesce(lenient_number(F.col("total")), F.lit(0))
            ),
        ]
    )
    return (
        filter_valid_place_rows(counts, location_col)
        .groupBy(F.col(location_col).alias("place"), F.year("date").alias("year"))
        .agg(
            F.sum("donations").alias("donations"),
            F.sum("new_donors").alias("new_donors"),
        )
        .withColumn("new_pct", percent("new_donors", "donations"))
    )
