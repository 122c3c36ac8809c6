"""Forecast monthly donations per state as the state's recent level times a seasonal index."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.numbers import sum_or_zero
from donorlens.operators.places import state_months
from donorlens.operators.trends import TOTAL_LABEL


def _with_seasonal_ratio(months: DataFrame, year: int) -> DataFrame:
    """Add the ``ratio`` of each month's donations to that year's mean, for complete years before ``year`` only."""
    state_year_window = Window.partitionBy("state", "year")
    mean = F.avg("donations").over(state_year_window)
    is_usable = (
        (F.col("year") < year)
        & (F.count("*").over(state_year_window) == 12)
        & (mean > 0)
    )
    return months.withColumn(
        "ratio",
        F.when(is_usable, F.try_divide(F.greatest("donations", F.lit(0)), mean)),
    )


def _build_state_month_grid(months: DataFrame, year: int) -> DataFrame:
    """Build one row of statistics per calendar month for each state that reported in the previous year."""

    def aggregate_month(month: int) -> Column:
        def value_in_month(column: str, *years: int) -> Column:
            in_month = F.col("month") == month
            return F.when(
                in_month & F.col("year").isin(*years) if years else in_month,
                F.col(column),
            )

        return F.struct(
            F.lit(month).alias("month"),
            F.sum(value_in_month("donations", year)).alias("actual"),
            F.sum(value_in_month("donations", year - 1)).alias("last_year"),
            sum_or_zero(value_in_month("ratio")).alias("ratio_sum"),
            F.count(value_in_month("ratio")).alias("ratio_count"),
        )

    return (
        months.groupBy("state")
        .agg(
            F.bool_or(F.col("year") == year - 1).alias("is_active"),
            F.array([aggregate_month(month) for month in range(1, 13)]).alias("months"),
        )
        .filter("is_active")
        .select("state", F.inline("months"))
    )


def forecast_state_donations(
    donations_state: DataFrame,
    year: int,
    pooling_years: float = 5,
    total_label: str = TOTAL_LABEL,
) -> DataFrame:
    """Forecast each month of ``year`` using only earlier data, and include the ``actual`` total where available.

    Each state's seasonal index is shrunk towards the pooled index of all states, which is weighted as
    ``pooling_years`` years of the state's own history. The level is the median of the previous year's
    deseasonalized months, which makes it robust to data entry errors and partially reported months.
    """
    monthly_totals = state_months(
        donations_state.filter(F.col("state") != total_label)
    ).select(
        "state",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        F.col("total_donations").alias("donations"),
    )
    months = _with_seasonal_ratio(monthly_totals.repartition("state"), year)
    pooled_seasonality = months.groupBy("month").agg(
        F.avg("ratio").alias("shared_season")
    )
    prior = F.coalesce("shared_season", F.lit(1.0)) * pooling_years
    seasonal_index = (F.col("ratio_sum") + prior) / (
        F.col("ratio_count") + pooling_years
    )
    level = F.median(F.try_divide("last_year", seasonal_index)).over(
        Window.partitionBy("state")
    )
    return (
        _build_state_month_grid(months, year)
        .join(F.broadcast(pooled_seasonality), "month", "left")
        .select(
            "state",
            F.make_date(F.lit(year), "month", F.lit(1)).alias("month_start"),
            "actual",
            F.greatest(level * seasonal_index, F.lit(0.0)).alias("forecast"),
        )
    )
