"""Plans for sketch-based approximations and statistical models."""

from pyspark.sql import DataFrame, SparkSession

from donorlens.jobs import visit_log
from donorlens.models import forecast, prediction, projection, seasonality, segments
from donorlens.operators import returns, sketches
from donorlens.operators.patterns import build_giving_patterns
from donorlens.plans import sql_parts
from donorlens.plans.edition import REPORT_SETTINGS
from donorlens.sources.scratch import create_scratch_dir
from donorlens.sources.tables import read_table, read_visits


def approx_active_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct donors per month, per year and overall from one stored sketch per month."""
    return visit_log.estimate_active_donors(
        read_visits(spark, data_dir), create_scratch_dir(spark)
    )


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cohort retention matrix from one stored sketch per year."""
    return visit_log.estimate_cohort_retention(
        read_visits(spark, data_dir), create_scratch_dir(spark)
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the interval between donations for each year."""
    return returns.compute_gap_quantiles(read_visits(spark, data_dir))


def approx_heavy_donor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter donor IDs that account for at least 1% of visits, such as shared walk-in IDs."""
    return sketches.find_heavy_hitter_donor_ids(read_visits(spark, data_dir))


def donor_base_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the donor base ten years ahead by frequency tier, assuming constant recruitment and transition rates."""
    return projection.project_donor_base(
        build_giving_patterns(read_visits(spark, data_dir)), REPORT_SETTINGS.last_year
    )


DONOR_BASE_PROJECTION_SQL = f"""
WITH RECURSIVE {sql_parts.build_tiers_cte("2024")},
base AS (
    SELECT tier, count(*) FILTER (year = 2024) AS donors,
           count(*) FILTER (year = 2024 AND first_year = 2024) AS recruits, count(next_tier) AS leavers
    FROM unnest(['0', '1-2', '3-5', '6+']) t(tier) LEFT JOIN tiers USING (tier) GROUP BY tier),
moves AS (SELECT tier, next_tier, count(*) AS n FROM tiers GROUP BY ALL),
rates AS (
    SELECT a.tier, b.tier AS next_tier, b.recruits,
           CASE WHEN a.leavers = 0 THEN (a.tier = b.tier)::INT ELSE coalesce(n, 0) / a.leavers END AS rate
    FROM base a JOIN base b ON true LEFT JOIN moves m ON m.tier = a.tier AND m.next_tier = b.tier),
projected(year, tier, expected_donors) AS (
    SELECT 2024, tier, donors::DOUBLE FROM base
    UNION ALL
    SELECT year + 1, next_tier, sum(expected_donors * rate) + recruits
    FROM projected JOIN rates USING (tier) WHERE year < 2034 GROUP BY year, next_tier, recruits)
SELECT * FROM projected WHERE year > 2024
"""


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seasonal, weekday and yearly trend factors for donations, controlling for the changing hospital mix."""
    return seasonality.fit_seasonal_factors(
        read_table(spark, data_dir, "donations_facility")
    )


def predict_donor_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each donor active in the focus year donates again the next year."""
    return prediction.predict_donor_return(
        read_visits(spark, data_dir), REPORT_SETTINGS.focus_year
    )


def predict_next_year_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next year's donation count for every known donor."""
    return prediction.predict_next_year_visits(
        read_visits(spark, data_dir), REPORT_SETTINGS.focus_year
    )


def segment_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster donors into five segments by recency, frequency and tenure."""
    return segments.segment_donors(read_visits(spark, data_dir))


def forecast_state_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's monthly donations for a holdout year from its level and seasonality."""
    return forecast.forecast_state_donations(
        read_table(spark, data_dir, "donations_state"), REPORT_SETTINGS.last_year
    )
