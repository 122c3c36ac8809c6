"""Donor counts by year, status, age and donation frequency."""

from pyspark.sql import DataFrame, SparkSession

from donorlens.operators import ages, donors, flows
from donorlens.operators.patterns import build_giving_patterns
from donorlens.plans import sql_parts
from donorlens.plans.edition import REPORT_SETTINGS
from donorlens.sources.tables import read_visits


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct donors per year, split into first-year and returning donors."""
    return flows.new_vs_returning(
        build_giving_patterns(read_visits(spark, data_dir), thresholds=[1])
    )


NEW_VS_RETURNING_SQL = f"""
WITH {sql_parts.DONOR_YEARS_CTE}
SELECT year, count(*) FILTER (year = first_year) AS new_donors,
       count(*) FILTER (year > first_year) AS returning_donors
FROM donor_years GROUP BY year
"""


def returning_donors_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct donors per year who also donated in an earlier year."""
    return flows.returning_donors_by_year(
        build_giving_patterns(read_visits(spark, data_dir), thresholds=[1])
    )


RETURNING_DONORS_BY_YEAR_SQL = f"""
WITH {sql_parts.DONOR_YEARS_CTE} SELECT year, count(*) AS donors FROM donor_years WHERE year > first_year GROUP BY 1
"""


def first_time_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time donors per year."""
    return donors.first_time_donors(read_visits(spark, data_dir))


FIRST_TIME_DONORS_SQL = f"""
WITH {sql_parts.DONOR_YEARS_CTE} SELECT year, count(*) AS donors FROM donor_years WHERE year = first_year GROUP BY 1
"""


def active_donors_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct donor count per year."""
    return donors.active_donors_by_year(read_visits(spark, data_dir))


ACTIVE_DONORS_BY_YEAR_SQL = """
SELECT year(visit_date)::INT AS year, count(DISTINCT donor_id) AS donors
FROM visits WHERE visit_date IS NOT NULL GROUP BY 1
"""


def donor_flows_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the yearly change in active donors into new, retained, reactivated and lost donors."""
    return flows.donor_flows_by_year(
        build_giving_patterns(read_visits(spark, data_dir), thresholds=[1])
    )


DONOR_FLOWS_BY_YEAR_SQL = f"""
WITH {sql_parts.DONOR_YEARS_CTE},
years AS (SELECT unnest(range(min(year), max(year) + 1))::INT AS year FROM donor_years),
counts AS (
    SELECT y.year, count(d.donor_id) AS active_donors, count(*) FILTER (d.first_year = y.year) AS new_donors,
           count(p.donor_id) AS retained_donors
    FROM years y LEFT JOIN donor_years d ON d.year = y.year
         LEFT JOIN donor_years p ON p.donor_id = d.donor_id AND p.year = y.year - 1
    GROUP BY y.year)
SELECT *, active_donors - new_donors - retained_donors AS reactivated_donors,
       lag(active_donors, 1, 0) OVER (ORDER BY year) - retained_donors AS lost_donors
FROM counts
"""


def frequency_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year donor transitions between visit frequency tiers."""
    return flows.frequency_transitions(
        build_giving_patterns(read_visits(spark, data_dir))
    )


FREQUENCY_TRANSITIONS_SQL = f"""
WITH {sql_parts.build_tiers_cte("(SELECT max(year) FROM donor_years)")}
SELECT year, tier AS from_tier, next_tier AS to_tier, count(*) AS donors,
       count(*) / sum(count(*)) OVER (PARTITION BY year, tier) AS share
FROM tiers WHERE next_tier IS NOT NULL GROUP BY year, tier, next_tier
"""


def donor_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each donor's first and last donation dates and the calendar years between them."""
    return donors.activity_span(read_visits(spark, data_dir))


DONOR_ACTIVITY_SPAN_SQL = """
SELECT donor_id, min(visit_date) AS first_donation, max(visit_date) AS last_donation,
       min(year(visit_date))::INT AS first_year, max(year(visit_date))::INT AS last_year,
       last_year - first_year AS years_active
FROM visits WHERE donor_id IS NOT NULL GROUP BY donor_id
"""


def visit_days_per_donor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct visit dates per donor."""
    return donors.visit_days_per_donor(read_visits(spark, data_dir))


VISIT_DAYS_PER_DONOR_SQL = """
SELECT donor_id, count(DISTINCT visit_date) AS visit_days FROM visits WHERE donor_id IS NOT NULL GROUP BY 1
"""


def frequent_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return donors with at least six donations in a calendar year."""
    return donors.frequent_donors(read_visits(spark, data_dir))


FREQUENT_DONORS_SQL = f"""
WITH {sql_parts.DONOR_YEARS_CTE} SELECT donor_id, year, n AS donation_count FROM donor_years WHERE n >= 6
"""


def frequent_donors_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first ten frequent donor-years."""
    return donors.preview(frequent_donors(spark, data_dir), ["donor_id", "year"])


FREQUENT_DONORS_PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY donor_id, year))::INT AS position, *
FROM ({FREQUENT_DONORS_SQL}) QUALIFY position <= 10
"""


def top_donors_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten donor IDs by donation count, with their share of the yearly total."""
    return donors.top_donors_by_year(read_visits(spark, data_dir))


TOP_DONORS_BY_YEAR_SQL = f"""
WITH {sql_parts.DONOR_YEARS_CTE}
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY n DESC, donor_id))::INT AS position, donor_id,
       n AS donation_count, 100 * n / sum(n) OVER (PARTITION BY year) AS share_pct
FROM donor_years QUALIFY position <= 10
"""


def donors_by_age_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct donors per age band and year."""
    return ages.donors_by_age_year(read_visits(spark, data_dir), *REPORT_SETTINGS.years)


DONORS_BY_AGE_YEAR_SQL = f"""
WITH {sql_parts.AGE_BANDS_CTE}
SELECT age_group, year(visit_date)::INT AS year, count(DISTINCT donor_id) AS donors
FROM visits JOIN bands ON year(visit_date) - birth_date BETWEEN low AND high
WHERE high < 55 AND year(visit_date) BETWEEN 2019 AND 2024 GROUP BY ALL
"""


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank age bands by descending visit count in the focus year, showing each band's sample size."""
    return ages.age_distribution(
        read_visits(spark, data_dir), REPORT_SETTINGS.focus_year
    )


AGE_DISTRIBUTION_SQL = f"""
WITH {sql_parts.AGE_BANDS_CTE}
SELECT age_group, count(age) AS visits, (row_number() OVER (ORDER BY count(age) DESC, low))::INT AS position
FROM bands LEFT JOIN (SELECT 2023 - birth_date AS age FROM visits WHERE year(visit_date) = 2023)
     ON age BETWEEN low AND high
GROUP BY age_group, low
"""
