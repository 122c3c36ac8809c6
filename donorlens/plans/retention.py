"""Plans for donor retention: cohort matrices, return rates and time to return."""

from pyspark.sql import DataFrame, SparkSession

from donorlens.operators import ages, history, retention, returns
from donorlens.operators.patterns import build_giving_patterns
from donorlens.plans import sql_parts
from donorlens.plans.edition import REPORT_SETTINGS
from donorlens.sources.tables import read_visits


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of donors with at least 1, 3 or 6 visits in a year who donated N years later."""
    return retention.cohort_retention(
        build_giving_patterns(read_visits(spark, data_dir))
    )


COHORT_RETENTION_SQL = f"""
WITH {sql_parts.DONOR_YEARS_CTE},
bounds AS (SELECT min(year(visit_date)) AS low, max(year(visit_date)) AS high FROM visits),
cells AS (
    SELECT min_visits, y::INT AS cohort_year, o::INT AS year_offset, y + o <= high AS is_observed
    FROM bounds, unnest([1, 3, 6]) k(min_visits), unnest(range(low, high + 1)) c(y),
         unnest(range(high - low + 1)) f(o))
SELECT min_visits, cohort_year, year_offset, count(member.donor_id) AS cohort_size,
       count(later.donor_id) AS retained,
       {sql_parts.whole_percent("retained", "cohort_size")} AS retention_pct, is_observed
FROM cells LEFT JOIN donor_years member ON member.year = cohort_year AND member.n >= min_visits
     LEFT JOIN donor_years later ON later.donor_id = member.donor_id AND later.year = cohort_year + year_offset
GROUP BY min_visits, cohort_year, year_offset, is_observed
"""


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retention heat map matrix with one row per cohort, leaving zero cells blank."""
    return retention.retention_matrix(cohort_retention(spark, data_dir))


RETENTION_MATRIX_SQL = f"""
SELECT min_visits, cohort_year, cohort_size,
       string_agg(coalesce(nullif(retention_pct, 0)::VARCHAR, ''), '|' ORDER BY year_offset) AS cells
FROM ({COHORT_RETENTION_SQL}) GROUP BY ALL
"""


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one retention rate per visit threshold, with a sample interpretation of the matrix."""
    return retention.retention_summary(
        cohort_retention(spark, data_dir), REPORT_SETTINGS.focus_year
    )


RETENTION_SUMMARY_SQL = f"""
SELECT min_visits, 2023 AS cohort_year, 1 AS year_offset, retention_pct,
       coalesce('Sample Interpretation:' || chr(10)
                || 'In cohort year 2023, ' || retention_pct || '% of those who donated' || chr(10)
                || 'at least ' || min_visits || 'x in 2023 have' || chr(10)
                || 'made donation after 1 year(2024).',
                'Sample interpretation not available for the selected N years.') AS sentence
FROM unnest([1, 3, 6]) k(min_visits)
     LEFT JOIN (FROM ({COHORT_RETENTION_SQL}) WHERE cohort_year = 2023 AND year_offset = 1) USING (min_visits)
"""


def first_year_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for cohorts defined by first donation year and visit count in that year."""
    return retention.compute_first_year_cohort_retention(
        build_giving_patterns(read_visits(spark, data_dir))
    )


FIRST_YEAR_COHORT_RETENTION_SQL = f"""
WITH {sql_parts.DONOR_YEARS_CTE},
followed AS (
    SELECT donor_id, min_visits, year AS cohort_year,
           unnest(range((SELECT max(year) FROM donor_years) - year + 1))::INT AS year_offset
    FROM donor_years JOIN unnest([1, 3, 6]) k(min_visits) ON n >= min_visits WHERE year = first_year)
SELECT min_visits, cohort_year, year_offset, count(*) AS cohort_size, count(later.year) AS retained,
       {sql_parts.whole_percent("retained", "cohort_size")} AS retention_pct
FROM followed LEFT JOIN donor_years later
     ON later.donor_id = followed.donor_id AND later.year = cohort_year + year_offset
GROUP BY min_visits, cohort_year, year_offset
"""


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first donation month."""
    return retention.compute_monthly_cohort_retention(read_visits(spark, data_dir))


MONTHLY_COHORT_RETENTION_SQL = f"""
WITH {sql_parts.VALID_VISITS_CTE},
giving AS (
    SELECT cohort_month, datediff('month', cohort_month, visit_date) AS month_offset,
           count(DISTINCT donor_id) AS donors
    FROM (SELECT *, date_trunc('month', min(visit_date) OVER (PARTITION BY donor_id))::DATE AS cohort_month
          FROM usable)
    GROUP BY ALL),
cells AS (
    SELECT cohort_month, donors AS cohort_size,
           unnest(range(datediff('month', cohort_month, (SELECT max(visit_date) FROM usable)) + 1))
           AS month_offset
    FROM giving WHERE giving.month_offset = 0)
SELECT cohort_month, month_offset::INT AS month_offset, cohort_size, coalesce(donors, 0) AS retained,
       100 * retained / cohort_size AS retention_pct
FROM cells LEFT JOIN giving USING (cohort_month, month_offset)
"""


def retention_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-year retention by age band and donor status (new or returning)."""
    return ages.retention_by_age_band(read_visits(spark, data_dir))


RETENTION_BY_AGE_BAND_SQL = f"""
WITH {sql_parts.DONOR_YEARS_CTE}, {sql_parts.AGE_BANDS_CTE},
members AS (
    SELECT DISTINCT donor_id, year(visit_date)::INT AS year, age_group
    FROM usable JOIN bands ON year(visit_date) - birth_date BETWEEN low AND high WHERE high < 55)
SELECT m.year, age_group, CASE WHEN m.year = d.first_year THEN 'New' ELSE 'Returning' END AS donor_status,
       count(*) AS donors, count(later.year) AS retained, 100 * retained / donors AS retention_pct
FROM members m JOIN donor_years d USING (donor_id, year)
     LEFT JOIN donor_years later ON later.donor_id = m.donor_id AND later.year = m.year + 1
WHERE m.year < (SELECT max(year) FROM donor_years) GROUP BY 1, 2, 3
"""


def retention_span_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average days between a donor's first and last visit within each age band."""
    return ages.retention_span_by_age(read_visits(spark, data_dir))


RETENTION_SPAN_BY_AGE_SQL = f"""
WITH {sql_parts.VALID_VISITS_CTE}, {sql_parts.AGE_BANDS_CTE},
spans AS (
    SELECT age_group, max(visit_date) - min(visit_date) AS span
    FROM usable JOIN bands ON year(visit_date) - birth_date BETWEEN low AND high GROUP BY age_group, donor_id)
SELECT age_group, position, count(span) AS donors, avg(span) AS avg_span_days
FROM bands LEFT JOIN spans USING (age_group) GROUP BY ALL
"""


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-donor rate of return visits made within one or two years of the previous visit."""
    return history.return_rate(read_visits(spark, data_dir))


RETURN_RATE_SQL = f"""
WITH {sql_parts.VALID_VISITS_CTE},
gaps AS (
    SELECT visit_date - lag(visit_date) OVER (PARTITION BY donor_id ORDER BY visit_date) AS gap
    FROM usable QUALIFY year(visit_date) > min(year(visit_date)) OVER (PARTITION BY donor_id))
SELECT *, return_visits / nullif(donors, 0) AS rate
FROM (SELECT horizon_years, (SELECT count(*) FROM gaps WHERE gap <= 365 * horizon_years) AS return_visits,
             (SELECT count(DISTINCT donor_id) FROM visits) AS donors
      FROM unnest([1, 2]) h(horizon_years))
"""

_FIRST_RETURNS_CTE = f"""{sql_parts.VALID_VISITS_CTE},
first_returns AS (
    SELECT first_day, min(visit_date) FILTER (visit_date > first_day) - first_day AS days_to_return
    FROM (SELECT *, min(visit_date) OVER (PARTITION BY donor_id) AS first_day FROM usable)
    GROUP BY donor_id, first_day)"""


def first_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of donors who return within one, two and three years of their first donation."""
    return returns.first_return_rate(read_visits(spark, data_dir))


FIRST_RETURN_RATE_SQL = f"""
WITH {_FIRST_RETURNS_CTE}
SELECT *, 100 * returned / nullif(donors, 0) AS return_pct
FROM (SELECT horizon_years, (SELECT count(*) FROM first_returns) AS donors,
             (SELECT count(*) FROM first_returns WHERE days_to_return <= 365 * horizon_years) AS returned
      FROM unnest([1, 2, 3]) h(horizon_years))
"""


def return_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier curve for time to first return, right-censoring donors who have not returned."""
    return returns.compute_return_survival_curve(read_visits(spark, data_dir))


RETURN_SURVIVAL_CURVE_SQL = f"""
WITH {_FIRST_RETURNS_CTE},
waits AS (
    SELECT year(first_day)::INT AS first_year, days_to_return,
           coalesce(days_to_return, (SELECT max(visit_date) FROM usable) - first_day)::INT AS wait_days
    FROM first_returns),
steps AS (
    SELECT first_year, wait_days, at_risk, count(days_to_return) AS returned
    FROM (SELECT *, count(*) OVER (PARTITION BY first_year ORDER BY wait_days DESC) AS at_risk FROM waits)
    GROUP BY ALL HAVING returned > 0)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY first_year ORDER BY wait_days) AS still_away
FROM steps
"""
