"""National, state and hospital trends from the published daily counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.operators import places, trends
from donorlens.operators.combine import union_by_name
from donorlens.plans import sql_parts
from donorlens.plans.edition import REPORT_SETTINGS
from donorlens.sources.tables import read_table


def daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national donation totals for the latest reported day and the current year, with the digest message."""
    return trends.daily_digest(
        read_table(spark, data_dir, "donations_state"), REPORT_SETTINGS.today
    )


DAILY_DIGEST_SQL = """
WITH national AS (SELECT *, max(date) OVER () AS latest FROM donations_state WHERE state = 'ALL')
SELECT max(date) AS latest_date, coalesce(sum(daily) FILTER (date = latest), 0)::BIGINT AS latest_count,
       2025 AS year, coalesce(sum(daily) FILTER (year(date) = 2025), 0)::BIGINT AS year_total,
       'TODAY''S UPDATE! ' || repeat(chr(129656), 3) || repeat(chr(10), 2)
       || 'Blood donations count today: +' || latest_count || repeat(chr(10), 2)
       || 'Total blood donations 2025: ' || year_total || chr(10)
       || '(data as of: ' || latest_date || ')' AS message
FROM national
"""


def new_donors_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum national new donor counts by year, ignoring non-numeric values."""
    return trends.new_donors_by_year(
        read_table(spark, data_dir, "newdonors_state"), *REPORT_SETTINGS.years
    )


NEW_DONORS_BY_YEAR_SQL = f"""
SELECT year(date)::INT AS year, coalesce(sum({sql_parts.number("total")}), 0) AS new_donors,
       (SELECT max(date) FROM newdonors_state WHERE state = 'ALL') AS data_as_of
FROM newdonors_state WHERE state = 'ALL' AND year(date) BETWEEN 2019 AND 2024 GROUP BY 1
"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum national donations by month and flag the latest month."""
    return trends.monthly_trend(
        read_table(spark, data_dir, "donations_state"), *REPORT_SETTINGS.years
    )


MONTHLY_TREND_SQL = """
SELECT month_start, strftime(month_start, '%b %Y') AS month_label,
       coalesce(sum(daily), 0)::BIGINT AS total_donations,
       row_number() OVER (ORDER BY month_start DESC) = 1 AS is_latest
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM donations_state)
WHERE state = 'ALL' AND year(date) BETWEEN 2019 AND 2024 GROUP BY month_start
"""


def monthly_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum national donations by year and month number to compare seasonality across years."""
    return trends.monthly_by_year(
        read_table(spark, data_dir, "donations_state"), *REPORT_SETTINGS.season_years
    )


MONTHLY_BY_YEAR_SQL = """
SELECT year(date)::INT AS year, month(date)::INT AS month, strftime(date, '%b') AS month_name,
       coalesce(sum(daily), 0)::BIGINT AS total_donations
FROM donations_state WHERE state = 'ALL' AND year(date) BETWEEN 2020 AND 2024 GROUP BY ALL
"""


def state_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return donations by state and year, with each state's total, share and sort position."""
    yearly_df = places.state_years(
        read_table(spark, data_dir, "donations_state"), *REPORT_SETTINGS.years
    )
    return places.state_contribution(yearly_df, *REPORT_SETTINGS.years)


_YEAR_COLUMNS = ", ".join(
    f"coalesce(sum(daily) FILTER (year(date) = {year}), 0)::BIGINT AS y{year}"
    for year in range(2019, 2025)
)
STATE_CONTRIBUTION_SQL = f"""
WITH states AS (
    SELECT state, {_YEAR_COLUMNS}, coalesce(sum(daily), 0)::BIGINT AS total
    FROM donations_state WHERE state <> 'ALL' AND year(date) BETWEEN 2019 AND 2024 GROUP BY state),
shares AS (SELECT *, total / nullif(sum(total) OVER (), 0) * 100 AS share_pct FROM states)
SELECT *, format('{{:,}}', total) || printf(' (%.1f%%)', share_pct) AS label,
       row_number() OVER (ORDER BY total, state) AS position
FROM shares
"""


def facility_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's donation total, share and rank for each year."""
    return places.compute_facility_contribution(
        read_table(spark, data_dir, "donations_facility")
    )


FACILITY_CONTRIBUTION_SQL = """
SELECT *, 100 * donations / nullif(sum(donations) OVER (PARTITION BY year), 0) AS share_pct,
       (rank() OVER (PARTITION BY year ORDER BY donations DESC))::INT AS year_rank
FROM (SELECT hospital, year(date)::INT AS year, coalesce(sum(daily), 0)::BIGINT AS donations
      FROM donations_facility WHERE hospital IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
"""


def state_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each state's monthly donations."""
    return places.compute_state_year_over_year(
        read_table(spark, data_dir, "donations_state")
    )


STATE_YEAR_OVER_YEAR_SQL = """
WITH months AS (
    SELECT state, date_trunc('month', date)::DATE AS month_start, coalesce(sum(daily), 0)::BIGINT AS donations
    FROM donations_state WHERE state IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
SELECT m.*, p.donations AS year_ago, 100 * (m.donations - p.donations) / nullif(p.donations, 0) AS change_pct
FROM months m LEFT JOIN months p ON p.state = m.state AND p.month_start + INTERVAL 1 YEAR = m.month_start
"""


def state_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, year-to-date and rolling 7-day donation totals for each state and date."""
    return places.compute_state_running_totals(
        read_table(spark, data_dir, "donations_state")
    )


STATE_RUNNING_TOTALS_SQL = """
SELECT *, (sum(day_count) OVER (PARTITION BY state, year(date) ORDER BY date))::BIGINT AS year_to_date,
       (sum(day_count) OVER (PARTITION BY state ORDER BY date RANGE INTERVAL 6 DAY PRECEDING))::BIGINT
       AS last_7_days
FROM (SELECT state, date, coalesce(sum(daily), 0)::BIGINT AS day_count
      FROM donations_state WHERE state IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
"""


def new_donor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-time donors as a percentage of yearly donations for each state and hospital."""

    def compute_level_shares(level: str, place_col: str) -> DataFrame:
        donations_df = read_table(spark, data_dir, f"donations_{level}")
        new_donors_df = read_table(spark, data_dir, f"newdonors_{level}")
        return places.compute_new_donor_share(
            donations_df, new_donors_df, place_col
        ).select(F.lit(level).alias("level"), "*")

    return union_by_name(
        [
            compute_level_shares("state", "state"),
            compute_level_shares("facility", "hospital"),
        ]
    )


NEW_DONOR_SHARE_SQL = f"""
WITH given AS (
    SELECT level, state AS place, year(date)::INT AS year, coalesce(sum(daily), 0)::BIGINT AS donations
    FROM (SELECT 'state' AS level, * FROM donations_state UNION ALL SELECT 'facility', * FROM donations_facility)
    GROUP BY ALL),
joined AS (
    SELECT level, state AS place, year(date)::INT AS year,
           coalesce(sum({sql_parts.number("total")}), 0) AS new_donors
    FROM (SELECT 'state' AS level, * FROM newdonors_state UNION ALL SELECT 'facility', * FROM newdonors_facility)
    GROUP BY ALL)
SELECT *, 100 * new_donors / nullif(donations, 0) AS new_pct
FROM given FULL JOIN joined USING (level, place, year) WHERE place IS NOT NULL AND year IS NOT NULL
"""
