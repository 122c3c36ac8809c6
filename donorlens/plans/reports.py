"""Plans for jobs that publish multi-table reports."""

from pyspark.sql import DataFrame, SparkSession

from donorlens.jobs import fetch, report, study
from donorlens.operators import trends
from donorlens.plans import sql_parts
from donorlens.plans.donors import DONORS_BY_AGE_YEAR_SQL, NEW_VS_RETURNING_SQL
from donorlens.plans.edition import REPORT_SETTINGS
from donorlens.plans.retention import COHORT_RETENTION_SQL
from donorlens.plans.trends import (
    DAILY_DIGEST_SQL,
    MONTHLY_TREND_SQL,
    NEW_DONORS_BY_YEAR_SQL,
)
from donorlens.sources.flags import NewDataFlag
from donorlens.sources.reports import get_current_report, publishing_report
from donorlens.sources.scratch import create_scratch_dir
from donorlens.sources.tables import read_table


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the new-data flag, run the report job and return all published figures."""
    flag_dir = create_scratch_dir(spark)
    NewDataFlag(spark, flag_dir).raise_for()
    return report.read_report_figures(
        report.publish_daily_report(
            spark, data_dir, flag_dir, create_scratch_dir(spark), REPORT_SETTINGS
        )
    )


DAILY_REPORT_SQL = f"""
SELECT 'digest' AS report, unnest(['latest', 'year']) AS label, year,
       unnest([latest_count, year_total])::DOUBLE AS value
FROM ({DAILY_DIGEST_SQL})
UNION ALL SELECT 'new_donors', 'ALL', year, new_donors FROM ({NEW_DONORS_BY_YEAR_SQL})
UNION ALL SELECT 'monthly', strftime(month_start, '%m'), year(month_start)::INT, total_donations
FROM ({MONTHLY_TREND_SQL})
UNION ALL SELECT 'state', state, year(date)::INT, coalesce(sum(daily), 0)::BIGINT
FROM donations_state WHERE state <> 'ALL' AND year(date) BETWEEN 2019 AND 2024 GROUP BY 2, 3
UNION ALL SELECT 'age', age_group, year, donors FROM ({DONORS_BY_AGE_YEAR_SQL}) WHERE donors > 0
UNION ALL SELECT 'status', * FROM (
    SELECT unnest(['New', 'Returning']), year, unnest([new_donors, returning_donors]) AS donors
    FROM ({NEW_VS_RETURNING_SQL})) WHERE donors > 0
UNION ALL SELECT 'retention', min_visits || '/' || year_offset, cohort_year, retention_pct
FROM ({COHORT_RETENTION_SQL}) WHERE retained > 0
"""


def fetch_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch today's deliveries, then publish a report from the fetched files and the stored visit log.

    Returns the published figures, or an empty DataFrame if no feed had new data.
    """
    store_dir = create_scratch_dir(spark)
    fetch.fetch_latest_delivery(spark, data_dir, store_dir, REPORT_SETTINGS.today)
    published_report = report.publish_fetched_data_report(
        spark, store_dir, create_scratch_dir(spark), REPORT_SETTINGS
    )
    return (
        report.read_report_figures(published_report)
        if published_report
        else spark.createDataFrame([], report.FIGURES_SCHEMA)
    )


_FETCHED_STATE_FILES_QUERY = """
    SELECT body, 'state' AS place_column, if(filename = 'donations_state.csv', 'daily', 'total') AS amount_column
    FROM versions JOIN outcomes USING (feed_id, sha)
    WHERE outcome = 'fetched' AND filename IN ('donations_state.csv', 'newdonors_state.csv')
    QUALIFY row_number() OVER (PARTITION BY feed_id, filename ORDER BY raw_url DESC) = 1"""
FETCH_AND_REPORT_SQL = f"""
WITH {sql_parts.FETCH_OUTCOMES_CTE}, {sql_parts.build_parsed_lines_cte(_FETCHED_STATE_FILES_QUERY)},
donations_state AS (
    SELECT date, place AS state, try_cast(amount_text AS BIGINT) AS daily
    FROM parsed WHERE problem IS NULL AND amount_column = 'daily'),
newdonors_state AS (
    SELECT date, place AS state, amount_text AS total FROM parsed WHERE problem IS NULL AND amount_column = 'total')
SELECT * FROM ({DAILY_REPORT_SQL})
WHERE EXISTS (FROM listed JOIN outcomes USING (feed_id, sha) WHERE outcome = 'fetched')
"""


def republished_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish last year's monthly trend, replace it with this year's, and read back the current version."""
    donations_df = read_table(spark, data_dir, "donations_state")
    output_dir = create_scratch_dir(spark)
    for end_year in (REPORT_SETTINGS.last_year - 1, REPORT_SETTINGS.last_year):
        with publishing_report(spark, output_dir) as report_version:
            report_version.write(
                "monthly_trend",
                trends.monthly_trend(
                    donations_df, REPORT_SETTINGS.first_year, end_year
                ),
            )
    return get_current_report(spark, output_dir).table("monthly_trend")


REPUBLISHED_TREND_SQL = MONTHLY_TREND_SQL


def exploratory_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploratory study and list the published tables with their columns and sizes."""
    return study.build_table_of_contents(
        study.exploratory_study(
            spark, data_dir, create_scratch_dir(spark), REPORT_SETTINGS
        )
    )
