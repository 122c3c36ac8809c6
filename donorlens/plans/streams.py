"""Plans that run each streaming job over its full source table, starting from empty state."""

from pyspark.sql import DataFrame, SparkSession

from donorlens.operators.deliveries import get_download_statuses
from donorlens.plans import sql_parts
from donorlens.plans.donors import NEW_VS_RETURNING_SQL
from donorlens.plans.edition import REPORT_SETTINGS
from donorlens.sources.scratch import create_scratch_dir
from donorlens.sources.tables import stream_table
from donorlens.streaming import ingest, tables
from donorlens.streaming.downloads import DownloadLedger


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivery once into the file store and return the inventory of current files."""
    return ingest.ingest_deliveries(
        spark, data_dir, create_scratch_dir(spark)
    ).inventory()


INCREMENTAL_INGEST_SQL = f"""
WITH {sql_parts.CURRENT_FILES_CTE}
SELECT feed_id, filename, sha, coalesce(strlen(body), 0) AS body_bytes, n AS versions
FROM current_files JOIN (SELECT feed_id, filename, count(DISTINCT sha) AS n FROM versions GROUP BY ALL)
     USING (feed_id, filename)
"""


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each feed's donation file as deliveries arrive and republish its digest."""
    return ingest.refresh_digests(
        spark, data_dir, create_scratch_dir(spark), REPORT_SETTINGS.today.year
    )


_DONATION_FILES_QUERY = """
    SELECT feed_id, body, 'state' AS place_column, 'daily' AS amount_column
    FROM current_files WHERE filename = 'donations_state.csv'"""
REFRESH_REPORTS_SQL = f"""
WITH {sql_parts.CURRENT_FILES_CTE}, {sql_parts.build_parsed_lines_cte(_DONATION_FILES_QUERY)},
totals AS (
    SELECT feed_id, date, try_cast(amount_text AS BIGINT) AS daily, max(date) OVER (PARTITION BY feed_id) AS latest
    FROM parsed WHERE problem IS NULL AND place = 'ALL')
SELECT feed_id, sha, max(date) AS latest_date,
       coalesce(sum(daily) FILTER (date = latest), 0)::BIGINT AS latest_count,
       coalesce(sum(daily) FILTER (year(date) = 2025), 0)::BIGINT AS year_total
FROM current_files LEFT JOIN totals USING (feed_id) WHERE filename = 'donations_state.csv' GROUP BY ALL
"""


def stream_download_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download status of each listed CSV file and whether it needs a retry."""
    ledger = DownloadLedger(spark, create_scratch_dir(spark))
    ledger.update(data_dir)
    return get_download_statuses(ledger.read())


STREAM_DOWNLOAD_LEDGER_SQL = f"""
WITH {sql_parts.CURRENT_FILES_CTE}
SELECT DISTINCT feed_id, sha, filename, raw_url, status_code,
       CASE WHEN raw_url IS NULL THEN 'no_address' WHEN status_code IS NULL THEN 'pending'
            WHEN status_code = 200 THEN 'downloaded' ELSE 'failed' END AS status,
       raw_url IS NOT NULL AND NOT EXISTS (
           FROM versions v
           WHERE (v.feed_id, v.filename) = (l.feed_id, l.filename) AND (v.made_at, v.sha) >= (l.made_at, l.sha)
       ) AS needs_retry
FROM listed l LEFT JOIN downloads USING (raw_url)
"""


def stream_state_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly donation totals per state as daily rows and late corrections arrive."""
    return tables.update_state_months(
        stream_table(spark, data_dir, "donations_state"), create_scratch_dir(spark)
    )


STREAM_STATE_MONTHS_SQL = """
SELECT state, date_trunc('month', date)::DATE AS month_start, coalesce(sum(daily), 0)::BIGINT AS total_donations,
       count(*) AS row_count, max(date) AS data_as_of
FROM donations_state WHERE state IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""


def stream_donor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one profile row per donor with first and last donation dates and visit count."""
    return tables.update_donor_profiles(
        stream_table(spark, data_dir, "visits"), create_scratch_dir(spark)
    )


STREAM_DONOR_PROFILES_SQL = f"""
WITH {sql_parts.VALID_VISITS_CTE}
SELECT donor_id, min(visit_date) AS first_donation, max(visit_date) AS last_donation, count(*) AS visits,
       first(birth_date ORDER BY birth_date IS NULL, visit_date DESC, birth_date DESC) AS birth_year
FROM usable GROUP BY donor_id
"""


def stream_distinct_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate visits by donor and visit date, regardless of how late a duplicate arrives."""
    return tables.update_distinct_visits(
        stream_table(spark, data_dir, "visits"), create_scratch_dir(spark)
    )


STREAM_DISTINCT_VISITS_SQL = f"WITH {sql_parts.VALID_VISITS_CTE} SELECT DISTINCT donor_id, visit_date FROM usable"


def stream_new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain yearly new and returning donor counts, restating them when late data changes a donor's first year."""
    return tables.update_new_vs_returning(
        stream_table(spark, data_dir, "visits"), create_scratch_dir(spark)
    )


STREAM_NEW_VS_RETURNING_SQL = NEW_VS_RETURNING_SQL


def stream_delivery_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when polling first and last returned each delivery as its feed's latest."""
    return tables.update_delivery_sightings(
        stream_table(spark, data_dir, "polls"), create_scratch_dir(spark)
    )


STREAM_DELIVERY_SIGHTINGS_SQL = f"""
WITH {sql_parts.POLL_RESPONSES_CTE}
SELECT feed_id, sha, count(*) AS sightings, min(polled_at) AS first_seen, max(polled_at) AS last_seen
FROM answers WHERE sha IS NOT NULL GROUP BY ALL
"""
