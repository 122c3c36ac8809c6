"""Plans for feed deliveries, polling and CSV ingestion."""

from pyspark.sql import DataFrame, SparkSession

from donorlens.jobs import fetch
from donorlens.jobs.csv_loading import FeedCatalog, LoadedDailyFiles
from donorlens.operators import deliveries, feed_files, polls
from donorlens.plans import sql_parts
from donorlens.plans.edition import REPORT_SETTINGS
from donorlens.sources.scratch import create_scratch_dir
from donorlens.sources.tables import read_table


def fetch_latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each feed's latest delivery if it is unprocessed and dated today, and return the outcome per feed."""
    return fetch.fetch_latest_delivery(
        spark, data_dir, create_scratch_dir(spark), REPORT_SETTINGS.today
    )


FETCH_LATEST_DELIVERY_SQL = f"""
WITH {sql_parts.FETCH_OUTCOMES_CTE}
SELECT o.feed_id, o.sha, outcome, count(DISTINCT filename) AS csv_files,
       count(DISTINCT filename) FILTER (status_code = 200) AS stored_files, csv_files > 0 AS data_fetched
FROM outcomes o LEFT JOIN listed l ON l.feed_id = o.feed_id AND l.sha = o.sha AND outcome = 'fetched'
     LEFT JOIN downloads USING (raw_url)
GROUP BY 1, 2, 3
"""


def select_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download backlog of CSV files from unprocessed deliveries, flagging those delivered today."""
    processed_df = read_table(spark, data_dir, "processed_deliveries")
    return deliveries.select_new_files(
        read_table(spark, data_dir, "deliveries"), processed_df, REPORT_SETTINGS.today
    )


SELECT_NEW_FILES_SQL = f"""
WITH {sql_parts.LISTED_FILES_CTE}, {sql_parts.SAVED_PROGRESS_CTE}
SELECT DISTINCT feed_id, sha, filename, raw_url, made_at::DATE AS delivered_on,
       delivered_on = DATE '2025-01-27' AS is_today
FROM listed ANTI JOIN saved USING (feed_id, sha) WHERE raw_url IS NOT NULL
"""


def delivery_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the manifest into one row per file, with names derived from its path and URL."""
    return deliveries.build_delivery_file_index(
        read_table(spark, data_dir, "deliveries")
    )


DELIVERY_FILE_INDEX_SQL = r"""
WITH entries AS (
    SELECT feed_id, sha, generate_subscripts(files, 1)::INT AS position, unnest(files) AS file
    FROM (SELECT DISTINCT feed_id, sha, files FROM deliveries)),
named AS (
    SELECT *, regexp_extract(file.filename, '[^/]*$') AS base,
           regexp_extract(base, '(?s)[^.].*(\.[^.]*)$', 1) AS extension
    FROM entries WHERE file.filename IS NOT NULL)
SELECT feed_id, sha, position, file.filename AS filename, left(base, length(base) - length(extension)) AS stem,
       extension, ends_with(file.filename, '.csv') AS is_csv,
       regexp_extract(regexp_extract(file.raw_url, '^[^?#]*'), '[^/]*$') AS url_name
FROM named
"""


def hourly_fetch_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which hourly polls trigger a download, given each feed's last fetched delivery."""
    return polls.hourly_fetch_cycle(read_table(spark, data_dir, "polls"))


HOURLY_FETCH_CYCLE_SQL = f"""
WITH {sql_parts.POLL_RESPONSES_CTE},
timed AS (
    SELECT *, try_strptime(made_text, '%Y-%m-%dT%H:%M:%SZ') AS made_at,
           sha IS NOT NULL AND strftime(made_at, '%Y-%m-%dT%H:%M:%SZ') = made_text AND year(made_at) > 0 AS ok
    FROM answers)
SELECT poll_id, feed_id, CASE WHEN ok THEN sha END AS sha, CASE WHEN ok THEN made_at::DATE END AS delivered_on,
       CASE WHEN delivered_on IS NULL THEN 'error'
            WHEN sha = lag(CASE WHEN delivered_on = polled_at::DATE THEN sha END IGNORE NULLS)
                       OVER (PARTITION BY feed_id ORDER BY polled_at, poll_id) THEN 'processed'
            WHEN delivered_on <> polled_at::DATE THEN 'stale' ELSE 'fetched' END AS outcome
FROM timed
"""


def missed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which deliveries the latest-only, same-day fetch policy misses, and why."""
    return polls.missed_deliveries(
        read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, "polls")
    )


MISSED_DELIVERIES_SQL = f"""
WITH {sql_parts.DATED_DELIVERIES_CTE}, {sql_parts.POLL_RESPONSES_CTE}
SELECT feed_id, sha, made_at::DATE AS delivered_on, count(poll_id) AS sightings,
       CASE WHEN made_at IS NULL THEN 'undated' WHEN sightings = 0 THEN 'never_seen'
            WHEN bool_or(polled_at::DATE = made_at::DATE) THEN 'caught' ELSE 'wrong_day' END AS verdict
FROM (SELECT DISTINCT feed_id, sha FROM deliveries)
     LEFT JOIN dated USING (feed_id, sha) LEFT JOIN answers USING (feed_id, sha)
GROUP BY feed_id, sha, made_at
"""


def load_csv_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every CSV file in each feed's current folder as a table, and return the catalog listing."""
    catalog = FeedCatalog(spark, create_scratch_dir(spark))
    catalog.load(
        read_table(spark, data_dir, "deliveries"),
        read_table(spark, data_dir, "downloads"),
    )
    return catalog.listing()


LOAD_CSV_CATALOG_SQL = f"""
WITH {sql_parts.CURRENT_FILES_CTE}
SELECT feed_id, filename[:-5] AS table_name,
       coalesce(array_to_string({sql_parts.split_csv_fields("lines[1]")}, '|'), '') AS column_names,
       len(lines[2:]) AS row_count
FROM (SELECT *, {sql_parts.split_csv_lines("body")} AS lines FROM current_files) WHERE NOT contains(filename, '/')
"""


def load_daily_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered daily files into typed tables, quarantine invalid lines, and return every stored line."""
    daily_files = LoadedDailyFiles(spark, create_scratch_dir(spark))
    daily_files.load(read_table(spark, data_dir, "downloads"))
    return daily_files.all_lines()


_DAILY_FILES_QUERY = r"""
    SELECT raw_url, body, if(ends_with(raw_url, '_state.csv'), 'state', 'hospital') AS place_column,
           if(regexp_matches(raw_url, '/donations_[a-z]+\.csv$'), 'daily', 'total') AS amount_column
    FROM downloads
    WHERE status_code = 200 AND regexp_matches(raw_url, '/(donations|newdonors)_(state|facility)\.csv$')"""
LOAD_DAILY_CSVS_SQL = f"""
WITH {sql_parts.build_parsed_lines_cte(_DAILY_FILES_QUERY)}
SELECT raw_url, line_no, date, place, {sql_parts.number("amount_text")} AS amount, problem
FROM parsed WHERE problem IS NULL
UNION ALL SELECT raw_url, line_no, NULL, NULL, NULL, problem FROM parsed WHERE problem IS NOT NULL
"""


def daily_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added, revised or removed by each new version of a feed's donation file."""
    return feed_files.daily_revision_history(
        read_table(spark, data_dir, "deliveries"),
        read_table(spark, data_dir, "downloads"),
    )


DAILY_REVISION_HISTORY_SQL = f"""
WITH {sql_parts.CURRENT_FILES_CTE},
numbered AS (
    SELECT feed_id, sha, body, dense_rank() OVER (PARTITION BY feed_id ORDER BY made_at, sha) AS n
    FROM versions WHERE filename = 'donations_state.csv'
    QUALIFY row_number() OVER (PARTITION BY feed_id, sha ORDER BY raw_url DESC) = 1),
{sql_parts.build_parsed_lines_cte("SELECT *, 'state' AS place_column, 'daily' AS amount_column FROM numbered")},
sums AS (
    SELECT feed_id, n, date, place AS state, coalesce(sum(try_cast(amount_text AS BIGINT)), 0)::BIGINT AS daily
    FROM parsed WHERE problem IS NULL AND place IS NOT NULL GROUP BY ALL)
SELECT feed_id, sha, date, state, a.daily AS old_daily, b.daily AS new_daily,
       CASE WHEN a.daily IS NULL THEN 'added' WHEN b.daily IS NULL THEN 'removed' ELSE 'revised' END AS change
FROM (SELECT * REPLACE (n + 1 AS n) FROM sums) a FULL JOIN sums b USING (feed_id, n, date, state)
     JOIN numbered USING (feed_id, n)
WHERE n > 1 AND a.daily IS DISTINCT FROM b.daily
"""
