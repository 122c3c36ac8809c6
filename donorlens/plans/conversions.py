"""Plans that parse raw text into typed values and format values as chart labels and messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions import paths
from donorlens.functions.ages import born_on
from donorlens.functions.dates import DAYS_PER_YEAR, month_label, month_start
from donorlens.functions.numbers import lenient_number, format_share_label
from donorlens.operators import deliveries, donors, feed_files, polls, trends
from donorlens.plans import sql_parts
from donorlens.plans.donors import DONOR_ACTIVITY_SPAN_SQL
from donorlens.plans.feeds import LOAD_DAILY_CSVS_SQL
from donorlens.plans.summaries import state_shares
from donorlens.plans.trends import (
    DAILY_DIGEST_SQL,
    NEW_DONORS_BY_YEAR_SQL,
    STATE_CONTRIBUTION_SQL,
    daily_digest,
    new_donors_by_year,
)
from donorlens.sources.tables import read_table, read_visits


def count_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw new-donor count string with its frequency and parsed value."""
    counts_df = (
        read_table(spark, data_dir, "newdonors_state")
        .groupBy("total")
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.withColumn("value", lenient_number(F.col("total")))


COUNT_SPELLINGS_SQL = f"""
SELECT total, count(*) AS row_count, {sql_parts.number("total")} AS value FROM newdonors_state GROUP BY total
"""


def delivered_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines in the delivered daily files by parsed date; rejected lines are grouped under null."""
    files_df = feed_files.filter_daily_file_downloads(
        read_table(spark, data_dir, "downloads")
    )
    return (
        feed_files.parse_daily_files(files_df)
        .groupBy("date")
        .agg(F.count("*").alias("lines"))
    )


DELIVERED_DATES_SQL = (
    f"SELECT date, count(*) AS lines FROM ({LOAD_DAILY_CSVS_SQL}) GROUP BY date"
)


def delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivery's UTC timestamp and date, returning null for invalid input."""
    made_at = deliveries.delivery_time()
    df = read_table(spark, data_dir, "deliveries")
    return df.select(
        "feed_id", "sha", made_at.alias("made_at"), F.to_date(made_at).alias("made_on")
    ).distinct()


DELIVERY_TIMES_SQL = f"""
WITH {sql_parts.DATED_DELIVERIES_CTE}
SELECT DISTINCT feed_id, sha, made_at, made_at::DATE AS made_on
FROM deliveries LEFT JOIN dated USING (feed_id, sha)
"""


def poll_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivery SHA and date from each poll's JSON response."""
    return polls.parse_poll_responses(read_table(spark, data_dir, "polls")).select(
        "poll_id", "sha", "delivered_on"
    )


POLL_ANSWERS_SQL = f"""
WITH {sql_parts.POLL_RESPONSES_CTE}
SELECT poll_id, sha,
       CASE WHEN strftime(made_at, '%Y-%m-%dT%H:%M:%SZ') = made_text THEN made_at::DATE END AS delivered_on
FROM (SELECT *, try_strptime(made_text, '%Y-%m-%dT%H:%M:%SZ') AS made_at FROM answers)
"""


def download_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the target file name, stem and extension from each download URL."""
    name = F.col("name")
    return (
        read_table(spark, data_dir, "downloads")
        .select("raw_url", paths.url_name(F.col("raw_url")).alias("name"))
        .withColumns(
            {
                "stem": paths.stem(name),
                "extension": paths.extension(name),
                "is_csv": paths.is_csv(name),
            }
        )
    )


DOWNLOAD_NAMES_SQL = r"""
SELECT raw_url, name, left(name, length(name) - length(extension)) AS stem, extension,
       ends_with(name, '.csv') AS is_csv
FROM (SELECT raw_url, regexp_extract(regexp_extract(raw_url, '^[^?#]*'), '[^/]*$') AS name,
             regexp_extract(name, '(?s)[^.].*(\.[^.]*)$', 1) AS extension
      FROM downloads)
"""


def birth_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct recorded birth year to a representative date."""
    return (
        read_visits(spark, data_dir)
        .select("birth_date")
        .distinct()
        .withColumn("born_on", born_on())
    )


BIRTH_DAYS_SQL = """
SELECT DISTINCT birth_date,
       CASE WHEN birth_date BETWEEN 1678 AND 2262 THEN make_date(birth_date, 1, 1) END AS born_on
FROM visits
"""


def donations_with_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily donations with the year and month number used for seasonal comparison."""
    date_parts = {"year": F.year("date"), "month": F.month("date")}
    return read_table(spark, data_dir, "donations_state").withColumns(date_parts)


DONATIONS_WITH_DATE_PARTS_SQL = (
    "SELECT *, year(date)::INT AS year, month(date)::INT AS month FROM donations_state"
)


def donations_with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily donations with the month start date that the monthly trend groups by."""
    return read_table(spark, data_dir, "donations_state").withColumn(
        "month_start", month_start("date")
    )


DONATIONS_WITH_MONTH_SQL = (
    "SELECT *, date_trunc('month', date)::DATE AS month_start FROM donations_state"
)


def donor_tenure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of days between each donor's first and last donation."""
    spans_df = donors.activity_span(read_visits(spark, data_dir))
    return spans_df.select(
        "donor_id", F.datediff("last_donation", "first_donation").alias("tenure_days")
    )


DONOR_TENURE_DAYS_SQL = f"""
SELECT donor_id, (last_donation - first_donation)::INT AS tenure_days FROM ({DONOR_ACTIVITY_SPAN_SQL})
"""


def donor_tenure_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each donor's tenure as both a calendar-year difference and elapsed days divided by 365."""
    years_elapsed = F.datediff("last_donation", "first_donation") / DAYS_PER_YEAR
    spans_df = donors.activity_span(read_visits(spark, data_dir))
    return spans_df.select(
        "donor_id", "years_active", years_elapsed.alias("years_elapsed")
    )


DONOR_TENURE_YEARS_SQL = f"""
SELECT donor_id, years_active, (last_donation - first_donation) / 365 AS years_elapsed
FROM ({DONOR_ACTIVITY_SPAN_SQL})
"""


def date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national daily series with time-axis labels for charts."""
    return trends.sum_national_by_day(
        read_table(spark, data_dir, "donations_state")
    ).withColumns(
        {
            "day": F.col("date").cast("string"),
            "month_label": month_label("date"),
            "month_name": F.monthname("date"),
        }
    )


DATE_LABELS_SQL = """
SELECT date, coalesce(sum(daily), 0)::BIGINT AS donations, strftime(date, '%Y-%m-%d') AS day,
       strftime(date, '%b %Y') AS month_label, strftime(date, '%b') AS month_name
FROM donations_state WHERE state = 'ALL' AND date IS NOT NULL GROUP BY date
"""


def state_bar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each state's bar chart label, e.g. ``1,204 (6.2%)``."""
    return state_shares(spark, data_dir).select(
        "state", format_share_label("total", "share_pct").alias("label")
    )


STATE_BAR_LABELS_SQL = f"SELECT state, label FROM ({STATE_CONTRIBUTION_SQL})"


def new_donor_bar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new-donor bar chart labels: the year as a string and the count truncated to an integer."""
    return new_donors_by_year(spark, data_dir).select(
        F.col("year").cast("string"), F.col("new_donors").cast("long")
    )


NEW_DONOR_BAR_LABELS_SQL = f"""
SELECT year::VARCHAR AS year, trunc(new_donors)::BIGINT AS new_donors FROM ({NEW_DONORS_BY_YEAR_SQL})
"""


def daily_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the daily digest message, for a client to post."""
    return daily_digest(spark, data_dir).select("message")


DAILY_MESSAGE_SQL = f"SELECT message FROM ({DAILY_DIGEST_SQL})"
