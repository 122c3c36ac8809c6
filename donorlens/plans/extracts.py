"""Row-level extracts of the analyses' intermediate tables, for tracing a metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlens.functions.ages import REPORT_BANDS, STUDY_BANDS, age_at_visit
from donorlens.functions.dates import DAYS_PER_YEAR, in_years
from donorlens.functions.numbers import lenient_number
from donorlens.operators import donors, history, trends
from donorlens.plans import sql_parts
from donorlens.plans.edition import REPORT_SETTINGS
from donorlens.plans.histories import VISIT_HISTORY_SQL
from donorlens.sources.tables import read_table, read_visits


def total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published total rows, the source of all national figures."""
    return read_table(spark, data_dir, "donations_state").filter(trends.is_total_row())


TOTAL_ROWS_SQL = "SELECT * FROM donations_state WHERE state = 'ALL'"


def detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-total rows, including those with a null state."""
    return read_table(spark, data_dir, "donations_state").filter(~trends.is_total_row())


DETAIL_ROWS_SQL = "SELECT * FROM donations_state WHERE state IS DISTINCT FROM 'ALL'"


def total_rows_in_report_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total rows in the report years, which feed the monthly trend."""
    condition = trends.is_total_row() & in_years("date", *REPORT_SETTINGS.years)
    return read_table(spark, data_dir, "donations_state").filter(condition)


TOTAL_ROWS_IN_REPORT_YEARS_SQL = (
    f"{TOTAL_ROWS_SQL} AND year(date) BETWEEN 2019 AND 2024"
)


def latest_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total rows for the latest reported date, which sum to the daily digest count."""
    totals_df = total_rows(spark, data_dir)
    return totals_df.filter(F.col("date") == totals_df.agg(F.max("date")).scalar())


LATEST_TOTAL_ROWS_SQL = f"{TOTAL_ROWS_SQL} QUALIFY date = max(date) OVER ()"


def zero_filled_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily donations with null counts filled with 0, matching how they are aggregated."""
    return read_table(spark, data_dir, "donations_state").fillna({"daily": 0})


ZERO_FILLED_DONATIONS_SQL = (
    "SELECT date, state, coalesce(daily, 0) AS daily FROM donations_state"
)


def numeric_new_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily new donors with the parsed numeric count and year used for aggregation."""
    typed_cols = {"total": lenient_number(F.col("total")), "year": F.year("date")}
    return read_table(spark, data_dir, "newdonors_state").withColumns(typed_cols)


NUMERIC_NEW_DONORS_SQL = f"""
SELECT date, state, {sql_parts.number("total")} AS total, year(date)::INT AS year FROM newdonors_state
"""


def visit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw visit log, validated against its schema."""
    return read_visits(spark, data_dir)


VISIT_LOG_SQL = "SELECT * FROM visits"


def complete_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with no null values."""
    return read_visits(spark, data_dir).dropna()


COMPLETE_VISITS_SQL = "SELECT * FROM visits WHERE COLUMNS(*) IS NOT NULL"


def visits_in_report_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits in the report years. Predicate pushdown skips Parquet row groups for other years."""
    return read_visits(spark, data_dir).filter(
        in_years("visit_date", *REPORT_SETTINGS.years)
    )


VISITS_IN_REPORT_YEARS_SQL = (
    "SELECT * FROM visits WHERE year(visit_date) BETWEEN 2019 AND 2024"
)


def visit_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the donor ID, date and donor age for each visit."""
    return read_visits(spark, data_dir).select(
        "donor_id", "visit_date", age_at_visit().alias("age_at_visit")
    )


VISIT_AGES_SQL = "SELECT donor_id, visit_date, (year(visit_date) - birth_date)::INT AS age_at_visit FROM visits"


def visit_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each visit with its study age band, or null if no band matches."""
    return visit_ages(spark, data_dir).withColumn(
        "age_group", STUDY_BANDS.label(F.col("age_at_visit"))
    )


VISIT_AGE_BANDS_SQL = f"""
WITH {sql_parts.AGE_BANDS_CTE}
SELECT v.*, age_group FROM ({VISIT_AGES_SQL}) v LEFT JOIN bands ON age_at_visit BETWEEN low AND high
"""


def visits_in_report_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits in the age bands included in the report."""
    return visit_age_bands(spark, data_dir).filter(
        F.col("age_group").isin(REPORT_BANDS.labels)
    )


VISITS_IN_REPORT_BANDS_SQL = (
    f"SELECT * FROM ({VISIT_AGE_BANDS_SQL}) WHERE age_at_visit BETWEEN 17 AND 54"
)


def visits_with_first_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits that have a donor ID, enriched with the donor's first donation year."""
    visits_df = read_visits(spark, data_dir)
    return history.visit_history(visits_df).select(*visits_df.columns, "first_year")


VISITS_WITH_FIRST_YEAR_SQL = """
SELECT * FROM visits
JOIN (SELECT donor_id, min(year(visit_date))::INT AS first_year FROM visits GROUP BY 1) USING (donor_id)
"""


def previous_visit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with the previous visit date and the gap in days; both are null for a donor's first visit."""
    history_df = history.visit_history(read_visits(spark, data_dir))
    return history_df.select(
        "donor_id", "visit_date", "previous_visit_date", "days_between_visits"
    )


PREVIOUS_VISIT_DATES_SQL = f"""
SELECT donor_id, visit_date, previous_visit_date, days_between_visits FROM ({VISIT_HISTORY_SQL})
"""


def previous_visit_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with the previous visit year and the gap in calendar years."""
    history_df = history.visit_history(read_visits(spark, data_dir))
    return history_df.select(
        "donor_id", "visit_date", "previous_visit_year", "years_between_visits"
    )


PREVIOUS_VISIT_YEARS_SQL = f"""
SELECT donor_id, visit_date, previous_visit_year, years_between_visits FROM ({VISIT_HISTORY_SQL})
"""


def return_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag visits within one and two years of the previous visit; both flags are false if there is none."""
    gap_years = F.col("days_between_visits") / DAYS_PER_YEAR
    flags_df = previous_visit_dates(spark, data_dir).select(
        "donor_id",
        "visit_date",
        (gap_years <= 1).alias("within_1_year"),
        (gap_years <= 2).alias("within_2_years"),
    )
    return flags_df.fillna(False)


RETURN_FLAGS_SQL = f"""
SELECT donor_id, visit_date, (days_between_visits <= 365) IS TRUE AS within_1_year,
       (days_between_visits <= 730) IS TRUE AS within_2_years
FROM ({VISIT_HISTORY_SQL})
"""


def latest_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each donor's latest dated visit, breaking ties by earliest birth year."""
    return donors.get_last_visits(read_visits(spark, data_dir))


LATEST_VISITS_SQL = f"""
WITH {sql_parts.VALID_VISITS_CTE}
SELECT * FROM usable
QUALIFY row_number() OVER (PARTITION BY donor_id ORDER BY visit_date DESC, birth_date NULLS LAST) = 1
"""


def first_donation_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each donor's first donation year."""
    spans_df = donors.activity_span(read_visits(spark, data_dir))
    return spans_df.select("donor_id", "first_year").withColumnRenamed(
        "first_year", "first_donation_year"
    )


FIRST_DONATION_YEARS_SQL = """
SELECT donor_id, min(year(visit_date))::INT AS first_donation_year
FROM visits WHERE donor_id IS NOT NULL GROUP BY 1
"""


def donor_year_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each donor as new or returning for every year in which they donated."""
    status = donors.donor_status(
        F.col("year"), F.min("year").over(Window.partitionBy("donor_id"))
    )
    donor_years_df = donors.donor_years(read_visits(spark, data_dir))
    return donor_years_df.select("donor_id", "year", status.alias("donor_status"))


DONOR_YEAR_STATUS_SQL = f"""
WITH {sql_parts.DONOR_YEARS_CTE}
SELECT donor_id, year, if(year = first_year, 'New', 'Returning') AS donor_status FROM donor_years
"""


def regular_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return donors with at least three visits in a calendar year."""
    return donors.frequent_donors(read_visits(spark, data_dir), min_visits=3)


REGULAR_DONORS_SQL = f"""
WITH {sql_parts.DONOR_YEARS_CTE} SELECT donor_id, year, n AS donation_count FROM donor_years WHERE n >= 3
"""


def years_of_frequent_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all donor-years for donors who qualified as frequent in at least one year."""
    visits_df = read_visits(spark, data_dir)
    return donors.donor_years(visits_df).join(
        donors.frequent_donors(visits_df), "donor_id", "left_semi"
    )


YEARS_OF_FREQUENT_DONORS_SQL = f"""
WITH {sql_parts.DONOR_YEARS_CTE}
SELECT donor_id, year, n AS donation_count FROM donor_years QUALIFY max(n) OVER (PARTITION BY donor_id) >= 6
"""
