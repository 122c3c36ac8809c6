"""Summary aggregates and pivot tables that supplement the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.ages import REPORT_BANDS, STUDY_BANDS
from donorlens.functions.numbers import percent, sum_or_zero, rounded_percent
from donorlens.operators import ages, donors, history, lapse, places, trends
from donorlens.operators.ordering import with_global_position
from donorlens.plans import sql_parts
from donorlens.plans.donors import (
    DONORS_BY_AGE_YEAR_SQL,
    NEW_VS_RETURNING_SQL,
    donors_by_age_year,
    new_vs_returning,
)
from donorlens.plans.edition import REPORT_SETTINGS
from donorlens.plans.extracts import RETURN_FLAGS_SQL
from donorlens.plans.retention import COHORT_RETENTION_SQL, cohort_retention
from donorlens.plans.streams import STREAM_STATE_MONTHS_SQL
from donorlens.plans.trends import MONTHLY_TREND_SQL, STATE_CONTRIBUTION_SQL
from donorlens.sources.tables import read_table, read_visits

_REPORT_YEARS = list(range(REPORT_SETTINGS.first_year, REPORT_SETTINGS.last_year + 1))


def state_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum donations by state and calendar month."""
    return places.state_months(read_table(spark, data_dir, "donations_state"))


STATE_MONTHS_SQL = STREAM_STATE_MONTHS_SQL


def state_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum donations by state and year over the reporting period."""
    return places.state_years(
        read_table(spark, data_dir, "donations_state"), *REPORT_SETTINGS.years
    )


STATE_YEARS_SQL = """
SELECT state, year(date)::INT AS year, coalesce(sum(daily), 0)::BIGINT AS donations
FROM donations_state WHERE state <> 'ALL' AND year(date) BETWEEN 2019 AND 2024 GROUP BY ALL
"""


def all_states_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum donations across all states over the reporting period, giving the denominator for state shares."""
    return state_years(spark, data_dir).agg(sum_or_zero("donations").alias("total"))


ALL_STATES_TOTAL_SQL = (
    f"SELECT coalesce(sum(donations), 0)::BIGINT AS total FROM ({STATE_YEARS_SQL})"
)


def state_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot donations to one row per state and one column per year, filling missing values with 0."""
    return state_year_matrix_with_totals(spark, data_dir).drop("total")


STATE_YEAR_MATRIX_SQL = (
    f"SELECT state, COLUMNS('^y[0-9]') FROM ({STATE_CONTRIBUTION_SQL})"
)


def state_year_matrix_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot donations to one row per state and one column per year, with row totals."""
    return places.pivot_state_years(
        state_years(spark, data_dir), *REPORT_SETTINGS.years
    )


STATE_YEAR_MATRIX_WITH_TOTALS_SQL = (
    f"SELECT state, COLUMNS('^y[0-9]'), total FROM ({STATE_CONTRIBUTION_SQL})"
)


def states_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by total donations in ascending order."""
    return with_global_position(
        state_year_matrix_with_totals(spark, data_dir).select("state", "total"),
        ["total", "state"],
    )


STATES_BY_TOTAL_SQL = (
    f"SELECT state, total, position::BIGINT AS position FROM ({STATE_CONTRIBUTION_SQL})"
)


def state_years_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each state's yearly donations to its overall total, for use in a stacked bar chart."""
    yearly_df = state_years(spark, data_dir)
    return yearly_df.join(
        yearly_df.groupBy("state").agg(F.sum("donations").alias("total")), "state"
    )


STATE_YEARS_WITH_TOTALS_SQL = f"""
SELECT *, (sum(donations) OVER (PARTITION BY state))::BIGINT AS total FROM ({STATE_YEARS_SQL})
"""


def state_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's percentage of total donations across all states."""
    totals_df = state_year_matrix_with_totals(spark, data_dir).select("state", "total")
    return totals_df.withColumn(
        "share_pct", percent("total", totals_df.agg(F.sum("total")).scalar())
    )


STATE_SHARES_SQL = f"SELECT state, total, share_pct FROM ({STATE_CONTRIBUTION_SQL})"


def latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month of the monthly trend, if any."""
    monthly_df = trends.sum_national_by_month(
        read_table(spark, data_dir, "donations_state"), *REPORT_SETTINGS.years
    )
    return monthly_df.orderBy(F.desc("month_start")).limit(1)


LATEST_MONTH_SQL = (
    f"SELECT month_start, total_donations FROM ({MONTHLY_TREND_SQL}) WHERE is_latest"
)


def state_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's latest date, its lag in days behind the report date, and whether the years match."""
    latest_date = F.max("date")
    return (
        places.filter_valid_place_rows(
            read_table(spark, data_dir, "donations_state"), "state"
        )
        .groupBy("state")
        .agg(
            latest_date.alias("data_as_of"),
            F.datediff(F.lit(REPORT_SETTINGS.today), latest_date).alias("days_behind"),
            (F.year(latest_date) == REPORT_SETTINGS.today.year).alias(
                "is_from_this_year"
            ),
        )
    )


STATE_FRESHNESS_SQL = """
SELECT state, max(date) AS data_as_of, (DATE '2025-01-27' - data_as_of)::INT AS days_behind,
       year(data_as_of) = 2025 AS is_from_this_year
FROM donations_state WHERE state IS NOT NULL AND date IS NOT NULL GROUP BY state
"""


def log_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest visit dates, which determine the retention matrix's year range."""
    visits_df = read_visits(spark, data_dir)
    return visits_df.agg(
        F.min("visit_date").alias("first_day"), F.max("visit_date").alias("last_day")
    )


LOG_BOUNDS_SQL = (
    "SELECT min(visit_date) AS first_day, max(visit_date) AS last_day FROM visits"
)


def lapse_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lapse cutoff date. Donors whose last visit is on or before it are considered lapsed."""
    visits_df = donors.filter_known_donors(read_visits(spark, data_dir))
    return visits_df.agg(
        F.date_sub(F.max("visit_date"), lapse.LAPSE_DAYS).alias("lapsed_until")
    )


LAPSE_CUTOFF_SQL = "SELECT max(visit_date) - 365 AS lapsed_until FROM visits WHERE donor_id IS NOT NULL"


def distinct_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct donor count for the entire visit log."""
    return read_visits(spark, data_dir).agg(
        F.count_distinct("donor_id").alias("donors")
    )


DISTINCT_DONORS_SQL = "SELECT count(DISTINCT donor_id) AS donors FROM visits"


def filled_values_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null donor IDs and non-null birth years by visit year."""
    return (
        donors.filter_dated_visits(read_visits(spark, data_dir))
        .groupBy(donors.visit_year())
        .agg(
            F.count("donor_id").alias("with_donor"),
            F.count("birth_date").alias("with_birth_year"),
        )
    )


FILLED_VALUES_BY_YEAR_SQL = """
SELECT year(visit_date)::INT AS year, count(donor_id) AS with_donor, count(birth_date) AS with_birth_year
FROM visits WHERE visit_date IS NOT NULL GROUP BY 1
"""


def birth_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank recorded birth years by descending visit count to expose placeholder values such as 1900."""
    counts_df = (
        read_visits(spark, data_dir)
        .groupBy("birth_date")
        .agg(F.count("*").alias("visits"))
    )
    return with_global_position(counts_df.dropna(), [F.desc("visits"), "birth_date"])


BIRTH_YEAR_COUNTS_SQL = """
SELECT birth_date, count(*) AS visits, row_number() OVER (ORDER BY count(*) DESC, birth_date) AS position
FROM visits WHERE birth_date IS NOT NULL GROUP BY 1
"""


def donor_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits by donor and year."""
    return donors.donor_years(read_visits(spark, data_dir))


DONOR_YEARS_SQL = f"WITH {sql_parts.DONOR_YEARS_CTE} SELECT donor_id, year, n AS donation_count FROM donor_years"


def donor_years_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits by donor and year, numbering rows by donor ascending and year descending, with nulls last."""
    counts_df = (
        read_visits(spark, data_dir).groupBy("donor_id", donors.visit_year()).count()
    )
    sort_keys = [F.asc_nulls_last("donor_id"), F.desc_nulls_last("year")]
    return with_global_position(
        counts_df.withColumnRenamed("count", "donation_count"), sort_keys
    )


DONOR_YEARS_NEWEST_FIRST_SQL = """
SELECT *, row_number() OVER (ORDER BY donor_id NULLS LAST, year DESC NULLS LAST) AS position
FROM (SELECT donor_id, year(visit_date)::INT AS year, count(*) AS donation_count FROM visits GROUP BY ALL)
"""


def mean_visits_per_donor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of visits per active donor for each year."""
    return (
        donor_years(spark, data_dir)
        .groupBy("year")
        .agg(F.avg("donation_count").alias("mean_visits"))
    )


MEAN_VISITS_PER_DONOR_SQL = f"""
WITH {sql_parts.VALID_VISITS_CTE}
SELECT year(visit_date)::INT AS year, count(*) / count(DISTINCT donor_id) AS mean_visits FROM usable GROUP BY 1
"""


def returning_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of returning donors for each year, rounded to a whole number."""
    returning_pct = rounded_percent(
        "returning_donors", F.col("new_donors") + F.col("returning_donors")
    )
    return new_vs_returning(spark, data_dir).select(
        "year", returning_pct.alias("returning_pct")
    )


RETURNING_SHARE_BY_YEAR_SQL = f"""
SELECT year, {sql_parts.whole_percent("returning_donors", "new_donors + returning_donors")} AS returning_pct
FROM ({NEW_VS_RETURNING_SQL})
"""


def return_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits within one year and within two years of the donor's previous visit."""
    return history.link_visit_counts(
        donors.filter_valid_visits(read_visits(spark, data_dir))
    ).agg(
        sum_or_zero(history.count_visits_within(1)).alias("within_1_year"),
        sum_or_zero(history.count_visits_within(2)).alias("within_2_years"),
    )


RETURN_FLAG_COUNTS_SQL = f"""
SELECT count(*) FILTER (within_1_year) AS within_1_year, count(*) FILTER (within_2_years) AS within_2_years
FROM ({RETURN_FLAGS_SQL})
"""


def next_year_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-year retention for the focus-year cohort, as quoted in the report's example sentence."""
    is_focus_cohort_next_year = (F.col("cohort_year") == REPORT_SETTINGS.focus_year) & (
        F.col("year_offset") == 1
    )
    return cohort_retention(spark, data_dir).filter(is_focus_cohort_next_year)


NEXT_YEAR_RETENTION_SQL = f"SELECT * FROM ({COHORT_RETENTION_SQL}) WHERE cohort_year = 2023 AND year_offset = 1"


def donor_band_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each donor's first and last visit dates within each age band."""
    age_group = STUDY_BANDS.label_at(F.col("position")).alias("age_group")
    return ages.get_age_band_spans(read_visits(spark, data_dir)).select(
        age_group, "donor_id", "first_visit", "last_visit"
    )


DONOR_BAND_SPANS_SQL = f"""
WITH {sql_parts.VALID_VISITS_CTE}, {sql_parts.AGE_BANDS_CTE}
SELECT age_group, donor_id, min(visit_date) AS first_visit, max(visit_date) AS last_visit
FROM usable JOIN bands ON year(visit_date) - birth_date BETWEEN low AND high GROUP BY ALL
"""


def age_year_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct donors for every age band and report year, filling missing combinations with 0."""
    bands_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(REPORT_BANDS.labels)).alias("age_group")
    )
    grid_df = bands_df.withColumn("year", F.explode(F.lit(_REPORT_YEARS)))
    return grid_df.join(
        donors_by_age_year(spark, data_dir), grid_df.columns, "left"
    ).fillna({"donors": 0})


AGE_YEAR_GRID_SQL = f"""
WITH {sql_parts.AGE_BANDS_CTE}
SELECT age_group, year, coalesce(donors, 0) AS donors
FROM (SELECT age_group, unnest(range(2019, 2025))::INT AS year FROM bands WHERE high < 55)
     LEFT JOIN ({DONORS_BY_AGE_YEAR_SQL}) USING (age_group, year)
"""


def age_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot distinct donor counts to one row per age band and one column per year."""
    return (
        donors_by_age_year(spark, data_dir)
        .groupBy("age_group")
        .pivot("year", _REPORT_YEARS)
        .sum("donors")
        .fillna(0)
    )


_DONORS_PER_YEAR_COLUMNS = ", ".join(
    f'coalesce(max(donors) FILTER (year = {year}), 0) AS "{year}"'
    for year in _REPORT_YEARS
)
AGE_YEAR_MATRIX_SQL = f"SELECT age_group, {_DONORS_PER_YEAR_COLUMNS} FROM ({DONORS_BY_AGE_YEAR_SQL}) GROUP BY age_group"
