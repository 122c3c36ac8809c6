"""Plans for table profiling, data quality checks and cross-source reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from donorlens.jobs import visit_log
from donorlens.operators import ages, quality
from donorlens.plans import sql_parts
from donorlens.sources.schemas import DAILY_TABLES, get_column_types
from donorlens.sources.scratch import create_scratch_dir
from donorlens.sources.tables import read_daily_tables, read_table, read_visits


def profile_daily_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type, null count and distinct count of each column in the daily tables."""
    return quality.profile_tables(read_daily_tables(spark, data_dir))


PROFILE_DAILY_TABLES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position,
           replace(lower(typeof(min({column}))), 'varchar', 'string') AS data_type, count(*) AS row_count,
           count(*) FILTER ({column} IS NULL) AS null_count, count(DISTINCT {column}) AS distinct_count
    FROM {table}"""
    for table in DAILY_TABLES
    for position, column in enumerate(get_column_types(table), start=1)
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in the daily tables, skipping distinct counts to avoid shuffling their rows."""
    profile_df = quality.profile_tables(
        read_daily_tables(spark, data_dir), count_distinct=False
    )
    return profile_df.select("table_name", "column_name", "row_count", "null_count")


NULL_PROFILE_SQL = f"SELECT table_name, column_name, row_count, null_count FROM ({PROFILE_DAILY_TABLES_SQL})"


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names, ordinal positions, data types and row count of each daily table."""
    return quality.profile_tables(
        read_daily_tables(spark, data_dir), count_distinct=False
    ).drop("null_count")


SCHEMA_PROFILE_SQL = (
    f"SELECT * EXCLUDE (null_count, distinct_count) FROM ({PROFILE_DAILY_TABLES_SQL})"
)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct states and hospitals in each daily table, without normalizing spelling variants."""
    return quality.get_distinct_locations(read_daily_tables(spark, data_dir))


DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS row_count
    FROM {table} GROUP BY {column}"""
    for table in DAILY_TABLES
    for column in {"state", "hospital"} & get_column_types(table).keys()
)


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each date's published total against the sum of the state counts."""
    return quality.reconcile_totals(read_table(spark, data_dir, "donations_state"))


RECONCILE_TOTALS_SQL = """
SELECT date, coalesce(sum(daily) FILTER (state = 'ALL'), 0)::BIGINT AS reported_total,
       coalesce(sum(daily), 0)::BIGINT - reported_total AS detail_total,
       reported_total - detail_total AS difference, difference = 0 AS is_match,
       count(*) FILTER (state = 'ALL') > 0 AS has_total_row
FROM donations_state WHERE date IS NOT NULL GROUP BY date
"""


def reconcile_facility_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each date's national total against the sum of the hospital counts."""
    return quality.reconcile_facility_totals(
        read_table(spark, data_dir, "donations_state"),
        read_table(spark, data_dir, "donations_facility"),
    )


RECONCILE_FACILITY_TOTALS_SQL = """
SELECT date, sum(in_total)::BIGINT AS national_total, sum(at_site)::BIGINT AS facility_total,
       count(DISTINCT hospital) AS hospitals, national_total - facility_total AS difference,
       coalesce(difference = 0, false) AS is_match
FROM (SELECT date, coalesce(daily, 0) AS in_total FROM donations_state WHERE state = 'ALL'
      UNION ALL BY NAME SELECT date, hospital, coalesce(daily, 0) AS at_site FROM donations_facility)
WHERE date IS NOT NULL GROUP BY date
"""


def visit_log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly visit log counts with the published national counts."""
    source_dfs = [
        read_table(spark, data_dir, table)
        for table in ("visits", "donations_state", "newdonors_state")
    ]
    return quality.compute_visit_log_coverage(*source_dfs)


VISIT_LOG_COVERAGE_SQL = f"""
WITH logged AS (SELECT date_trunc('month', visit_date)::DATE AS month_start, count(*) AS n FROM visits GROUP BY 1),
firsts AS (
    SELECT date_trunc('month', day)::DATE AS month_start, count(*) AS n
    FROM (SELECT min(visit_date) AS day FROM visits WHERE donor_id IS NOT NULL GROUP BY donor_id) GROUP BY 1),
given AS (
    SELECT date_trunc('month', date)::DATE AS month_start, sum(daily)::BIGINT AS n
    FROM donations_state WHERE state = 'ALL' GROUP BY 1),
joined AS (
    SELECT date_trunc('month', date)::DATE AS month_start, sum({sql_parts.number("total")}) AS n
    FROM newdonors_state WHERE state = 'ALL' GROUP BY 1)
SELECT month_start, coalesce(logged.n, 0) AS logged_visits, coalesce(firsts.n, 0) AS logged_new_donors,
       coalesce(given.n, 0) AS published_donations, coalesce(joined.n, 0) AS published_new_donors,
       100 * logged_visits / nullif(given.n, 0) AS coverage_pct
FROM logged FULL JOIN firsts USING (month_start) FULL JOIN given USING (month_start)
     FULL JOIN joined USING (month_start)
WHERE month_start IS NOT NULL
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges for which a hospital reported no data."""
    return quality.find_reporting_gaps(
        read_table(spark, data_dir, "donations_facility")
    )


REPORTING_GAPS_SQL = """
SELECT hospital, date + 1 AS gap_start, lead(date) OVER (PARTITION BY hospital ORDER BY date) - 1 AS gap_end,
       (gap_end - date)::INT AS missing_days
FROM donations_facility WHERE hospital IS NOT NULL AND date IS NOT NULL AND daily IS NOT NULL
QUALIFY missing_days > 0
"""


def daily_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each hospital's daily counts, such as data entry errors or large donation drives."""
    return quality.daily_outliers(read_table(spark, data_dir, "donations_facility"))


DAILY_OUTLIERS_SQL = """
WITH days AS (
    SELECT hospital, date, sum(daily)::BIGINT AS donations FROM donations_facility
    WHERE hospital IS NOT NULL AND date IS NOT NULL AND daily IS NOT NULL GROUP BY ALL),
centred AS (SELECT *, median(donations::DOUBLE) OVER (PARTITION BY hospital, year(date)) AS usual FROM days)
SELECT *, median(abs(donations - usual)) OVER (PARTITION BY hospital, year(date)) AS spread
FROM centred QUALIFY spread > 0 AND abs(donations - usual) > 6 * spread
"""


def validate_visit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the visit log for age analysis, quarantining rows that would otherwise be silently dropped."""
    return visit_log.validate_visit_log(
        read_visits(spark, data_dir), create_scratch_dir(spark)
    )


VALIDATE_VISIT_LOG_SQL = f"""
WITH {sql_parts.AGE_BANDS_CTE},
aged AS (
    SELECT *, CASE WHEN birth_date BETWEEN 1678 AND 2262 THEN make_date(birth_date, 1, 1) END AS born_on,
           (year(visit_date) - birth_date)::INT AS age_at_visit
    FROM (SELECT *, count(*) AS copies FROM visits GROUP BY ALL))
SELECT aged.*, age_group,
       CASE WHEN donor_id IS NULL THEN 'no_donor' WHEN visit_date IS NULL THEN 'no_date'
            WHEN birth_date IS NULL THEN 'no_birth_year' WHEN age_group IS NULL THEN 'age' END AS problem
FROM aged LEFT JOIN bands ON age_at_visit BETWEEN low AND high
"""


def birth_year_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find donors with conflicting birth years across their visits."""
    return ages.find_birth_year_conflicts(read_visits(spark, data_dir))


BIRTH_YEAR_CONFLICTS_SQL = """
WITH noted AS (
    SELECT *, count(*) OVER (PARTITION BY donor_id, birth_date) AS n
    FROM visits WHERE donor_id IS NOT NULL AND birth_date IS NOT NULL)
SELECT donor_id, count(DISTINCT birth_date) AS birth_years, min(birth_date) AS lowest_year,
       max(birth_date) AS highest_year, first(birth_date ORDER BY n DESC, birth_date) AS usual_year,
       count(*) - max(n) AS other_rows
FROM noted GROUP BY donor_id HAVING birth_years > 1
"""
