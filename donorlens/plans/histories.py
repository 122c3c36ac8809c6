"""Plans for donor visit history and lapsed donor analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.jobs import visit_log
from donorlens.operators import history, lapse
from donorlens.plans import sql_parts
from donorlens.sources.scratch import create_scratch_dir
from donorlens.sources.tables import read_visits


def visit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each visit with donor status, previous visit, time between visits and age at visit."""
    return history.visit_history(read_visits(spark, data_dir))


def _build_visit_history_sql(source_table: str) -> str:
    return f"""
SELECT *, (min(year(visit_date)) OVER (PARTITION BY donor_id))::INT AS first_year,
       CASE WHEN year(visit_date) = first_year THEN 'New' ELSE 'Returning' END AS donor_status,
       lag(visit_date) OVER (PARTITION BY donor_id ORDER BY visit_date NULLS LAST, birth_date NULLS LAST)
       AS previous_visit_date,
       (visit_date - previous_visit_date)::INT AS days_between_visits,
       year(previous_visit_date)::INT AS previous_visit_year,
       (year(visit_date) - previous_visit_year)::INT AS years_between_visits,
       (year(visit_date) - birth_date)::INT AS age_at_visit
FROM {source_table} WHERE donor_id IS NOT NULL
"""


VISIT_HISTORY_SQL = _build_visit_history_sql("visits")


def repeat_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days between each donor's consecutive visits, excluding incomplete rows."""
    return history.repeat_visit_gaps(read_visits(spark, data_dir))


REPEAT_VISIT_GAPS_SQL = f"""
SELECT donor_id, visit_date, previous_visit_date, days_between_visits
FROM ({VISIT_HISTORY_SQL}) WHERE days_between_visits IS NOT NULL
"""


def export_returning_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export returning donors' visits to CSV and return the exported rows."""
    return visit_log.export_returning_visits(
        read_visits(spark, data_dir), create_scratch_dir(spark)
    )


EXPORT_RETURNING_VISITS_SQL = f"""
SELECT donor_id, visit_date, birth_date, previous_visit_date, days_between_visits / 365 AS years_since_previous,
       days_between_visits <= 365 AS within_1_year, days_between_visits <= 730 AS within_2_years
FROM ({VISIT_HISTORY_SQL}) WHERE year(visit_date) > first_year
"""


def sorted_visit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the visit log by donor, then by visit date descending, and add a global row number."""
    row_location_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    return history.sorted_visit_log(
        read_visits(spark, data_dir), tie_break=F.pmod(row_location_hash, 65_536)
    )


SORTED_VISIT_LOG_SQL = """
SELECT row_number() OVER (ORDER BY donor_id NULLS LAST, visit_date DESC NULLS LAST, birth_date NULLS LAST)
       AS position, *
FROM visits
"""


def lapsed_donor_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full visit history of donors who have been inactive for at least a year."""
    return lapse.lapsed_donor_visits(read_visits(spark, data_dir))


LAPSED_DONOR_VISITS_SQL = f"""
SELECT * FROM ({VISIT_HISTORY_SQL})
QUALIFY max(visit_date) OVER (PARTITION BY donor_id) <= max(visit_date) OVER () - 365
"""


def lapsed_donor_last_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest visit of each lapsed donor, for use as a recall list."""
    return lapse.lapsed_donor_last_visit(read_visits(spark, data_dir))


LAPSED_DONOR_LAST_VISIT_SQL = f"""
WITH {sql_parts.VALID_VISITS_CTE},
days AS (SELECT donor_id, visit_date, min(birth_date) AS birth_date FROM usable GROUP BY ALL)
SELECT * FROM ({_build_visit_history_sql("days")})
QUALIFY visit_date = max(visit_date) OVER (PARTITION BY donor_id) AND visit_date <= max(visit_date) OVER () - 365
"""


def lapse_by_first_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lapsed donors, and the one-time donors among them, by first donation year."""
    return lapse.lapse_by_first_year(read_visits(spark, data_dir))


LAPSE_BY_FIRST_YEAR_SQL = f"""
WITH {sql_parts.VALID_VISITS_CTE},
spans AS (
    SELECT year(min(visit_date))::INT AS first_year, max(visit_date) - min(visit_date) AS span,
           count(DISTINCT visit_date) AS days,
           max(visit_date) <= (SELECT max(visit_date) FROM usable) - 365 AS lapsed
    FROM usable GROUP BY donor_id)
SELECT first_year, count(*) AS donors, count(*) FILTER (lapsed) AS lapsed_donors,
       count(*) FILTER (lapsed AND days = 1) AS one_time_donors, 100 * lapsed_donors / donors AS lapsed_pct,
       avg(span) FILTER (lapsed) AS avg_days_before_lapse
FROM spans GROUP BY first_year
"""


def donor_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each donor's visits into spells separated by at least a year of inactivity."""
    return lapse.donor_spells(read_visits(spark, data_dir))


DONOR_SPELLS_SQL = f"""
WITH {sql_parts.VALID_VISITS_CTE},
starts AS (
    SELECT donor_id, visit_date AS first_visit,
           (row_number() OVER (PARTITION BY donor_id ORDER BY visit_date))::INT AS spell_no
    FROM ({_build_visit_history_sql("usable")}) WHERE coalesce(days_between_visits >= 365, true))
SELECT u.donor_id, spell_no, first_visit, max(visit_date) AS last_visit, count(*) AS visits,
       last_visit <= (SELECT max(visit_date) FROM usable) - 365 AS has_lapsed
FROM usable u ASOF JOIN starts s ON u.donor_id = s.donor_id AND visit_date >= first_visit
GROUP BY u.donor_id, spell_no, first_visit
"""


def rolling_active_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and lapsed donors as of each calendar day."""
    return lapse.rolling_active_donors(read_visits(spark, data_dir))


ROLLING_ACTIVE_DONORS_SQL = f"""
WITH {sql_parts.VALID_VISITS_CTE},
calendar AS (
    SELECT unnest(generate_series(min(visit_date), max(visit_date), INTERVAL 1 DAY))::DATE AS date FROM usable),
waits AS (
    SELECT visit_date, lead(visit_date, 1, DATE '9999-12-31') OVER (PARTITION BY donor_id ORDER BY visit_date)
           AS next_date
    FROM usable)
SELECT date, count(*) FILTER (date - visit_date < 365) AS active_donors,
       count(*) FILTER (date - visit_date >= 365) AS lapsed_donors
FROM calendar JOIN waits ON visit_date <= date AND date < next_date GROUP BY date
"""
