"""Plans for storing and comparing full snapshots of the visit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.dates import in_years
from donorlens.jobs import visit_log
from donorlens.operators import changes
from donorlens.operators.combine import union_by_name
from donorlens.operators.donors import frequent_donors
from donorlens.plans.edition import PREVIOUS_SNAPSHOT_DATE, REPORT_SETTINGS
from donorlens.sources.scratch import create_scratch_dir
from donorlens.sources.snapshots import VisitSnapshots
from donorlens.sources.tables import read_table, read_visits


def _read_both_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "visits_earlier"), read_visits(spark, data_dir)


def _write_both_snapshots(spark: SparkSession, data_dir: str) -> VisitSnapshots:
    previous_df, current_df = _read_both_snapshots(spark, data_dir)
    snapshots = VisitSnapshots(spark, create_scratch_dir(spark))
    snapshots.store(previous_df, PREVIOUS_SNAPSHOT_DATE)
    snapshots.store(current_df, REPORT_SETTINGS.today)
    return snapshots


def replace_visit_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supersede the previous snapshot with the current log, then read both back and return control totals."""
    snapshots = _write_both_snapshots(spark, data_dir)
    snapshot_dfs = {
        "current": snapshots.read(),
        PREVIOUS_SNAPSHOT_DATE.isoformat(): snapshots.read(PREVIOUS_SNAPSHOT_DATE),
    }
    return union_by_name(
        changes.snapshot_totals(df).select(F.lit(label).alias("read_as"), "*")
        for label, df in snapshot_dfs.items()
    )


REPLACE_VISIT_SNAPSHOT_SQL = """
SELECT read_as, coalesce(year(visit_date), -1)::INT AS year, count(*) AS row_count,
       count(DISTINCT donor_id) AS donors, coalesce(sum(birth_date), 0)::BIGINT AS birth_year_sum
FROM (SELECT 'current' AS read_as, * FROM visits UNION ALL SELECT '2024-08-18', * FROM visits_earlier)
GROUP BY ALL
"""


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both snapshots and read without a date, which returns only the latest snapshot."""
    return _write_both_snapshots(spark, data_dir).read()


CURRENT_SNAPSHOT_SQL = "SELECT * FROM visits"


def dated_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both snapshots and read the previous one by its snapshot date."""
    return _write_both_snapshots(spark, data_dir).read(PREVIOUS_SNAPSHOT_DATE)


DATED_SNAPSHOT_SQL = "SELECT * FROM visits_earlier"


def check_dated_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """List donors with at least six year-to-date visits in the previous snapshot, to audit a past report."""
    year = PREVIOUS_SNAPSHOT_DATE.year
    return frequent_donors(
        dated_snapshot(spark, data_dir).filter(in_years("visit_date", year, year))
    )


CHECK_DATED_SNAPSHOT_SQL = """
SELECT donor_id, 2024 AS year, count(*) AS donation_count FROM visits_earlier
WHERE donor_id IS NOT NULL AND year(visit_date) = 2024 GROUP BY donor_id HAVING count(*) >= 6
"""


def visit_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added to or removed from the visit log since the previous snapshot."""
    return changes.diff_snapshots(*_read_both_snapshots(spark, data_dir))


VISIT_SNAPSHOT_DIFF_SQL = """
SELECT coalesce(a.donor_id, b.donor_id) AS donor_id, coalesce(a.visit_date, b.visit_date) AS visit_date,
       coalesce(a.birth_date, b.birth_date) AS birth_date, coalesce(a.n, 0) AS earlier_copies,
       coalesce(b.n, 0) AS current_copies,
       CASE WHEN current_copies > earlier_copies THEN 'added' ELSE 'removed' END AS change
FROM (SELECT *, count(*) AS n FROM visits_earlier GROUP BY ALL) a
     FULL JOIN (SELECT *, count(*) AS n FROM visits GROUP BY ALL) b
     ON a.donor_id IS NOT DISTINCT FROM b.donor_id AND a.visit_date IS NOT DISTINCT FROM b.visit_date
        AND a.birth_date IS NOT DISTINCT FROM b.birth_date
WHERE a.n IS DISTINCT FROM b.n
"""

_DONOR_YEARS_FULL_JOIN = " FULL JOIN ".join(
    f"""(SELECT donor_id, year, n, year = min(year) OVER (PARTITION BY donor_id) AS is_new
     FROM (SELECT donor_id, year(visit_date)::INT AS year, count(*) AS n FROM {table}
           WHERE donor_id IS NOT NULL AND visit_date IS NOT NULL GROUP BY ALL)) {alias}"""
    for table, alias in (("visits_earlier", "a"), ("visits", "b"))
)


def merge_donor_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the donor-year table from the previous snapshot, merge the current log and return each row's action."""
    previous_df, current_df = _read_both_snapshots(spark, data_dir)
    table_dir = create_scratch_dir(spark)
    visit_log.merge_donor_years(previous_df, table_dir)
    return visit_log.merge_donor_years(current_df, table_dir)


MERGE_DONOR_YEARS_SQL = f"""
SELECT donor_id, year, a.n AS old_count, b.n AS new_count,
       CASE WHEN a.n = b.n THEN 'unchanged' WHEN a.n <> b.n THEN 'updated'
            WHEN a.n IS NULL THEN 'inserted' ELSE 'deleted' END AS action
FROM {_DONOR_YEARS_FULL_JOIN} USING (donor_id, year)
"""


def donor_count_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving and corrected visits changed the yearly new and returning donor counts."""
    return changes.donor_count_restatement(*_read_both_snapshots(spark, data_dir))


DONOR_COUNT_RESTATEMENT_SQL = f"""
SELECT year, count(*) FILTER (a.is_new) AS new_before, count(*) FILTER (NOT a.is_new) AS returning_before,
       count(*) FILTER (b.is_new) AS new_after, count(*) FILTER (NOT b.is_new) AS returning_after,
       count(*) - count(a.n) AS gained, count(*) - count(b.n) AS lost,
       count(*) FILTER (a.is_new <> b.is_new) AS reclassified
FROM {_DONOR_YEARS_FULL_JOIN} USING (donor_id, year) GROUP BY 1
"""
