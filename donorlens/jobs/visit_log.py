"""Jobs that maintain tables derived from the visit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.operators import sketches
from donorlens.operators.ages import check_visit_ages
from donorlens.operators.changes import donor_year_changes, merge_action
from donorlens.operators.history import returning_visits
from donorlens.sources.csv_files import read_csv, write_csv
from donorlens.sources.incremental import KeyedTable
from donorlens.sources.versions import VersionStore

_DONOR_YEAR_KEY = ["donor_id", "year"]


def validate_visit_log(visits: DataFrame, output_dir: str) -> DataFrame:
    """Validate visits, write them to the ``target=prepared`` or ``target=quarantine`` partition, and read both back."""
    target = F.when(F.col("problem").isNull(), "prepared").otherwise("quarantine")
    validated_df = check_visit_ages(visits).withColumn("target", target)
    with VersionStore(visits.sparkSession, output_dir).publishing() as version_dir:
        validated_df.write.partitionBy("target").parquet(version_dir)
    return (
        visits.sparkSession.read.schema(validated_df.schema)
        .parquet(version_dir)
        .drop("target")
    )


def export_returning_visits(visits: DataFrame, output_dir: str) -> DataFrame:
    """Publish returning donors' visits as CSV, replacing the previous export, and read them back."""
    returning_df = returning_visits(visits)
    with VersionStore(visits.sparkSession, output_dir).publishing() as version_dir:
        write_csv(returning_df, version_dir)
    return read_csv(visits.sparkSession, version_dir, dict(returning_df.dtypes))


def donor_year_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the table of visit counts, keyed by donor and year."""
    return KeyedTable(
        spark,
        table_dir,
        "donor_id bigint, year int, donation_count bigint",
        _DONOR_YEAR_KEY,
    )


def merge_donor_years(visits: DataFrame, table_dir: str) -> DataFrame:
    """Merge a full snapshot of the visit log into the donor-year table, writing only changed rows.

    Returns every donor-year with its old count, new count and merge action.
    """
    table = donor_year_table(visits.sparkSession, table_dir)
    previous_df = table.read()
    previous_batch = table.last_batch()
    table.upsert(
        donor_year_changes(previous_df, visits),
        deleted=F.col("donation_count").isNull(),
    )

    changes = table.changes_after(previous_batch).select(
        *_DONOR_YEAR_KEY, F.struct("donation_count").alias("change")
    )
    new_count = F.when(F.col("change").isNull(), F.col("old_count")).otherwise(
        F.col("change.donation_count")
    )
    return (
        previous_df.withColumnRenamed("donation_count", "old_count")
        .join(changes, _DONOR_YEAR_KEY, "full")
        .select(*_DONOR_YEAR_KEY, "old_count", new_count.alias("new_count"))
        .withColumn("action", merge_action())
    )


def estimate_active_donors(visits: DataFrame, sketch_dir: str) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct donors per month, per year and overall."""
    monthly_sketches = VersionStore(visits.sparkSession, sketch_dir).write(
        sketches.build_monthly_donor_sketches(visits)
    )
    return sketches.active_donors_from_sketches(monthly_sketches)


def estimate_cohort_retention(visits: DataFrame, sketch_dir: str) -> DataFrame:
    """Write yearly sketches and use them to estimate the cohort retention matrix."""
    yearly_sketches = VersionStore(visits.sparkSession, sketch_dir).write(
        sketches.build_yearly_donor_sketches(visits)
    )
    return sketches.estimate_retention(yearly_sketches)
