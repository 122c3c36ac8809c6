"""Republish the retention matrices whenever a new full snapshot of the visit log arrives.

A snapshot is delivered as a Parquet file or directory named ``<yyyy-MM-dd>``, followed by an empty
``<yyyy-MM-dd>.complete`` marker file. A ``VisitSnapshots`` directory uses the same layout.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.operators.patterns import build_giving_patterns
from donorlens.operators.retention import cohort_retention
from donorlens.sources.filesystem import list_stems_with_suffix
from donorlens.sources.schemas import enforce_schema
from donorlens.sources.tables import create_file_stream_reader
from donorlens.sources.versions import COMPLETE_SUFFIX, VersionStore
from donorlens.streaming.runner import process_available_batches


def _build_retention_report(visits: DataFrame, snapshot_date: date) -> DataFrame:
    return cohort_retention(build_giving_patterns(visits)).select(
        "min_visits",
        "cohort_year",
        "year_offset",
        F.lit(snapshot_date).alias("snapshot_date"),
        "cohort_size",
        "retention_pct",
    )


def _publish_new_snapshot_reports(
    spark: SparkSession, landing_dir: str, reports: VersionStore
) -> None:
    """Publish missing reports, labelled by snapshot name so the newest is current regardless of arrival order."""
    published = reports.folders()
    for name in list_stems_with_suffix(spark, landing_dir, COMPLETE_SUFFIX):
        if name not in published:
            visits = enforce_schema(
                spark.read.parquet(f"{landing_dir}/{name}"), "visits"
            )
            reports.write(
                _build_retention_report(visits, date.fromisoformat(name.split("~")[0])),
                name,
            )


def refresh_retention_report(
    spark: SparkSession, landing_dir: str, store_dir: str
) -> VersionStore:
    """Publish a report for each complete snapshot that lacks one, and return the report store."""
    reports = VersionStore(spark, f"{store_dir}/reports")

    def publish_reports(_markers: DataFrame, _batch: int) -> bool:
        # Empty marker files trigger a micro-batch but produce no rows, so snapshots are discovered by filename.
        _publish_new_snapshot_reports(spark, landing_dir, reports)
        return False

    process_available_batches(
        create_file_stream_reader(spark).text(f"{landing_dir}/*{COMPLETE_SUFFIX}"),
        f"{store_dir}/checkpoint",
        publish_reports,
    )
    return reports
