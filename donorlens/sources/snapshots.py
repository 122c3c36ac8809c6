"""Full snapshots of the visit log, versioned by date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from donorlens.sources.filesystem import exists, touch
from donorlens.sources.schemas import enforce_schema
from donorlens.sources.tables import (
    get_file_fingerprints,
    read_visits,
    resolve_table_path,
)
from donorlens.sources.versions import VersionStore


class VisitSnapshots:
    """A store of visit log snapshots. The latest fully supersedes earlier ones, which remain readable by date."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._versions = VersionStore(spark, root)

    def store(self, visits_df: DataFrame, snapshot_date: date) -> None:
        """Validate the visit log's schema and write the log as the snapshot for the given date."""
        self._versions.write(
            enforce_schema(visits_df, "visits"), snapshot_date.isoformat()
        )

    def copy_from(self, data_dir: str, snapshot_date: date) -> None:
        """Snapshot the visit log in ``data_dir``, unless that date's snapshot has the same source fingerprint."""
        spark = self._versions.spark
        label = snapshot_date.isoformat()
        source_marker = f"_source_{sum(get_file_fingerprints(spark, [resolve_table_path(spark, data_dir, 'visits')])) % 2**64:016x}"
        snapshot_dir = self._versions.folders().get(label)
        if snapshot_dir is None or not exists(spark, f"{snapshot_dir}/{source_marker}"):
            self.store(read_visits(spark, data_dir), snapshot_date)
            touch(spark, f"{self._versions.folder(label)}/{source_marker}")

    def dates(self) -> list[date]:
        """Return the dates of all committed snapshots in ascending order."""
        return [date.fromisoformat(label) for label in self._versions.folders()]

    def read(self, snapshot_date: date | None = None) -> DataFrame:
        """Read the snapshot for the given date (by default the latest), raising an error if it does not exist."""
        return enforce_schema(
            self._versions.read(snapshot_date.isoformat() if snapshot_date else None),
            "visits",
        )

    def superseded(self) -> list[str]:
        """Return the directories of snapshots superseded by a later write for the same date."""
        return self._versions.superseded(self._versions.folders().values())
