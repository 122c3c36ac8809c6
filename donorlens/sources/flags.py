"""Persistent flag that the fetch job sets to notify the report job of new data."""

from pyspark.sql import DataFrame, SparkSession

from donorlens.sources.versions import VersionStore


class NewDataFlag:
    """A flag stored as versioned notifications plus the last acknowledged version.

    Clearing only acknowledges up to a given version, so data that arrives during a report run stays pending.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._raises = VersionStore(spark, f"{root}/raised")
        self._served = VersionStore(spark, f"{root}/cleared")

    def _open_raises(self) -> dict[str, str]:
        last_acked_label = self._served.current_label() or ""
        return {
            label: path
            for label, path in self._raises.folders().items()
            if label > last_acked_label
        }

    def raise_for(self, feeds_df: DataFrame | None = None) -> None:
        """Set the flag by recording a notification, optionally for specific ``feed_id`` values."""
        self._raises.write(
            self._no_feeds() if feeds_df is None else feeds_df.select("feed_id")
        )

    def pending(self) -> str | None:
        """Return the label of the latest unacknowledged notification, or ``None`` if the flag is not set."""
        return max(self._open_raises(), default=None)

    def pending_feeds(self) -> DataFrame:
        """Return the distinct feed IDs with unacknowledged notifications."""
        paths = self._open_raises().values()
        return (
            self._spark.read.parquet(*paths).distinct() if paths else self._no_feeds()
        )

    def clear(self, through_label: str) -> None:
        """Acknowledge all notifications up to and including a label returned by ``pending``."""
        with self._served.publishing(through_label):
            pass

    def superseded(self) -> list[str]:
        """Return the directories of acknowledged notifications."""
        return self._raises.superseded(self._open_raises().values())

    def _no_feeds(self) -> DataFrame:
        return self._spark.range(0).toDF("feed_id")
