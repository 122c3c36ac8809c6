"""Join the files listed in deliveries to their downloads, regardless of arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.operators.combine import union_by_name
from donorlens.operators.deliveries import filter_dated_deliveries, explode_csv_listings
from donorlens.session import run_concurrently
from donorlens.sources.incremental import AppendTable, Batch, KeyedTable
from donorlens.sources.schemas import get_column_types
from donorlens.sources.scratch import working_tables
from donorlens.sources.tables import stream_table
from donorlens.streaming.runner import process_available_batches

_LISTING_SCHEMA = "struct<feed_id: bigint, sha: string, delivered_at: timestamp_ntz, filename: string, raw_url: string>"
_RESPONSE_SCHEMA = "status_code int, source_file string"


class DownloadLedger:
    """One row per listed CSV file, with its download's ``status_code`` and the ``source_file`` containing the body.

    Both are null while the download is pending. The stream is stateless: a duplicate delivery just upserts the
    same keys again. It reads the URLs and statuses in new ``downloads`` files, but never the response bodies.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._checkpoint_dir = f"{root}/checkpoint"
        self._answers = AppendTable(
            spark, f"{root}/answers", f"raw_url string, {_RESPONSE_SCHEMA}"
        )
        self._listings = KeyedTable(
            spark,
            f"{root}/ledger",
            f"listing {_LISTING_SCHEMA}, {_RESPONSE_SCHEMA}",
            ["listing"],
        )

    def read(self) -> DataFrame:
        """Return all listings recorded so far."""
        return _flatten_listings(self._listings.read())

    def update(
        self,
        data_dir: str,
        on_batch: Callable[[DataFrame, DataFrame, Batch], None] | None = None,
    ) -> None:
        """Ingest the deliveries and downloads that arrived since the last run.

        ``on_batch`` receives each micro-batch's deliveries and upserted listings. A replay passes the same rows again.
        """
        downloads = stream_table(self._spark, data_dir, "downloads")
        responses = downloads.select(
            "raw_url", "status_code", F.col("_metadata.file_path").alias("source_file")
        )

        def process_batch(batch_df: DataFrame, batch: Batch) -> bool:
            with working_tables(self._spark) as materialize:
                batch_df = materialize(batch_df)
                deliveries = batch_df.filter(F.isnull("source_file")).select(
                    *get_column_types("deliveries")
                )
                self._match(
                    deliveries,
                    batch_df.filter(F.isnotnull("source_file")).select(
                        responses.columns
                    ),
                    batch,
                )
                if on_batch:
                    on_batch(
                        deliveries,
                        _flatten_listings(
                            self._listings.changes_after(batch.number - 1)
                        ),
                        batch,
                    )
            return True

        process_available_batches(
            union_by_name(
                [stream_table(self._spark, data_dir, "deliveries"), responses]
            ),
            self._checkpoint_dir,
            process_batch,
        )

    def _match(self, deliveries: DataFrame, responses: DataFrame, batch: Batch) -> None:
        listings = explode_csv_listings(filter_dated_deliveries(deliveries))
        pending = self.read().filter(F.isnull("status_code")).select(listings.columns)
        joined = union_by_name(
            [
                listings.join(
                    union_by_name([self._answers.read(), responses]), "raw_url", "left"
                ),
                pending.join(responses, "raw_url"),
            ]
        )
        updates = joined.select(
            F.struct(listings.columns).alias("listing"), "status_code", "source_file"
        ).distinct()
        run_concurrently(
            self._spark,
            lambda: self._listings.upsert(updates, batch),
            lambda: self._answers.append(responses, batch),
        )


def _flatten_listings(listings: DataFrame) -> DataFrame:
    return listings.select("listing.*", "status_code", "source_file")
