"""Tables maintained incrementally from streams of visits, daily counts and polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.operators.combine import union_by_name
from donorlens.operators.deliveries import DELIVERY_KEY
from donorlens.operators.donors import donor_profiles, filter_valid_visits, visit_year
from donorlens.operators.flows import count_donors_by_status
from donorlens.operators.places import state_months
from donorlens.operators.polls import merge_delivery_sightings, with_delivery_sha
from donorlens.sources.incremental import AppendTable, Batch, KeyedTable
from donorlens.sources.schemas import get_schema_ddl
from donorlens.sources.scratch import working_tables
from donorlens.streaming.runner import process_available_batches, first_arrivals

_COUNTS_SCHEMA = "year int, new_donors bigint, returning_donors bigint"
_SIGHTINGS_SCHEMA = "feed_id bigint, sha string, sightings bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"


def _upsert_stream(changes: DataFrame, key: list[str], store_dir: str) -> DataFrame:
    table = KeyedTable(
        changes.sparkSession, f"{store_dir}/table", changes.schema.toDDL(), key
    )
    process_available_batches(changes, f"{store_dir}/checkpoint", table.upsert)
    return table.read()


def update_state_months(donations_state: DataFrame, store_dir: str) -> DataFrame:
    """Upsert the monthly totals affected by new daily rows, and return all stored totals."""
    return _upsert_stream(
        state_months(donations_state), ["state", "month_start"], store_dir
    )


def update_donor_profiles(visits: DataFrame, store_dir: str) -> DataFrame:
    """Upsert the profiles of donors with new visits, and return all stored profiles."""
    return _upsert_stream(donor_profiles(visits), ["donor_id"], store_dir)


def update_distinct_visits(visits: DataFrame, store_dir: str) -> DataFrame:
    """Append previously unseen ``(donor_id, visit_date)`` pairs, and return all stored pairs.

    Pairs are deduplicated against the target table. Streaming state would duplicate that table and add a lookup and
    a write for every pair.
    """
    pairs = filter_valid_visits(visits).select("donor_id", "visit_date")
    table = AppendTable(visits.sparkSession, f"{store_dir}/table", pairs.schema.toDDL())

    def append_new_visits(batch_df: DataFrame, batch: Batch) -> bool:
        # Safe to broadcast: the number of distinct dates stays small regardless of batch size.
        batch_dates = F.broadcast(batch_df.select("visit_date").distinct())
        existing_df = table.read().join(batch_dates, "visit_date", "left_semi")
        return table.append(first_arrivals(batch_df, existing_df), batch)

    process_available_batches(pairs, f"{store_dir}/checkpoint", append_new_visits)
    return table.read()


def update_new_vs_returning(visits: DataFrame, store_dir: str) -> DataFrame:
    """Upsert yearly new and returning donor counts after every micro-batch, and return the latest counts.

    A late-arriving visit can change a donor's first year. The state therefore tracks the micro-batches in which each
    of a donor's years arrived. Each batch retracts its donors' previous years (-1) and adds their full history (+1).
    """
    all_entries = F.col("seen")
    previous_entries = F.filter(
        all_entries, lambda entry: entry["arrival"] < F.col("last_arrival")
    )
    deltas = (
        filter_valid_visits(visits)
        .withColumn("arrival", F.current_timestamp())
        .groupBy("donor_id")
        .agg(
            F.collect_set(F.struct("arrival", visit_year())).alias("seen"),
            F.max("arrival").alias("last_arrival"),
        )
        .select(
            F.stack(
                F.lit(2),
                previous_entries["year"],
                F.lit(-1),
                all_entries["year"],
                F.lit(1),
            ).alias("years", "donors")
        )
    )
    counts = KeyedTable(
        visits.sparkSession, f"{store_dir}/table", _COUNTS_SCHEMA, ["year"]
    )

    def apply_deltas(batch_df: DataFrame, batch: Batch) -> bool:
        combined = union_by_name(
            [
                counts.read(),
                count_donors_by_status(
                    batch_df, F.array_distinct("years"), F.col("donors")
                ),
            ]
        )
        return counts.upsert(
            combined.groupBy("year")
            .sum("new_donors", "returning_donors")
            .toDF(*combined.columns),
            batch,
        )

    process_available_batches(deltas, f"{store_dir}/checkpoint", apply_deltas)
    return counts.read()


def get_poll_quarantine(spark: SparkSession, store_dir: str) -> AppendTable:
    """Return the table of polls that ``update_delivery_sightings`` quarantined for containing no valid delivery."""
    return AppendTable(spark, f"{store_dir}/quarantine", get_schema_ddl("polls"))


def update_delivery_sightings(polls: DataFrame, store_dir: str) -> DataFrame:
    """Upsert the sightings affected by new polls, quarantine unparseable polls, and return all sightings."""
    spark = polls.sparkSession
    sightings = KeyedTable(spark, f"{store_dir}/table", _SIGHTINGS_SCHEMA, DELIVERY_KEY)

    def process_batch(batch_df: DataFrame, batch: Batch) -> bool:
        with working_tables(spark) as materialize:
            batch_df = materialize(
                batch_df.withColumn(
                    "response", F.when(F.isnull("sha"), F.col("response"))
                )
            )
            get_poll_quarantine(spark, store_dir).append(
                batch_df.filter(F.isnull("sha")), batch
            )
            sightings.upsert(
                merge_delivery_sightings(sightings.read(), batch_df), batch
            )
        return True

    process_available_batches(
        with_delivery_sha(polls), f"{store_dir}/checkpoint", process_batch
    )
    return sightings.read()
