"""Tests that streaming results match batch results regardless of arrival order or interruptions."""

import os
import random
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from donorlens.operators.deliveries import get_download_statuses
from donorlens.operators.donors import donor_profiles
from donorlens.plans import sql_parts, streams
from donorlens.plans.retention import COHORT_RETENTION_SQL
from donorlens.sources.snapshots import VisitSnapshots
from donorlens.sources.tables import read_visits, stream_table
from donorlens.streaming import ingest, tables
from donorlens.streaming.retention import refresh_retention_report
from donorlens.streaming.runner import process_available_batches, first_arrivals
from tests import awkward
from tests.awkward import make_delivery, make_visit_rows
from tests.support import (
    append_rows,
    assert_matches_sql,
    get_file_mtimes,
    sort_rows,
    query,
    collect_sorted_rows,
    interrupt_after_marker,
    stopped_at,
    interrupt_before_marker,
    create_table_df,
    write_parquet,
)


def split_into_three_batches(table):
    shuffled_rows = random.Random(3).sample(
        awkward.TABLES[table], k=len(awkward.TABLES[table])
    )
    return [{table: shuffled_rows[batch_index::3]} for batch_index in range(3)]


@pytest.mark.parametrize(
    ("table", "update", "sql", "stored"),
    [
        (
            "donations_state",
            tables.update_state_months,
            streams.STREAM_STATE_MONTHS_SQL,
            "changes",
        ),
        (
            "visits",
            tables.update_donor_profiles,
            streams.STREAM_DONOR_PROFILES_SQL,
            "changes",
        ),
        (
            "visits",
            tables.update_distinct_visits,
            streams.STREAM_DISTINCT_VISITS_SQL,
            "table",
        ),
        (
            "visits",
            tables.update_new_vs_returning,
            streams.STREAM_NEW_VS_RETURNING_SQL,
            "changes",
        ),
        (
            "polls",
            tables.update_delivery_sightings,
            streams.STREAM_DELIVERY_SIGHTINGS_SQL,
            "changes",
        ),
    ],
    ids=[
        "state_months",
        "donor_profiles",
        "distinct_visits",
        "new_vs_returning",
        "delivery_sightings",
    ],
)
def test_writes_exactly_once_when_interrupted_before_and_after_commit(
    spark, tmp_path, table, update, sql, stored
):
    data_dir = tmp_path / "data"

    def run_stream():
        return update(
            stream_table(spark, str(data_dir), table, files_per_batch=1),
            str(tmp_path / "store"),
        )

    first_batch, second_batch, third_batch = split_into_three_batches(table)
    append_rows(data_dir, **first_batch)
    with interrupt_before_marker(stored):
        run_stream()
    append_rows(data_dir, **second_batch)
    with interrupt_after_marker(stored):
        run_stream()
    append_rows(data_dir, **third_batch)
    assert_matches_sql(run_stream(), sql, str(data_dir))

    mtimes_before = get_file_mtimes(tmp_path)
    assert_matches_sql(run_stream(), sql, str(data_dir))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_distinct_visits_deduplicates_without_state_store(spark, tmp_path):
    initial_rows = [
        (1, "2024-01-01", 1980),
        (1, "2024-01-01", None),
        (2, "2016-01-01"),
        (None, "2024-01-01"),
        (3, None),
    ]
    late_rows = [
        (1, "2024-01-01", 1990),
        (2, "2024-01-01"),
        (1, "2016-01-01"),
        (1, "2016-01-01"),
    ]
    for rows in ([(None, None)], initial_rows, [], late_rows, initial_rows):
        data_dir = append_rows(tmp_path / "data", visits=make_visit_rows(*rows))
        distinct_visits = tables.update_distinct_visits(
            stream_table(spark, data_dir, "visits"), str(tmp_path / "store")
        )
        assert_matches_sql(
            distinct_visits, streams.STREAM_DISTINCT_VISITS_SQL, data_dir
        )
    assert not (tmp_path / "store" / "checkpoint" / "state").exists()


def test_new_visits_are_deduplicated_only_against_stored_visits_with_same_date(
    spark, tmp_path
):
    stored_ids_per_batch = []

    def first_arrivals_spy(batch_df, stored_df):
        stored_ids_per_batch.append(collect_sorted_rows(stored_df.select("donor_id")))
        return first_arrivals(batch_df, stored_df)

    for rows in ([(1, "2024-01-01"), (2, "2024-01-02")], [(3, "2024-01-02")]):
        visits = stream_table(
            spark,
            append_rows(tmp_path / "data", visits=make_visit_rows(*rows)),
            "visits",
        )
        with patch.object(tables, "first_arrivals", first_arrivals_spy):
            tables.update_distinct_visits(visits, str(tmp_path / "store"))
    assert stored_ids_per_batch == [[], [(2,)]]


def test_first_arrivals_deduplication_is_null_safe(spark):
    batch_df = spark.createDataFrame(
        [(1, None), (1, None), (None, 2), (None, None)], "a int, b int"
    )
    stored_df = spark.createDataFrame([(2, None), (1, None)], "b int, a int")
    assert collect_sorted_rows(first_arrivals(batch_df, stored_df)) == [
        (None, None),
        (1, None),
    ]


def test_late_visit_reclassifies_new_donor_as_returning(spark, tmp_path):
    for visit_date, expected_counts in (
        ("2024-05-01", [(2024, 1, 0)]),
        ("2016-05-01", [(2016, 1, 0), (2024, 0, 1)]),
    ):
        visits = stream_table(
            spark,
            append_rows(tmp_path / "data", visits=make_visit_rows((1, visit_date))),
            "visits",
        )
        assert (
            collect_sorted_rows(
                tables.update_new_vs_returning(visits, str(tmp_path / "store"))
            )
            == expected_counts
        )


def test_stream_reads_new_file_with_old_modification_time(spark, tmp_path):
    for donor_id, modified_at in (
        (1, datetime(2025, 1, 27)),
        (2, datetime(2016, 1, 1)),
    ):
        file = tmp_path / "visits.parquet" / f"part-{donor_id}.parquet"
        write_parquet(file, "visits", make_visit_rows((donor_id, "2016-01-01")))
        os.utime(file, (modified_at.timestamp(), modified_at.timestamp()))
        profiles = tables.update_donor_profiles(
            stream_table(spark, str(tmp_path), "visits"), str(tmp_path / "store")
        )
        assert profiles.count() == donor_id


def test_stream_over_partitioned_table_matches_batch_result(spark, tmp_path):
    for rows in (
        awkward.TABLES["visits"],
        make_visit_rows((1, "2031-05-05"), (77, "2031-05-05")),
    ):
        writer = (
            create_table_df(spark, "visits", rows)
            .write.partitionBy("visit_date")
            .mode("append")
        )
        writer.parquet(str(tmp_path / "visits.parquet"))
        profiles = tables.update_donor_profiles(
            stream_table(spark, str(tmp_path), "visits"), str(tmp_path / "store")
        )
        assert collect_sorted_rows(profiles) == collect_sorted_rows(
            donor_profiles(read_visits(spark, str(tmp_path)))
        )


def test_single_batch_table_rejects_stream_with_lost_checkpoint(spark, tmp_path):
    def ingest_visit(donor_id):
        visits = stream_table(
            spark,
            append_rows(
                tmp_path / "data", visits=make_visit_rows((donor_id, "2024-01-01"))
            ),
            "visits",
        )
        tables.update_distinct_visits(visits, str(tmp_path / "store"))

    ingest_visit(1)
    (tmp_path / "store" / "checkpoint").rename(tmp_path / "elsewhere")
    with pytest.raises(StreamingQueryException, match="checkpoint lost"):
        ingest_visit(2)


def test_stream_starts_with_empty_source_dir(spark, tmp_path):
    (tmp_path / "visits.parquet").mkdir()
    visits = stream_table(spark, str(tmp_path), "visits")
    assert (
        collect_sorted_rows(
            tables.update_new_vs_returning(visits, str(tmp_path / "store"))
        )
        == []
    )


def test_every_poll_is_counted_or_quarantined(spark, awkward_dir, tmp_path):
    sightings = tables.update_delivery_sightings(
        stream_table(spark, awkward_dir, "polls"), str(tmp_path)
    )
    quarantined_rows = collect_sorted_rows(
        tables.get_poll_quarantine(spark, str(tmp_path)).read()
    )
    invalid_polls_sql = f"WITH {sql_parts.POLL_RESPONSES_CTE} FROM polls SEMI JOIN (FROM answers WHERE sha IS NULL) USING (poll_id)"
    assert quarantined_rows == sort_rows(query(awkward_dir, invalid_polls_sql))
    assert len(quarantined_rows) + sum(
        row.sightings for row in sightings.collect()
    ) == len(awkward.TABLES["polls"])


@pytest.mark.parametrize("stored", ["answers", "ledger/changes", "files/changes"])
def test_ingest_and_digests_handle_out_of_order_deliveries_and_interruption(
    spark, tmp_path, stored
):
    data_dir = append_rows(tmp_path / "data", downloads=awkward.TABLES["downloads"])
    store_dir = str(tmp_path / "store")
    first_batch, second_batch, third_batch = split_into_three_batches("deliveries")
    append_rows(tmp_path / "data", **first_batch)
    ingest.refresh_digests(spark, data_dir, store_dir, 2025)
    append_rows(tmp_path / "data", **second_batch)
    with interrupt_after_marker(stored):
        ingest.refresh_digests(spark, data_dir, store_dir, 2025)
    append_rows(tmp_path / "data", **third_batch)

    assert_matches_sql(
        ingest.refresh_digests(spark, data_dir, store_dir, 2025),
        streams.REFRESH_REPORTS_SQL,
        data_dir,
    )
    store = ingest.IngestStore(spark, store_dir)
    assert_matches_sql(store.inventory(), streams.INCREMENTAL_INGEST_SQL, data_dir)
    assert collect_sorted_rows(store.rejected.read().groupBy("feed_id").count()) == [
        (8, 11)
    ]
    bodies_by_url = {url: body for url, _, body in awkward.TABLES["downloads"]}
    assert all(
        row.body == bodies_by_url[row.raw_url] for row in store.files.read().collect()
    )


def test_downloads_can_arrive_before_or_after_their_deliveries(spark, tmp_path):
    data_dir = append_rows(tmp_path / "the data", downloads=[])
    store_dir = str(tmp_path / "store")
    delivery_batches = split_into_three_batches("deliveries")
    download_batches = split_into_three_batches("downloads")
    append_rows(tmp_path / "the data", **delivery_batches[0])
    store = ingest.ingest_deliveries(spark, data_dir, store_dir)
    assert {
        row.status for row in get_download_statuses(store.ledger.read()).collect()
    } - {"no_address"} == {"pending"}

    for batch in (
        download_batches[0] | delivery_batches[1],
        download_batches[1] | delivery_batches[2],
        download_batches[2],
    ):
        append_rows(tmp_path / "the data", **batch)
        digests = ingest.refresh_digests(spark, data_dir, store_dir, 2025)
    assert_matches_sql(digests, streams.REFRESH_REPORTS_SQL, data_dir)
    assert_matches_sql(store.inventory(), streams.INCREMENTAL_INGEST_SQL, data_dir)
    assert_matches_sql(
        get_download_statuses(store.ledger.read()),
        streams.STREAM_DOWNLOAD_LEDGER_SQL,
        data_dir,
    )


def add_delivery(data_dir, day, donation_count):
    return append_rows(
        data_dir,
        deliveries=[
            make_delivery(
                1,
                f"day{day}",
                f"2025-01-{day}T08:00:00Z",
                ("donations_state.csv", f"url{day}"),
            )
        ],
        downloads=[
            (
                f"url{day}",
                200,
                f"date,state,daily\n2025-01-{day},ALL,{donation_count}\n",
            )
        ],
    )


def test_digests_are_published_after_interruption_between_ingest_and_publish(
    spark, tmp_path
):
    data_dir = add_delivery(tmp_path / "data", 20, 5)
    store_dir = str(tmp_path / "store")
    with stopped_at(ingest, "publish_digests"):
        ingest.refresh_digests(spark, data_dir, store_dir, 2025)
    assert collect_sorted_rows(
        ingest.refresh_digests(spark, data_dir, store_dir, 2025)
    ) == [(1, "day20", date(2025, 1, 20), 5, 5)]

    mtimes_before = get_file_mtimes(tmp_path)
    ingest.refresh_digests(spark, data_dir, store_dir, 2025)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_late_delivery_is_counted_without_overwriting_newer_data(spark, tmp_path):
    store_dir = tmp_path / "store"
    ingest.refresh_digests(
        spark, add_delivery(tmp_path / "data", 20, 5), str(store_dir), 2025
    )
    digest_mtimes = get_file_mtimes(store_dir / "digests")
    ingest.refresh_digests(
        spark, add_delivery(tmp_path / "data", 19, 4), str(store_dir), 2025
    )
    assert get_file_mtimes(store_dir / "digests") == digest_mtimes
    assert collect_sorted_rows(
        ingest.IngestStore(spark, str(store_dir)).inventory().select("sha", "versions")
    ) == [("day20", 2)]


def test_retention_is_republished_only_for_newer_complete_snapshots(spark, tmp_path):
    landing_dir = tmp_path / "landing"

    def refresh_report():
        return refresh_retention_report(
            spark, str(landing_dir), str(tmp_path / "store")
        )

    def refresh_and_collect():
        return collect_sorted_rows(
            refresh_report()
            .read()
            .filter("min_visits = 1")
            .select("snapshot_date", "cohort_size")
        )

    for donor_count, snapshot_name in enumerate(
        ["2024-06-01", "2024-08-18", "2025-01-27"], start=1
    ):
        write_parquet(
            landing_dir / snapshot_name,
            "visits",
            make_visit_rows(
                *[(donor_id, "2024-01-01") for donor_id in range(donor_count)]
            ),
        )
    assert refresh_report().folders() == {}

    (landing_dir / "2024-08-18.complete").touch()
    assert refresh_and_collect() == [(date(2024, 8, 18), 2)]

    (landing_dir / "2025-01-27.complete").touch()
    with interrupt_after_marker("reports"):
        refresh_report()
    report_mtimes = get_file_mtimes(tmp_path / "store" / "reports")
    assert refresh_and_collect() == [(date(2025, 1, 27), 3)]
    assert get_file_mtimes(tmp_path / "store" / "reports") == report_mtimes

    (landing_dir / "2024-06-01.complete").touch()
    assert refresh_and_collect() == [(date(2025, 1, 27), 3)]
    mtimes_before = get_file_mtimes(tmp_path)
    refresh_report()
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_snapshot_store_can_be_used_as_landing_dir(spark, awkward_dir, tmp_path):
    VisitSnapshots(spark, str(tmp_path / "log")).store(
        read_visits(spark, awkward_dir), date(2025, 1, 27)
    )
    reports = refresh_retention_report(
        spark, str(tmp_path / "log"), str(tmp_path / "store")
    )
    expected_sql = (
        f"SELECT * EXCLUDE (retained, is_observed) FROM ({COHORT_RETENTION_SQL})"
    )
    assert_matches_sql(reports.read().drop("snapshot_date"), expected_sql, awkward_dir)


def test_unloaded_state_is_restored_and_session_config_is_unchanged(spark, tmp_path):
    unload_conf_key = "spark.sql.streaming.stateStore.unloadOnCommit"
    recorded_batches = []

    def record_batch(batch_df, _):
        recorded_batches.append(
            (
                batch_df.sparkSession.conf.get(unload_conf_key),
                sorted(map(tuple, batch_df.collect())),
            )
        )
        return True

    for n_ids in (1, 2):
        spark.range(n_ids).write.parquet(str(tmp_path / "ids"), mode="append")
        counts = (
            spark.readStream.schema("id long")
            .parquet(str(tmp_path / "ids"))
            .groupBy("id")
            .count()
        )
        process_available_batches(
            counts, str(tmp_path / "checkpoint"), record_batch, release_state=True
        )
    assert recorded_batches == [("true", [(0, 1)]), ("true", [(0, 2), (1, 1)])]
    assert spark.conf.get(unload_conf_key) == "false"
