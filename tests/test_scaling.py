"""Tests that skewed keys are distributed across tasks and that plans avoid unnecessary scans and shuffles."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from donorlens.operators import (
    deliveries,
    donors,
    feed_files,
    history,
    lapse,
    ordering,
    polls,
    returns,
    skew,
)
from donorlens.plans.catalog import all_plans
from donorlens.sources.tables import read_table, read_visits
from tests.awkward import WALK_IN_ID, make_poll_response, make_delivery
from tests.support import (
    append_rows,
    assert_matches_sql,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    sample_dir,
    create_table_df,
)

PLANS = all_plans()


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write a visit log where one donor ID has two thirds of the rows, half of them duplicates of a single row."""
    rng = random.Random(1)

    def make_visit(donor_id):
        return (
            donor_id,
            date(2020, 1, 1) + timedelta(days=rng.randrange(1500)),
            rng.choice([None, 1980, 1990]),
        )

    rows = [
        make_visit(donor_id)
        for _ in range(40_000)
        for donor_id in (WALK_IN_ID, rng.randrange(1000, 9000))
    ]
    return append_rows(
        tmp_path_factory.mktemp("skewed"),
        visits=rows + [(WALK_IN_ID, date(2022, 2, 2), 1990)] * 40_000,
    )


def get_max_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_max_rows_written_per_task(stored_df):
    task_id = F.regexp_extract(F.input_file_name(), r"/part-(\d+)-[^/]*$", 1)
    return max(
        size
        for _, size in stored_df.select(task_id.alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )


def get_physical_plan_by_name(spark, name):
    return get_physical_plan(PLANS[name].run(spark, sample_dir("sf0.001")))


def test_only_walk_in_id_bucket_is_detected_as_skewed(spark, skewed_dir):
    non_skewed_df, skewed_df = skew.split_skewed_keys(
        read_visits(spark, skewed_dir), "donor_id"
    )
    assert skewed_df.filter(F.col("donor_id") == WALK_IN_ID).count() == 80_000
    assert (
        skewed_df.select(F.pmod(F.xxhash64("donor_id"), skew.HASH_BUCKETS))
        .distinct()
        .count()
        == 1
    )
    assert non_skewed_df.count() + skewed_df.count() == 120_000
    assert skew.split_skewed_keys(non_skewed_df, "donor_id")[1] is None


def test_keys_above_row_limit_are_skewed_even_when_uniformly_distributed(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "HASH_BUCKETS", 2)
    df = spark.range(120_000).select((F.col("id") % 4).alias("key"))
    assert skew.split_skewed_keys(df, "key")[1] is None
    monkeypatch.setattr(skew, "MAX_ORDINARY_ROWS", 25_000)
    assert skew.split_skewed_keys(df, "key")[1].count() == 120_000


def test_visit_history_distributes_skewed_id_across_tasks(spark, skewed_dir):
    visits = history.visit_history(read_visits(spark, skewed_dir))
    assert get_max_task_share(visits.filter(F.col("donor_id") == WALK_IN_ID)) < 0.4


@pytest.mark.parametrize(
    "name", ["visit_history", "sorted_visit_log", "return_rate", "donor_spells"]
)
def test_results_match_reference_sql_under_skew(spark, skewed_dir, name):
    assert_matches_sql(PLANS[name].run(spark, skewed_dir), PLANS[name].sql, skewed_dir)


def test_returning_visits_needs_no_extra_scan_for_skewed_id(spark, skewed_dir):
    returning_df = history.returning_visits(read_visits(spark, skewed_dir))
    assert get_physical_plan(returning_df).count("visits.parquet") == 1
    assert_matches_sql(returning_df, PLANS["export_returning_visits"].sql, skewed_dir)


@pytest.mark.parametrize(
    ("first_keys", "crowded_keys"),
    [
        ([1, None], [None, 1]),
        ([1], [None, 1]),
        ([2], [None, 1]),
        ([], [None, 1]),
        ([1, 2], [1]),
        ([2], []),
        ([], []),
    ],
)
def test_preview_rows_do_not_determine_which_keys_are_deduplicated(
    spark, monkeypatch, first_keys, crowded_keys
):
    monkeypatch.setattr(skew, "_PREVIEW_ROWS", 100)
    monkeypatch.setattr(skew, "MIN_CROWDED_ROWS", 50)
    keys = first_keys * 10 + list(range(100, 200)) + crowded_keys * 60
    rows = [(key, index % 3 or None) for index, key in enumerate(keys)]
    non_skewed_df, deduplicated_df = skew.split_and_deduplicate_skewed(
        spark.createDataFrame(rows, "key bigint, value int"), "key"
    )
    duplicate_counts = Counter(row for row in rows if row[0] in crowded_keys)
    assert collect_sorted_rows(non_skewed_df) == sort_rows(
        row for row in rows if row not in duplicate_counts
    )
    assert (
        [] if deduplicated_df is None else collect_sorted_rows(deduplicated_df)
    ) == sort_rows((*row, n) for row, n in duplicate_counts.items())


@pytest.mark.usefixtures("easily_crowded")
@pytest.mark.parametrize("name", ["export_returning_visits", "visit_history"])
def test_deduplication_during_skew_detection_preserves_nulls_and_duplicate_counts(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(skew, "_LIKELY_CROWDED_SHARE", 0)
    assert_matches_sql(
        PLANS[name].run(spark, awkward_dir), PLANS[name].sql, awkward_dir
    )


def test_large_visit_log_is_validated_in_small_tasks(spark, skewed_dir, monkeypatch):
    monkeypatch.setattr(skew, "TASK_BYTES", 500_000)
    stored_df = PLANS["validate_visit_log"].run(spark, skewed_dir)
    assert get_max_rows_written_per_task(stored_df) < 2000
    assert_matches_sql(stored_df, PLANS["validate_visit_log"].sql, skewed_dir)


def test_many_short_csv_lines_are_loaded_in_small_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "TASK_BYTES", 200_000)
    # The malformed lines are synthetic test data.
    body = "date,state,daily\n" + "2025-01-01,ALL,3\nx\n" * 25
    download_rows = [
        (f"{feed_id}/donations_state.csv", 200, body if feed_id else None)
        for feed_id in range(1000)
    ]
    data_dir = append_rows(tmp_path, downloads=download_rows)
    stored_df = PLANS["load_daily_csvs"].run(spark, data_dir)
    assert get_max_rows_written_per_task(stored_df) < 2500
    assert_matches_sql(stored_df, PLANS["load_daily_csvs"].sql, data_dir)


def test_only_heavily_duplicated_rows_are_deduplicated_before_repartitioning(spark):
    number_col = F.when(F.col("id") < 1000, F.col("id") % 500)
    df = spark.range(31_000).select(
        number_col.alias("number"), F.lit("same").alias("label")
    )
    with patch.object(
        skew, "spread_by_size", wraps=skew.spread_by_size
    ) as repartition_spy:
        deduplicated_df = skew.deduplicate_high_cardinality(df, F.lit(100))
    assert repartition_spy.call_args.args[0].count() == 1000
    assert collect_sorted_rows(deduplicated_df) == [(None, "same", 30_000)] + [
        (number, "same", 2) for number in range(500)
    ]


def test_explode_duplicates_distributes_single_group_across_tasks(spark):
    exploded_df = skew.explode_duplicates(
        spark.range(1).withColumn("copies", F.lit(1_000_001).cast("long"))
    )
    assert exploded_df.agg(
        F.count("*"), F.count_distinct("copy_no"), F.max("copy_no")
    ).first() == (
        1_000_001,
        1_000_001,
        1_000_000,
    )
    assert get_max_task_share(exploded_df) < 0.25


@pytest.mark.usefixtures("many_partitions")
def test_global_positions_are_consecutive_across_partitions(spark):
    numbered_df = ordering.with_global_position(
        spark.range(5000).repartition(5), [F.desc("id")]
    )
    assert collect_sorted_rows(numbered_df) == [
        (row_id, 5000 - row_id) for row_id in range(5000)
    ]


@pytest.mark.usefixtures("many_partitions", "easily_crowded")
def test_previous_value_is_forward_filled_across_all_null_blocks(spark):
    df = spark.range(4000).select(
        (F.col("id") >= 3000).alias("key"),
        "id",
        F.when(F.col("id").isin(5, 2500), F.col("id")).alias("value"),
    )
    result_df = ordering.with_previous_value(
        df, "key", ["id"], "value", "previous"
    ).orderBy("id")
    assert [row.previous for row in result_df.collect()] == [None] * 6 + [5] * 2495 + [
        2500
    ] * 499 + [None] * 1000


@pytest.mark.usefixtures("many_partitions", "easily_crowded")
def test_fetch_cycle_matches_sequential_poll_replay(spark):
    rng = random.Random(2)
    last_sha_by_feed = {}
    rows = []
    expected = []
    for poll_id in range(1500):
        feed_id = rng.choice([1, 1, 1, 2, 3])
        polled_at = datetime(2025, 1, 1) + timedelta(hours=poll_id // 3)
        sha = rng.choice([None, "a", "b", "c"])
        commit_date = polled_at.date() - timedelta(days=rng.randrange(3))
        rows.append(
            (
                poll_id,
                feed_id,
                polled_at,
                make_poll_response(sha, f"{commit_date}T00:00:00Z"),
            )
        )
        if sha is None or sha == last_sha_by_feed.get(feed_id):
            outcome = "processed" if sha else "error"
        elif commit_date != polled_at.date():
            outcome = "stale"
        else:
            outcome, last_sha_by_feed[feed_id] = "fetched", sha
        expected.append((poll_id, outcome))
    rng.shuffle(rows)
    assert (
        collect_sorted_rows(
            polls.hourly_fetch_cycle(create_table_df(spark, "polls", rows)).select(
                "poll_id", "outcome"
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "cohort_retention",
        "visit_history",
        "return_rate",
        "donor_spells",
        "rolling_active_donors",
        "first_return_rate",
    ],
)
def test_visit_log_is_shuffled_by_donor_once(spark, name):
    assert (
        get_physical_plan_by_name(spark, name).count(
            "Exchange hashpartitioning(donor_id"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [("monthly_trend", "date"), ("donors_by_age_year", "visit_date")],
)
def test_year_range_filter_is_pushed_down_to_parquet(spark, name, column):
    assert f"GreaterThanOrEqual({column},2019-01-01)" in get_physical_plan_by_name(
        spark, name
    )


def test_unused_columns_are_pruned(spark):
    assert "birth_date" not in get_physical_plan_by_name(spark, "cohort_retention")
    assert "message" not in get_physical_plan_by_name(spark, "select_new_files")


@pytest.mark.parametrize("name", ["missed_deliveries", "hourly_fetch_cycle"])
def test_filters_do_not_reparse_json_responses(spark, name):
    assert get_physical_plan_by_name(spark, name).count("from_json(ArrayType") == 1


@pytest.mark.parametrize(
    "name",
    [
        "cohort_retention",
        "frequency_transitions",
        "retention_by_age_band",
        "daily_outliers",
    ],
)
def test_higher_order_functions_are_not_inlined_into_filters(spark, name):
    filter_nodes = [
        node
        for node in get_physical_plan_by_name(spark, name).splitlines()
        if "- Filter " in node
    ]
    assert filter_nodes
    assert not [node for node in filter_nodes if "lambdafunction" in node]


def test_file_lookup_uses_broadcast_join_without_shuffling_bodies(spark):
    manifest, downloads = (
        read_table(spark, sample_dir("sf0.01"), table)
        for table in ("deliveries", "downloads")
    )
    latest_versions = deliveries.get_latest_versions(
        deliveries.get_file_versions(
            deliveries.filter_dated_deliveries(manifest), downloads
        )
    )
    plan = get_physical_plan(deliveries.with_bodies(latest_versions, downloads))
    assert "BuildLeft" in plan
    assert "hashpartitioning" not in plan


def test_only_bodies_with_donation_columns_are_joined_to_their_versions(spark):
    # The files are synthetic test data. A file missing a required column still counts as a version, with no rows.
    bodies = {
        "a": "date,state,daily\n2025-01-01,A,1",
        "b": "date,state,total\n2025-01-01,daily,1",
        "c": '\N{BYTE ORDER MARK}\r\n\n"daily",note,"state",date\r\n2,,A,2025-01-01\r\n2,,A,2025-01-01\r\n',
        "d": None,
        "e": "",
        "f": "\r,date,daily,state\n,2025-01-01,3,A\n,2025-01-01,3,\n",
        "g": "note\ndate,state,daily\n2025-01-01,A,3",
    }
    manifest = [
        make_delivery(
            1,
            sha,
            f"2025-01-20T0{hour}:00:00Z",
            ("donations_state.csv", sha),
            ("donations_state.csv", None),
        )
        for hour, sha in enumerate(bodies)
    ]
    download_rows = [(url, 200, body) for url, body in bodies.items()] + [
        ("other", 200, "date,hospital,daily\n2025-01-01,A,1")
    ]
    with patch.object(
        feed_files, "with_bodies", wraps=deliveries.with_bodies
    ) as join_spy:
        changes = feed_files.daily_revision_history(
            create_table_df(spark, "deliveries", manifest * 2),
            create_table_df(spark, "downloads", download_rows),
        )
    assert collect_sorted_rows(
        changes.select("sha", "old_daily", "new_daily", "change")
    ) == [
        ("b", 1, None, "removed"),
        ("c", None, 4, "added"),
        ("d", 4, None, "removed"),
        ("f", None, 3, "added"),
        ("g", 3, None, "removed"),
    ]
    assert collect_sorted_rows(join_spy.call_args.args[1].select("raw_url")) == [
        ("a",),
        ("c",),
        ("f",),
    ]


def test_visit_day_analyses_reuse_cached_calendars(spark):
    visits = read_visits(spark, sample_dir("sf0.001"))
    calendars = donors.donor_calendars(visits).persist()
    for analysis in (
        donors.visit_days_per_donor,
        returns.first_return_rate,
        lapse.lapsed_donor_last_visit,
    ):
        assert "InMemoryTableScan" in get_physical_plan(analysis(visits))
    calendars.unpersist()


def test_top_donors_applies_partial_limit_before_shuffle_by_year(spark):
    assert "row_number(), 10, Partial" in get_physical_plan_by_name(
        spark, "top_donors_by_year"
    )
