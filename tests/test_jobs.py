"""Tests for batch job outputs, failure recovery and idempotency."""

from datetime import date

import pytest

from donorlens.errors import InputsChangedError, MissingTableError
from donorlens.jobs import report, study, visit_log
from donorlens.jobs.csv_loading import FeedCatalog, LoadedDailyFiles
from donorlens.jobs.fetch import FetchStore, fetch_latest_delivery
from donorlens.operators.donors import donor_years
from donorlens.plans.catalog import all_plans
from donorlens.plans.edition import REPORT_SETTINGS
from donorlens.plans.reports import DAILY_REPORT_SQL
from donorlens.sources.flags import NewDataFlag
from donorlens.sources.incremental import AppendTable
from donorlens.sources.reports import Report, get_current_report
from donorlens.sources.snapshots import VisitSnapshots
from donorlens.sources.tables import read_table, read_visits
from donorlens.sources.versions import VersionStore
from tests import awkward
from tests.awkward import make_delivery, make_visit_rows
from tests.support import (
    append_rows,
    assert_matches_sql,
    connect_duckdb,
    get_file_mtimes,
    collect_sorted_rows,
    sample_dir,
    stopped_at,
    interrupt_before_marker,
    create_table_df,
    write_parquet,
)

MONDAY = date(2025, 1, 27)
TUESDAY = date(2025, 1, 28)


@pytest.fixture
def feed_dir(tmp_path):
    """Create a data directory with one feed that delivered two files on Monday."""
    append_rows(
        tmp_path / "data",
        deliveries=[
            make_delivery(
                1, "mon", "2025-01-27T08:00:00Z", ("a.csv", "mon/a"), ("b.csv", "mon/b")
            )
        ],
        downloads=[
            ("mon/a", 200, "a1"),
            ("mon/b", 200, "b1"),
            ("tue/a", 200, "a2"),
            ("tue/b", 503, "Busy"),
        ],
        processed_deliveries=[],
        visits=make_visit_rows((1, "2025-01-01")),
    )
    return tmp_path / "data"


def read_stored_file_bodies(store):
    return dict(store.files.read().select("filename", "body").collect())


def test_fetch_is_idempotent(spark, feed_dir, tmp_path):
    fetch_args = (spark, str(feed_dir), str(tmp_path / "store"), MONDAY)
    assert collect_sorted_rows(fetch_latest_delivery(*fetch_args)) == [
        (1, "mon", "fetched", 2, 2, True)
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    assert collect_sorted_rows(fetch_latest_delivery(*fetch_args)) == [
        (1, "mon", "processed", 0, 0, False)
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_failed_download_keeps_previous_file_version(spark, feed_dir, tmp_path):
    store = FetchStore(spark, str(tmp_path / "store"))
    fetch_latest_delivery(spark, str(feed_dir), str(tmp_path / "store"), MONDAY)
    append_rows(
        feed_dir,
        deliveries=[
            make_delivery(
                1, "tue", "2025-01-28T08:00:00Z", ("a.csv", "tue/a"), ("b.csv", "tue/b")
            )
        ],
    )
    result_df = fetch_latest_delivery(
        spark, str(feed_dir), str(tmp_path / "store"), TUESDAY
    )
    assert collect_sorted_rows(result_df) == [(1, "tue", "fetched", 2, 1, True)]
    assert read_stored_file_bodies(store) == {"a.csv": "a2", "b.csv": "b1"}
    assert store.visit_log.dates() == [MONDAY, TUESDAY]


def test_same_day_fetch_snapshots_visit_log_only_if_changed(spark, feed_dir, tmp_path):
    snapshot_counts = []
    for hour, new_visits in (
        ("09", {}),
        ("10", {}),
        ("11", {"visits": make_visit_rows((2, "2025-01-27"))}),
    ):
        new_delivery = make_delivery(
            1, hour, f"2025-01-27T{hour}:00:00Z", ("a.csv", "tue/a")
        )
        append_rows(feed_dir, deliveries=[new_delivery], **new_visits)
        fetch_latest_delivery(spark, str(feed_dir), str(tmp_path / "store"), MONDAY)
        snapshot_counts.append(
            len(list((tmp_path / "store" / "visit_log").glob("*.complete")))
        )
    assert snapshot_counts == [1, 1, 2]
    assert (
        FetchStore(spark, str(tmp_path / "store")).visit_log.read(MONDAY).count() == 2
    )


def test_delivery_without_csv_files_only_saves_progress(spark, feed_dir, tmp_path):
    append_rows(
        feed_dir,
        deliveries=[
            make_delivery(1, "tue", "2025-01-28T08:00:00Z", ("notes.md", "tue/a"))
        ],
    )
    fetch_latest_delivery(spark, str(feed_dir), str(tmp_path / "store"), TUESDAY)
    store = FetchStore(spark, str(tmp_path / "store"))
    assert collect_sorted_rows(store.progress.read()) == [(1, "tue")]
    assert (
        read_stored_file_bodies(store),
        store.visit_log.dates(),
        store.flag.pending(),
    ) == ({}, [], None)


@pytest.mark.parametrize(
    "step",
    [(VisitSnapshots, "store"), (NewDataFlag, "raise_for"), (AppendTable, "append")],
)
def test_interrupted_fetch_completes_on_retry(spark, feed_dir, tmp_path, step):
    fetch_args = (spark, str(feed_dir), str(tmp_path / "store"), MONDAY)
    with stopped_at(*step):
        fetch_latest_delivery(*fetch_args)
    assert collect_sorted_rows(fetch_latest_delivery(*fetch_args)) == [
        (1, "mon", "fetched", 2, 2, True)
    ]
    store = FetchStore(spark, str(tmp_path / "store"))
    assert read_stored_file_bodies(store) == {"a.csv": "a1", "b.csv": "b1"}
    assert (
        store.visit_log.read().count(),
        collect_sorted_rows(store.flag.pending_feeds()),
    ) == (1, [(1,)])


@pytest.fixture
def report_folders(spark, tmp_path):
    """Set the new-data flag and return the flag and report directories."""
    NewDataFlag(spark, str(tmp_path / "flag")).raise_for()
    return str(tmp_path / "flag"), str(tmp_path / "report")


def test_report_publishes_once_per_flag_and_recovers_from_interruption(
    spark, awkward_dir, report_folders, tmp_path
):
    with interrupt_before_marker("report"):
        report.publish_daily_report(
            spark, awkward_dir, *report_folders, REPORT_SETTINGS
        )
    with pytest.raises(MissingTableError):
        get_current_report(spark, report_folders[1])

    report.publish_daily_report(spark, awkward_dir, *report_folders, REPORT_SETTINGS)
    published = get_current_report(spark, report_folders[1])
    plans = all_plans()
    assert len(published.table_names()) == 9
    for name in published.table_names():
        assert_matches_sql(published.table(name), plans[name].sql, awkward_dir)

    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        report.publish_daily_report(
            spark, awkward_dir, *report_folders, REPORT_SETTINGS
        )
        is None
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_report_reads_daily_tables_from_csv(spark, report_folders, tmp_path):
    with connect_duckdb(sample_dir("sf0.001")) as connection:
        connection.execute(f"COPY visits TO '{tmp_path}/visits' (FORMAT parquet)")
        for table_name in ("donations_state", "newdonors_state"):
            connection.execute(f"COPY {table_name} TO '{tmp_path}/{table_name}.csv'")
    published = report.publish_daily_report(
        spark, str(tmp_path), *report_folders, REPORT_SETTINGS
    )
    assert_matches_sql(
        report.read_report_figures(published), DAILY_REPORT_SQL, sample_dir("sf0.001")
    )


def test_report_fails_on_missing_table_and_leaves_flag_pending(
    spark, report_folders, tmp_path
):
    data_dir = append_rows(tmp_path / "data", visits=[], donations_state=[])
    with pytest.raises(MissingTableError, match="newdonors_state"):
        report.publish_daily_report(spark, data_dir, *report_folders, REPORT_SETTINGS)
    assert NewDataFlag(spark, report_folders[0]).pending()


def test_report_aborts_if_input_file_changes_mid_run(
    spark, report_folders, tmp_path, monkeypatch
):
    data_dir = append_rows(tmp_path / "data", **awkward.TABLES)
    visits_file = next((tmp_path / "data" / "visits.parquet").iterdir())
    monkeypatch.setattr(
        report,
        "write_report_tables",
        lambda *_: write_parquet(visits_file, "visits", []),
    )
    with pytest.raises(InputsChangedError):
        report.publish_daily_report(spark, data_dir, *report_folders, REPORT_SETTINGS)
    assert VersionStore(spark, report_folders[1]).folders() == {}


def test_report_ignores_input_files_added_mid_run(
    spark, awkward_dir, report_folders, tmp_path, monkeypatch
):
    data_dir = append_rows(tmp_path / "data", **awkward.TABLES)
    original_write = Report.write

    def append_input_then_write(*args):
        append_rows(tmp_path / "data", visits=make_visit_rows((12345, "2023-01-01")))
        return original_write(*args)

    monkeypatch.setattr(Report, "write", append_input_then_write)
    published = report.publish_daily_report(
        spark, data_dir, *report_folders, REPORT_SETTINGS
    )
    assert_matches_sql(
        report.read_report_figures(published), DAILY_REPORT_SQL, awkward_dir
    )


def test_fetched_data_report_counts_accepted_and_rejected_lines(
    spark, feed_dir, tmp_path
):
    # The malformed lines are synthetic test data.
    bodies = {
        2: "date,state,daily\n2025-01-26,ALL,3\n2025-1-27,ALL,4\n2025-01-25,ALL,5\n",
        3: "day,state,daily\n2025-01-26,ALL,7\n",
        4: None,
    }
    append_rows(
        feed_dir,
        deliveries=[
            make_delivery(
                feed_id,
                "x",
                "2025-01-27T08:00:00Z",
                ("donations_state.csv", str(feed_id)),
            )
            for feed_id in bodies
        ],
        downloads=[(str(feed_id), 200, body) for feed_id, body in bodies.items()],
    )
    fetch_latest_delivery(spark, str(feed_dir), str(tmp_path / "store"), MONDAY)
    published = report.publish_fetched_data_report(
        spark, str(tmp_path / "store"), str(tmp_path / "report"), REPORT_SETTINGS
    )
    assert published.table("daily_digest").first().year_total == 8
    assert collect_sorted_rows(
        published.table("line_counts").drop("filename", "sha")
    ) == [(2, 2, 1), (3, 0, 1), (4, 0, 0)]
    assert collect_sorted_rows(
        published.table("rejected_lines").drop("filename", "sha")
    ) == [
        (2, 2, "date", "2025-1-27,ALL,4"),
        (3, 1, "header", "2025-01-26,ALL,7"),
    ]


def test_study_tables_match_individual_plans(spark, awkward_dir, tmp_path):
    study.exploratory_study(spark, awkward_dir, str(tmp_path), REPORT_SETTINGS)
    published = get_current_report(spark, str(tmp_path))
    plans = all_plans()
    table_of_contents = study.build_table_of_contents(published).collect()
    assert len(table_of_contents) == 28
    for name, column_names, row_count in table_of_contents:
        table_df = published.table(name)
        assert (column_names.split("|"), row_count) == (
            table_df.columns,
            table_df.count(),
        )
        assert_matches_sql(table_df, plans[name].sql, awkward_dir)


def test_reading_missing_report_table_raises(spark, tmp_path):
    with pytest.raises(MissingTableError, match="monthly_trend"):
        Report(spark, str(tmp_path)).table("monthly_trend")


def test_daily_file_load_writes_typed_tables_and_quarantines_invalid_rows(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    downloads = [
        (
            "1/donations_state.csv",
            200,
            "state,daily,date\nALL,3,2025-01-01\nALL,x,2025-01-02\n",
        ),
        ("2/donations_state.csv", 200, "date,state,daily\n2025-01-01,ALL,4\n"),
        ("3/donations_facility.csv", 200, "date,site,daily\n2025-01-01,Central,4\n"),
        (
            "4/newdonors_facility.csv",
            200,
            "date,hospital,total\n2025-01-01,Central,7.5\n",
        ),
    ]
    daily_files = LoadedDailyFiles(spark, str(tmp_path))
    daily_files.load(create_table_df(spark, "downloads", downloads))
    expected_date = date(2025, 1, 1)
    assert daily_files.table("donations_state").dtypes[2:] == [
        ("date", "date"),
        ("state", "string"),
        ("daily", "bigint"),
    ]
    assert collect_sorted_rows(daily_files.table("donations_state")) == [
        ("1/donations_state.csv", 1, expected_date, "ALL", 3),
        ("2/donations_state.csv", 1, expected_date, "ALL", 4),
    ]
    assert collect_sorted_rows(daily_files.table("newdonors_facility")) == [
        ("4/newdonors_facility.csv", 1, expected_date, "Central", 7.5)
    ]
    assert collect_sorted_rows(daily_files.table("donations_facility")) == []
    assert collect_sorted_rows(daily_files.quarantine()) == [
        ("1/donations_state.csv", 2, "number", "ALL,x,2025-01-02"),
        ("3/donations_facility.csv", 1, "header", "2025-01-01,Central,4"),
    ]


def test_feed_catalog_exposes_each_file_as_table(spark, awkward_dir, tmp_path):
    catalog = FeedCatalog(spark, str(tmp_path))
    catalog.load(
        read_table(spark, awkward_dir, "deliveries"),
        read_table(spark, awkward_dir, "downloads"),
    )
    codes_df = catalog.table(1, "codes.v2")
    assert (codes_df.columns, collect_sorted_rows(codes_df)) == (
        ["a,b", " c", "", 'd"e'],
        [("1", None, None, None)] * 2,
    )
    assert collect_sorted_rows(catalog.table(1, "newdonors_state").select("total")) == [
        (None,),
        (" 7.5 ",),
        ("1,204",),
        ("1e999",),
    ]
    assert catalog.table(7, "donations_state").count() == 0
    with pytest.raises(MissingTableError, match="codes.v2"):
        catalog.table(2, "codes.v2")


def test_validation_splits_visit_log_without_losing_rows(spark, awkward_dir, tmp_path):
    visit_log.validate_visit_log(read_visits(spark, awkward_dir), str(tmp_path))
    version_dir = VersionStore(spark, str(tmp_path)).folder()
    prepared_rows = spark.read.parquet(f"{version_dir}/target=prepared").collect()
    quarantined_rows = spark.read.parquet(f"{version_dir}/target=quarantine").collect()
    assert all(row.age_group and not row.problem for row in prepared_rows)
    assert {row.problem for row in quarantined_rows} == {
        "no_donor",
        "no_date",
        "no_birth_year",
        "age",
    }
    assert sum(row.copies for row in prepared_rows + quarantined_rows) == len(
        awkward.TABLES["visits"]
    )


def test_export_replaces_previous_version(spark, awkward_dir, tmp_path):
    visit_log.export_returning_visits(read_visits(spark, awkward_dir), str(tmp_path))
    visits_df = create_table_df(
        spark,
        "visits",
        make_visit_rows((1, "2021-01-01", None), (1, "2023-01-01", None)),
    )
    visit_log.export_returning_visits(visits_df, str(tmp_path))
    assert {
        row.value
        for row in spark.read.text(
            VersionStore(spark, str(tmp_path)).folder()
        ).collect()
    } == {
        "donor_id,visit_date,birth_date,previous_visit_date,years_since_previous,within_1_year,within_2_years",
        "1,2023-01-01,,2021-01-01,2.0,false,true",
    }


def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    visits_df = read_visits(spark, awkward_dir)
    table_dir = str(tmp_path)
    visit_log.merge_donor_years(
        read_table(spark, awkward_dir, "visits_earlier"), table_dir
    )
    with interrupt_before_marker("changes"):
        visit_log.merge_donor_years(visits_df, table_dir)
    for expected_actions in (
        {"inserted", "updated", "deleted", "unchanged"},
        {"unchanged"},
    ):
        assert {
            row.action
            for row in visit_log.merge_donor_years(visits_df, table_dir).collect()
        } == expected_actions
        assert collect_sorted_rows(
            visit_log.donor_year_table(spark, table_dir).read()
        ) == collect_sorted_rows(donor_years(visits_df))
