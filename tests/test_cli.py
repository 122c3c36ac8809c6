"""Tests for the command-line interface."""

from datetime import date

import pytest

from donorlens.cli import main
from donorlens.jobs.fetch import FetchStore
from donorlens.plans.streams import STREAM_DOWNLOAD_LEDGER_SQL
from donorlens.sources.reports import get_current_report
from donorlens.sources.tables import read_visits
from donorlens.sources.versions import VersionStore
from tests.support import assert_matches_sql, sample_dir

pytestmark = pytest.mark.usefixtures("spark")


def test_plans_command_lists_plans(capsys):
    main(["plans"])
    assert "cohort_retention" in capsys.readouterr().out


def test_run_command_saves_plan_output(spark, tmp_path):
    main(
        [
            "run",
            "return_rate",
            "--data",
            sample_dir("sf0.001"),
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_fetch_then_report_publishes_once(spark, awkward_dir, tmp_path, capsys):
    common_args = ["--store", str(tmp_path / "store"), "--today", "2025-01-27"]
    main(["fetch", "--data", awkward_dir, *common_args])
    for expected_message in ("Published", "nothing was published"):
        main(
            [
                "report-fetched",
                "--output",
                str(tmp_path / "report"),
                "--years",
                "2024",
                "2025",
                *common_args,
            ]
        )
        assert expected_message in capsys.readouterr().out
    published = get_current_report(spark, str(tmp_path / "report"))
    assert published.table("daily_digest").first().latest_count == 8
    assert published.table("state_contribution").columns[1:3] == ["y2024", "y2025"]


def test_superseded_command_lists_replaced_snapshot_without_deleting_it(
    spark, awkward_dir, tmp_path, capsys
):
    for size in (1, 2):
        FetchStore(spark, str(tmp_path)).visit_log.store(
            read_visits(spark, awkward_dir).limit(size), date(2025, 1, 27)
        )
    main(["superseded", "--store", str(tmp_path)])
    assert [
        spark.read.parquet(path).count()
        for path in capsys.readouterr().out.splitlines()
    ] == [1]


def test_report_publishes_only_after_flag_is_set_manually(
    spark, awkward_dir, tmp_path, capsys
):
    flag_args = ["--flag", str(tmp_path / "flag")]
    output_dir = str(tmp_path / "report")
    report_args = [
        "report",
        "--data",
        awkward_dir,
        "--output",
        output_dir,
        "--today",
        "2025-01-27",
        *flag_args,
    ]
    main(report_args)
    assert "nothing was published" in capsys.readouterr().out
    main(["flag", *flag_args])
    main([*report_args, "--total-label", "North"])
    states = {
        row.state
        for row in get_current_report(spark, output_dir)
        .table("state_contribution")
        .collect()
    }
    assert "ALL" in states
    assert "North" not in states


def test_retries_command_publishes_retryable_downloads_after_ingest(
    spark, awkward_dir, tmp_path
):
    store_args = ["--store", str(tmp_path / "store")]
    output_dir = str(tmp_path / "retries")
    main(["ingest", "--data", awkward_dir, *store_args])
    main(["retries", "--output", output_dir, *store_args])
    expected_sql = f"FROM ({STREAM_DOWNLOAD_LEDGER_SQL}) WHERE needs_retry"
    assert_matches_sql(
        VersionStore(spark, output_dir).read(), expected_sql, awkward_dir
    )


@pytest.mark.parametrize(
    "command",
    [
        ["ingest", "--store"],
        ["stream", "state-months", "--store"],
        ["snapshot", "--store"],
        ["merge-donor-years", "--store"],
        ["validate-visits", "--output"],
        ["export-returning", "--output"],
        ["load-csvs", "--output"],
        ["load-catalog", "--output"],
    ],
    ids=lambda command: command[0],
)
def test_job_publishes_to_given_directory(awkward_dir, tmp_path, command):
    main([*command, str(tmp_path), "--data", awkward_dir])
    assert list(tmp_path.rglob("*.complete"))
