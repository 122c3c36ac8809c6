"""Run the library's jobs and plans. Each command runs once and exits; use a scheduler for recurring runs."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from donorlens.jobs import fetch, report, study, visit_log
from donorlens.jobs.csv_loading import FeedCatalog, LoadedDailyFiles
from donorlens.operators.deliveries import get_download_statuses
from donorlens.plans.catalog import all_plans
from donorlens.session import build_session
from donorlens.sources.flags import NewDataFlag
from donorlens.sources.reports import Report
from donorlens.sources.snapshots import VisitSnapshots
from donorlens.sources.tables import read_table, read_visits, stream_table
from donorlens.sources.versions import VersionStore
from donorlens.streaming import ingest, retention, tables

Arguments = argparse.Namespace

_STREAMED_TABLES = {
    "state-months": ("donations_state", tables.update_state_months),
    "donor-profiles": ("visits", tables.update_donor_profiles),
    "distinct-visits": ("visits", tables.update_distinct_visits),
    "new-vs-returning": ("visits", tables.update_new_vs_returning),
    "delivery-sightings": ("polls", tables.update_delivery_sightings),
}


def _build_report_settings(args: Arguments) -> report.ReportSettings:
    first_year, last_year = args.years or (args.today.year - 5, args.today.year)
    return report.ReportSettings(
        args.today, first_year, last_year, total_label=args.total_label
    )


def _print_publish_result(published: Report | None) -> None:
    print(
        f"Published {published.folder}"
        if published
        else "No new data is flagged; nothing was published."
    )


def _cmd_fetch(spark: SparkSession, args: Arguments) -> None:
    """Store each feed's latest delivery if it is unprocessed and dated today."""
    fetch.fetch_latest_delivery(spark, args.data, args.store, args.today).groupBy(
        "outcome"
    ).count().show()


def _cmd_report_fetched(spark: SparkSession, args: Arguments) -> None:
    """Publish the report from the fetch store if the new-data flag is set."""
    _print_publish_result(
        report.publish_fetched_data_report(
            spark, args.store, args.output, _build_report_settings(args)
        )
    )


def _cmd_superseded(spark: SparkSession, args: Arguments) -> None:
    """List superseded directories in the fetch store without deleting them."""
    for directory in fetch.FetchStore(spark, args.store).superseded():
        print(directory)


def _cmd_flag(spark: SparkSession, args: Arguments) -> None:
    """Set the new-data flag manually."""
    NewDataFlag(spark, args.flag).raise_for()


def _cmd_report(spark: SparkSession, args: Arguments) -> None:
    """Publish the report from a directory of tables if the new-data flag is set."""
    _print_publish_result(
        report.publish_daily_report(
            spark, args.data, args.flag, args.output, _build_report_settings(args)
        )
    )


def _cmd_study(spark: SparkSession, args: Arguments) -> None:
    """Publish the exploratory study."""
    _print_publish_result(
        study.exploratory_study(
            spark, args.data, args.output, _build_report_settings(args)
        )
    )


def _cmd_ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest all new deliveries and republish the digests of the affected feeds."""
    ingest.refresh_digests(spark, args.data, args.store, args.today.year)


def _cmd_retries(spark: SparkSession, args: Arguments) -> None:
    """Publish the retry list: files whose download is not yet ingested and that no newer version supersedes."""
    statuses = get_download_statuses(
        ingest.IngestStore(spark, args.store).ledger.read()
    )
    VersionStore(spark, args.output).write(statuses.filter("needs_retry")).groupBy(
        "status"
    ).count().show()


def _cmd_stream(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a stored table with newly arrived rows."""
    source, update = _STREAMED_TABLES[args.table]
    update(stream_table(spark, args.data, source), args.store)


def _cmd_snapshot(spark: SparkSession, args: Arguments) -> None:
    """Store the visit log as today's snapshot."""
    VisitSnapshots(spark, args.store).copy_from(args.data, args.today)


def _cmd_refresh_retention(spark: SparkSession, args: Arguments) -> None:
    """Republish the retention matrices for each new snapshot of the visit log."""
    retention.refresh_retention_report(spark, args.landing, args.store)


def _cmd_merge_donor_years(spark: SparkSession, args: Arguments) -> None:
    """Sync the stored visit counts per donor and year with the visit log."""
    visit_log.merge_donor_years(read_visits(spark, args.data), args.store)


def _cmd_validate_visits(spark: SparkSession, args: Arguments) -> None:
    """Validate the visit log for the age analyses and quarantine invalid rows."""
    visit_log.validate_visit_log(read_visits(spark, args.data), args.output).groupBy(
        "problem"
    ).count().show()


def _cmd_export_returning(spark: SparkSession, args: Arguments) -> None:
    """Export the visits of returning donors as CSV."""
    visit_log.export_returning_visits(read_visits(spark, args.data), args.output)


def _cmd_load_csvs(spark: SparkSession, args: Arguments) -> None:
    """Load every downloaded daily file into typed tables and quarantine invalid rows."""
    LoadedDailyFiles(spark, args.output).load(read_table(spark, args.data, "downloads"))


def _cmd_load_catalog(spark: SparkSession, args: Arguments) -> None:
    """Load each feed's current CSV files as a catalog of tables."""
    catalog = FeedCatalog(spark, args.output)
    catalog.load(
        read_table(spark, args.data, "deliveries"),
        read_table(spark, args.data, "downloads"),
    )
    catalog.listing().show(truncate=False)


def _cmd_run(spark: SparkSession, args: Arguments) -> None:
    """Run one plan and either preview the result or save it in full."""
    result = all_plans()[args.plan].run(spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


_REPORT_OPTIONS = ("--output", "--today", "--years", "--total-label")
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], None], Sequence[str]]
] = {
    "fetch": (_cmd_fetch, ["--data", "--store", "--today"]),
    "report-fetched": (_cmd_report_fetched, ["--store", *_REPORT_OPTIONS]),
    "superseded": (_cmd_superseded, ["--store"]),
    "flag": (_cmd_flag, ["--flag"]),
    "report": (_cmd_report, ["--data", "--flag", *_REPORT_OPTIONS]),
    "study": (_cmd_study, ["--data", *_REPORT_OPTIONS]),
    "ingest": (_cmd_ingest, ["--data", "--store", "--today"]),
    "retries": (_cmd_retries, ["--store", "--output"]),
    "stream": (_cmd_stream, ["table", "--data", "--store"]),
    "snapshot": (_cmd_snapshot, ["--data", "--store", "--today"]),
    "refresh-retention": (_cmd_refresh_retention, ["--landing", "--store"]),
    "merge-donor-years": (_cmd_merge_donor_years, ["--data", "--store"]),
    "validate-visits": (_cmd_validate_visits, ["--data", "--output"]),
    "export-returning": (_cmd_export_returning, ["--data", "--output"]),
    "load-csvs": (_cmd_load_csvs, ["--data", "--output"]),
    "load-catalog": (_cmd_load_catalog, ["--data", "--output"]),
    "run": (_cmd_run, ["plan", "--data", "--save"]),
}


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "--data": {"required": True, "help": "folder of input tables"},
        "--store": {
            "required": True,
            "help": "folder in which the job keeps its tables and progress",
        },
        "--output": {"required": True, "help": "folder to publish to"},
        "--flag": {"required": True, "help": "folder of the new-data flag"},
        "--landing": {
            "required": True,
            "help": "folder in which dated copies of the visit log arrive",
        },
        "--today": {
            "type": date.fromisoformat,
            "default": datetime.now(UTC).date(),
            "help": "default: UTC now",
        },
        "--years": {
            "type": int,
            "nargs": 2,
            "metavar": ("FIRST", "LAST"),
            "help": "default: the last six",
        },
        "--total-label": {
            "default": report.ReportSettings.total_label,
            "help": "the state of total rows",
        },
        "--save": {"help": "new folder to write the result to, as Parquet"},
        "table": {"choices": _STREAMED_TABLES},
        "plan": {
            "choices": all_plans(),
            "metavar": "PLAN",
            "help": "a name that the plans command lists",
        },
    }
    parser = argparse.ArgumentParser(prog="donorlens", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("plans", help="List the plans.")
    for name, (handler, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in option_names:
            subparser.add_argument(option, **options[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in all_plans().items():
            print(f"{name:32}{plan.purpose}")
    else:
        handler, _ = _COMMANDS[args.command]
        handler(SparkSession.getActiveSession() or build_session(args.master), args)
