"""The report job: rebuild and publish all trend and retention tables when the new-data flag is set."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.paths import CSV_SUFFIX, stem
from donorlens.jobs.fetch import FetchStore
from donorlens.operators import ages, flows, places, retention, trends
from donorlens.operators.combine import union_by_name
from donorlens.operators.deliveries import FILE_KEY
from donorlens.operators.feed_files import parse_daily_files
from donorlens.operators.patterns import VISIT_THRESHOLDS, build_giving_patterns
from donorlens.session import run_concurrently
from donorlens.sources.flags import NewDataFlag
from donorlens.sources.reports import Report, publishing_report
from donorlens.sources.schemas import get_column_types
from donorlens.sources.scratch import working_tables
from donorlens.sources.tables import pinned_tables

STATE_TABLES = ("donations_state", "newdonors_state")
INPUT_TABLES = (*STATE_TABLES, "visits")
FIGURES_SCHEMA = "report string, label string, year int, value double"


@dataclass(frozen=True)
class ReportSettings:
    """Report configuration: run date, year range for trends and visit thresholds for the retention matrices."""

    today: date
    first_year: int
    last_year: int
    thresholds: tuple[int, ...] = VISIT_THRESHOLDS
    total_label: str = trends.TOTAL_LABEL

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError(
                f"The first year, {self.first_year}, is after the last, {self.last_year}"
            )

    @property
    def years(self) -> tuple[int, int]:
        """The inclusive year range of the report."""
        return self.first_year, self.last_year

    @property
    def season_years(self) -> tuple[int, int]:
        """The inclusive year range for the year-over-year seasonality comparison, limited to the last five years."""
        return max(self.first_year, self.last_year - 4), self.last_year

    @property
    def focus_year(self) -> int:
        """The year used for examples: the latest one whose following year is also covered."""
        return self.last_year - 1


def write_report_tables(
    report: Report,
    settings: ReportSettings,
    donations_state: DataFrame,
    newdonors_state: DataFrame,
    visits: DataFrame,
) -> None:
    """Write the report tables. Derived tables are built from the stored output of their upstream table."""
    years = settings.years
    total_label = settings.total_label

    def write_state_tables() -> None:
        yearly_totals = report.write(
            "state_years", places.state_years(donations_state, *years, total_label)
        )
        report.write(
            "state_contribution", places.state_contribution(yearly_totals, *years)
        )

    def write_retention_tables() -> None:
        patterns = build_giving_patterns(visits, settings.thresholds).materialized()
        report.write("new_vs_returning", flows.new_vs_returning(patterns))
        retention_df = report.write(
            "cohort_retention", retention.cohort_retention(patterns)
        )
        summary = retention.retention_summary(
            retention_df, settings.focus_year, thresholds=patterns.thresholds
        )
        report.write("retention_summary", summary)

    run_concurrently(
        report.spark,
        write_retention_tables,
        write_state_tables,
        lambda: report.write(
            "donors_by_age_year", ages.donors_by_age_year(visits, *years)
        ),
        lambda: report.write(
            "daily_digest",
            trends.daily_digest(donations_state, settings.today, total_label),
        ),
        lambda: report.write(
            "monthly_trend", trends.monthly_trend(donations_state, *years, total_label)
        ),
        lambda: report.write(
            "new_donors_by_year",
            trends.new_donors_by_year(newdonors_state, *years, total_label),
        ),
    )


def publish_daily_report(
    spark: SparkSession,
    data_dir: str,
    flag_dir: str,
    output_dir: str,
    settings: ReportSettings,
) -> Report | None:
    """Publish the report from the tables in ``data_dir``. Skip and return ``None`` if the new-data flag is not set.

    Input files are pinned at the start, and nothing is published if any of them changes during the run.
    The flag is cleared only after publishing.
    """
    flag = NewDataFlag(spark, flag_dir)
    pending_flag = flag.pending()
    if pending_flag is None:
        return None
    with publishing_report(spark, output_dir) as report, pinned_tables(
        spark, data_dir, INPUT_TABLES
    ) as tables:
        write_report_tables(report, settings, *tables.values())
    flag.clear(pending_flag)
    return report


def _select_valid_lines(lines: DataFrame, table: str) -> DataFrame:
    """Select the valid lines of a daily table and cast them to its schema."""
    valid_lines = lines.filter(
        (F.col("table_name") == table) & F.col("problem").isNull()
    )
    columns = zip(
        ("date", "place", "amount"), get_column_types(table).items(), strict=True
    )
    return valid_lines.select(
        [
            F.col(source).cast(data_type).alias(name)
            for source, (name, data_type) in columns
        ]
    )


def _write_line_audit(report: Report, files: DataFrame, lines: DataFrame) -> None:
    rejected_lines = lines.filter(F.isnotnull("problem"))
    report.write(
        "rejected_lines",
        rejected_lines.select(*FILE_KEY, "sha", "line_no", "problem", "raw_line"),
    )
    counts = lines.groupBy(FILE_KEY).agg(
        F.count_if(F.isnull("problem")).alias("used_lines"),
        F.count("problem").alias("rejected_lines"),
    )
    report.write(
        "line_counts",
        files.select(*FILE_KEY, "sha").join(counts, FILE_KEY, "left").fillna(0),
    )


def publish_fetched_data_report(
    spark: SparkSession, store_dir: str, output_dir: str, settings: ReportSettings
) -> Report | None:
    """Like ``publish_daily_report``, but read from the fetch store and aggregate across all feeds.

    Invalid lines in one feed do not block the others. They are published with the report as ``rejected_lines``,
    and ``line_counts`` records the number of used and rejected lines per file.
    """
    store = FetchStore(spark, store_dir)
    pending_flag = store.flag.pending()
    if pending_flag is None:
        return None
    files = store.files.read().filter(
        F.col("filename").isin([table + CSV_SUFFIX for table in STATE_TABLES])
    )
    parsed = parse_daily_files(
        files.select(
            *FILE_KEY, "sha", "body", stem(F.col("filename")).alias("table_name")
        )
    )
    with publishing_report(spark, output_dir) as report, working_tables(
        spark
    ) as materialize_temp:
        lines = materialize_temp(
            parsed.withColumn(
                "raw_line", F.when(F.isnotnull("problem"), F.col("raw_line"))
            )
        )
        tables = [
            *(_select_valid_lines(lines, table) for table in STATE_TABLES),
            store.visit_log.read(),
        ]
        run_concurrently(
            spark,
            lambda: write_report_tables(report, settings, *tables),
            lambda: _write_line_audit(report, files, lines),
        )
    store.flag.clear(pending_flag)
    return report


def read_report_figures(
    report: Report, total_label: str = trends.TOTAL_LABEL
) -> DataFrame:
    """Read all metrics of a published report in long format: ``report``, ``label``, ``year`` and ``value``."""

    def to_metrics(
        name: str,
        df: DataFrame,
        label: Column,
        value_col: str,
        year: Column | None = None,
    ) -> DataFrame:
        return df.select(
            F.lit(name).alias("report"),
            label.alias("label"),
            (F.col("year") if year is None else year).alias("year"),
            F.col(value_col).cast("double").alias("value"),
        )

    digest = report.table("daily_digest")
    donor_counts = report.table("new_vs_returning")
    retention_df = report.table("cohort_retention").filter("retained > 0")
    month_label = F.format_string("%02d", F.month("month_start"))
    retention_label = F.concat_ws("/", "min_visits", "year_offset")
    return union_by_name(
        [
            to_metrics("digest", digest, F.lit("latest"), "latest_count"),
            to_metrics("digest", digest, F.lit("year"), "year_total"),
            to_metrics(
                "new_donors",
                report.table("new_donors_by_year"),
                F.lit(total_label),
                "new_donors",
            ),
            to_metrics(
                "monthly",
                report.table("monthly_trend"),
                month_label,
                "total_donations",
                F.year("month_start"),
            ),
            to_metrics(
                "state", report.table("state_years"), F.col("state"), "donations"
            ),
            to_metrics(
                "age",
                report.table("donors_by_age_year").filter("donors > 0"),
                F.col("age_group"),
                "donors",
            ),
            to_metrics(
                "status",
                donor_counts.filter("new_donors > 0"),
                F.lit("New"),
                "new_donors",
            ),
            to_metrics(
                "status",
                donor_counts.filter("returning_donors > 0"),
                F.lit("Returning"),
                "returning_donors",
            ),
            to_metrics(
                "retention",
                retention_df,
                retention_label,
                "retention_pct",
                F.col("cohort_year"),
            ),
        ]
    )
