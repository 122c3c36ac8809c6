"""The exploratory study: data quality checks and all trend, age, return, lapse and cohort tables in one run."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.jobs.report import ReportSettings
from donorlens.operators import (
    ages,
    donors,
    flows,
    history,
    lapse,
    places,
    quality,
    retention,
    returns,
    trends,
)
from donorlens.operators.combine import union_by_name
from donorlens.operators.patterns import build_giving_patterns
from donorlens.session import run_concurrently
from donorlens.sources.reports import Report, publishing_report
from donorlens.sources.schemas import DAILY_TABLES
from donorlens.sources.scratch import materialize
from donorlens.sources.tables import pinned_tables


def _build_quality_and_trend_tables(
    tables: Mapping[str, DataFrame], settings: ReportSettings
) -> dict[str, DataFrame]:
    donations = tables["donations_state"]
    years = settings.years
    total_label = settings.total_label
    return {
        "profile_daily_tables": quality.profile_tables(tables),
        "distinct_values": quality.get_distinct_locations(tables),
        "reconcile_totals": quality.reconcile_totals(donations, total_label),
        "daily_digest": trends.daily_digest(donations, settings.today, total_label),
        "monthly_trend": trends.monthly_trend(donations, *years, total_label),
        "monthly_by_year": trends.monthly_by_year(
            donations, *settings.season_years, total_label
        ),
        "new_donors_by_year": trends.new_donors_by_year(
            tables["newdonors_state"], *years, total_label
        ),
    }


def _build_donor_tables(
    visits: DataFrame, settings: ReportSettings
) -> dict[str, DataFrame]:
    return {
        "donor_activity_span": donors.activity_span(visits),
        "active_donors_by_year": donors.active_donors_by_year(visits),
        "frequent_donors": donors.frequent_donors(visits, max(settings.thresholds)),
        "donors_by_age_year": ages.donors_by_age_year(visits, *settings.years),
        "age_distribution": ages.age_distribution(visits, settings.focus_year),
        "retention_span_by_age": ages.retention_span_by_age(visits),
        "return_rate": history.return_rate(visits),
    }


def _write_state_contribution(
    study: Report, donations_state: DataFrame, settings: ReportSettings
) -> None:
    yearly_totals = places.state_years(
        donations_state, *settings.years, settings.total_label
    )
    study.write(
        "state_contribution", places.state_contribution(yearly_totals, *settings.years)
    )


def _write_visit_day_tables(study: Report, visits: DataFrame) -> None:
    """Write the tables derived from each donor's visit days. Spark reuses the cached subplan in each query."""
    calendars = donors.donor_calendars(visits).persist()
    try:
        study.write("visit_days_per_donor", donors.visit_days_per_donor(visits))
        study.write("first_return_rate", returns.first_return_rate(visits))
        study.write("lapsed_donor_last_visit", lapse.lapsed_donor_last_visit(visits))
    finally:
        calendars.unpersist()


def _write_history_tables(study: Report, visits: DataFrame) -> None:
    """Write the visit-level tables, which share a single pass over the visit log."""
    linked_visits = materialize(history.link_visits(visits))
    study.write("visit_history", history.add_history_columns(linked_visits))
    study.write("repeat_visit_gaps", history.gaps_from_linked_visits(linked_visits))
    study.write(
        "export_returning_visits", history.returns_from_linked_visits(linked_visits)
    )
    lapsed_visits = linked_visits.filter(lapse.has_lapsed("last_donation", visits))
    study.write("lapsed_donor_visits", history.add_history_columns(lapsed_visits))


def _write_cohort_tables(
    study: Report, visits: DataFrame, settings: ReportSettings
) -> None:
    """Write the tables derived from the giving patterns, which share a single pass over the visit log."""
    patterns = build_giving_patterns(visits, settings.thresholds).materialized()
    counts = study.write("new_vs_returning", flows.new_vs_returning(patterns))
    study.write(
        "first_time_donors",
        counts.select("year", F.col("new_donors").alias("donors")).filter("donors > 0"),
    )
    study.write("returning_donors_by_year", flows.returning_donors_by_year(patterns))
    retention_df = study.write("cohort_retention", retention.cohort_retention(patterns))
    study.write("retention_matrix", retention.retention_matrix(retention_df))
    summary = retention.retention_summary(
        retention_df, settings.focus_year, thresholds=patterns.thresholds
    )
    study.write("retention_summary", summary)


def exploratory_study(
    spark: SparkSession, data_dir: str, output_dir: str, settings: ReportSettings
) -> Report:
    """Publish all study tables together from a single pinned version of the inputs."""
    inputs = (*DAILY_TABLES, "visits")
    with publishing_report(spark, output_dir) as study, pinned_tables(
        spark, data_dir, inputs
    ) as pinned:
        daily_tables = {table: pinned[table] for table in DAILY_TABLES}
        visits = pinned["visits"]
        tables = _build_quality_and_trend_tables(
            daily_tables, settings
        ) | _build_donor_tables(visits, settings)
        run_concurrently(
            spark,
            partial(_write_history_tables, study, visits),
            partial(_write_visit_day_tables, study, visits),
            partial(_write_cohort_tables, study, visits, settings),
            partial(
                _write_state_contribution,
                study,
                daily_tables["donations_state"],
                settings,
            ),
            *[partial(study.write, name, df) for name, df in tables.items()],
        )
    return study


def build_table_of_contents(study: Report) -> DataFrame:
    """Return the name, column names and row count of each published table."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table_name"),
            F.lit("|".join(df.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
        )

    return union_by_name(
        summarize_table(name, study.table(name)) for name in study.table_names()
    )
