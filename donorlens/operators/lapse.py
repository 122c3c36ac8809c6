"""Lapsed donor analysis. A donor has lapsed if inactive for at least ``lapse_days`` as of the log's latest date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.numbers import percent
from donorlens.operators.donors import (
    activity_span,
    donor_days,
    max_visit_date,
    filter_valid_visits,
)
from donorlens.operators.history import (
    days_since_previous,
    add_history_columns,
    donor_visit_window,
    get_latest_visits_with_previous,
    link_visit_counts,
    link_visits,
)
from donorlens.operators.ordering import global_calendar_window

LAPSE_DAYS = 365


def has_lapsed(
    last_visit: Column | str, visits: DataFrame, lapse_days: int = LAPSE_DAYS
) -> Column:
    """Return whether ``last_visit`` is at least ``lapse_days`` before the latest date in the visit log."""
    return F.datediff(max_visit_date(visits), last_visit) >= lapse_days


def lapsed_donor_visits(visits: DataFrame, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """Return the full visit history of each lapsed donor."""
    return add_history_columns(
        link_visits(visits).filter(has_lapsed("last_donation", visits, lapse_days))
    )


def lapsed_donor_last_visit(
    visits: DataFrame, lapse_days: int = LAPSE_DAYS
) -> DataFrame:
    """Return each lapsed donor's latest visit, for use as an outreach list."""
    return add_history_columns(
        get_latest_visits_with_previous(visits).filter(
            has_lapsed("visit_date", visits, lapse_days)
        )
    )


def lapse_by_first_year(visits: DataFrame, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """Count lapsed and lapsed one-time donors by first donation year, with the average tenure before lapsing."""
    tenure_days = F.datediff("last_donation", "first_donation")
    return (
        activity_span(filter_valid_visits(visits))
        .withColumn(
            "days_before_lapse",
            F.when(has_lapsed("last_donation", visits, lapse_days), tenure_days),
        )
        .groupBy("first_year")
        .agg(
            F.count("*").alias("donors"),
            F.count("days_before_lapse").alias("lapsed_donors"),
            F.count_if(F.col("days_before_lapse") == 0).alias("one_time_donors"),
            percent(F.count("days_before_lapse"), F.count("*")).alias("lapsed_pct"),
            F.avg("days_before_lapse").alias("avg_days_before_lapse"),
        )
    )


def donor_spells(visits: DataFrame, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """Sessionize each donor's visits into spells. A gap of at least ``lapse_days`` starts a new spell."""
    linked_visits = link_visit_counts(filter_valid_visits(visits))
    cumulative_lapses = F.count_if(days_since_previous() >= lapse_days).over(
        donor_visit_window(linked_visits)
    )
    return (
        linked_visits.withColumn("spell_no", (cumulative_lapses + 1).cast("int"))
        .groupBy("donor_id", "spell_no")
        .agg(
            F.min("visit_date").alias("first_visit"),
            F.max("visit_date").alias("last_visit"),
            F.sum("copies").alias("visits"),
        )
        .withColumn("has_lapsed", has_lapsed("last_visit", visits, lapse_days))
    )


def _active_donor_deltas(visits: DataFrame, lapse_days: int) -> DataFrame:
    """Return the new donor count (``first_seen``) and the net ``change`` in active donors per date."""
    day, index = F.col("day"), F.col("index")

    def is_spell_boundary(earlier: Column, later: Column) -> Column:
        return F.coalesce(F.datediff(later, earlier) >= lapse_days, F.lit(True))

    daily_counts = (
        donor_days(visits)
        .select("days", F.posexplode("days").alias("index", "day"))
        .groupBy("day")
        .agg(
            F.count_if(index == 0).alias("first_seen"),
            F.count_if(is_spell_boundary(F.get("days", index - 1), day)).alias(
                "spells_begun"
            ),
            F.count_if(is_spell_boundary(day, F.get("days", index + 1))).alias(
                "spells_ended"
            ),
        )
    )
    activation_cols = [day, F.col("first_seen"), F.col("spells_begun")]
    lapse_cols = [
        F.date_add(day, lapse_days),
        F.lit(0).cast("long"),
        -F.col("spells_ended"),
    ]
    return (
        daily_counts.select(
            F.stack(F.lit(2), *activation_cols, *lapse_cols).alias(
                "date", "first_seen", "change"
            )
        )
        .groupBy("date")
        .agg(F.sum("first_seen").alias("first_seen"), F.sum("change").alias("change"))
    )


def rolling_active_donors(visits: DataFrame, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """Return exact active and lapsed donor counts for every day in the visit log's date range.

    The counts change only when a spell starts or a donor lapses, so they are computed as running
    sums of those deltas. This avoids exploding each visit into one row per active day.
    """
    running_window = global_calendar_window().orderBy("date")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    active_donors = F.sum("change").over(running_window)
    running_counts = _active_donor_deltas(visits, lapse_days).select(
        "date",
        active_donors.alias("active_donors"),
        (F.sum("first_seen").over(running_window) - active_donors).alias(
            "lapsed_donors"
        ),
        F.date_sub(F.lead("date").over(running_window), 1).alias("holds_until"),
        F.date_sub(F.max("date").over(unbounded_window), lapse_days).alias("last_day"),
    )
    date_range = F.sequence("date", F.least("holds_until", "last_day"))
    return running_counts.filter(F.col("date") <= F.col("last_day")).select(
        F.explode(date_range).alias("date"), "active_donors", "lapsed_donors"
    )
