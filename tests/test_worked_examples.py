"""Tests on small datasets with hand-calculated expected results."""

from datetime import date

import pytest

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
from donorlens.operators.feed_files import daily_revision_history
from donorlens.operators.patterns import build_giving_patterns
from donorlens.plans import summaries
from tests.awkward import make_daily_rows, make_delivery, make_visit_rows
from tests.support import append_rows, collect_sorted_rows, create_table_df


@pytest.fixture(scope="module")
def donations(spark):
    rows = make_daily_rows(
        ("2022-12-31", "ALL", 10),
        ("2022-12-31", "North", 10),
        ("2023-01-01", "ALL", 7),
        ("2023-01-01", "North", 4),
        ("2023-01-01", "South", 3),
        ("2023-01-31", "ALL", 9),
        ("2023-01-31", "North", 8),
        ("2023-03-15", "ALL", 23),
        ("2023-03-15", "North", 23),
        ("2023-03-15", "South", 0),
    )
    return create_table_df(spark, "donations_state", rows)


@pytest.fixture(scope="module")
def visits(spark):
    rows = make_visit_rows(
        (1, "2023-06-30", 1996),
        (1, "2020-01-10", 1996),
        (1, "2020-06-01", 1996),
        (1, "2020-12-31", 1996),
        (1, "2021-12-31", 1996),
        (2, "2020-03-01", 1966),
        (2, "2022-03-01", 1966),
        (3, "2021-05-05", 2005),
        (3, "2021-05-05", 2005),
        (3, "2022-06-30", 2005),
        (4, "2022-07-01", 1922),
        (5, "2020-02-01", None),
        (5, "2023-02-01", None),
    )
    return create_table_df(spark, "visits", rows)


def test_daily_digest_uses_latest_data_date_and_current_year(donations):
    assert trends.daily_digest(donations, date(2023, 3, 16)).first().message.split(
        "\n"
    ) == [
        "TODAY'S UPDATE! 🩸🩸🩸",
        "",
        "Blood donations count today: +23",
        "",
        "Total blood donations 2023: 39",
        "(data as of: 2023-03-15)",
    ]
    assert trends.daily_digest(donations, date(2024, 1, 1)).first()[:4] == (
        date(2023, 3, 15),
        23,
        2024,
        0,
    )


def test_daily_digest_accepts_any_state_as_total_label(donations):
    assert (
        trends.daily_digest(donations, date(2023, 3, 16), total_label="North")
        .first()
        .year_total
        == 35
    )


def test_monthly_trend_omits_months_without_totals(donations):
    assert collect_sorted_rows(trends.monthly_trend(donations, 2022, 2023)) == [
        (date(2022, 12, 1), "Dec 2022", 10, False),
        (date(2023, 1, 1), "Jan 2023", 16, False),
        (date(2023, 3, 1), "Mar 2023", 23, True),
    ]


def test_new_donors_by_year_treats_non_numeric_counts_as_zero(spark):
    rows = make_daily_rows(
        ("2022-12-31", "ALL", "2"),
        ("2023-01-01", "ALL", "3"),
        ("2023-01-02", "ALL", "oops"),
        ("2023-01-02", "North", "5"),
        ("2024-01-01", "ALL", None),
        ("2025-01-01", "ALL", "8"),
    )
    result_df = trends.new_donors_by_year(
        create_table_df(spark, "newdonors_state", rows), 2022, 2024
    )
    assert collect_sorted_rows(result_df) == [
        (year, count, date(2025, 1, 1))
        for year, count in ((2022, 2), (2023, 3), (2024, 0))
    ]


def test_state_contribution_zero_fills_years_and_rounds_half_to_even(donations):
    assert collect_sorted_rows(
        places.state_contribution(places.state_years(donations, 2022, 2023), 2022, 2023)
    ) == [
        ("North", 10, 35, 45, 93.75, "45 (93.8%)", 2),
        ("South", 0, 3, 3, 6.25, "3 (6.2%)", 1),
    ]


def test_shares_are_null_when_total_is_zero(spark):
    rows = make_daily_rows(
        ("2023-01-01", "North", 1204), ("2023-01-01", "South", -1204)
    )
    yearly_df = places.state_years(
        create_table_df(spark, "donations_state", rows), 2023, 2023
    )
    assert (
        collect_sorted_rows(
            places.state_contribution(yearly_df, 2023, 2023).select(
                "share_pct", "label"
            )
        )
        == [(None, None)] * 2
    )
    facility_shares_df = places.compute_facility_contribution(
        create_table_df(spark, "donations_facility", rows)
    )
    assert collect_sorted_rows(facility_shares_df.select("share_pct", "year_rank")) == [
        (None, 1),
        (None, 2),
    ]


def test_reconcile_totals_flags_mismatched_total(donations):
    mismatches_df = quality.reconcile_totals(donations).filter("NOT is_match")
    assert collect_sorted_rows(mismatches_df) == [
        (date(2023, 1, 31), 9, 8, 1, False, True)
    ]


def test_donor_counts_as_new_throughout_first_calendar_year(visits):
    counts_df = flows.new_vs_returning(build_giving_patterns(visits))
    assert collect_sorted_rows(counts_df) == [
        (2020, 3, 0),
        (2021, 1, 1),
        (2022, 1, 2),
        (2023, 0, 2),
    ]


def test_supports_string_donor_ids(visits):
    string_id_df = visits.selectExpr(
        "concat('donor-', donor_id) AS donor_id", "visit_date", "birth_date"
    )
    assert collect_sorted_rows(
        retention.cohort_retention(build_giving_patterns(string_id_df))
    ) == collect_sorted_rows(retention.cohort_retention(build_giving_patterns(visits)))
    assert collect_sorted_rows(
        history.return_rate(string_id_df)
    ) == collect_sorted_rows(history.return_rate(visits))


def test_age_group_bounds_are_inclusive(visits):
    assert collect_sorted_rows(ages.donors_by_age_year(visits, 2020, 2023)) == [
        ("17-24", 2020, 1),
        ("17-24", 2022, 1),
        ("25-29", 2021, 1),
        ("25-29", 2023, 1),
        ("50-54", 2020, 1),
    ]
    assert collect_sorted_rows(
        ages.age_distribution(visits, 2022).filter("visits > 0")
    ) == [("17-24", 1, 1), ("55-59", 1, 2)]


def test_retention_spans_are_computed_within_each_age_group(visits):
    spans_df = ages.retention_span_by_age(visits).select("age_group", "avg_span_days")
    assert spans_df.count() == 15
    assert collect_sorted_rows(spans_df.dropna()) == [
        ("17-24", 178),
        ("25-29", 546),
        ("50-54", 0),
        ("55-59", 0),
    ]


def test_days_between_visits_uses_date_order_not_input_order(visits):
    history_df = (
        history.visit_history(visits).filter("donor_id = 1").orderBy("visit_date")
    )
    assert [row.days_between_visits for row in history_df.collect()] == [
        None,
        143,
        213,
        365,
        546,
    ]


def test_return_rates_include_last_day_of_horizon(visits):
    assert collect_sorted_rows(history.return_rate(visits)) == [
        (1, 1, 5, 0.2),
        (2, 4, 5, 0.8),
    ]
    assert collect_sorted_rows(returns.first_return_rate(visits)) == [
        (1, 5, 1, 20),
        (2, 5, 3, 60),
        (3, 5, 3, 60),
    ]


def test_duplicate_rows_count_as_one_day_but_separate_visits(visits):
    assert collect_sorted_rows(donors.visit_days_per_donor(visits)) == [
        (1, 5),
        (2, 2),
        (3, 2),
        (4, 1),
        (5, 2),
    ]
    assert collect_sorted_rows(donors.frequent_donors(visits, min_visits=2)) == [
        (1, 2020, 3),
        (3, 2021, 2),
    ]


def test_donor_lapses_after_exactly_365_inactive_days(visits):
    last_visits_df = lapse.lapsed_donor_last_visit(visits).select(
        "donor_id", "visit_date"
    )
    assert collect_sorted_rows(last_visits_df) == [
        (2, date(2022, 3, 1)),
        (3, date(2022, 6, 30)),
    ]
    assert lapse.lapsed_donor_visits(visits).count() == 5


def test_builds_retention_matrix_and_summary(visits):
    retention_df = retention.cohort_retention(
        build_giving_patterns(visits, thresholds=[1, 2])
    )
    assert collect_sorted_rows(retention.retention_matrix(retention_df)) == [
        (1, 2020, 3, "100|33|33|67"),
        (1, 2021, 2, "100|50|50|"),
        (1, 2022, 3, "100|||"),
        (1, 2023, 2, "100|||"),
        (2, 2020, 1, "100|100||100"),
        (2, 2021, 1, "100|100||"),
        (2, 2022, 0, "|||"),
        (2, 2023, 0, "|||"),
    ]
    assert retention.retention_summary(
        retention_df, 2020, 3, [1]
    ).first().sentence.split("\n") == [
        "Sample Interpretation:",
        "In cohort year 2020, 67% of those who donated",
        "at least 1x in 2020 have",
        "made donation after 3 year(2023).",
    ]
    assert (
        "not available"
        in retention.retention_summary(retention_df, 2020, 4, [1]).first().sentence
    )


def test_giving_patterns_rejects_thresholds_below_one(visits):
    with pytest.raises(ValueError, match="thresholds"):
        build_giving_patterns(visits, thresholds=[0, 3])


def test_donor_spell_ends_after_exactly_365_inactive_days(spark):
    visit_dates = ["2021-01-01", "2021-01-01", "2021-12-31", "2022-12-31", "2023-01-05"]
    visits_df = create_table_df(
        spark,
        "visits",
        make_visit_rows(
            *[(1, day) for day in visit_dates], (2, "2022-01-05"), (3, "2022-01-06")
        ),
    )
    assert collect_sorted_rows(lapse.donor_spells(visits_df)) == [
        (1, 1, date(2021, 1, 1), date(2021, 12, 31), 3, True),
        (1, 2, date(2022, 12, 31), date(2023, 1, 5), 2, False),
        (2, 1, date(2022, 1, 5), date(2022, 1, 5), 1, True),
        (3, 1, date(2022, 1, 6), date(2022, 1, 6), 1, False),
    ]


def test_rolling_active_donors_tracks_daily_lapses_and_reactivations(spark):
    rows = [
        (donor_id, date(2024, 1, day), None)
        for donor_id, day in ((1, 1), (1, 6), (2, 2), (2, 3), (2, 3))
    ]
    counts = collect_sorted_rows(
        lapse.rolling_active_donors(
            create_table_df(spark, "visits", rows), lapse_days=2
        )
    )
    assert [(day.day, active, lapsed) for day, active, lapsed in counts] == [
        *[(1, 1, 0), (2, 2, 0), (3, 1, 1)],
        *[(4, 1, 1), (5, 0, 2), (6, 1, 1)],
    ]


def test_survival_curve_censors_donors_who_have_not_returned(spark):
    days_by_donor = {1: [1, 1, 3], 2: [1, 3, 4], 3: [1, 11], 4: [6], 5: [1]}
    rows = [
        (donor_id, date(2024, 1, day), None)
        for donor_id, days in days_by_donor.items()
        for day in days
    ]
    assert collect_sorted_rows(
        returns.compute_return_survival_curve(create_table_df(spark, "visits", rows))
    ) == [
        (2024, 2, 5, 2, pytest.approx(3 / 5)),
        (2024, 10, 2, 1, pytest.approx(3 / 10)),
    ]


def test_daily_outliers_flags_counts_more_than_six_mads_from_median(spark):
    # The median is 100 and the absolute deviations are 0, 1, 1, 2, 2, 12, 13, so the median absolute deviation (MAD) is 2.
    rows = [
        (date(2024, 1, day), "A", count)
        for day, count in enumerate([100, 99, 101, 98, 102, 112, 80], start=1)
    ]
    rows += make_daily_rows(
        ("2024-01-07", "A", 7), ("2023-01-01", "A", 5000), ("2024-01-08", "A", None)
    )
    outliers_df = quality.daily_outliers(
        create_table_df(spark, "donations_facility", rows)
    )
    assert collect_sorted_rows(outliers_df) == [("A", date(2024, 1, 7), 87, 100, 2)]


def test_reporting_gaps_include_null_counts_but_not_zeros(spark):
    reports = [
        ("2024-02-27", 1),
        ("2024-02-28", 0),
        ("2024-02-29", None),
        ("2024-03-02", 4),
        ("2024-06-01", 4),
    ]
    rows = make_daily_rows(
        *[(day, "A", count) for day, count in reports], ("2024-04-01", "B", 1)
    )
    assert collect_sorted_rows(
        quality.find_reporting_gaps(create_table_df(spark, "donations_facility", rows))
    ) == [
        ("A", date(2024, 2, 29), date(2024, 3, 1), 2),
        ("A", date(2024, 3, 3), date(2024, 5, 31), 90),
    ]


def test_revision_history_compares_consecutive_file_versions(spark):
    versions = {
        "c": ["01,A,1", "02,A,2"],
        "b": ["01,A,1", "02,A,2", "02,A,3", "03,A,"],
        "a": ["02,A,5", "03,A,0"],
    }
    deliveries, downloads = [], []
    for hour, (sha, lines) in enumerate(versions.items()):
        deliveries.append(
            make_delivery(
                1, sha, f"2025-01-20T0{hour}:00:00Z", ("donations_state.csv", sha)
            )
        )
        downloads.append((sha, 200, "\n2025-01-".join(["date,state,daily", *lines])))
    changes_df = daily_revision_history(
        create_table_df(spark, "deliveries", deliveries),
        create_table_df(spark, "downloads", downloads),
    )
    assert collect_sorted_rows(changes_df) == [
        (1, "a", date(2025, 1, 1), "A", 1, None, "removed"),
        (1, "b", date(2025, 1, 2), "A", 2, 5, "revised"),
        (1, "b", date(2025, 1, 3), "A", None, 0, "added"),
    ]


def test_position_column_is_consecutive_and_matches_sort_order(spark, tmp_path):
    visit_rows = [
        (2, "2020-01-01", 1990),
        (None, "2024-01-01", 1990),
        (1, None, 1980),
        (1, "2021-01-01", 1970),
    ]
    state_rows = [
        ("2020-01-01", "B", 5),
        ("2020-01-01", "C", 1),
        ("2021-01-01", "A", 5),
    ]
    data_dir = append_rows(
        tmp_path,
        visits=make_visit_rows(*visit_rows, (1, "2022-01-01", None)),
        donations_state=make_daily_rows(*state_rows),
    )

    def collect_in_position_order(plan):
        rows = sorted(plan(spark, data_dir).collect(), key=lambda row: row.position)
        assert [row.position for row in rows] == list(range(1, len(rows) + 1))
        return [row[:2] for row in rows]

    assert collect_in_position_order(summaries.states_by_total) == [
        ("C", 1),
        ("A", 5),
        ("B", 5),
    ]
    assert collect_in_position_order(summaries.birth_year_counts) == [
        (1990, 2),
        (1970, 1),
        (1980, 1),
    ]
    donor_years = collect_in_position_order(summaries.donor_years_newest_first)
    assert donor_years == [(1, 2022), (1, 2021), (1, None), (2, 2020), (None, 2024)]
