"""Test that models beat their baselines on holdout years without data leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from donorlens.models import forecast, prediction, seasonality, segments
from donorlens.plans import estimates, sql_parts
from donorlens.sources.tables import read_table
from tests.awkward import make_daily_rows, make_visit_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    sample_dir,
    create_table_df,
)

SCALE_FACTORS = ["sf0.001", "sf0.01", "sf0.1"]
VISIT_COUNTS_SQL = f"""
    WITH {sql_parts.VALID_VISITS_CTE}
    SELECT donor_id, count(*) FILTER (year(visit_date) = 2023) AS visits_2023,
           count(*) FILTER (year(visit_date) = 2024) AS visits_2024
    FROM usable GROUP BY 1 HAVING min(year(visit_date)) <= 2023"""


@pytest.mark.parametrize("size", SCALE_FACTORS[1:])
def test_return_probabilities_beat_constant_baseline(spark, size):
    donors_pdf = (
        estimates.predict_donor_return(spark, sample_dir(size)).toArrow().to_pandas()
    )
    return_rate = donors_pdf.returned.mean()
    assert (
        (donors_pdf.probability - donors_pdf.returned) ** 2
    ).mean() <= 0.92 * return_rate * (1 - return_rate)
    assert donors_pdf.probability.mean() == pytest.approx(return_rate, abs=0.06)


@pytest.mark.parametrize("size", SCALE_FACTORS)
def test_predicted_visits_beat_prior_year_baseline(spark, size):
    log_counts = np.log1p(
        estimates.predict_next_year_visits(spark, sample_dir(size))
        .toArrow()
        .to_pandas()
    )
    model_msle, baseline_msle = (
        ((pred - log_counts.visits_2024) ** 2).mean()
        for pred in (log_counts.predicted_visits, log_counts.visits_2023)
    )
    assert model_msle <= 0.9 * baseline_msle


def test_predictions_cover_eligible_donors(spark, awkward_dir):
    return_predictions_df = estimates.predict_donor_return(spark, awkward_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    sql = f"SELECT donor_id, visits_2023, visits_2024 > 0 AS returned FROM ({VISIT_COUNTS_SQL}) WHERE visits_2023 > 0"
    assert_matches_sql(return_predictions_df.drop("probability"), sql, awkward_dir)
    visit_predictions_df = estimates.predict_next_year_visits(spark, awkward_dir).where(
        "predicted_visits BETWEEN 0 AND 1000"
    )
    assert_matches_sql(
        visit_predictions_df.drop("predicted_visits"), VISIT_COUNTS_SQL, awkward_dir
    )


@pytest.mark.parametrize(
    ("table", "day", "learn"),
    [
        (
            "visits",
            "visit_date",
            lambda df: prediction.predict_donor_return(df, 2023).drop("returned"),
        ),
        (
            "visits",
            "visit_date",
            lambda df: prediction.predict_next_year_visits(df, 2023).drop(
                "visits_2024"
            ),
        ),
        (
            "donations_state",
            "date",
            lambda df: forecast.forecast_state_donations(df, 2024).drop("actual"),
        ),
    ],
    ids=["return", "visits", "forecast"],
)
def test_holdout_year_does_not_leak_into_predictions(spark, table, day, learn):
    df = read_table(spark, sample_dir("sf0.001"), table)
    assert_same_rows(
        learn(df).collect(), learn(df.where(F.year(day) <= 2023)).collect()
    )


@pytest.mark.parametrize(
    "visits",
    [
        [(1, "2023-05-01")],
        [(1, "2022-05-01"), (1, "2023-05-01")],
        [(1, "2022-05-01"), (2, "2023-05-01")],
        [(1, "2022-05-01"), (2, "2022-05-01"), (2, "2023-05-01")],
    ],
    ids=["no history", "all returned", "none returned", "equal histories"],
)
def test_models_handle_degenerate_training_data(spark, visits):
    visits_df = create_table_df(spark, "visits", make_visit_rows(*visits))
    assert all(
        0 <= row.probability <= 1
        for row in prediction.predict_donor_return(visits_df, 2023).collect()
    )
    assert all(
        0 <= row.predicted_visits < 2
        for row in prediction.predict_next_year_visits(visits_df, 2023).collect()
    )
    assert all(
        1 <= row.segment <= 5 for row in segments.segment_donors(visits_df).collect()
    )


def assert_valid_segments(segments_df):
    donors_pdf = segments_df.toArrow().to_pandas()
    features = donors_pdf[["recency_days", "span_days"]].assign(
        frequency=np.log(donors_pdf.visit_days)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    squared_errors = (
        features - features.groupby(donors_pdf.segment).transform("mean")
    ) ** 2
    assert set(donors_pdf.segment) == {1, 2, 3, 4, 5}
    assert squared_errors.to_numpy().sum() <= 0.25 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("size", SCALE_FACTORS)
def test_five_segments_explain_most_of_the_variance(spark, size):
    assert_valid_segments(estimates.segment_donors(spark, sample_dir(size)))


def test_outlier_dates_still_yield_five_segments(spark):
    rows = [
        (donor_id, date(2024, 1, 1) + timedelta(days=donor_id % 100), 1990)
        for donor_id in range(1500)
    ]
    rows += [
        (donor_id, date(2024, 4, 15) + timedelta(days=donor_id % 97), 1990)
        for donor_id in range(500)
    ]
    rows += make_visit_rows(
        (2000, "0001-01-01"), (2001, "0001-01-01"), (2001, "2024-02-02")
    )
    assert_valid_segments(
        segments.segment_donors(create_table_df(spark, "visits", rows))
    )


def test_empty_clusters_are_reseeded(spark):
    points_df = spark.createDataFrame(
        [([0.0], 5), ([1.0], 1), ([3.0], 1)], "point array<double>, donors long"
    )
    assert segments._reseed_empty_clusters(points_df, [[0.0], [50.0], [60.0]], 3) == [
        [0.0],
        [1.0],
        [3.0],
    ]


def test_segment_features_match_reference_sql(spark, awkward_dir):
    sql = f"""
        WITH {sql_parts.VALID_VISITS_CTE}
        SELECT donor_id, ((SELECT max(visit_date) FROM usable) - max(visit_date))::INT AS recency_days,
               count(DISTINCT visit_date) AS visit_days, (max(visit_date) - min(visit_date))::INT AS span_days
        FROM usable GROUP BY 1"""
    segments_df = estimates.segment_donors(spark, awkward_dir).where(
        "segment BETWEEN 1 AND 5"
    )
    assert_matches_sql(segments_df.drop("segment"), sql, awkward_dir)


@pytest.mark.parametrize("size", SCALE_FACTORS[1:])
def test_forecast_beats_prior_year_monthly_average(spark, size):
    forecast_pdf = (
        estimates.forecast_state_donations(spark, sample_dir(size))
        .dropna()
        .toArrow()
        .to_pandas()
    )
    prior_year_df = read_table(spark, sample_dir(size), "donations_state").where(
        "year(date) = 2023"
    )
    baseline = (
        forecast_pdf.state.map(
            dict(prior_year_df.groupBy("state").sum("daily").collect())
        )
        / 12
    )
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().sum() <= 0.9 * (
        baseline - forecast_pdf.actual
    ).abs().sum()


def test_forecast_covers_every_month_for_prior_year_states(spark, awkward_dir):
    sql = """
        SELECT state, make_date(2024, month, 1) AS month_start,
               (SELECT sum(coalesce(daily, 0))::BIGINT FROM donations_state d
                WHERE d.state = s.state AND year(date) = 2024 AND month(date) = m.month) AS actual
        FROM (SELECT DISTINCT state FROM donations_state WHERE year(date) = 2023 AND state <> 'ALL') s,
             range(1, 13) m(month)"""
    forecast_df = estimates.forecast_state_donations(spark, awkward_dir).where(
        "forecast BETWEEN 0 AND 1e6"
    )
    assert_matches_sql(forecast_df.drop("forecast"), sql, awkward_dir)


def fit_factors_with_ipf(data_dir):
    """Compute reference seasonal factors by iterative proportional fitting (IPF) over all observations."""
    with connect_duckdb(data_dir) as connection:
        columns = connection.sql(
            """SELECT hospital, year(date) AS year, month(date) AS month, isodow(date) AS weekday,
                      sum(daily)::DOUBLE AS observed
               FROM donations_facility WHERE hospital NOT NULL AND date NOT NULL AND daily >= 0
               GROUP BY hospital, date"""
        ).fetchnumpy()
    observed, fitted = columns.pop("observed"), 1.0
    levels = {
        name: np.unique(values, return_inverse=True) for name, values in columns.items()
    }
    factors = dict.fromkeys(levels, 1.0)
    for _ in range(5000):
        for name, (_, codes) in levels.items():
            fitted_totals = np.bincount(codes, np.broadcast_to(fitted, codes.shape))
            scale = np.bincount(codes, observed) / np.where(
                fitted_totals > 0, fitted_totals, 1
            )
            factors[name], fitted = factors[name] * scale, fitted * scale[codes]
    return sorted(
        (name, level, pytest.approx(factor, rel=1e-7, abs=1e-9))
        for name in ("year", "month", "weekday")
        for level, factor in zip(
            levels[name][0], factors[name] / factors[name].mean(), strict=True
        )
    )


@pytest.mark.parametrize("size", [None, "sf0.01"], ids=["awkward", "sample"])
def test_seasonal_factors_match_ipf_reference(spark, awkward_dir, size):
    data_dir = sample_dir(size) if size else awkward_dir
    assert collect_sorted_rows(
        estimates.seasonal_factors(spark, data_dir)
    ) == fit_factors_with_ipf(data_dir)


def test_change_in_hospital_mix_does_not_create_spurious_trend(spark):
    days = [date(2021, 1, 1) + timedelta(days=offset) for offset in range(1461)]
    baselines = [("Small", day, 10) for day in days[:733]] + [
        ("Large", day, 9000) for day in days[730:]
    ]
    rows = [
        (day, name, base * (day.isoweekday() < 7) * (2 if day.month == 6 else 1))
        for name, day, base in baselines
    ]
    factors_df = seasonality.fit_seasonal_factors(
        create_table_df(spark, "donations_facility", rows)
    )
    assert [factor for *_, factor in collect_sorted_rows(factors_df)] == pytest.approx(
        [(2 if month == 6 else 1) * 12 / 13 for month in range(1, 13)]
        + [7 / 6] * 6
        + [0]
        + [1] * 4
    )


@pytest.mark.parametrize("count", [0, 5])
def test_single_observation_yields_factors_of_one(spark, count):
    single_day_df = create_table_df(
        spark, "donations_facility", make_daily_rows(("2024-01-01", "Central", count))
    )
    factors_df = seasonality.fit_seasonal_factors(single_day_df)
    assert collect_sorted_rows(factors_df) == [
        ("month", 1, 1),
        ("weekday", 1, 1),
        ("year", 2024, 1),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_factors_reproduce_marginal_totals_on_sparse_data(spark, seed):
    rng = random.Random(seed)
    rows = [
        (
            date(2022, 1, 1) + timedelta(days=rng.randrange(900)),
            f"h{rng.randrange(6)}",
            rng.choice([1, 5, 40, 900]),
        )
        for _ in range(25)
    ]
    factors_df = seasonality.fit_seasonal_factors(
        create_table_df(spark, "donations_facility", rows)
    )
    factors = {(row.dimension, row.level): row.factor for row in factors_df.collect()}
    daily_pdf = (
        pd.DataFrame(rows, columns=["date", "hospital", "daily"])
        .groupby(["date", "hospital"], as_index=False)
        .sum()
    )
    level_getters = {
        "year": lambda day: day.year,
        "month": lambda day: day.month,
        "weekday": date.isoweekday,
    }
    daily_pdf["fitted"] = [
        np.prod(
            [factors[name, get_level(day)] for name, get_level in level_getters.items()]
        )
        for day in daily_pdf.date
    ]
    hospital_totals = daily_pdf.groupby("hospital")[["daily", "fitted"]].transform(
        "sum"
    )
    daily_pdf["fitted"] *= hospital_totals.daily / hospital_totals.fitted
    for get_level in level_getters.values():
        marginal_totals = daily_pdf.groupby(daily_pdf.date.map(get_level))[
            ["daily", "fitted"]
        ].sum()
        assert marginal_totals.fitted.tolist() == pytest.approx(
            marginal_totals.daily.tolist(), rel=1e-9
        )
