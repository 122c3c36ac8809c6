"""Test that every plan with reference SQL returns the same result as that SQL."""

from functools import partial

import pytest

from donorlens.plans.catalog import all_plans
from donorlens.session import run_concurrently
from tests import awkward
from tests.support import (
    append_rows,
    assert_matches_sql,
    get_physical_plan,
    query,
    sample_dir,
)

PLANS = all_plans()
WITH_SQL = [name for name, plan in PLANS.items() if plan.sql]
WITHOUT_SQL = [name for name, plan in PLANS.items() if not plan.sql]
UNWANTED_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")


def check(spark, name, data_dir):
    result_df = PLANS[name].run(spark, data_dir)
    assert_matches_sql(result_df, PLANS[name].sql, data_dir)
    return result_df


@pytest.mark.parametrize("name", WITH_SQL)
def test_plan_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    data_dirs = (sample_dir("sf0.01"), awkward_dir, empty_dir)
    sample_df, _, _ = run_concurrently(
        spark, *[partial(check, spark, name, data_dir) for data_dir in data_dirs]
    )
    physical_plan = get_physical_plan(sample_df)
    assert not [
        operator for operator in UNWANTED_OPERATORS if operator in physical_plan
    ]
    assert query(
        awkward_dir, PLANS[name].sql
    ), "the awkward tables do not exercise this plan"


@pytest.mark.parametrize(
    "name", [name for name in WITHOUT_SQL if name != "exploratory_study"]
)
def test_estimates_from_empty_tables_are_empty(spark, empty_dir, name):
    assert PLANS[name].run(spark, empty_dir).collect() == []


@pytest.mark.usefixtures("easily_crowded", "many_partitions")
@pytest.mark.parametrize(
    "name",
    [
        "visit_history",
        "repeat_visit_gaps",
        "export_returning_visits",
        "lapsed_donor_visits",
        "return_rate",
        "donor_spells",
        "hourly_fetch_cycle",
        "daily_revision_history",
        "sorted_visit_log",
        "state_contribution",
    ],
)
def test_plan_matches_sql_with_skewed_keys_and_many_partitions(
    spark, awkward_dir, name
):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "cohort_retention",
        "frequency_transitions",
        "new_vs_returning",
        "retention_by_age_band",
        "donor_count_restatement",
    ],
)
def test_plan_matches_sql_with_many_outlier_years(spark, tmp_path, name):
    outliers = [
        (awkward.WALK_IN_ID, f"{year}-05-05")
        for year in range(1850, 2000)
        for _ in range(year % 8)
    ]
    visits = awkward.TABLES["visits"] + awkward.make_visit_rows(
        *outliers, (None, "1840-01-01")
    )
    check(
        spark,
        name,
        append_rows(
            tmp_path, visits=visits, visits_earlier=awkward.TABLES["visits_earlier"]
        ),
    )
