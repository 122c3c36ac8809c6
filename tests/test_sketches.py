"""Tests that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from donorlens.operators import sketches
from donorlens.plans import estimates, sql_parts
from donorlens.plans.retention import COHORT_RETENTION_SQL
from tests.support import query, collect_sorted_rows, sample_dir


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_dir(request.param)


def test_approx_active_donors(spark, data_dir):
    sql = f"""
        WITH {sql_parts.VALID_VISITS_CTE}
        SELECT period, count(*), count(DISTINCT donor_id)
        FROM usable, unnest([strftime(visit_date, '%Y-%m'), strftime(visit_date, '%Y'), 'all']) p(period)
        GROUP BY 1 ORDER BY 1"""
    expected = [
        (*exact_fields, pytest.approx(donor_count, rel=0.05, abs=2))
        for *exact_fields, donor_count in query(data_dir, sql)
    ]
    assert (
        collect_sorted_rows(estimates.approx_active_donors(spark, data_dir)) == expected
    )


def assert_valid_retention(spark, data_dir):
    sql = f"""
        WITH cells AS (FROM ({COHORT_RETENTION_SQL}) WHERE min_visits = 1 AND cohort_size > 0)
        SELECT cohort_year, year_offset, cohort_size, 100 * retained / cohort_size FROM cells
        WHERE cohort_year + year_offset IN (SELECT cohort_year FROM cells) ORDER BY 1, 2"""
    result = collect_sorted_rows(estimates.approx_cohort_retention(spark, data_dir))
    assert result == [
        (
            year,
            offset,
            pytest.approx(size, rel=0.03, abs=1),
            pytest.approx(pct, abs=3) if offset else 100,
        )
        for year, offset, size, pct in query(data_dir, sql)
    ]
    assert all(0 <= pct <= 100 for *_, pct in result)


def test_approx_cohort_retention(spark, data_dir):
    assert_valid_retention(spark, data_dir)


def test_approx_cohort_retention_above_sketch_capacity_and_with_small_cohort(
    spark, tmp_path
):
    id_ranges_by_year = {
        2019: (199_996, 200_003),
        2020: (0, 400_000),
        2022: (200_000, 500_000),
    }
    for year, id_range in id_ranges_by_year.items():
        visits = spark.range(*id_range).selectExpr(
            "id donor_id", f"DATE '{year}-06-01' visit_date", "1990 birth_date"
        )
        visits.write.mode("append").parquet(str(tmp_path / "visits.parquet"))
    assert_valid_retention(spark, str(tmp_path))


def test_approx_gap_quantiles(spark, data_dir):
    sql = f"""
        WITH {sql_parts.VALID_VISITS_CTE},
        gaps AS (
            SELECT visit_date, visit_date - lag(visit_date) OVER (PARTITION BY donor_id ORDER BY visit_date) AS gap
            FROM usable)
        SELECT year(visit_date), list(gap ORDER BY gap) FROM gaps WHERE gap > 0 GROUP BY 1 ORDER BY 1"""
    gaps_by_year = dict(query(data_dir, sql))
    result = collect_sorted_rows(estimates.approx_gap_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (y, p, len(gaps_by_year[y])) for y in gaps_by_year for p in (25, 50, 75, 90, 99)
    ]
    for year, percentile, count, gap in result:
        assert gap in gaps_by_year[year]
        assert bisect_left(gaps_by_year[year], gap) <= (percentile + 1) / 100 * count
        assert bisect_right(gaps_by_year[year], gap) >= (percentile - 1) / 100 * count


def assert_valid_heavy_hitters(result_df, exact_counts):
    total = sum(exact_counts.values())
    heavy_hitters = {row.donor_id: row for row in result_df.collect()}
    assert {
        donor_id for donor_id, count in exact_counts.items() if count >= 0.01 * total
    } <= heavy_hitters.keys()
    for donor_id, row in heavy_hitters.items():
        assert exact_counts[donor_id] >= 0.005 * total
        assert row[1:] == (
            pytest.approx(exact_counts[donor_id], abs=0.005 * total),
            total,
        )


def test_heavy_hitters(spark, data_dir):
    exact_counts = dict(
        query(
            data_dir,
            "SELECT donor_id, count(*) FROM visits WHERE donor_id NOT NULL GROUP BY 1",
        )
    )
    assert_valid_heavy_hitters(
        estimates.approx_heavy_donor_ids(spark, data_dir), exact_counts
    )


def test_heavy_hitters_at_frequency_thresholds(spark):
    row_id = F.col("id")
    donor_id = (
        F.when(row_id % 100 < 60, -(row_id % 100) - 1)
        .when(row_id % 300 == 99, -99)
        .otherwise(row_id)
    )
    visits = spark.range(0, 120_000, numPartitions=12).select(
        donor_id.alias("donor_id")
    )
    assert_valid_heavy_hitters(
        sketches.find_heavy_hitter_donor_ids(visits),
        dict(visits.groupBy("donor_id").count().collect()),
    )
