"""Estimate year, month and weekday factors for donations, controlling for which hospitals were reporting.

The model is ``donations = hospital * year * month * weekday``, fitted so that fitted and observed totals match
at every level. Given the calendar factors, each hospital's factor follows in closed form from its total. That
leaves a few dozen parameters, which Newton's method solves for in a few passes over the hospitals.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.operators.places import get_reporting_streaks
from donorlens.sources.scratch import materialize

_DIMENSIONS = ("year", "month", "weekday")
_RESULT_SCHEMA = pa.schema(
    [("dimension", pa.string()), ("level", pa.int32()), ("factor", pa.float64())]
)
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class _Calendar:
    """Sorted observed ``days``, their total ``donations``, and a one-hot design matrix of days by ``levels``."""

    days: np.ndarray
    donations: np.ndarray
    levels: list[tuple[str, int]]
    is_on_level: np.ndarray


def _read_calendar(observations: DataFrame) -> _Calendar:
    daily_totals = (
        observations.groupBy("date")
        .agg(F.sum("daily").cast("double").alias("donations"))
        .select(
            F.unix_date("date").alias("day"),
            "donations",
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            (F.weekday("date") + 1).alias("weekday"),
        )
        .toArrow()
        .sort_by("day")
    )
    columns = {
        name: daily_totals[name].to_numpy() for name in daily_totals.column_names
    }
    levels = [
        (name, int(level)) for name in _DIMENSIONS for level in np.unique(columns[name])
    ]
    design_matrix = np.array([columns[name] == level for name, level in levels]).T
    return _Calendar(columns["day"], columns["donations"], levels, design_matrix)


def _fit_hospital_factors(
    hospitals: DataFrame, calendar: _Calendar, day_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each hospital's factor with ``day_factors`` held fixed. ``hospitals`` comes from ``get_reporting_streaks``.

    Returns the per-day sum of the hospital factors, and the Hessian correction from profiling them out.

    Factors can span many orders of magnitude, so differencing prefix sums would cause catastrophic cancellation.
    Each streak is instead decomposed into the nodes of a segment tree over the days, which avoids subtraction.
    """
    days = calendar.days
    design_matrix = calendar.is_on_level
    n_nodes = 2 * len(days)
    n_levels = len(calendar.levels)
    ancestors = [
        np.arange(len(days), n_nodes) >> height
        for height in range(n_nodes.bit_length())
    ]
    node_exposure = np.zeros((n_nodes, n_levels))
    for ancestor_ids in ancestors:
        np.add.at(node_exposure, ancestor_ids, design_matrix * day_factors[:, None])

    def iter_covering_nodes(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts, stops = (
            np.searchsorted(days, batch[name].flatten()) + len(days)
            for name in ("starts", "stops")
        )
        row_indices = batch["starts"].value_parent_indices().to_numpy()
        while len(row_indices):
            yield row_indices[starts % 2 == 1], starts[starts % 2 == 1]
            yield row_indices[stops % 2 == 1], stops[stops % 2 == 1] - 1
            starts, stops = (starts + 1) // 2, stops // 2
            row_indices, starts, stops = (
                values[starts < stops] for values in (row_indices, starts, stops)
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        node_factors = np.zeros(n_nodes)
        hessian_correction = np.zeros((n_levels, n_levels))
        for batch in batches:
            level_exposure = np.zeros((len(batch), n_levels))
            for row_indices, node_ids in iter_covering_nodes(batch):
                np.add.at(level_exposure, row_indices, node_exposure[node_ids])
            exposure = level_exposure.sum(axis=1) / design_matrix[0].sum()
            factors = batch["total"].to_numpy() / exposure
            for row_indices, node_ids in iter_covering_nodes(batch):
                np.add.at(node_factors, node_ids, factors[row_indices])
            hessian_correction += level_exposure.T @ (
                level_exposure * (factors / exposure)[:, None]
            )
        values = np.concatenate([node_factors, hessian_correction.ravel()])
        yield pa.record_batch({"slot": np.arange(len(values)), "value": values})

    partial_sums = hospitals.mapInArrow(
        aggregate_partition, "slot bigint, value double"
    )
    sums = (
        partial_sums.groupBy("slot")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("slot")["value"]
        .to_numpy()
    )
    return sum(sums[ancestor_ids] for ancestor_ids in ancestors), sums[
        n_nodes:
    ].reshape(n_levels, n_levels)


def _fit_level_factors(
    hospitals: DataFrame, calendar: _Calendar, tolerance: float
) -> np.ndarray:
    """Fit an unnormalized factor per level with Newton's method. Levels with no donations stay fixed at 0."""
    design_matrix = calendar.is_on_level
    observed = calendar.donations @ design_matrix
    factors = observed / design_matrix.sum(axis=0) / calendar.donations.mean()
    weights = np.divide(
        1, np.sqrt(observed), out=np.zeros_like(observed), where=observed > 0
    )
    for _ in range(_MAX_ITERATIONS):
        day_factors = np.where(design_matrix, factors, 1).prod(axis=1)
        hospital_factors, hessian_correction = _fit_hospital_factors(
            hospitals, calendar, day_factors
        )
        fitted = day_factors * hospital_factors
        residuals = observed - fitted @ design_matrix
        if np.abs(residuals * weights**2).max() < tolerance:
            return factors
        hessian = (
            design_matrix.T @ (design_matrix * fitted[:, None]) - hessian_correction
        ) * np.outer(weights, weights)
        # A small ridge term regularizes directions that the data do not identify, and large steps are damped.
        step = weights * np.linalg.solve(
            hessian + 1e-10 * np.eye(len(factors)), weights * residuals
        )
        factors = factors * np.exp(step / max(1, np.abs(design_matrix @ step).max()))
    raise ArithmeticError(
        f"The seasonal factors did not converge in {_MAX_ITERATIONS} passes"
    )


def fit_seasonal_factors(
    donations_facility: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """Fit one ``factor`` per observed year, month and weekday (1 is Monday), normalized to mean 1 per dimension.

    Rows with a null or a negative count are dropped. Days with no rows are treated as missing rather than zero.
    """
    observations = donations_facility.dropna().filter(F.col("daily") >= 0)
    calendar = _read_calendar(observations)
    if calendar.donations.any():
        hospitals = (
            get_reporting_streaks(observations, "hospital")
            .filter(F.col("total") > 0)
            .drop("hospital")
        )
        factors = _fit_level_factors(materialize(hospitals), calendar, tolerance)
    else:
        factors = np.ones(len(calendar.levels))
    dimensions = np.array([dimension for dimension, _ in calendar.levels])
    rows = [
        {
            "dimension": dimension,
            "level": level,
            "factor": factor / factors[dimensions == dimension].mean(),
        }
        for (dimension, level), factor in zip(calendar.levels, factors, strict=True)
    ]
    return donations_facility.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _RESULT_SCHEMA)
    )
