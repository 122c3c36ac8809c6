"""Donor segmentation using k-means on recency, frequency and tenure."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.operators.donors import donor_days, max_visit_date
from donorlens.session import run_concurrently
from donorlens.sources.scratch import materialize

# Convergence tolerance: a fit stops when no centre moves more than this many standard deviations.
_TOLERANCE = 0.01
_SEEDS = (1, 2, 3)


def _build_donor_features(visits: DataFrame) -> DataFrame:
    first_day = F.array_min("days")
    last_day = F.array_max("days")
    return donor_days(visits).select(
        "donor_id",
        F.datediff(max_visit_date(visits), last_day).alias("recency_days"),
        F.size("days").cast("long").alias("visit_days"),
        F.datediff(last_day, first_day).alias("span_days"),
    )


def _standardize_features(donors: DataFrame) -> list[Column]:
    """Return the features scaled to zero mean and unit variance across all donors. Constant features become 0."""
    features = [F.col("recency_days"), F.log("visit_days"), F.col("span_days")]
    stats = donors.agg(
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]


def _squared_distances(point: Column, centres: Sequence[Sequence[float]]) -> Column:
    return F.array(
        [
            sum((point[axis] - coord) ** 2 for axis, coord in enumerate(centre))
            for centre in centres
        ]
    )


def _nearest_centre(point: Column, centres: Sequence[Sequence[float]]) -> Column:
    distances = _squared_distances(point, centres)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _reseed_empty_clusters(
    points: DataFrame, centres: list[list[float]], num_segments: int
) -> list[list[float]]:
    """Drop empty clusters and reseed from the highest-cost points, up to ``num_segments`` centres."""
    while True:
        max_cost = F.max(
            F.struct(
                F.array_min(_squared_distances(points.point, centres)) * points.donors,
                "point",
            )
        )
        max_cost_by_segment = dict(
            points.groupBy(_nearest_centre(points.point, centres))
            .agg(max_cost)
            .collect()
        )
        centres = [centres[segment - 1] for segment in max_cost_by_segment]
        cost, point = max(max_cost_by_segment.values())
        if len(centres) == num_segments or not cost:
            return sorted(centres)
        centres = sorted([*centres, point])


def _fit_kmeans_centres(points: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit k-means once per seed on the distinct points, weighted by ``donors``, and return the best centres.

    If there are fewer distinct points than segments, each point becomes its own segment.
    """
    first_points = points.take(num_segments)
    if len(first_points) < num_segments:
        return sorted(row.point for row in first_points) or [[0.0]]
    training_data = points.withColumn("features", array_to_vector(F.col("point")))
    estimators = [
        KMeans(k=num_segments, weightCol="donors", seed=seed, tol=_TOLERANCE)
        for seed in _SEEDS
    ]
    models = run_concurrently(
        points.sparkSession,
        *[partial(estimator.fit, training_data) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return _reseed_empty_clusters(
        points,
        sorted(centre.tolist() for centre in best_model.clusterCenters()),
        num_segments,
    )


def segment_donors(visits: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each donor's recency, visit days, span and ``segment``, numbered from 1 with the most recent first.

    Donors with identical features are fitted as one weighted point, so the date range bounds the cost per iteration.
    """
    donors = materialize(_build_donor_features(visits))
    point = F.array(_standardize_features(donors))
    # Sort so that each seed picks the same initial centres regardless of input order.
    points = materialize(
        donors.groupBy(point.alias("point"))
        .agg(F.count("*").alias("donors"))
        .orderBy("point")
    )
    return donors.withColumn(
        "segment", _nearest_centre(point, _fit_kmeans_centres(points, num_segments))
    )
