"""Predict each donor's return probability and visit count for next year.

Models are trained on donor histories as of the end of the previous year, with this year's visits as the
target, and then score the histories as of the end of this year. Next year's visits, where available,
are returned for evaluation only and are never used as model input.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions.dates import to_month_index
from donorlens.operators.donors import filter_valid_visits, visit_year
from donorlens.sources.scratch import materialize

_REGULARIZATION = 0.001


def _history_agg(year: int) -> Column:
    """Aggregate a donor's history as of the end of ``year``; null if they have no visits by then."""
    month = F.when(F.col("year") <= year, F.col("month"))
    cutoff_month = year * 12 + 12
    history = F.struct(
        F.count_if(F.col("year") == year).alias("this_year"),
        F.count_if(F.col("year") == year - 1).alias("last_year"),
        F.count_if(F.col("year") < year - 1).alias("earlier"),
        (cutoff_month - F.max(month)).alias("months_away"),
        F.floor((cutoff_month - F.min(month)) / 12).alias("years_known"),
    )
    return F.when(F.max(month).isNotNull(), history)


def _build_features(history: Column) -> list[Column]:
    this_year, last_year, earlier = (
        F.log1p(history[name]) for name in ("this_year", "last_year", "earlier")
    )
    recency = F.log1p(history["months_away"])
    total_visits = history["this_year"] + history["last_year"] + history["earlier"]
    flags = [history["this_year"] > 0, history["years_known"] == 0, total_visits == 1]
    return [
        this_year,
        last_year,
        earlier,
        recency,
        recency * this_year,
        recency * last_year,
        recency * earlier,
        F.log1p(history["years_known"]),
        *[flag.cast("double") for flag in flags],
    ]


def _build_donor_histories(visits: DataFrame, year: int) -> DataFrame:
    """Build one row per donor seen by the end of ``year``.

    ``before`` and ``now`` hold their history as of the end of ``year - 1`` and ``year`` respectively,
    and ``next_visits`` counts their visits in ``year + 1``.
    """
    return materialize(
        filter_valid_visits(visits)
        .select("donor_id", visit_year(), to_month_index("visit_date").alias("month"))
        .groupBy("donor_id")
        .agg(
            _history_agg(year - 1).alias("before"),
            _history_agg(year).alias("now"),
            F.count_if(F.col("year") == year + 1).alias("next_visits"),
        )
        .filter(F.col("now").isNotNull())
    )


def _fit_and_score(
    donors: DataFrame,
    estimator: LogisticRegression | LinearRegression,
    label: Column,
    untrained: Column,
) -> Column:
    """Fit on ``before`` and return the linear score for ``now``, or ``untrained`` if no donor has prior history.

    Donors with the same history and label are grouped into one weighted example, so the estimator
    iterates over a table far smaller than ``donors``.
    """
    examples = materialize(
        donors.filter(F.col("before").isNotNull())
        .groupBy("before", label.alias("label"))
        .count()
    )
    if examples.isEmpty():
        return untrained
    features = array_to_vector(F.array(_build_features(F.col("before"))))
    model = estimator.setWeightCol("count").fit(
        examples.withColumn("features", features)
    )
    terms = zip(_build_features(F.col("now")), model.coefficients, strict=True)
    return sum(
        (feature * float(weight) for feature, weight in terms), F.lit(model.intercept)
    )


def predict_donor_return(visits: DataFrame, year: int) -> DataFrame:
    """Predict the ``probability`` that each donor active in ``year`` donates again the following year."""
    donors = _build_donor_histories(visits, year)
    is_active = F.col("now.this_year") > 0
    log_odds = _fit_and_score(
        donors.filter(F.col("before.this_year") > 0),
        LogisticRegression(family="binomial", regParam=_REGULARIZATION, tol=1e-5),
        label=is_active.cast("double"),
        untrained=F.lit(0.0),
    )
    return donors.filter(is_active).select(
        "donor_id",
        F.col("now.this_year").alias(f"visits_{year}"),
        (F.col("next_visits") > 0).alias("returned"),
        (1 / (1 + F.exp(-log_odds))).alias("probability"),
    )


def predict_next_year_visits(visits: DataFrame, year: int) -> DataFrame:
    """Predict next year's visit count for every donor seen by the end of ``year``, including lapsed donors.

    The model is fitted on a log scale so that outlier ids with thousands of visits do not dominate it.
    """
    donors = _build_donor_histories(visits, year)
    log_visits = F.log1p("now.this_year")
    estimator = LinearRegression(solver="normal", regParam=_REGULARIZATION)
    score = _fit_and_score(donors, estimator, label=log_visits, untrained=log_visits)
    return donors.select(
        "donor_id",
        F.col("now.this_year").alias(f"visits_{year}"),
        F.col("next_visits").alias(f"visits_{year + 1}"),
        F.expm1(F.greatest(score, F.lit(0.0))).alias("predicted_visits"),
    )
