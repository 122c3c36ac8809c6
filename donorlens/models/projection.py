"""Project the donor base with a Markov chain over giving tiers, assuming constant recruitment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions.numbers import sum_or_zero
from donorlens.operators.flows import tier_labels, yearly_tier_transitions
from donorlens.operators.patterns import GivingPatterns


def _fit_markov_chain(
    patterns: GivingPatterns, tiers: list[int], base_year: int
) -> DataFrame:
    """Estimate the chain's parameters as a single row of arrays indexed by tier.

    ``base`` and ``recruits`` count all donors and first-time donors in the base year, and
    ``inflows[to][from]`` is the transition matrix.
    """
    in_base_year = F.col("year") == base_year
    is_first = F.col("is_first")

    def count_donors(condition: Column) -> Column:
        return sum_or_zero("donors", condition).cast("double")

    def transition_rate(source: int, target: int) -> Column:
        from_source = ~is_first & (F.col("previous_tier") == source)
        observed = F.try_divide(
            count_donors(from_source & (F.col("tier") == target)),
            count_donors(from_source),
        )
        return F.coalesce(observed, F.lit(float(source == target)))

    return yearly_tier_transitions(patterns, base_year).agg(
        F.array(
            [count_donors(in_base_year & (F.col("tier") == tier)) for tier in tiers]
        ).alias("base"),
        F.array(
            [
                count_donors(in_base_year & is_first & (F.col("tier") == tier))
                for tier in tiers
            ]
        ).alias("recruits"),
        F.array(
            [
                F.array([transition_rate(source, target) for source in tiers])
                for target in tiers
            ]
        ).alias("inflows"),
    )


def _project_next_year(donor_counts: Column) -> Column:
    def project_tier(rates: Column, recruits: Column) -> Column:
        inflow_counts = F.zip_with(
            donor_counts, rates, lambda count, rate: count * rate
        )
        return F.aggregate(inflow_counts, recruits, lambda total, count: total + count)

    return F.zip_with("inflows", "recruits", project_tier)


def project_donor_base(
    patterns: GivingPatterns, base_year: int, years_ahead: int = 10
) -> DataFrame:
    """Project the expected donor count per tier for each year after ``base_year``, ignoring later visits.

    Donors move between tiers at the historical transition rates, and annual recruitment is held at the
    ``base_year`` level. A tier with no observed outgoing transitions retains all its donors.
    """
    labels = tier_labels(patterns.thresholds)
    yearly_counts = F.aggregate(
        F.array_repeat(F.lit(0), years_ahead),
        F.array("base"),
        lambda acc, _: F.array_append(acc, _project_next_year(F.element_at(acc, -1))),
    )
    by_tier = F.map_from_arrays(F.lit(list(labels.values())), "donors")
    return (
        _fit_markov_chain(patterns, list(labels), base_year)
        .select(F.posexplode(yearly_counts).alias("ahead", "donors"))
        .filter(F.col("ahead") > 0)
        .select(
            (F.col("ahead") + base_year).alias("year"),
            F.explode(by_tier).alias("tier", "expected_donors"),
        )
    )
