"""Visit patterns: a compact, pre-aggregated table for yearly donor analyses.

Each donor-year is encoded as one integer, such as the highest visit threshold reached. Donors with
the same values in every year are equivalent for an analysis, so they are grouped into one row.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions.numbers import bit_mask
from donorlens.operators.combine import with_pushdown_barrier
from donorlens.operators.donors import filter_dated_visits
from donorlens.sources.scratch import materialize

VISIT_THRESHOLDS = (1, 3, 6)
# The frequent-items sketch grows on demand and is exact up to this many items, far above the number of distinct years.
_EXACTLY_COUNTED_YEARS = 1_000_000
_KIND_BITS = 6


@dataclass(frozen=True)
class VisitPatterns:
    """Donor counts per pattern. ``logged`` holds ``by_year`` (a map of visit year to encoded value) and ``donors``.

    Rows with a null donor ID contribute a pattern but no donors, so ``logged`` covers every year in the visit log.
    """

    logged: DataFrame

    @property
    def table(self) -> DataFrame:
        """The patterns with at least one donor."""
        return self.logged.filter(F.col("donors") > 0)

    @property
    def last_active_year(self) -> Column:
        """The latest year with a visit by a known donor, as a scalar subquery."""
        return self.table.agg(F.max(F.array_max(F.map_keys("by_year")))).scalar()


@dataclass(frozen=True)
class GivingPatterns(VisitPatterns):
    """Visit patterns whose values are tiers: the highest of the ``thresholds`` reached that year, or 1 if none."""

    thresholds: tuple[int, ...]

    def materialized(self) -> "GivingPatterns":
        """Return a materialized copy, to avoid recomputation in jobs that derive several tables from it."""
        return replace(self, logged=materialize(self.logged))


def entry_year() -> Column:
    """Return the earliest year in a pattern."""
    return F.array_min(F.map_keys("by_year"))


def pattern_value_for_year(year: Column) -> Column:
    """Return a pattern's value for ``year``, or 0 if it has no visits that year."""
    return F.coalesce(F.try_element_at("by_year", year), F.lit(0))


def _count_donors_by_pattern(
    visits: DataFrame, year_codes: Column, by_year_expr: Column
) -> DataFrame:
    """Count donors by ``year_codes``, decoded with ``by_year_expr``. Scans and shuffles the visit log only once."""
    donor_patterns = (
        filter_dated_visits(visits)
        .groupBy("donor_id")
        .agg(F.sort_array(year_codes).alias("marks"))
    )
    pattern_counts = donor_patterns.groupBy("marks").agg(
        F.count("donor_id").alias("donors")
    )
    # Block predicate pushdown, or Spark would evaluate downstream filters on the map once per donor.
    return with_pushdown_barrier(
        pattern_counts.select("donors", by_year_expr.alias("by_year")), "by_year"
    )


def build_giving_patterns(
    visits: DataFrame, thresholds: Sequence[int] = VISIT_THRESHOLDS
) -> GivingPatterns:
    """Build patterns of yearly donation frequency. Duplicate rows count as separate visits."""
    if not thresholds or min(thresholds) < 1:
        raise ValueError(f"Visit thresholds must be 1 or more, not {thresholds}")
    sorted_thresholds = tuple(sorted(set(thresholds)))

    def encode_year_tier(year_count: Column) -> Column:
        tier_cases = [
            F.when(year_count["count"] >= threshold, threshold)
            for threshold in reversed(sorted_thresholds)
        ]
        return F.shiftleft(year_count["item"].cast("long"), 32) + F.coalesce(
            *tier_cases, F.lit(1)
        )

    if sorted_thresholds == (1,):
        codes = F.collect_set(F.shiftleft(F.year("visit_date").cast("long"), 32) + 1)
    else:
        max_items = F.lit(_EXACTLY_COUNTED_YEARS)
        codes = F.transform(
            F.call_function("approx_top_k", F.year("visit_date"), max_items, max_items),
            encode_year_tier,
        )
    years = F.transform("marks", lambda code: F.shiftright(code, 32).cast("int"))
    tiers = F.transform("marks", lambda code: F.pmod(code, 2**32).cast("int"))
    return GivingPatterns(
        _count_donors_by_pattern(visits, codes, F.map_from_arrays(years, tiers)),
        sorted_thresholds,
    )


def build_visit_kind_patterns(visits: DataFrame, kind: Column) -> VisitPatterns:
    """Build patterns with a bitmask of visit kinds per year. ``kind`` must be 0 to 62. See ``has_visit_kind``."""

    def build_year_entry(year: Column) -> Column:
        year_codes = F.filter(
            "marks", lambda code: F.shiftright(code, _KIND_BITS) == year
        )
        bits = F.transform(
            year_codes, lambda code: bit_mask(F.pmod(code, 2**_KIND_BITS))
        )
        return F.struct(
            year, F.aggregate(bits, F.lit(0).cast("long"), lambda acc, bit: acc + bit)
        )

    years = F.array_distinct(
        F.transform("marks", lambda code: F.shiftright(code, _KIND_BITS))
    )
    codes = F.collect_set(F.shiftleft(F.year("visit_date"), _KIND_BITS) + kind)
    return VisitPatterns(
        _count_donors_by_pattern(
            visits, codes, F.map_from_entries(F.transform(years, build_year_entry))
        )
    )


def has_visit_kind(kind_mask: Column, kind: Column | int) -> Column:
    """Return whether a yearly bitmask from ``build_visit_kind_patterns`` includes ``kind``."""
    return F.getbit(kind_mask, F.lit(kind)) == 1
