"""Donor age analyses. Birth year is recorded per visit, so a donor can fall into several age bands at once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.ages import (
    REPORT_BANDS,
    STUDY_BANDS,
    AgeBands,
    age_at_visit,
    born_on,
)
from donorlens.functions.dates import in_years
from donorlens.functions.numbers import percent, sum_or_zero
from donorlens.operators.donors import (
    donor_status,
    filter_known_donors,
    filter_valid_visits,
    visit_year,
)
from donorlens.operators.patterns import (
    entry_year,
    has_visit_kind,
    build_visit_kind_patterns,
    pattern_value_for_year,
)
from donorlens.operators.skew import deduplicate_high_cardinality

# Memory used per visit during aggregation and the sort before writing.
_CHECKED_VISIT_BYTES = 250


def _assign_age_bands(visits: DataFrame, bands: AgeBands) -> DataFrame:
    """Filter to visits within the age bands and add each band's ``position``."""
    in_bands = age_at_visit().between(bands.edges[0], bands.edges[-1] - 1)
    return visits.filter(in_bands).withColumn(
        "position", bands.position(age_at_visit())
    )


def _fill_missing_bands(band_metrics: DataFrame, bands: AgeBands) -> DataFrame:
    """Add ``age_group`` labels and a row for each missing band to metrics keyed by ``position``."""
    positions = band_metrics.sparkSession.range(1, len(bands.edges), numPartitions=1)
    position = F.col("id").cast("int")
    all_bands = positions.select(
        bands.label_at(position).alias("age_group"), position.alias("position")
    )
    return all_bands.join(band_metrics, "position", "left")


def donors_by_age_year(
    visits: DataFrame, first_year: int, last_year: int, bands: AgeBands = REPORT_BANDS
) -> DataFrame:
    """Count distinct donors per age band and year. Combinations with no visits are omitted."""
    return (
        _assign_age_bands(
            visits.filter(in_years("visit_date", first_year, last_year)), bands
        )
        .groupBy("position", visit_year())
        .agg(F.count_distinct("donor_id").alias("donors"))
        .select(bands.label_at(F.col("position")).alias("age_group"), "year", "donors")
    )


def age_distribution(
    visits: DataFrame, year: int, bands: AgeBands = STUDY_BANDS
) -> DataFrame:
    """Count visits (not donors) per age band in one year. ``position`` ranks the bands from 1, largest first."""
    counts = (
        _assign_age_bands(visits.filter(in_years("visit_date", year, year)), bands)
        .groupBy("position")
        .count()
    )
    rank_window = Window.orderBy(F.desc("count"), "position")
    return (
        _fill_missing_bands(counts, bands)
        .fillna({"count": 0})
        .select(
            "age_group",
            F.col("count").alias("visits"),
            F.row_number().over(rank_window).alias("position"),
        )
    )


def get_age_band_spans(visits: DataFrame, bands: AgeBands = STUDY_BANDS) -> DataFrame:
    """Return each donor's ``first_visit`` and ``last_visit`` per age band, keyed by the band's ``position``."""
    return (
        _assign_age_bands(filter_valid_visits(visits), bands)
        .groupBy("position", "donor_id")
        .agg(
            F.min("visit_date").alias("first_visit"),
            F.max("visit_date").alias("last_visit"),
        )
    )


def retention_span_by_age(
    visits: DataFrame, bands: AgeBands = STUDY_BANDS
) -> DataFrame:
    """Compute the mean number of days between a donor's first and last visit within each age band."""
    spans = (
        get_age_band_spans(visits, bands)
        .withColumn("span", F.datediff("last_visit", "first_visit"))
        .groupBy("position")
        .agg(F.count("*").alias("donors"), F.avg("span").alias("avg_span_days"))
    )
    return (
        _fill_missing_bands(spans, bands)
        .fillna({"donors": 0})
        .select("age_group", *spans.columns)
    )


def retention_by_age_band(
    visits: DataFrame, bands: AgeBands = REPORT_BANDS
) -> DataFrame:
    """Compute the percentage of each year's donors who donate again the next year, by age band and status.

    The final year of the log is excluded because there is no data for the following year.
    """
    patterns = build_visit_kind_patterns(
        visits, F.coalesce(bands.position(age_at_visit()), F.lit(0))
    )
    year, position = F.col("year"), F.col("position")
    return (
        patterns.table.select("*", F.explode("by_year").alias("year", "bands"))
        .withColumn(
            "position", F.explode(F.sequence(F.lit(1), F.lit(len(bands.labels))))
        )
        .filter(
            has_visit_kind(F.col("bands"), position)
            & (year < patterns.last_active_year)
        )
        .groupBy(
            "year",
            bands.label_at(position).alias("age_group"),
            donor_status(year, entry_year()).alias("donor_status"),
        )
        .agg(
            F.sum("donors").alias("donors"),
            sum_or_zero("donors", where=pattern_value_for_year(year + 1) > 0).alias(
                "retained"
            ),
        )
        .withColumn("retention_pct", percent("retained", "donors"))
    )


def find_birth_year_conflicts(visits: DataFrame) -> DataFrame:
    """Find donors with conflicting birth years. ``usual_year`` is the mode, with ties broken by lowest year."""
    return (
        filter_known_donors(visits)
        .filter(F.col("birth_date").isNotNull())
        .groupBy("donor_id", "birth_date")
        .count()
        .groupBy("donor_id")
        .agg(
            F.count("*").alias("birth_years"),
            F.min("birth_date").alias("lowest_year"),
            F.max("birth_date").alias("highest_year"),
            F.min(F.struct(-F.col("count"), "birth_date"))["birth_date"].alias(
                "usual_year"
            ),
            (F.sum("count") - F.max("count")).alias("other_rows"),
        )
        .filter(F.col("birth_years") > 1)
    )


def check_visit_ages(visits: DataFrame, bands: AgeBands = STUDY_BANDS) -> DataFrame:
    """Deduplicate visits and add the age, age band and any ``problem`` that excludes the row from age analyses."""
    problem = (
        F.when(F.col("donor_id").isNull(), "no_donor")
        .when(F.col("visit_date").isNull(), "no_date")
        .when(F.col("birth_date").isNull(), "no_birth_year")
        .when(F.col("age_group").isNull(), "age")
    )
    return (
        deduplicate_high_cardinality(visits, F.lit(_CHECKED_VISIT_BYTES))
        .withColumns({"born_on": born_on(), "age_at_visit": age_at_visit()})
        .withColumn("age_group", bands.label(F.col("age_at_visit")))
        .withColumn("problem", problem)
    )
