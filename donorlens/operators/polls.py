"""Parse and analyze hourly feed polls. Each response is a JSON array of the feed's deliveries, newest first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.dates import strict_utc_time
from donorlens.operators.combine import with_pushdown_barrier, union_by_name
from donorlens.operators.deliveries import DELIVERY_KEY, delivery_time
from donorlens.operators.ordering import with_previous_value

# Parse sha as a variant because a string field would also accept numbers and objects.
LISTED_DELIVERY_SCHEMA = "sha variant, commit struct<author: struct<date: string>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_poll_responses(polls: DataFrame) -> DataFrame:
    """Add the ``sha`` and UTC date (``delivered_on``) of each response's first delivery; each is null if unparseable.

    Spark's JSON parser ignores trailing content after the first value. To detect it, each response is wrapped
    in an array ending with a sentinel, which is the second element only if the response is one complete JSON array.
    """
    sentinel = F.xxhash64("response").cast("string")
    sha = F.col("shown.sha")
    wrapped = F.concat(F.lit("["), "response", F.lit(",["), sentinel, F.lit("]]"))
    is_well_formed = F.get("lists", 1) == F.array(sentinel)
    starts_with_object = F.col("response").rlike(r"\A\s*+\[\s*+\{")
    first_delivery = F.when(
        is_well_formed & starts_with_object, F.get(F.get("lists", 0), 0)
    )
    return (
        polls.withColumn(
            "lists", F.from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS)
        )
        .withColumn("shown", F.from_json(first_delivery, LISTED_DELIVERY_SCHEMA))
        .select(
            *polls.columns,
            F.when(F.schema_of_variant(sha) == "STRING", sha.cast("string")).alias(
                "sha"
            ),
            F.to_date(strict_utc_time(F.col("shown.commit.author.date"))).alias(
                "delivered_on"
            ),
        )
    )


def with_delivery_sha(polls: DataFrame) -> DataFrame:
    """Add only the ``sha`` of each response's first delivery. Supports batch and streaming input."""
    return with_pushdown_barrier(
        parse_poll_responses(polls).drop("delivered_on"), "sha"
    )


def hourly_fetch_cycle(polls: DataFrame) -> DataFrame:
    """Classify each poll's ``outcome`` for a fetcher whose only state is the last fetched SHA.

    After a poll returns a same-day delivery, the state is that delivery's SHA, whether newly fetched
    or already processed. The state before any poll is therefore the most recent same-day SHA, so
    the polls do not need to be replayed sequentially.
    """
    is_valid = F.col("sha").isNotNull() & F.col("delivered_on").isNotNull()
    parsed_polls = (
        parse_poll_responses(polls)
        .drop("response")
        .withColumns(
            {name: F.when(is_valid, F.col(name)) for name in ("sha", "delivered_on")}
        )
        .withColumn(
            "same_day_sha",
            F.when(F.col("delivered_on") == F.to_date("polled_at"), F.col("sha")),
        )
    )
    outcome = (
        F.when(F.col("sha").isNull(), "error")
        .when(F.col("sha") == F.col("remembered_sha"), "processed")
        .when(F.col("same_day_sha").isNull(), "stale")
        .otherwise("fetched")
    )
    poll_states = with_previous_value(
        parsed_polls,
        "feed_id",
        ["polled_at", "poll_id"],
        "same_day_sha",
        "remembered_sha",
    )
    return poll_states.select(
        "poll_id", "feed_id", "sha", "delivered_on", outcome.alias("outcome")
    )


def merge_delivery_sightings(
    existing_totals: DataFrame, parsed_polls: DataFrame
) -> DataFrame:
    """Return updated sighting counts and first/last seen times for the deliveries in ``with_delivery_sha`` output."""

    def aggregate_sightings(df: DataFrame) -> DataFrame:
        return df.groupBy(DELIVERY_KEY).agg(
            F.sum("sightings").alias("sightings"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    sighting_cols = {
        "sightings": F.lit(1),
        "first_seen": F.col("polled_at"),
        "last_seen": F.col("polled_at"),
    }
    new_totals = aggregate_sightings(
        parsed_polls.filter(F.isnotnull("sha")).withColumns(sighting_cols)
    )
    return aggregate_sightings(
        union_by_name(
            [new_totals, existing_totals.join(new_totals, DELIVERY_KEY, "left_semi")]
        )
    )


def missed_deliveries(deliveries: DataFrame, polls: DataFrame) -> DataFrame:
    """Classify whether each delivery is picked up by a fetcher that takes only the latest one, on its delivery date."""
    sightings = (
        with_delivery_sha(polls)
        .groupBy(DELIVERY_KEY)
        .agg(
            F.count("*").alias("sightings"),
            F.collect_set(F.to_date("polled_at")).alias("days_seen"),
        )
    )
    fetch_status = (
        F.when(F.col("delivered_on").isNull(), "undated")
        .when(F.col("sightings") == 0, "never_seen")
        .when(F.array_contains("days_seen", F.col("delivered_on")), "caught")
        .otherwise("wrong_day")
    )
    return (
        deliveries.groupBy(DELIVERY_KEY)
        .agg(F.max(F.to_date(delivery_time())).alias("delivered_on"))
        .join(sightings, DELIVERY_KEY, "left")
        .fillna({"sightings": 0})
        .select(
            *DELIVERY_KEY, "delivered_on", "sightings", fetch_status.alias("verdict")
        )
    )
