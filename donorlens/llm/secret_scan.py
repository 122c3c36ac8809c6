"""Finding credentials in texts, by known patterns and by testing long tokens for randomness.

A key is random by construction, whereas a word, a path or an identifier is not. Every long token is therefore
put through a battery of tests (``randomness``) and is cleared only if they reject randomness. What counts as
rejected is set by the Benjamini-Hochberg procedure over the whole corpus, separately for each class of length,
because the tests have much less power on short tokens. The expected share of real keys among the cleared tokens is
then at most the chosen false-discovery rate. Built-in functions only; no text is shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.llm.expressions import select_id_and_text, let, prefix_sums
from donorlens.llm.randomness import randomness_p_value
from donorlens.sources.scratch import materialize

# Known forms of secrets: a pattern, the group of it that is the secret, and that group's least length.
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM_KIND = "random"
KINDS = (*KNOWN_SECRET_PATTERNS, RANDOM_KIND)

_TOKEN_CHAR_CLASS = "[A-Za-z0-9+/_-]"
# Letters of one case are a word and digits alone a number, so an encoding must mix two of the three classes.
_MIXED_CLASSES_PATTERN = (
    r"\A(?:(?=[^0-9]*+[0-9])[^A-Za-z]*+[A-Za-z]|(?=[^a-z]*+[a-z]).[^A-Z]*+[A-Z])"
)
_MATCHES_SCHEMA = "array<struct<start: int, end: int, value: string>>"
# P-values are rounded up to a grid with this many steps per halving, which bounds their histogram.
_GRID_STEPS, _GRID_HALVINGS = 16, 60


def _find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """``start`` and ``end``, in code points, and the group's ``value``, for each leftmost non-overlapping match."""

    def located(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(found))
        lengths = F.flatten(
            F.zip_with(
                gaps, found, lambda gap, match: F.array(F.length(gap), F.length(match))
            )
        )

        def described(bounds: Column, match: Column, number: Column) -> Column:
            value = F.regexp_extract(match, pattern, group) if group else match
            return F.struct(bounds[2 * number + 1], bounds[2 * number + 2], value)

        spans = let(
            prefix_sums(lengths),
            lambda bounds: F.transform(found, lambda m, n: described(bounds, m, n)),
        )
        return F.when(F.size(found) > 0, spans.cast(_MATCHES_SCHEMA)).otherwise(
            F.array().cast(_MATCHES_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def _as_spans(matches: Column, kind: str) -> Column:
    rank = F.lit(KINDS.index(kind)).alias("rank")
    return F.transform(
        matches,
        lambda match: F.struct(
            match["start"].alias("start"), rank, match["end"].alias("end")
        ),
    )


def _find_known_secret_spans(text: Column, kind: str) -> Column:
    pattern, group, min_length = KNOWN_SECRET_PATTERNS[kind]
    return _as_spans(
        F.filter(
            _find_matches(text, pattern, group),
            lambda m: F.length(m["value"]) >= min_length,
        ),
        kind,
    )


def _score_candidate_tokens(text: Column, min_length: int) -> Column:
    """The long tokens, each with its class of length and its ``surprise``: the p-value's step on the grid."""

    def tested(match: Column) -> Column:
        p_value = F.greatest(
            randomness_p_value(match["value"]), F.lit(2.0**-_GRID_HALVINGS)
        )
        return F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.floor(2 * F.log2(F.length(match["value"]))).alias("length_class"),
            F.floor(-_GRID_STEPS * F.log2(p_value)).alias("surprise"),
        )

    tokens = _find_matches(
        text, f"(?<!{_TOKEN_CHAR_CLASS}){_TOKEN_CHAR_CLASS}{{{min_length},}}+"
    )
    return F.transform(
        F.filter(tokens, lambda match: match["value"].rlike(_MIXED_CLASSES_PATTERN)),
        tested,
    )


def compute_rejection_thresholds(
    tokens: DataFrame, false_discovery_rate: float
) -> dict[int, int]:
    """Per ``length_class``, the least ``surprise`` at which the Benjamini-Hochberg procedure rejects randomness.

    A class in which it rejects nothing has no entry. There are at most 64 classes.
    """
    of_class = Window.partitionBy("length_class")
    share = F.sum("count").over(of_class.orderBy(F.desc("surprise"))) / F.sum(
        "count"
    ).over(of_class)
    is_rejected = (
        F.pow(2.0, -F.col("surprise") / _GRID_STEPS) <= false_discovery_rate * share
    )
    histogram = (
        tokens.groupBy("length_class", "surprise")
        .count()
        .withColumn("is_rejected", is_rejected)
    )
    return dict(
        histogram.filter("is_rejected")
        .groupBy("length_class")
        .agg(F.min("surprise"))
        .collect()
    )


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.02, min_token_length: int = 20
) -> DataFrame:
    """For each row of ``doc_id`` and ``text``: its id, and ``spans`` of ``kind``, ``start`` and ``end``.

    Positions are code points from 0, the end excluded. Spans are ordered by start and then as in ``KINDS``, and
    those of different kinds can overlap. A match of a known form is always reported, as a whole. A null or empty
    text has no spans, and a long one is scanned whole. Null ids and repeated rows pass through, other columns are
    ignored, and an empty table gives no rows.
    """
    if not 0 < false_discovery_rate < 1 or min_token_length < 2:
        raise ValueError(
            "The rate must lie between 0 and 1, and a token needs at least two symbols"
        )
    text = F.col("text")
    found = materialize(
        select_id_and_text(docs).select(
            "doc_id",
            F.concat(
                *[
                    _find_known_secret_spans(text, kind)
                    for kind in KNOWN_SECRET_PATTERNS
                ]
            ).alias("known"),
            _score_candidate_tokens(text, min_token_length).alias("tokens"),
        )
    )
    levels = compute_rejection_thresholds(
        found.select(F.inline("tokens")), false_discovery_rate
    )
    level_of = F.create_map(
        *[F.lit(number) for entry in levels.items() for number in entry]
    ).cast("map<long, long>")

    def looks_random(token: Column) -> Column:
        return F.coalesce(
            token["surprise"] < F.try_element_at(level_of, token["length_class"]),
            F.lit(True),
        )

    def named(span: Column) -> Column:
        kind = F.lit(list(KINDS))[span["rank"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = F.sort_array(
        F.concat("known", _as_spans(F.filter("tokens", looks_random), RANDOM_KIND))
    )
    return found.select("doc_id", F.transform(spans, named).alias("spans"))
