"""Replacing personal data in texts by surrogates that read like the real thing. Built-in functions only.

E-mail and IP addresses, and card, bank account, social security and phone numbers are found by their form.
A person is found by a title or a known given name before a capitalised word, and each word of that name is then
replaced wherever it stands in the same text. All spellings of an entity get the same surrogate throughout the
corpus, each in its own layout and case, and different entities never share one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.llm.joins import salted_join
from donorlens.llm.names import GIVEN_NAMES, TITLES
from donorlens.llm.surrogates import assign_surrogates, map_characters
from donorlens.sources.scratch import materialize, working_tables

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# How global, private and link-local IPv6 addresses begin, and any further group of one.
_IPV6_START = r"(?:[23][\da-f]{3}|f[cd][\da-f]{2}|fe80)"
_IPV6_GROUP = r"(?::[\da-f]{1,4})"
# Countries by the length of their international bank account numbers (IBAN).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    24: "CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "UA",
}


def _build_iban_pattern(length: int, countries: str) -> str:
    """An IBAN of this length, in one piece or in groups of four."""
    groups, rest = divmod(length - 5, 4)
    grouped = rf"(?: [A-Z\d]{{4}}){{{groups}}} [A-Z\d]{{{rest + 1}}}"
    return (
        rf"(?:{countries.replace(' ', '|')})\d\d(?:[A-Z\d]{{{length - 4}}}|{grouped})"
    )


# The written forms of personal numbers. Where two fit, the earlier counts.
NUMBER_PATTERNS_BY_KIND = {
    "card": r"\d{15,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ip_address": rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
    "ipv6_address": rf"(?i:{_IPV6_START}(?:{_IPV6_GROUP}{{7}}|{_IPV6_GROUP}{{0,5}}:{_IPV6_GROUP}{{1,6}}))",
    "bank_account": rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(_build_iban_pattern(*entry) for entry in _IBAN_COUNTRIES_BY_LENGTH.items())})",
    "social_security": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{1,3}(?:[ .-]?\d){7,12}",
}
_EMAIL_LOCAL_CHAR_CLASS = r"[\p{L}\p{M}\p{N}._%+-]"
_EMAIL_PATTERN = (
    rf"(?<!{_EMAIL_LOCAL_CHAR_CLASS}){_EMAIL_LOCAL_CHAR_CLASS}++@"
    r"(?:[\p{L}\p{M}\p{N}-]++\.){1,8}[\p{L}\p{M}]{2,}+"
)
_NUMBER_PATTERN = rf"(?=[\d+(A-Zf])(?<![\p{{L}}\d]|\d\.)(?:{'|'.join(NUMBER_PATTERNS_BY_KIND.values())})(?![\p{{L}}\d]|\.\d)"

_NAME_WORD_PATTERN = r"\p{Lu}(?:'\p{Lu})?\p{L}++(?:-\p{Lu}\p{L}++)?"
_GIVEN_NAME_PATTERN = f"(?iu:{'|'.join(' '.join(GIVEN_NAMES.values()).split())})"
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.?"
_PERSON_PATTERN = (
    r"(?=\p{Lu})(?<!\p{L})(?=\p{L}++\.? \p{Lu})"
    rf"(?:{_TITLE_PATTERN} {_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN})?|{_GIVEN_NAME_PATTERN}(?: (?=\p{{Lu}}){_GIVEN_NAME_PATTERN})? {_NAME_WORD_PATTERN})"
)
_COUNTRY_CODE_PATTERN = r"\A\+(?:[17]|\d{2,3}(?=[ .(-])|\d\d)"
_SIGNIFICANT_HEX_PATTERN = r"(?i)[1-9a-f][\da-f]*"
_DIGIT_KINDS = ("card", "social_security", "phone")


def _contains_pii(text: Column) -> Column:
    found = (
        text.rlike(_NUMBER_PATTERN)
        | (text.contains("@") & text.rlike(_EMAIL_PATTERN))
        | text.rlike(_PERSON_PATTERN)
    )
    return F.coalesce(found, F.lit(False))


def _extract_name_words(text: Column) -> Column:
    """The distinct words of the names of the persons in a text, longest first where one begins another."""
    persons = F.regexp_extract_all(text, F.lit(_PERSON_PATTERN), 0)
    words = F.transform(
        persons,
        lambda person: F.split(
            F.regexp_replace(person, rf"\A{_TITLE_PATTERN} ", ""), " "
        ),
    )
    return F.sort_array(F.array_distinct(F.flatten(words)), asc=False)


def _build_mention_pattern(name_words: Column) -> Column:
    names = F.format_string(
        r"|(?=\p{Lu})(?<!\p{L})(?:%s)(?!\p{L})", F.array_join(name_words, "|")
    )
    return F.concat_ws(
        "",
        F.lit(f"{_EMAIL_PATTERN}|{_NUMBER_PATTERN}"),
        F.when(F.size(name_words) > 0, names),
    )


def _classify_mention(mention: Column) -> Column:
    forms = {
        "email": _EMAIL_PATTERN,
        **NUMBER_PATTERNS_BY_KIND,
        "given_name": _GIVEN_NAME_PATTERN,
    }
    kinds = [
        F.when(mention.rlike(rf"\A(?:{form})\z"), kind) for kind, form in forms.items()
    ]
    return F.coalesce(*kinds, F.lit("family_name"))


def _normalise_mention(mention: Column, kind: Column) -> Column:
    bare_digits = F.regexp_replace(mention, rf"{_COUNTRY_CODE_PATTERN}|\D", "")
    groups = F.regexp_extract_all(F.lower(mention), F.lit(_SIGNIFICANT_HEX_PATTERN), 0)
    return (
        F.when(kind.isin(*_DIGIT_KINDS), bare_digits)
        .when(kind == "ipv6_address", F.array_join(groups, ":"))
        .otherwise(F.replace(F.lower(mention), F.lit(" ")))
    )


def _replace_matches(
    text: Column, pattern: Column | str, replacements: Column
) -> Column:
    """The text with the pattern's matches exchanged for the replacements, in order."""
    pieces = F.zip_with(
        F.split(text, pattern), replacements, lambda gap, new: F.concat_ws("", gap, new)
    )
    return F.array_join(pieces, "")


def _apply_mention_format(
    mention: Column, kind: Column, value: Column, surrogate: Column
) -> Column:
    """The surrogate with the mention's separators, country code and capitals."""

    def overlaid(character: Column, position: Column) -> Column:
        place = F.length(value) - F.regexp_count(
            F.substr(mention, position + 2), F.lit(r"\d")
        )
        return F.when(
            character.rlike(r"\d") & (place > 0), F.substr(surrogate, place, F.lit(1))
        ).otherwise(character)

    def cased(new: Column, old: Column) -> Column:
        return F.when(old.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)

    number = F.concat(
        map_characters(mention, overlaid), F.substr(surrogate, F.length(value) + 1)
    )
    address = _replace_matches(
        mention, _SIGNIFICANT_HEX_PATTERN, F.split(surrogate, ":")
    )
    return (
        F.when(kind.isin(*_DIGIT_KINDS), number)
        .when(kind == "ipv6_address", cased(address, mention))
        .when(
            (kind == "bank_account") & mention.contains(" "),
            F.upper(F.regexp_replace(surrogate, r".{4}\B", "$0 ")),
        )
        .when(mention == value, surrogate)
        .when(mention == F.upper(mention), F.upper(surrogate))
        .otherwise(
            F.array_join(
                F.zip_with(F.split(surrogate, ""), F.split(mention, ""), cased), ""
            )
        )
    )


def pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """The same rows with surrogates in ``text``, and ``replaced``: the kind of each replacement, in order.

    The secret and the entity decide its surrogate, unless that collides with another entity of the input. Texts
    without personal data, null ones included, stay as they are and are not shuffled. Ids play no part, so null
    ids and repeated rows need no care. Other columns pass through; one named ``replaced`` is overwritten.
    Texts of any length are searched whole, and an empty table stays empty.
    """
    if not secret:
        raise ValueError("Surrogates need a secret")
    docs, text = docs.drop("replaced"), F.col("text")
    affected = materialize(
        docs.filter(_contains_pii(text)).select(
            F.struct("*").alias("doc"),
            F.monotonically_increasing_id().alias("row"),
            _extract_name_words(text).alias("names"),
        )
    )
    pattern = _build_mention_pattern(F.col("names"))
    mention = F.col("mention")
    kind = F.col("kind")
    entity = F.sha2(F.concat_ws(":", "kind", "value"), 256)
    with working_tables(docs.sparkSession) as store:
        mentions = store(
            affected.select(
                "row", F.posexplode_outer(F.regexp_extract_all("doc.text", pattern, 0))
            )
            .toDF("row", "position", "mention")
            .withColumn("kind", _classify_mention(mention))
            .withColumn("value", _normalise_mention(mention, kind))
        ).filter(mention.isNotNull())
        surrogates = assign_surrogates(
            store(mentions.select("kind", "value").distinct()), secret, store
        )
        by_entity = surrogates.select(entity.alias("entity"), "surrogate")
        spelled = _apply_mention_format(
            mention, kind, F.col("value"), F.col("surrogate")
        ).alias("spelled")
        edits = materialize(
            salted_join(
                mentions.withColumn("entity", entity),
                by_entity,
                "entity",
                ["row", "position"],
                "inner",
            )
            .groupBy("row")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("position", "kind", spelled))
                ).alias("edits")
            )
        )

    in_order = F.coalesce("edits", F.array())
    edited = _replace_matches(F.col("doc.text"), pattern, in_order["spelled"])
    doc = F.col("doc").withField("text", edited).withField("replaced", in_order["kind"])
    untouched = docs.filter(~_contains_pii(text)).withColumn(
        "replaced", F.array().cast("array<string>")
    )
    return untouched.union(
        affected.join(edits, "row", "left").select(doc.alias("doc")).select("doc.*")
    )
