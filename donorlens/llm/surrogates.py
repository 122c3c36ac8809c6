"""Generate keyed PII surrogates that preserve kind, script and format. Uses only built-in Spark functions.

An entity is a ``kind`` and a normalized ``value``: lowercase for names and email addresses, digits only for numbers,
lowercase without spaces for bank accounts, and the non-zero groups for IPv6 addresses.
"""

import hmac
from collections.abc import Callable
from itertools import count
from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.llm.expressions import let
from donorlens.llm.names import GENDERED_ENDINGS, GIVEN_NAMES, LETTERS_BY_SCRIPT
from donorlens.operators.combine import with_pushdown_barrier, union_by_name
from donorlens.sources.scratch import Materializer

# After this many collisions, assume the format's value space is exhausted and append one more digit per retry.
ATTEMPTS_WITHIN_FORMAT = 8


def _random_index(
    seed: Column, position: Column | int, choices: Column | int
) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(position)), choices).cast("int")


def _random_char(
    alphabet: Column | str, seed: Column, position: Column | int
) -> Column:
    alphabet = F.lit(alphabet)
    return F.substr(
        alphabet, _random_index(seed, position, F.length(alphabet)) + 1, F.lit(1)
    )


def _get_script_letters(text: Column) -> Column:
    """Return the consonants and vowels of the text's script, falling back to Latin for unsupported scripts."""
    cases = [
        F.when(text.rlike(rf"\p{{Is{name}}}"), F.lit(list(letters)))
        for name, letters in LETTERS_BY_SCRIPT.items()
    ]
    return F.coalesce(*cases, F.lit(list(LETTERS_BY_SCRIPT["Latin"])))


def map_characters(text: Column, replace: Callable[[Column, Column], Column]) -> Column:
    """Replace each character with ``replace(character, position)``, where the position is zero-based."""
    return F.array_join(F.transform(F.split(text, ""), replace), "")


def _randomize_chars(text: Column, seed: Column) -> Column:
    """Replace each digit with a random digit and each letter with a random letter from the same script."""
    return map_characters(
        text,
        lambda character, position: F.when(
            character.rlike(r"\p{N}"), _random_char(digits, seed, position)
        )
        .when(
            character.rlike(r"\p{L}"),
            _random_char(_get_script_letters(character)[position % 2], seed, position),
        )
        .otherwise(character),
    )


def _randomize_before_suffix(
    suffix_pattern: str, value: Column, seed: Column
) -> Column:
    """Randomize the value, preserving a matching suffix if at least two characters precede it."""
    pattern = rf"(?<=..)(?:{suffix_pattern})\z"
    return F.concat(
        _randomize_chars(F.regexp_replace(value, pattern, ""), seed),
        F.regexp_extract(value, pattern, 0),
    )


def _luhn_sum(number: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = F.split(F.reverse(number), "").cast("array<int>")
    terms = F.transform(
        reversed_digits,
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)


def _generate_card_number(value: Column, seed: Column) -> Column:
    """Generate a card number with the same length, network and Luhn validity as the original."""

    def append_check_digit(payload: Column) -> Column:
        return F.concat(
            payload,
            F.pmod(
                _luhn_sum(value) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
            ),
        )

    return let(
        F.concat(
            F.left(value, F.lit(1)), _randomize_chars(F.substr(value, F.lit(3)), seed)
        ),
        append_check_digit,
    )


def _generate_ipv4_address(value: Column, seed: Column) -> Column:
    """Generate an IPv4 address that preserves the number of digits in each octet."""

    def randomize_octet(octet: Column, position: Column) -> Column:
        min_value = F.lit([1, 10, 100])[F.length(octet) - 1]
        choices = F.lit([9, 90, 155])[F.length(octet) - 1]
        return (min_value + _random_index(seed, position, choices)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), randomize_octet), ".")


def _generate_ipv6_address(value: Column, seed: Column) -> Column:
    """Generate an IPv6 address that preserves the length of each group.

    The first group is unchanged because it only identifies the address type.
    """
    hex_digits = "0123456789abcdef"
    return map_characters(
        value,
        lambda character, position: F.when(
            (position < 4) | (character == ":"), character
        )
        .when(
            F.substr(value, position, F.lit(1)) == ":",
            _random_char(hex_digits[1:], seed, position),
        )
        .otherwise(_random_char(hex_digits, seed, position)),
    )


def _generate_iban(value: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country and format, and valid check digits (ISO 13616)."""
    country = F.left(value, F.lit(2))

    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    def build_iban(account: Column) -> Column:
        remainder = F.aggregate(
            F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, account)

    return let(_randomize_chars(F.substr(value, F.lit(5)), seed), build_iban)


def _build_given_name_map(secret: str) -> Column:
    """Build a one-to-one map from each given name to the next of the same script and gender in a keyed cycle."""
    entries = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.lower().split(),
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        entries += zip(cycle, cycle[1:] + cycle[:1], strict=True)
    return F.str_to_map(
        F.lit(",".join(f"{name}:{next_name}" for name, next_name in entries))
    )


def _generate_candidates(
    entities_df: DataFrame, secret: str, attempt: int
) -> DataFrame:
    """Generate each entity's candidate ``surrogate`` for the given attempt."""
    # Spark logs the query plan, so embed a derived key rather than the secret itself.
    key = F.lit(
        hmac.digest(secret.encode(), f"attempt {attempt}".encode(), "sha256").hex()
    )
    keyed_hash = F.sha2(
        F.concat(key, F.sha2(F.concat_ws(":", key, "kind", "value"), 256)), 256
    )
    kind = F.col("kind")
    value = F.col("value")
    seed = F.col("seed")
    candidate = (
        F.when(
            kind == "given_name", F.try_element_at(_build_given_name_map(secret), value)
        )
        .when(
            kind == "family_name",
            _randomize_before_suffix("|".join(GENDERED_ENDINGS), value, seed),
        )
        .when(
            kind == "email", _randomize_before_suffix(r"\.[\p{L}\p{M}]++", value, seed)
        )
        .when(kind == "card", _generate_card_number(value, seed))
        .when(kind == "ip_address", _generate_ipv4_address(value, seed))
        .when(kind == "ipv6_address", _generate_ipv6_address(value, seed))
        .when(kind == "bank_account", _generate_iban(value, seed))
        .otherwise(
            F.concat(
                _random_char("2345678", seed, -1),
                _randomize_chars(F.substr(value, F.lit(2)), seed),
            )
        )
    )
    extra_digits = [
        _random_char(digits, seed, -2 - i)
        for i in range(attempt + 1 - ATTEMPTS_WITHIN_FORMAT)
    ]
    seeded_df = with_pushdown_barrier(
        entities_df.withColumn("seed", keyed_hash), "seed"
    )
    return with_pushdown_barrier(
        seeded_df.select(
            "kind", "value", F.concat(candidate, *extra_digits).alias("surrogate")
        ),
        "surrogate",
    )


def assign_surrogates(
    entities_df: DataFrame, secret: str, store: Materializer
) -> DataFrame:
    """Add a ``surrogate``, unique within its kind, to distinct rows of ``kind`` and ``value``.

    A candidate is rejected if it matches a real entity in the input or is already assigned. When candidates collide,
    the one for the smallest value is accepted. Unassigned entities are retried. Given names are the exception: they
    are permuted among themselves, so they cannot collide.
    """
    reserved_dfs = [
        entities_df.filter(F.col("kind") != "given_name").select(
            "kind", F.col("value").alias("surrogate")
        )
    ]
    assigned_dfs = []
    for attempt in count():
        available_df = _generate_candidates(entities_df, secret, attempt).join(
            union_by_name(reserved_dfs), ["kind", "surrogate"], "left_anti"
        )
        accepted_df = store(
            available_df.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        assigned_dfs.append(accepted_df)
        if accepted_df.count() == entities_df.count():
            break
        reserved_dfs.append(accepted_df.drop("value"))
        entities_df = store(
            entities_df.join(accepted_df, ["kind", "value"], "left_anti")
        )
    return union_by_name(assigned_dfs)
