"""Whether a token looks like random bytes in a text encoding, as a p-value. Built-in functions only."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from donorlens.llm.expressions import let

# The usual text encodings of keys, smallest alphabet first. Each has an even number of symbols.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
_CHAR_CLASSES = (digits + "+/-_", ascii_uppercase, ascii_lowercase)
# Among random symbols, the serial correlation and the number of runs are correlated to this degree.
_RUNS_SERIAL_CORRELATION = -0.75


def _array_sum(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)


def _log_normal_tail(z: Column) -> Column:
    """The logarithm of P(Z >= z) for z >= 0, by the approximation of Borjesson and Sundberg (1979)."""
    return (
        -z * z / 2
        - F.log(0.661 * z + 0.339 * F.sqrt(z * z + 5.51))
        - math.log(2 * math.pi) / 2
    )


def _log_two_sided_p_value(z: Column) -> Column:
    return F.least(F.lit(0.0), math.log(2) + let(F.abs(z), _log_normal_tail))


def _log_chi_squared_tail(statistic: Column, freedom: Column) -> Column:
    """The logarithm of the upper tail, by the cube-root transformation of Wilson and Hilferty (1931)."""
    variance = 2 / (9 * freedom)
    return let(
        (F.cbrt(statistic / freedom) - 1 + variance) / F.sqrt(variance),
        lambda z: F.when(z >= 0, _log_normal_tail(z)).otherwise(
            F.log1p(-F.exp(_log_normal_tail(-z)))
        ),
    )


def _log_uniformity_p_value(token: Column, cells: Column, alphabet: Column) -> Column:
    """Pearson's test of whether cells of the alphabet, each a string of symbols, occur as often as their sizes say."""

    def deviation(cell: Column) -> Column:
        observed = F.length(token) - F.length(
            F.call_function("translate", token, cell, F.lit(""))
        )
        expected = F.length(token) * (F.length(cell) / F.length(alphabet))
        return F.pow(observed - expected, 2) / expected

    return _log_chi_squared_tail(
        _array_sum(F.transform(cells, deviation)), F.size(cells) - 1
    )


def _log_independence_p_value(token: Column, alphabet: Column) -> Column:
    """The test of runs below and above the alphabet's middle, plus that of the serial correlation they leave open."""
    size = F.length(alphabet)
    steps = F.length(token) - 1
    centred = F.transform(
        F.split(token, ""), lambda symbol: F.instr(alphabet, symbol) - (size + 1) / 2
    )
    products = let(
        centred,
        lambda x: F.zip_with(
            F.slice(x, 1, steps), F.slice(x, 2, steps), lambda a, b: a * b
        ),
    )

    def both(neighbours: Column) -> Column:
        runs = (
            2 * F.size(F.filter(neighbours, lambda product: product < 0)) - steps
        ) / F.sqrt(steps)
        serial = _array_sum(neighbours) / ((size * size - 1) / 12) / F.sqrt(steps)
        unexplained = (serial - _RUNS_SERIAL_CORRELATION * runs) / math.sqrt(
            1 - _RUNS_SERIAL_CORRELATION**2
        )
        return _log_two_sided_p_value(runs) + _log_two_sided_p_value(unexplained)

    return let(products, both)


def infer_encoding(token: Column) -> Column:
    """The ``name``, ``alphabet`` and character ``classes`` of the smallest encoding with all the token's symbols."""

    def described(name: str, alphabet: str) -> Column:
        classes = [
            cell
            for kind in _CHAR_CLASSES
            if (cell := "".join(symbol for symbol in alphabet if symbol in kind))
        ]
        return F.struct(
            F.lit(name).alias("name"),
            F.lit(alphabet).alias("alphabet"),
            F.lit(classes).alias("classes"),
        )

    return F.coalesce(
        *[
            F.when(token.rlike(rf"\A[{symbols}]++\z"), described(name, symbols))
            for name, symbols in ENCODINGS.items()
        ]
    )


def randomness_p_value(token: Column) -> Column:
    """How often random symbols of the token's encoding would look at least as orderly; null without an encoding.

    Fisher's method combines four tests: chi-squared on the single symbols, chi-squared on the shares of digits,
    capitals and small letters, runs, and serial correlation. The token needs two symbols or more.
    """

    def evidence(encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        symbols = _log_uniformity_p_value(token, F.split(alphabet, ""), alphabet)
        return -(
            symbols
            + _log_uniformity_p_value(token, encoding["classes"], alphabet)
            + _log_independence_p_value(token, alphabet)
        )

    return let(
        let(infer_encoding(token), evidence),
        lambda s: F.exp(-s) * (1 + s + s * s / 2 + s * s * s / 6),
    )
