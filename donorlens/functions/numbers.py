"""Numeric expressions: sums, percentages and parsing of manually entered numbers."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"\A-?[0-9]{1,9}\z"


def sum_or_zero(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount``, optionally filtered by ``where``, returning 0 if there are no non-null values."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if where is None else F.when(where, amount)), F.lit(0)
    )


def sum_preceding(amount: Column | str, window: WindowSpec) -> Column:
    """Return the running total over an ordered window, excluding the current row; 0 for the first row."""
    return F.coalesce(
        F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(numerator, denominator) * 100


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the percentage rounded half to even, or 0 if ``denominator`` is 0.

    Dividing before multiplying affects floating-point rounding in borderline cases: 23 of 40 gives 57.
    """
    return F.coalesce(F.bround(percent(numerator, denominator)).cast("int"), F.lit(0))


def lenient_number(text: Column) -> Column:
    """Parse a finite decimal such as ``12``, `` +7.5`` or ``4e0``; return null for any other input."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_count(text: Column) -> Column:
    """Parse an integer of one to nine digits with an optional minus sign; return null for any other input."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def format_share_label(amount: Column | str, share_pct: Column | str) -> Column:
    """Format an amount with its percentage share, e.g. ``1,204 (6.2%)``, rounding half to even."""
    formatted_pct = F.replace(F.format_number(share_pct, 1), F.lit(","))
    return F.concat(F.format_number(amount, 0), F.lit(" ("), formatted_pct, F.lit("%)"))
