"""Date and time expressions. All are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def in_years(column: str, first_year: int, last_year: int) -> Column:
    """Check whether a date falls within an inclusive year range.

    Compares dates rather than extracted years to enable Parquet predicate pushdown.
    """
    return F.col(column).between(date(first_year, 1, 1), date(last_year, 12, 31))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def to_month_index(date_col: Column | str) -> Column:
    """Convert a date to an index that increments by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_label(date_col: Column | str) -> Column:
    """Format a date's month as a chart label, e.g. ``Jan 2019``."""
    return F.concat(F.monthname(date_col), F.lit(" "), F.year(date_col).cast("string"))


def strict_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; return null if malformed or invalid."""
    return F.when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def strict_utc_time(text: Column) -> Column:
    """The UTC time, if the text is a real one written exactly like ``2025-01-20T08:15:02Z``; else null."""
    return F.when(
        text.rlike(rf"\A{_DATE}T{_TIME}Z\z"),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )
