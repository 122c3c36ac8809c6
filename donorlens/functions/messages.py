"""Message formatting for the published report."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Templates for the published daily update and retention matrix note.
_DAILY_UPDATE_TEMPLATE = (
    "TODAY'S UPDATE! 🩸🩸🩸\n"
    "\n"
    "Blood donations count today: +%d\n"
    "\n"
    "Total blood donations %d: %d\n"
    "(data as of: %s)"
)
_RETENTION_NOTE_TEMPLATE = (
    "Sample Interpretation:\n"
    "In cohort year %d, %d%% of those who donated\n"
    "at least %dx in %d have\n"
    "made donation after %d year(%d)."
)
_NO_RETENTION_NOTE = "Sample interpretation not available for the selected N years."


def format_daily_update(
    latest_date: Column, latest_count: Column, year: Column, year_total: Column
) -> Column:
    """Format the daily update message; return null if no data has been reported yet."""
    text = F.format_string(
        _DAILY_UPDATE_TEMPLATE,
        latest_count,
        year,
        year_total,
        latest_date.cast("string"),
    )
    return F.when(latest_date.isNotNull(), text)


def format_retention_note(
    min_visits: Column, cohort_year: Column, year_offset: Column, pct: Column
) -> Column:
    """Format a retention matrix cell as a sentence, or return a fallback message if the cell is missing."""
    text = F.format_string(
        _RETENTION_NOTE_TEMPLATE,
        cohort_year,
        pct,
        min_visits,
        cohort_year,
        year_offset,
        cohort_year + year_offset,
    )
    return F.when(pct.isNotNull(), text).otherwise(_NO_RETENTION_NOTE)
