"""Default report settings. The report date is pinned to 27 January 2025 to keep the plans reproducible."""

from datetime import date

from donorlens.jobs.report import ReportSettings

REPORT_SETTINGS = ReportSettings(
    today=date(2025, 1, 27), first_year=2019, last_year=2024
)

# Date on which the ``visits_earlier`` snapshot of the visit log was taken.
PREVIOUS_SNAPSHOT_DATE = date(2024, 8, 18)
