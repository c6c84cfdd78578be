"""Default reporting dates for the built-in jobs."""

from datetime import date, datetime

SCORING_DATE = date(2025, 7, 1)

FIRST_REPORT_DAY = date(2024, 1, 1)
LAST_REPORT_DAY = date(2025, 6, 30)
YEAR_START = datetime(2025, 1, 1)
# Timestamp of the last extract before the source database's change log begins.
LOG_START = datetime(2025, 3, 1, 6)

QUARTERLY_SCORING_DATES = (
    date(2024, 4, 1),
    date(2024, 7, 1),
    date(2024, 10, 1),
    date(2025, 1, 1),
    date(2025, 4, 1),
    date(2025, 7, 1),
)

# Timestamps of the full extracts, which include every account whether or not it changed.
FULL_ACCOUNT_EXTRACTS = (
    datetime(2024, 1, 1, 6),
    datetime(2024, 7, 1, 6),
    datetime(2025, 1, 1, 6),
    datetime(2025, 7, 1, 6),
)
