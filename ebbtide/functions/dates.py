"""SQL date expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import date

from ebbtide.config import Period

DAYS_PER_YEAR = 365
UNKNOWN_GAP = -1


def date_literal(day: date) -> str:
    return f"DATE'{day.isoformat()}'"


def within(column: str, period: Period) -> str:
    """Test whether a date or timestamp is in the period, in a form that allows predicate pushdown."""
    return f"({column} >= {date_literal(period.start)} AND {column} < {date_literal(period.end)})"


def days_between(start: str, end: str) -> str:
    """Return the number of calendar days between two dates or timestamps."""
    return f"datediff(CAST({end} AS DATE), CAST({start} AS DATE))"


def day_gap(start: str, end: str) -> str:
    """Return the number of calendar days between two dates or timestamps, or -1 if either is null."""
    return f"coalesce({days_between(start, end)}, {UNKNOWN_GAP})"


def lookback_day_number(day: str, anchor: str) -> str:
    """Return the lookback day number: 1 for the anchor date, 2 for the day before, 0 or less for later dates."""
    return f"(datediff({anchor}, {day}) + 1)"


def age_in_years(birth_date: str, as_of: str) -> str:
    """Return the age in whole 365-day years, which is negative if the birth date is after ``as_of``."""
    return f"CAST(floor(datediff({as_of}, {birth_date}) / {DAYS_PER_YEAR}) AS INT)"


def iso_date(text: str) -> str:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input."""
    return rf"IF({text} RLIKE r'^(?!0000)\d{{4}}-\d\d-\d\d\z', try_cast({text} AS DATE), NULL)"


def compact_date(text: str) -> str:
    """Parse a strict ``yyyyMMdd`` date, returning null for invalid input."""
    iso_text = (
        f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7))"
    )
    return (
        rf"IF({text} RLIKE r'^(?!0000)\d{{8}}\z', try_cast({iso_text} AS DATE), NULL)"
    )
