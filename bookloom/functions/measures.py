"""Shared definitions of monetary totals, ratios and periods for all reports."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_format, expr, lit

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TOTAL_TYPE`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Return an aggregate expression for the exact sum of the amounts, or 0 if there are none."""
    return money_or_zero(F.sum(amount))


def month_of(day: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return date_format(day, "yyyy-MM")


def last_month_before_cutoff(cutoff: date) -> str:
    """Return the `yyyy-MM` month of the day before `cutoff`, which is the last month the exclusive cutoff covers."""
    return (cutoff - timedelta(days=1)).isoformat()[:7]


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month that is `month_offset` months after the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def session_before(cutoff: date) -> Column:
    """Return a predicate for sessions strictly before `cutoff`."""
    return col("session_date") < lit(cutoff)


def session_in_month(month: str) -> Column:
    """Return a predicate for sessions in a `yyyy-MM` month, as a date range to allow predicate pushdown."""
    start = date.fromisoformat(f"{month}-01")
    return ~session_before(start) & session_before(month_start(start, 1))


def session_in_months(months: Iterable[str]) -> Column:
    """Return a predicate for sessions in any of `months`.

    Adjacent months are merged into a single date range, and the ranges allow predicate pushdown.
    """
    starts = {date.fromisoformat(f"{month}-01") for month in months}
    ends = {month_start(start, 1) for start in starts}
    date_ranges = zip(sorted(starts - ends), sorted(ends - starts))
    return expr(
        " OR ".join(
            f"session_date >= DATE '{start}' AND session_date < DATE '{end}'"
            for start, end in date_ranges
        )
        or "false"
    )
