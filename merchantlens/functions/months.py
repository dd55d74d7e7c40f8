"""Month keys: every panel is keyed by the first day of a calendar month as a date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(c) -> Column:
    """First day of the month of a date or timestamp, as a date (no time zone involved)."""
    return F.trunc(_col(c), "MM")


def parse_month_text(c, fmt: str = "MM-yyyy") -> Column:
    """Parse month text such as '07-2024' to the month's first day; unparsable text gives null."""
    return F.try_to_date(_col(c), fmt)


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_literal(value) -> Column:
    return F.lit(as_date(value))


def next_month(value) -> dt.date:
    d = as_date(value)
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def add_months(value, months: int) -> dt.date:
    """First day of the month ``months`` after (before, if negative) that of ``value``."""
    d = as_date(value)
    year, month = divmod(d.year * 12 + d.month - 1 + months, 12)
    return dt.date(year, month + 1, 1)


def in_months(c, first, last) -> Column:
    """Half-open range test [first month, month after last) that the parquet reader can push down."""
    return (_col(c) >= month_literal(first)) & (_col(c) < F.lit(next_month(last)))


def month_sequence(start, end) -> Column:
    """Array of month starts from ``start`` to ``end`` inclusive."""
    return F.sequence(_col(start), _col(end), F.expr("INTERVAL 1 MONTH"))


def months_between_list(first, last) -> list[dt.date]:
    """Calendar months from ``first`` to ``last`` inclusive, as Python dates (a small dimension)."""
    out, d, end = [], as_date(first).replace(day=1), as_date(last).replace(day=1)
    while d <= end:
        out.append(d)
        d = next_month(d)
    return out
