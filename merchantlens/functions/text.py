"""Text parsing helpers: rating text, normalised labels, locale numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_number(c) -> Column:
    """Number before ':' in rating text like '7.5: baixo risco'; null when absent or not a number."""
    c = _col(c)
    head = F.trim(F.substring_index(c, ":", 1))
    return F.when(c.contains(":") & (head != ""), head.try_cast("double"))


def norm_label(c) -> Column:
    """Trimmed, lower-cased text."""
    return F.lower(F.trim(_col(c)))


def is_blank(c) -> Column:
    """Null, empty or only blanks."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def locale_number(c) -> Column:
    """Parse '1.234,56', '3,5%', '1,7M' or '250K' to a double; unparsable gives null.

    The text is read as an exact decimal, so a double written with all its digits comes back as it was.
    """
    c = F.trim(_col(c))
    body = F.regexp_replace(c, r"[%MmKk\s]", "")
    body = F.translate(body, ",.", ".").try_cast("decimal(34,18)")
    last = F.upper(F.right(c, F.lit(1)))
    scaled = (F.when(last == "M", body * 1_000_000).when(last == "K", body * 1_000)
              .when(last == "%", body * F.lit("0.01").cast("decimal(2,2)")).otherwise(body))
    return scaled.cast("string").cast("double")
