"""Text patterns for observation times.

Java regular expressions: ``\\z`` is the true end of input (``$`` would also
accept a trailing line break) and ``\\w`` is an ASCII letter, digit or ``_``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly yyyy-MM-ddTHH:mm:ssZ with upper-case T and Z, nothing before or after.
FULL_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
# Text that starts with a date yyyy-MM-dd; anything may follow.
DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_iso_time(c) -> Column:
    return _col(c).rlike(FULL_ISO_TIME)


def starts_with_date(c) -> Column:
    return _col(c).rlike(DATE_PREFIX)


def month_prefix_regex(year: int, month: int) -> str:
    """Start of a full timestamp in one month: date, one word character, time,
    one more word character; letter case ignored and anything may follow."""
    return rf"(?i)^{year:04d}-{month:02d}-[0-9]{{2}}\w[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\w"


def time_in_month(c, year: int, month: int) -> Column:
    """True when the time text begins with a full timestamp in the month; null gives false."""
    return F.coalesce(_col(c).rlike(month_prefix_regex(year, month)), F.lit(False))
