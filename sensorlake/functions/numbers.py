"""Numeric cleaning and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.  Nothing else, no spaces.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """A double with NaN turned into null, so averages and comparisons skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_decimal_text(c) -> Column:
    """True when the text is a plain decimal number (see ``DECIMAL_TEXT``)."""
    return _col(c).rlike(DECIMAL_TEXT)


def percent_label(share) -> Column:
    """A fraction as a percentage with one decimal, e.g. ``6.2%`` for 1/16.

    ``format_number`` rounds the exact binary value half-to-even, as Python's
    ``'%.1f'`` does; shares are at most 1, so no grouping separator appears.
    """
    return F.concat(F.format_number(_col(share) * 100, 1), F.lit("%"))


def finite_or_null(c: str | Column) -> Column:
    """The value, or null where it is NaN or infinite."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c) & (F.abs(c) < float("inf")), c)
