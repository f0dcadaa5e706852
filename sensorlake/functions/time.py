"""Epoch arithmetic and time labels that do not depend on the session time zone.

Instants arrive in three encodings (epoch milliseconds, epoch seconds and ISO
text).  Calendar values are derived by integer arithmetic or from a
``TIMESTAMP_NTZ`` built from the epoch, so a job gives the same dates and labels
whatever ``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MILLIS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Microseconds per unit of the integer encodings.
_MICROS = {"s": 1_000_000, "ms": 1_000, "us": 1}


def to_epoch(c, from_unit: str, to_unit: str) -> Column:
    """Convert an instant between ``timestamp`` and epoch ``s``/``ms``/``us`` integers.

    Converting to a coarser unit rounds down (toward the past).
    """
    c = _col(c)
    micros = (F.unix_micros(c) if from_unit == "timestamp"
              else c.cast("long") * F.lit(_MICROS[from_unit]))
    if to_unit == "timestamp":
        return F.timestamp_micros(micros)
    return F.floor(micros / F.lit(_MICROS[to_unit])).cast("long")


def epoch_seconds_to_timestamp(seconds) -> Column:
    """Epoch seconds (integer) as a ``TIMESTAMP`` instant."""
    return F.timestamp_seconds(_col(seconds))


def utc_wall_time(seconds, offset_seconds: int = 0) -> Column:
    """Wall-clock time at a fixed UTC offset, as ``TIMESTAMP_NTZ``."""
    shifted = _col(seconds) + F.lit(offset_seconds) if offset_seconds else _col(seconds)
    return F.timestamp_add("SECOND", shifted,
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def format_epoch_seconds(seconds, pattern: str, offset_seconds: int = 0) -> Column:
    """Text of an epoch-seconds instant at a fixed offset, e.g. ``dd.MM.yyyy HH:mm:ss``."""
    return F.date_format(utc_wall_time(seconds, offset_seconds), pattern)


def utc_date_of_seconds(seconds) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int"))


def utc_date_of_millis(millis) -> Column:
    """UTC calendar date of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(_col(millis) / MILLIS_PER_DAY).cast("int"))


def range_label(start: Column, end: Column, sep: str) -> Column:
    """Two times joined by a separator, e.g. ``start-end`` or ``start - end``."""
    return F.concat(start, F.lit(sep), end)
