"""Telemetry message bodies: ``{"ts": <epoch ms>, "values": {...}}``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def level_values(counts: dict[str, Column]) -> Column:
    """A map of level counts in the given key order, leaving out null counts."""
    parts = []
    for key, value in counts.items():
        parts += [F.lit(key), value.cast("long")]
    return F.map_filter(F.create_map(*parts), lambda k, v: v.isNotNull())


def envelope_body(ts_millis: Column, values: Column) -> Column:
    """Compact JSON ``{"ts":..,"values":..}``; null struct fields are written as null."""
    return F.to_json(F.struct(ts_millis.alias("ts"), values.alias("values")),
                     {"ignoreNullFields": "false"})
