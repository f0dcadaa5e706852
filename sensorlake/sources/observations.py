"""Daily weather observations in JSON-lines form.

Each line is one object with a place, a time text, a type and a value.  Producers
spell the keys ``time`` or ``Time`` (likewise place, type and value; the XML
converter writes ``Time``, ``Type`` and ``Value``), and Spark's JSON reader
matches keys exactly, so each line is parsed once with both spellings declared
and the lower-case one wins.  NaN values are turned into null on input so that
means skip them and comparisons never treat NaN as large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions import nan_to_null
from sensorlake.operators.frames import with_columns_once

_FIELDS = [("place", "string"), ("time", "string"), ("type", "string"), ("value", "double")]
# Both spellings of every key, as parsed, then renamed apart for case-insensitive SQL.
_LINE_SCHEMA = "struct<" + ",".join(f"{n}:{t},{n.capitalize()}:{t}" for n, t in _FIELDS) + ">"
_RENAMED = "struct<" + ",".join(f"{n}_lc:{t},{n}_uc:{t}" for n, t in _FIELDS) + ">"


def clean_observations(df: DataFrame) -> DataFrame:
    """Declared columns with NaN values as null."""
    return df.select("place", "time", "type", nan_to_null("value").alias("value"))


def parse_observation_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Observation rows from a column of JSON-lines text, either key spelling; blank lines are skipped."""
    parsed = F.from_json(F.col(col), _LINE_SCHEMA,
                         {"allowNonNumericNumbers": "true"}).cast(_RENAMED)
    rows = with_columns_once(lines.where(F.col(col).rlike(r"\S")).select(col), {"o": parsed})
    return rows.select(*[F.coalesce(F.col(f"o.{n}_lc"), F.col(f"o.{n}_uc")).alias(n)
                         for n, _ in _FIELDS])


def read_observations(spark: SparkSession, path: str | None = None, format: str = "json",
                      **options) -> DataFrame:
    """Observations from JSON lines (declared schema, no inference) or a table format with options."""
    if format == "json":
        raw = parse_observation_lines(spark.read.text(path))
    else:
        raw = spark.read.format(format).options(**options).load(path).select(
            *[F.col(f.name).cast(f.dataType) for f in schemas.OBSERVATIONS.fields])
    return clean_observations(raw)
