"""Device telemetry in long form: one reading per row (entity, key, ts ms, value).

The table is the largest input and one gateway sends about a tenth of all
rows, so groupings aggregate map-side first (partial aggregates per task, then
a shuffle of one row per group and task), except in the search for repeated
rows, and no step gathers a device's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import nan_to_null, utc_date_of_millis

TELEMETRY_COLUMNS = ["entity_id", "entity_type", "key", "ts", "dbl_v", "long_v"]
# 2000-01-01 00:00 UTC in epoch ms; earlier times are seconds written as ms.
MIN_VALID_TS = 946_684_800_000
# Rows whose repeats one task looks for: it keeps each distinct one in memory.
ROWS_PER_TASK = 1_000_000


def busiest_value(df: DataFrame, column: str) -> str | None:
    """The value of ``column`` with the most rows, ties to the smallest text.

    One grouped count (combined map-side) and a top-1; only that single value
    reaches the driver, so it can be used as a literal that Parquet filters on.
    """
    row = (df.where(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.desc("count"), F.asc(column)).select(column).first())
    return row[0] if row else None


def select_series(df: DataFrame, **allowed) -> DataFrame:
    """Rows whose columns equal one of the allowed values, e.g. ``entity_id=[..], key=[..]``.

    Exact comparison (case and spaces matter); pushed into the scan as ``IN`` filters.
    """
    cond = F.lit(True)
    for column, values in allowed.items():
        cond = cond & F.col(column).isin(list(values))
    return df.where(cond)


def metric_series(df: DataFrame, key: str) -> DataFrame:
    """One metric over all devices as ``type, ts, value`` (NaN as null)."""
    return df.where(F.col("key") == key).select(
        F.col("key").alias("type"), "ts", nan_to_null("dbl_v").alias("value"))


def time_range(df: DataFrame, column: str, lo, hi, closed: bool = False) -> DataFrame:
    """Rows with ``lo < c < hi`` (open) or ``lo <= c <= hi`` (closed)."""
    c = F.col(column)
    return df.where(c.between(lo, hi) if closed else (c > lo) & (c < hi))


def series_extent(df: DataFrame, origin_ms: int, width_ms: int) -> DataFrame:
    """Per (entity, key): first and last ts, row count and whole buckets since the origin."""
    out = df.groupBy("entity_id", "key").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_rows"))
    weeks = F.floor((F.col("last_ts") - F.lit(origin_ms)) / F.lit(width_ms))
    return out.withColumn("whole_weeks", F.greatest(weeks, F.lit(0)).cast("long"))


def daily_rollup(df: DataFrame) -> DataFrame:
    """Per (entity, key, UTC day): rows, non-missing values and their min, max and mean."""
    value = nan_to_null("dbl_v")
    return (df.select("entity_id", "key", utc_date_of_millis("ts").alias("day"),
                      value.alias("v"))
            .groupBy("entity_id", "key", "day")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("v").alias("n_values"),
                 F.min("v").alias("min_value"), F.max("v").alias("max_value"),
                 F.avg("v").alias("mean_value")))


def gathered(rows: DataFrame, n_rows: int, *columns: str) -> DataFrame:
    """``rows`` (``n_rows`` at most) with those equal in ``columns`` in one task, before repeats are looked for.

    Few readings are repeated, so tasks that looked for repeats in what they read would hold
    nearly all of it in memory and still send it on.  The number of tasks follows the rows.
    """
    return rows.repartition(max(1, -(-n_rows // ROWS_PER_TASK)), *columns)


def dedup(df: DataFrame) -> DataFrame:
    """Exact duplicates removed (nulls equal nulls, NaN equals NaN)."""
    return gathered(df, df.count(), "entity_id", "key", "ts").dropDuplicates(TELEMETRY_COLUMNS)


def rule_flags(df: DataFrame) -> DataFrame:
    """The row with one boolean per validation rule a single row can break."""
    no_value = ((F.col("dbl_v").isNull() | F.isnan("dbl_v")) & F.col("long_v").isNull())
    return df.withColumns({
        "bad_time": F.coalesce(F.col("ts") < MIN_VALID_TS, F.lit(False)),
        "bad_key": F.coalesce(
            F.col("key") != F.regexp_replace(F.lower(F.col("key")), r"^\s+|\s+$", ""),
            F.lit(False)),
        "no_value": no_value,
    })


def validation_counts(df: DataFrame) -> DataFrame:
    """Four rows ``(reason, rows)``: bad_time, bad_key, no_value and repeated.

    One shuffle: rows are grouped by their six columns, which gives the
    distinct count; the per-row rules depend only on those columns, so they are
    evaluated once per distinct row after the shuffle and weighted by its count.
    """
    rows = gathered(df, df.count(), "entity_id", "key", "ts")
    per_row = rule_flags(rows.groupBy(*TELEMETRY_COLUMNS).agg(F.count(F.lit(1)).alias("c")))

    def rows_if(flag):
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("c"))), F.lit(0)).cast("long")

    totals = per_row.agg(
        rows_if("bad_time").alias("bad_time"), rows_if("bad_key").alias("bad_key"),
        rows_if("no_value").alias("no_value"),
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long").alias("repeated"))
    return totals.select(F.expr(
        "stack(4, 'bad_time', bad_time, 'bad_key', bad_key, 'no_value', no_value, "
        "'repeated', repeated) as (reason, rows)"))


def broken_rows(df: DataFrame) -> DataFrame:
    """Rows breaking bad_time, bad_key or no_value, with the rules they break."""
    flagged = rule_flags(df)
    return flagged.where(F.col("bad_time") | F.col("bad_key") | F.col("no_value"))


def latest_rank(prefix: str = "") -> F.Column:
    """Ordering struct for "latest": ts, then dbl_v (null smallest, NaN largest), then long_v.

    Spark orders structs field by field with nulls first and NaN above every
    number, which is exactly that ranking.
    """
    return F.struct(F.col(f"{prefix}ts").alias("ts"), F.col(f"{prefix}dbl_v").alias("dbl_v"),
                    F.col(f"{prefix}long_v").alias("long_v"))


def latest_values(df: DataFrame) -> DataFrame:
    """Per (entity, key): the highest-ranked row's ts, dbl_v and long_v."""
    best = df.groupBy("entity_id", "key").agg(F.max(latest_rank()).alias("r"))
    return best.select("entity_id", "key", "r.ts", "r.dbl_v", "r.long_v")


def active_devices(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: estimated distinct devices (HyperLogLog++) and exact rows."""
    return (df.where(F.col("ts") >= MIN_VALID_TS)
            .select(utc_date_of_millis("ts").alias("day"), "entity_id")
            .groupBy("day")
            .agg(F.approx_count_distinct("entity_id", rsd).cast("long").alias("devices"),
                 F.count(F.lit(1)).alias("rows")))


def daily_value_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (entity, key, UTC day): value count and approximate p50 and p95.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial
    aggregation works even for the busiest device; rank error is 1/accuracy.
    """
    v = nan_to_null("dbl_v")
    q = (df.select("entity_id", "key", utc_date_of_millis("ts").alias("day"), v.alias("v"))
         .where(F.col("v").isNotNull())
         .groupBy("entity_id", "key", "day")
         .agg(F.count(F.lit(1)).alias("n_values"),
              F.percentile_approx("v", [0.5, 0.95], accuracy).alias("q")))
    return q.select("entity_id", "key", "day", "n_values",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def mended(df: DataFrame) -> DataFrame:
    """Telemetry with its known faults put right: entity_id, metric, time (ms) and value.

    Metric names lose capitals and surrounding white space, times written in seconds become
    milliseconds, and the value is the real number, else the whole one.  Rows without a
    value are left out.
    """
    metric = F.trim(F.lower("key"), F.lit(" \t\n\r\x0b\f"))
    time = F.when(F.col("ts") < MIN_VALID_TS, F.col("ts") * 1000).otherwise(F.col("ts"))
    value = F.coalesce(nan_to_null("dbl_v"), F.col("long_v").cast("double"))
    return df.select("entity_id", metric.alias("metric"), time.alias("time"), value.alias("value")).where(
        F.col("value").isNotNull())
