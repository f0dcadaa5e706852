"""Level events (0 = fine to 3 = very annoyed) lined up with outdoor temperature.

Events are bucketed into the temperature record's hours by arithmetic, counted
per hour (map-side combine, so the busiest endpoint costs nothing extra), and
only then joined with the hourly means, whose size is the number of hours in
the record and is known before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.context import broadcast_if_at_most
from sensorlake.functions import envelope_body, level_values, percent_label
from sensorlake.operators.buckets import HourGrid
from sensorlake.operators.frames import complete_cases, mask_not_below

LEVELS = (0, 1, 2, 3)
LEVEL_COLUMNS = [f"level_{k}" for k in LEVELS]


def busiest_endpoint(events: DataFrame) -> str | None:
    """The endpoint with the most events, ties to the smallest key hash."""
    from sensorlake.operators.telemetry import busiest_value
    return busiest_value(events, "endpoint_keyhash")


def events_in_hours(events: DataFrame, grid: HourGrid) -> DataFrame:
    """Events lying strictly inside an hour of the grid, with that hour's index ``i``."""
    return (events.where(grid.bounds(F.col("timestamp")))
            .withColumn("i", grid.index(F.col("timestamp")))
            .where(F.col("i").isNotNull()))


def with_hour_means(df: DataFrame, hourly: DataFrame, grid: HourGrid,
                    how: str = "inner") -> DataFrame:
    """Attach ``tmp`` of hour ``i``; the hourly table has ``grid.size`` rows."""
    small = broadcast_if_at_most(hourly.select("i", "tmp"), grid.size)
    return df.join(small, "i", how)


def _level_count(k: int) -> Column:
    """Events at level ``k``; a zero count is null (sum of nothing)."""
    return F.sum(F.when(F.col("level") == k, F.lit(1))).cast("long").alias(f"level_{k}")


def hour_level_counts(aligned: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per hour (and keys): ``total`` events of any level and ``level_0..3`` (zero as null)."""
    return aligned.groupBy(*keys, "i").agg(
        F.count(F.lit(1)).alias("total"), *[_level_count(k) for k in LEVELS])


def level_matrix(aligned: DataFrame, hourly: DataFrame, grid: HourGrid,
                 keys: tuple[str, ...] = (), keep_total: bool = False) -> DataFrame:
    """One row per hour with events: ``hour_start, tmp, level_0..3``.

    Hours without events give no row; an hour with events but no readings has
    a null ``tmp``.
    """
    counts = with_hour_means(hour_level_counts(aligned, keys), hourly, grid, "left")
    cols = [*keys, "i", grid.start(F.col("i")).alias("hour_start"), "tmp", *LEVEL_COLUMNS]
    if keep_total:
        cols.append("total")
    return counts.select(*cols)


def hourly_level_rows(aligned: DataFrame, grid: HourGrid) -> DataFrame:
    """Events per hour and level value, every level value (null and odd ones) kept."""
    return (aligned.groupBy("i", "level").agg(F.count(F.lit(1)).alias("events"))
            .select("i", grid.start(F.col("i")).alias("hour_start"), "level", "events"))


def _unpivot_levels(df: DataFrame, value_name: str, keep: list[str]) -> DataFrame:
    pairs = ", ".join(f"{k}, level_{k}" for k in LEVELS)
    return df.select(*keep, F.expr(f"stack({len(LEVELS)}, {pairs}) as (level, {value_name})"))


def level_shares(aligned: DataFrame, grid: HourGrid) -> DataFrame:
    """Per hour and level 0..3 with events: total, events, share and its percent label.

    The total counts every event of the hour, null and odd levels included, so
    the four shares may sum to less than one.
    """
    counts = hour_level_counts(aligned)
    long = _unpivot_levels(counts, "events", ["i", "total"]).where(F.col("events").isNotNull())
    share = F.col("events") / F.col("total")
    return long.select("i", grid.start(F.col("i")).alias("hour_start"),
                       F.col("level").cast("int").alias("level"), "total", "events",
                       share.alias("share"), percent_label(share).alias("share_label"))


def envelopes(matrix: DataFrame, grid: HourGrid) -> DataFrame:
    """One telemetry body per hour row: ``{"ts":ms,"values":{"type0":..,..}}``.

    Absent levels are left out of ``values``; an hour whose events all have
    other levels gives ``"values":{}``.
    """
    ts = grid.start_millis(F.col("i"))
    values = level_values({f"type{k}": F.col(f"level_{k}") for k in LEVELS})
    return matrix.select(ts.alias("ts"), envelope_body(ts, values).alias("body"))


def complete_hours(matrix: DataFrame) -> DataFrame:
    """Hours with a temperature and all four level counts."""
    return complete_cases(matrix, ["tmp", *LEVEL_COLUMNS])


def mask_at_least(matrix: DataFrame, limit: float = 25) -> DataFrame:
    """Each of tmp and level_0..3 kept when below ``limit``, else null; rows kept."""
    return mask_not_below(matrix, ["tmp", *LEVEL_COLUMNS], limit)


def scatter_points(matrix: DataFrame, limit: float = 25) -> DataFrame:
    """Chart points ``(hour_start, tmp, level, events)``: complete hours, then masked."""
    masked = mask_at_least(complete_hours(matrix), limit)
    long = _unpivot_levels(masked, "events", ["hour_start", "tmp"])
    return long.where(F.col("tmp").isNotNull() & F.col("events").isNotNull()).select(
        "hour_start", "tmp", F.col("level").cast("int").alias("level"), "events")


def _pearson(x: Column, y: Column) -> Column:
    """Pearson r, null for fewer than two rows or a constant variable."""
    ok = (F.count(F.lit(1)) >= 2) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(ok, F.covar_pop(x, y) / (F.stddev_pop(x) * F.stddev_pop(y)))


def level_temperature_correlation(complete: DataFrame) -> DataFrame:
    """Per level 0..3: hours used and Pearson r between tmp and that level's count."""
    agg = complete.agg(F.count(F.lit(1)).alias("hours"),
                       *[_pearson(F.col("tmp"), F.col(f"level_{k}").cast("double"))
                         .alias(f"level_{k}") for k in LEVELS])
    return _unpivot_levels(agg, "pearson_r", ["hours"]).select(
        F.col("level").cast("int").alias("level"), "hours", "pearson_r")


def level_share_trend(matrix_with_total: DataFrame) -> DataFrame:
    """Per level 0..3: least-squares line of the hour's level share against tmp."""
    hours = matrix_with_total.where(F.col("tmp").isNotNull())
    x = F.col("tmp")
    aggs = [F.count(F.lit(1)).alias("hours")]
    for k in LEVELS:
        y = F.coalesce(F.col(f"level_{k}"), F.lit(0)) / F.col("total")
        fit = (F.count(F.lit(1)) >= 2) & (F.min(x) < F.max(x))
        slope = F.covar_pop(x, y) / F.var_pop(x)
        aggs.append(F.when(fit, slope).alias(f"s{k}"))
        aggs.append(F.when(fit, F.avg(y) - slope * F.avg(x)).alias(f"c{k}"))
    agg = hours.agg(*aggs)
    rows = ", ".join(f"{k}, s{k}, c{k}" for k in LEVELS)
    return agg.select(F.expr(f"stack({len(LEVELS)}, {rows}) as (level, slope, intercept)"),
                      "hours").select(F.col("level").cast("int").alias("level"), "hours",
                                      "slope", "intercept")


def level_tallies(events: DataFrame, levels=(3, 2, 1, 0)) -> DataFrame:
    """Events at each level over everything; a level never seen gives 0."""
    agg = events.agg(*[F.count_if(F.col("level") == k).alias(f"l{k}") for k in levels])
    pairs = ", ".join(f"{k}, l{k}" for k in levels)
    return agg.select(F.expr(f"stack({len(levels)}, {pairs}) as (level, events)")).select(
        F.col("level").cast("int").alias("level"), F.col("events").cast("long"))


def daily_tallies(events: DataFrame) -> DataFrame:
    """Per stored date and endpoint: all events and the count at each level 0..3 (0 if none)."""
    return (events.where(F.col("date").isNotNull())
            .groupBy("date", "endpoint_keyhash")
            .agg(F.count(F.lit(1)).alias("events"),
                 *[F.count_if(F.col("level") == k).cast("long").alias(f"level_{k}")
                   for k in LEVELS]))


def on_date(events: DataFrame, day) -> DataFrame:
    """Events whose stored ``date`` equals ``day`` (today's date in production)."""
    d = F.current_date() if day is None else F.lit(day).cast("date")
    return events.where(F.col("date") == d)
