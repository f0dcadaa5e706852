"""Indoor sensor messages from a message-queue topic, compared against baseline sensors.

Messages are JSON text.  Keys may be spelled ``temp`` or ``Temp`` (likewise
humidity and pressure), numbers may be quoted, and some messages are empty or
broken.  Decoding is a single ``from_json`` into text fields followed by
strict numeric checks, so bad messages are set aside instead of failing a
batch.  Arrival order is ``(msg_partition, msg_offset)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.context import checked_broadcast
from sensorlake.functions import is_decimal_text, is_json_object
from sensorlake.operators.frames import first_by_place, packed_order, with_columns_once

POSITION = ["msg_partition", "msg_offset"]
MEASURES = ["temp", "humidity", "pressure"]
# Device clocks run at UTC+3.
DEVICE_UTC_OFFSET = "+0300"
# Live batches are 30 s; replays group arrival time into hours instead.
REPLAY_BATCH_SECONDS = 3600
# Fixed device table; broadcast only while it stays this small.
MAX_DEVICES = 100_000


def _field_ok(c: Column) -> Column:
    return c.isNull() | is_decimal_text(c)


def decode_messages(feed: DataFrame, value_col: str = "msg_value",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message with ``good`` and typed ``serial, date, temp, humidity, pressure``.

    A message is good when it is a JSON object whose temp/humidity/pressure
    values (either spelling), where present and not null, are numbers or text
    holding a decimal number.  ``temp`` is taken from ``temp``, else ``Temp``.
    Bad messages keep their position but have null decoded columns.
    ``keep`` names input columns carried along unchanged.
    """
    raw = F.col(value_col)
    parsed = F.from_json(raw, schemas.SENSOR_MESSAGE_TEXT).cast(schemas.SENSOR_MESSAGE_RENAMED)
    carried = [*POSITION, "msg_time", *keep] + ([] if value_col in keep else [value_col])
    df = with_columns_once(feed.select(*carried),
                           {"_object": is_json_object(raw), "m": parsed})
    spelled = [f"m.{name}_{case}" for name in MEASURES for case in ("lc", "uc")]
    good = F.col("_object")
    for c in spelled:
        good = good & _field_ok(F.col(c))

    def typed(name: str) -> Column:
        v = F.coalesce(F.col(f"m.{name}_lc"), F.col(f"m.{name}_uc")).cast("double")
        return F.when(F.col("good"), v).alias(name)

    return (df.withColumn("good", good)
            .select(*POSITION, "msg_time", "good", *keep,
                    F.when(F.col("good"), F.col("m.serial")).alias("serial"),
                    F.when(F.col("good"), F.col("m.date")).alias("date"),
                    *[typed(m) for m in MEASURES]))


def good_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("good"))


def malformed_messages(feed: DataFrame) -> DataFrame:
    """Messages that do not decode, with their position and text unchanged."""
    return (decode_messages(feed, keep=("msg_value",)).where(~F.col("good"))
            .select(*POSITION, "msg_time", "msg_value"))


def split_malformed(decoded_with_value: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good decoded rows, bad raw rows)`` of messages decoded with ``keep=("msg_value",)``.

    Persist the input when both sides are consumed, so it is decoded once.
    """
    good = decoded_with_value.where(F.col("good")).drop("msg_value")
    bad = decoded_with_value.where(~F.col("good")).select(*POSITION, "msg_time", "msg_value")
    return good, bad


def device_dimension(devices: DataFrame) -> DataFrame:
    """``serial, label, role`` of the device table, marked for broadcast after a size check."""
    return checked_broadcast(devices.select("serial", "label", "role"), MAX_DEVICES)


def label_devices(good: DataFrame, devices: DataFrame, checked: bool = False) -> DataFrame:
    """Known sensors' messages with their ``label`` and ``role``; unknown serials dropped.

    The device table is a fixed dimension; it is broadcast after a size check
    (pass ``checked=True`` with the result of ``device_dimension`` to reuse one).
    """
    dims = devices if checked else device_dimension(devices)
    return good.join(dims, "serial", "inner")


def unknown_serials(good: DataFrame, devices: DataFrame) -> DataFrame:
    """Per serial missing from the device table: messages and first and last arrival."""
    dims = checked_broadcast(devices.select("serial"), MAX_DEVICES)
    return (good.where(F.col("serial").isNotNull()).join(dims, "serial", "left_anti")
            .groupBy("serial").agg(F.count(F.lit(1)).alias("messages"),
                                   F.min("msg_time").alias("first_time"),
                                   F.max("msg_time").alias("last_time")))


def arrival_batch(seconds: int = REPLAY_BATCH_SECONDS) -> Column:
    """Batch number of a message from its arrival time."""
    return F.floor(F.unix_micros("msg_time") / F.lit(seconds * 1_000_000)).cast("long")


def first_readings(msgs: DataFrame, keys: list[str], batch: Column | None = None) -> DataFrame:
    """Per (batch, keys): the message with the smallest (partition, offset), nulls kept.

    ``first_by_place`` reduces each task's rows map-side before the shuffle,
    so a busy sensor never lands whole on one task.
    """
    batch = arrival_batch() if batch is None else batch
    rows = msgs.select(batch.alias("batch"), *keys, *POSITION, *MEASURES)
    return first_by_place(rows, ["batch", *keys], packed_order(*map(F.col, POSITION)))


def pair_deltas(firsts: DataFrame, devices: DataFrame,
                require_all_baselines: bool = False) -> DataFrame:
    """Per batch: each baseline's first reading minus each compared sensor's.

    ``firsts`` holds one labelled row per (batch, serial).  A pair needs both
    sensors in the batch; with ``require_all_baselines`` a batch gives rows only
    when every baseline of the device table reported in it.

    The input is read once: a window per batch gathers that batch's baseline
    readings (at most the device table's baselines) next to every compared
    sensor's row, which then expands into one row per baseline.
    """
    reading = F.struct(F.col("label").alias("label"),
                       *[F.col(m).alias(m) for m in MEASURES])
    bases = F.collect_list(F.when(F.col("role") == "baseline", reading)) \
        .over(Window.partitionBy("batch"))
    rows = firsts.withColumn("bases", bases).where(F.col("role") == "compared")
    if require_all_baselines:
        need = (devices.where(F.col("role") == "baseline").agg(
            F.count_distinct("serial").alias("n")).scalar())
        rows = rows.where(F.size("bases") == need)
    pairs = rows.select("batch", F.col("label").alias("compared"), *MEASURES,
                        F.explode("bases").alias("b"))
    return pairs.select("batch", F.col("b.label").alias("baseline"), "compared",
                        *[(F.col(f"b.{m}") - F.col(m)).alias(f"{m}_delta") for m in MEASURES])


def delta_payloads(deltas: DataFrame) -> DataFrame:
    """Flat JSON per pair: ``{"<B>Temp - <C>":..,"<B>Humidity - <C>":..,"<B>Pressure - <C>":..}``.

    Deltas are rounded to 10 decimals; a missing delta is written as null.
    """
    parts = []
    for m, name in zip(MEASURES, ["Temp", "Humidity", "Pressure"]):
        parts += [F.concat(F.col("baseline"), F.lit(f"{name} - "), F.col("compared")),
                  F.round(F.col(f"{m}_delta"), 10)]
    return deltas.select("batch", "baseline", "compared",
                         F.to_json(F.create_map(*parts)).alias("body"))


def device_time_seconds(date_text: Column, offset: str = DEVICE_UTC_OFFSET) -> Column:
    """Epoch seconds of a ``yyyy-MM-dd HH:mm:ss`` device clock text; null if not of that form."""
    form = date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    ts = F.try_to_timestamp(F.concat(date_text, F.lit(" " + offset)),
                            F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(form, F.unix_seconds(ts))


def late_messages(good: DataFrame, max_lag_seconds: int = 60) -> DataFrame:
    """Messages received more than ``max_lag_seconds`` after their device time."""
    lag = (F.floor(F.unix_micros("msg_time") / F.lit(1_000_000))
           - device_time_seconds(F.col("date"))).cast("long")
    timed = with_columns_once(good.select(*POSITION, "serial", "msg_time", "date"),
                              {"lag_seconds": lag})
    return (timed.where(F.col("lag_seconds") > max_lag_seconds)
            .select(*POSITION, "serial", "msg_time", "lag_seconds"))


def hourly_device_means(good: DataFrame) -> DataFrame:
    """Per serial and UTC hour of arrival: messages and mean temp, humidity, pressure."""
    hour = F.timestamp_seconds(arrival_batch(3600) * 3600)
    return (good.where(F.col("serial").isNotNull())
            .groupBy("serial", hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 *[F.avg(m).alias(m) for m in MEASURES]))


def window_means(good: DataFrame, width_seconds: int = 600) -> DataFrame:
    """Per serial and device-clock window: messages and mean readings."""
    timed = with_columns_once(good.where(F.col("serial").isNotNull()),
                              {"_t": device_time_seconds(F.col("date"))})
    start = F.timestamp_seconds(F.floor(F.col("_t") / F.lit(width_seconds)) * F.lit(width_seconds))
    return (timed.where(F.col("_t").isNotNull()).groupBy("serial", start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("messages"), *[F.avg(m).alias(m) for m in MEASURES]))


def arrival_spans(decoded: DataFrame, devices: DataFrame, seconds: int) -> DataFrame:
    """First and last arrival per known sensor and stretch of ``seconds``.

    Messages that are malformed or from unknown serials are kept together under a null
    serial: they tell how far the topic has come.
    """
    known = devices.select(F.col("serial").alias("known"), "label")
    span = F.expr(f"unix_micros(msg_time) div {seconds * 1_000_000}")
    return (decoded.join(known, F.col("serial") == F.col("known"), "left")
            .groupBy(F.col("known").alias("serial"), "label", span.alias("span"))
            .agg(F.min("msg_time").alias("first_time"), F.max("msg_time").alias("last_time")))


def silences(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Every stretch of more than ``gap_seconds`` without a message of a known sensor.

    A sensor has one row per stretch of time in ``spans``, however much it sends.  A
    silence that lasts until the topic's last message is open: it has no end.
    """
    end = spans.agg(F.max("last_time")).scalar()
    following = F.lead("first_time").over(Window.partitionBy("serial").orderBy("span"))
    pauses = spans.where(F.col("serial").isNotNull()).select(
        "serial", "label", F.col("last_time").alias("silent_from"), following.alias("silent_until"))
    length = F.unix_micros(F.coalesce("silent_until", end)) - F.unix_micros("silent_from")
    return pauses.where(length > gap_seconds * 1_000_000).select(
        "*", F.floor(length / 1_000_000).cast("long").alias("seconds"))


def daily_delta_summary(deltas: DataFrame) -> DataFrame:
    """Per UTC day of the hour batch and pair: batches and mean deltas."""
    day = F.date_from_unix_date(F.floor(F.col("batch") * REPLAY_BATCH_SECONDS / 86400)
                                .cast("int"))
    return (deltas.groupBy(day.alias("day"), "baseline", "compared")
            .agg(F.count(F.lit(1)).alias("batches"),
                 *[F.avg(f"{m}_delta").alias(f"{m}_delta") for m in MEASURES]))
