"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from sensorlake.functions.json_text import is_json_object
from sensorlake.functions.numbers import finite_or_null, is_decimal_text, nan_to_null, percent_label
from sensorlake.functions.patterns import (
    full_iso_time,
    month_prefix_regex,
    starts_with_date,
    time_in_month,
)
from sensorlake.functions.telemetry_json import envelope_body, level_values
from sensorlake.functions.time import (
    epoch_seconds_to_timestamp,
    format_epoch_seconds,
    range_label,
    to_epoch,
    utc_date_of_millis,
    utc_date_of_seconds,
    utc_wall_time,
)

__all__ = [
    "envelope_body", "epoch_seconds_to_timestamp", "finite_or_null", "format_epoch_seconds",
    "is_json_object",
    "full_iso_time", "is_decimal_text", "level_values", "month_prefix_regex",
    "nan_to_null", "percent_label", "range_label", "starts_with_date", "to_epoch",
    "time_in_month", "utc_date_of_millis", "utc_date_of_seconds", "utc_wall_time",
]
