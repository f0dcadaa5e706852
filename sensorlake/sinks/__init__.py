"""Writers: JSON lines, Parquet tables and snapshots, quarantine tables, HTTP delivery."""

from sensorlake.sinks.files import (
    append_by_name,
    read_snapshot,
    write_jsonl,
    write_snapshot,
    write_table,
)
from sensorlake.sinks.delivery import DryRunTransport, HttpTransport, deliver, post_bodies

__all__ = ["DryRunTransport", "HttpTransport", "append_by_name", "deliver", "post_bodies",
           "read_snapshot", "write_jsonl", "write_snapshot", "write_table"]
