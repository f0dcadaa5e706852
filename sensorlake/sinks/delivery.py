"""Posting telemetry bodies to an HTTP endpoint from the executors.

Bodies are posted inside ``mapInPandas``: each task opens its own connection
state, posts its partition's bodies with a timeout and a bounded number of
retries, and emits one status row per body.  The statuses are written once and
read back, so later actions never repeat the posts.  Delivery is at-least-once:
a task that is retried after an executor loss posts its bodies again.
"""

from __future__ import annotations

import http.client
import time
import urllib.parse
from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors run this module's functions; ship them by value so a worker
# needs only PySpark installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATUS_SCHEMA = "delivery_id string, body string, status string, http_status int, " \
                "attempts int, error string"


class HttpTransport:
    """POSTs JSON to ``url`` over one keep-alive connection per task.

    A 2xx answer is success; 408, 429, 5xx and connection errors are retried
    (after an error the connection is reopened).  The connection is never
    pickled: each task that receives the transport opens its own.
    """

    retry_codes = {408, 429, 500, 502, 503, 504}

    def __init__(self, url: str, timeout: float = 10.0, headers: dict | None = None):
        parts = urllib.parse.urlsplit(url)
        self.url = url
        self.https = parts.scheme == "https"
        self.host = parts.hostname
        self.port = parts.port
        self.path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
        self.timeout = timeout
        self.headers = {"Content-Type": "application/json", **(headers or {})}
        self._conn = None

    def __getstate__(self):
        state = dict(self.__dict__)
        state["_conn"] = None
        return state

    def _connection(self):
        if self._conn is None:
            cls = http.client.HTTPSConnection if self.https else http.client.HTTPConnection
            self._conn = cls(self.host, self.port, timeout=self.timeout)
        return self._conn

    def close(self) -> None:
        if self._conn is not None:
            self._conn.close()
            self._conn = None

    def send(self, body: str) -> tuple[int | None, str | None, bool]:
        """``(http status, error, retryable)`` of one POST."""
        try:
            conn = self._connection()
            conn.request("POST", self.path, body=body.encode("utf-8"), headers=self.headers)
            resp = conn.getresponse()
            resp.read()
        except (OSError, http.client.HTTPException) as exc:
            self.close()
            return None, str(exc), True
        if 200 <= resp.status < 300:
            return resp.status, None, False
        return resp.status, str(resp.reason), resp.status in self.retry_codes


class DryRunTransport:
    """Sends nothing; checks each body is JSON and reports it as ``dry_run``."""

    def send(self, body: str) -> tuple[int | None, str | None, bool]:
        import json
        try:
            json.loads(body)
        except ValueError as exc:
            return None, f"invalid JSON: {exc}", False
        return None, None, False


def _post_partition(transport, max_attempts: int, backoff_seconds: float):
    dry = isinstance(transport, DryRunTransport)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        try:
            yield from _post_batches(batches)
        finally:
            close = getattr(transport, "close", None)
            if close is not None:
                close()

    def _post_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for delivery_id, body in zip(batch["delivery_id"], batch["body"]):
                attempts, code, error = 0, None, None
                while attempts < max_attempts:
                    attempts += 1
                    code, error, retry = transport.send(body)
                    if not retry or attempts == max_attempts:
                        break
                    time.sleep(backoff_seconds * (2 ** (attempts - 1)))
                if dry and error is None:
                    status = "dry_run"
                elif error is None and code is not None and 200 <= code < 300:
                    status = "delivered"
                else:
                    status = "failed"
                out.append((delivery_id, body, status, code, attempts, error))
            frame = pd.DataFrame(out, columns=["delivery_id", "body", "status", "http_status",
                                               "attempts", "error"])
            frame["http_status"] = frame["http_status"].astype("Int32")
            frame["attempts"] = frame["attempts"].astype("int32")
            yield frame
    return run


def post_bodies(df: DataFrame, body_col: str, id_cols: list[str], transport,
                max_attempts: int = 3, backoff_seconds: float = 0.5) -> DataFrame:
    """Lazy plan posting one body per row; ``delivery_id`` joins the id columns with ``|``."""
    ids = F.concat_ws("|", *[F.col(c).cast("string") for c in id_cols])
    src = df.select(ids.alias("delivery_id"), F.col(body_col).alias("body"))
    return src.mapInPandas(_post_partition(transport, max_attempts, backoff_seconds),
                           STATUS_SCHEMA)


def deliver(df: DataFrame, body_col: str, id_cols: list[str], transport, status_path: str,
            max_attempts: int = 3, backoff_seconds: float = 0.5) -> DataFrame:
    """Post every body once and return the stored status table (one row per body)."""
    statuses = post_bodies(df, body_col, id_cols, transport, max_attempts, backoff_seconds)
    statuses.write.mode("overwrite").parquet(status_path)
    return df.sparkSession.read.parquet(status_path)
