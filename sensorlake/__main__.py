"""Command line: run one job and write its result.

    spark-submit --py-files sensorlake.zip -m sensorlake JOB --tables DIR \\
        [--param name=value ...] [--output PATH] [--format parquet|json|csv] [--show N]

``--tables`` is the folder holding one ``<table>.parquet`` per input table.  A table that
lies elsewhere is given by ``--source TABLE=JSON``, the format, path and options of its
Spark source: ``--source 'sensor_feed={"format": "kafka", "subscribe": "sensors", ...}'``.
Parameters are passed to the job by name; values are read as JSON when they
parse (numbers, lists, booleans), else as text.  Without ``--output`` the first
rows are shown.  ``python -m sensorlake --list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from sensorlake.context import table_source
from sensorlake.plans import (
    annoyance_jobs, fleet_jobs, import_jobs, level_jobs, sensor_jobs, stream_jobs, telemetry_jobs, weather_jobs, weather_report,
)
from sensorlake.schemas import TABLES

_MODULES = [telemetry_jobs, level_jobs, annoyance_jobs, fleet_jobs, import_jobs, weather_report, sensor_jobs, stream_jobs, weather_jobs]


def jobs() -> dict:
    """Every public job taking ``(spark, tables_dir, ...)``."""
    out = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and code is not None
                    and fn.__module__ == module.__name__
                    and code.co_varnames[:2] == ("spark", "tables_dir")
                    and fn.__annotations__.get("return") == "DataFrame"):
                out[name] = fn
    return out


def _value(text: str):
    try:
        value = json.loads(text)
    except ValueError:
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return text
    return value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sensorlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables")
    parser.add_argument("--source", action="append", default=[], metavar="TABLE=JSON")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not (args.tables or args.source):
        parser.error("a known job and --tables or --source are required (see --list)")
    tables = args.tables
    if args.source:
        tables = {name: table_source(args.tables, name) for name in TABLES} if args.tables else {}
        for name, _, source in (s.partition("=") for s in args.source):
            tables[name] = json.loads(source)
    params = dict(p.split("=", 1) for p in args.param)
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"sensorlake-{args.job}").getOrCreate()
    result = registry[args.job](spark, tables, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
