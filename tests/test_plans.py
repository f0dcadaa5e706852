"""Physical plans: filters reach the Parquet scan, columns are pruned, and no
Python runs outside the two steps that need it."""

from __future__ import annotations

from sensorlake.operators import telemetry
from sensorlake.plans import level_jobs, sensor_jobs, telemetry_jobs, weather_report
from sensorlake.sources import read_tables_dir
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_filters_are_pushed_to_the_scan(spark):
    plan = _plan(telemetry_jobs.metric_series(spark, tables_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(key), EqualTo(key,windspeedms)]" in plan
    assert "ReadSchema: struct<key:string,ts:bigint,dbl_v:double>" in plan


def test_time_range_pushes_both_bounds(spark):
    plan = _plan(telemetry_jobs.telemetry_time_range(spark, tables_dir("sf0.01")))
    assert "GreaterThan(ts,1497052800000)" in plan and "LessThan(ts,1497657600000)" in plan


def test_hourly_jobs_use_no_python_and_no_cartesian_product(spark):
    for df in [level_jobs.hourly_level_matrix(spark, tables_dir("sf0.01")),
               level_jobs.events_to_hours(spark, tables_dir("sf0.01")),
               sensor_jobs.sensor_pair_deltas(spark, tables_dir("sf0.01")),
               weather_report.daily_weather_report(spark, tables_dir("sf0.01"))]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_aggregations_combine_before_the_shuffle(spark):
    telemetry_table = read_tables_dir(spark, tables_dir("sf0.01"), "telemetry")
    plan = _plan(telemetry.daily_rollup(telemetry_table))
    assert "partial_" in plan or plan.count("HashAggregate") >= 2


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(),
                                                             "formatted")


def test_level_scan_gets_endpoint_and_hour_bounds(spark):
    plan = _formatted(level_jobs.hourly_level_matrix(spark, tables_dir("sf0.01")))
    scans = plan.split("Scan parquet")
    level_scan = [part for part in scans if "level_logs.parquet" in part][0]
    pushed = [line for line in level_scan.splitlines() if line.startswith("PushedFilters")][0]
    assert "EqualTo(endpoint_keyhash," in pushed
    assert "GreaterThan(timestamp," in pushed and "LessThan(timestamp," in pushed
