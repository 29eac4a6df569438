"""Physical-plan checks: no Python in any plan, and the expected shuffles."""

from __future__ import annotations

import pytest

from cyclepulse import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH = [
    "clean_trips", "invalid_rows", "duration_by_weekday", "distance_by_bike", "segment_charts",
    "route_usage", "one_way_report", "station_departures", "csv_folder_scan", "folder_file_audit",
    "duplicate_rows", "conflicting_ride_ids", "table_overview", "column_summary",
    "member_one_way_report", "route_duration_stats",
]


@pytest.mark.parametrize("name", BATCH)
def test_no_python_in_plan(spark, tiny, name):
    plan = _plan(getattr(jobs, name)(spark, tiny))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan, name


def test_cleaning_does_not_shuffle(spark, tiny):
    assert "Exchange" not in _plan(jobs.clean_trips(spark, tiny))


def test_route_usage_shuffles_once_on_the_route(spark, tiny):
    plan = _plan(jobs.route_usage(spark, tiny))
    assert plan.count("Exchange hashpartitioning") == 1


def test_conflicting_ids_never_shuffle_raw_rows_by_id(spark, tiny):
    plan = _plan(jobs.conflicting_ride_ids(spark, tiny))
    assert "RepartitionByExpression" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_scan_prunes_columns(spark, tiny):
    df = jobs.duration_by_rider(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "start_lat" not in plan and "ride_id" not in plan


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name", ["duration_by_rider", "distance_by_bike", "duration_quantiles", "route_duration_stats"]
)
def test_statistics_scan_trips_once(spark, tiny, name):
    plan = _final_plan(getattr(jobs, name)(spark, tiny))
    assert plan.count("Scan parquet") == 1, name


def test_column_summary_scans_once(spark, tiny):
    plan = _final_plan(jobs.column_summary(spark, tiny))
    assert plan.count("Scan parquet") == 1
