"""Physical plan checks: lookups are broadcast, filters and column pruning reach
the parquet scan, and the core jobs run without Python UDFs."""

from __future__ import annotations

import pytest

from signalyard.plans import calls, transit

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_code_join_is_broadcast(spark, small):
    plan = _plan(calls.hourly_call_stats(spark, small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_topic_filter_and_pruning_reach_scan(spark, small):
    plan = _plan(calls.hourly_call_counts(spark, small))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,dispatch.service-calls.v1)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "timestamp" not in scan.split("ReadSchema:")[1]


def test_turnstile_scan_reads_needed_columns(spark, small):
    plan = _plan(transit.turnstile_count(spark, small))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0].split("ReadSchema:")[1]
    assert "num_entries" not in schema and "station_name" not in schema


@pytest.mark.parametrize("name", ["hourly_outcome_counts", "call_records",
                                  "call_feed_quarantine"])
def test_call_jobs_have_no_python(spark, small, name):
    plan = _plan(getattr(calls, name)(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["status_board", "platform_occupancy", "previous_stop",
                                  "train_headways", "turnstile_vs_expected", "stops_in_order"])
def test_transit_jobs_have_no_python(spark, small, name):
    plan = _plan(getattr(transit, name)(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_counts_aggregate_before_shuffle(spark, small):
    plan = _plan(transit.turnstile_count(spark, small))
    assert plan.count("HashAggregate") >= 2


def test_topic_pattern_prefix_reaches_scan(spark, small):
    plan = _plan(calls.topic_pattern_source(spark, small))
    assert "StringStartsWith(topic,transit.metro.station.arrivals.)" in plan


def test_literal_prefix_is_conservative():
    from signalyard.sources.topics import literal_prefix
    assert literal_prefix(r"^transit\.metro\.station\.arrivals\..*") == \
        "transit.metro.station.arrivals."
    assert literal_prefix(r"^ab?c") == "a"
    assert literal_prefix(r"^\d+x") == ""
    assert literal_prefix("(a|b)c") == ""
