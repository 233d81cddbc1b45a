"""Journeys, stops and service on the network, the trains' streams and the audit of feeds."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from signalyard.operators import calls as ops
from signalyard.operators import feeds, network, weather
from signalyard.plans import calls, network as plans
from signalyard.schemas import MESSAGE_ID
from signalyard.session import fresh_dir
from signalyard.sources.topics import CALL_TOPIC, publish_records, record_stream
from signalyard.streaming import trains
from signalyard.streaming.runner import ChangelogSink, run_available
from tests.conftest import assert_same_rows, spark_rows

ARRIVAL = ("topic string, partition int, offset long, key_timestamp long, line string, train_id string, station_id int, "
           "direction string, prev_station_id long")
JOBS = ["skipped_stops", "service_periods", "stuck_trains", "running_times_by_weather", "arrival_forecast", "feed_completeness"]


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_equals_reference_sql(spark, request, job, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(getattr(plans, job)(spark, folder), getattr(plans, f"{job.upper()}_SQL"), folder)


@pytest.mark.parametrize("seed", [1, 2])
def test_journeys_equal_a_plain_search(spark, seed):
    source = random.Random(seed)
    stations = {(line, s) for line in ("red", "blue", "green") for s in source.sample(range(9), 5)}
    sections = [(line, a, source.choice("ab"), b, source.randint(0, 9) * 100) for line, a in stations for b in range(9) if source.random() < 0.35]
    known = spark.createDataFrame(sorted(stations), "line string, station_id int")
    table = spark.createDataFrame(sections, "line string, from_station_id int, from_direction string, to_station_id int, median_ms long")
    rides = {}
    for line, a, _, b, ms in sections:
        if (line, b) in stations and a != b:
            rides[(line, a), (line, b)] = min((ms, 0), rides.get(((line, a), (line, b)), (ms, 0)))
    best = dict(rides)
    best.update({(x, y): (250, 1) for x in stations for y in stations if x[1] == y[1] and x[0] != y[0]})
    for via in stations:
        for x in stations:
            for y in stations:
                if (x, via) in best and (via, y) in best and x != y:
                    total = tuple(map(sum, zip(best[x, via], best[via, y])))
                    best[x, y] = min(total, best.get((x, y), total))
    expected = {}
    for (x, y), cost in best.items():
        if x[1] != y[1]:
            expected[x[1], y[1]] = min(cost, expected.get((x[1], y[1]), cost))
    found = network.quickest_journeys(table, known, 250).collect()
    assert {(r.from_station_id, r.to_station_id): (r.travel_ms, r.changes) for r in found} == expected
    for r in found:
        steps = list(zip(r.route[:-1], r.route[1:]))
        assert (r.route[0], r.route[-1]) == (r.from_station_id, r.to_station_id) and all(a != b for a, b in steps)
        quickest = [min(ms for (x, y), (ms, _) in rides.items() if (x[1], y[1]) == step) for step in steps]
        assert sum(quickest) + 250 * r.changes <= r.travel_ms


def test_skipped_and_repeated_stops(spark):
    stations = spark.createDataFrame([("red", i, i, i) for i in range(1, 6)], "line string, station_id int, order int, stop_id int")
    runs = {"there": [(1, "b"), (2, "b"), (5, "b"), (5, "b"), (5, "a"), (3, "a")], "elsewhere": [(1, "b"), (99, "b"), (3, "b")]}
    rows = [("t", i, j, j, "red", train, s, d, None if j == 0 else 0) for i, (train, stops) in enumerate(runs.items()) for j, (s, d) in enumerate(stops)]
    # A new run that begins off the line is not compared with the one before.
    rows += [("t", 2, 0, 0, "red", "new", 1, "b", None), ("t", 2, 1, 1, "red", "new", 99, "b", None), ("t", 2, 2, 2, "red", "new", 4, "b", 99)]
    found = {(r.train_id, r.offset, r.station_id, r.kind) for r in network.skipped_stops(spark.createDataFrame(rows, ARRIVAL), stations).collect()}
    assert found == {("there", 2, 3, "skipped"), ("there", 2, 4, "skipped"), ("there", 3, 5, "repeated"), ("there", 5, 4, "skipped"),
                     ("elsewhere", 2, 2, "skipped")}


def _delivered(spark, name, rows, parts, run):
    """Deliver rows part by part, restarting the stream for each."""
    work = fresh_dir(spark, name)
    table = spark.createDataFrame(rows, ARRIVAL)
    for part in range(parts):
        publish_records(table.where(F.pmod(F.hash("offset"), F.lit(parts)) == part), f"{work}/arrivals", MESSAGE_ID, num_files=2)
        run(record_stream(spark, f"{work}/arrivals", table.schema, max_files_per_trigger=1), work)
    return work


def test_alerts_do_not_depend_on_delivery(spark):
    source = random.Random(8)
    rows = [("t", 0, i, 1000 * source.randint(0, 400), None if i % 7 == 0 else "red", f"RL{i % 4:03}", source.randint(1, 3), "a", None)
            for i in range(160)]

    def run(arrivals, work):
        changes = ChangelogSink(f"{work}/changes", MESSAGE_ID, compact_every=3)
        run_available(trains.stay_updates(arrivals), checkpoint=f"{work}/checkpoint", sink=changes, state_partitions=2)

    expected = set()
    clock = max(r[3] for r in rows)
    for train in {r[5] for r in rows}:
        first = None
        for r in sorted((r for r in rows if r[5] == train), key=lambda r: (r[3], r[:3])):
            if first and r[6] != first[6]:
                expected |= {(first[2], first[3], r[3])} if r[3] - first[3] > 5000 else set()
            if first is None or r[6] != first[6]:
                first = r
        expected |= {(first[2], first[3], None)} if clock - first[3] > 5000 else set()
    for parts in (1, 4):
        work = _delivered(spark, "alerts-test", rows, parts, run)
        alerts = trains.stuck_trains(spark, f"{work}/changes", 5000).collect()
        assert len(expected) > 20 and {(r.offset, r.since_ms, r.until_ms) for r in alerts} == expected and len(alerts) == len(expected)


def test_sighting_without_a_station_leaves_the_others_known(spark):
    """The train stays at station 2 over two deliveries, the first of which also has a sighting without a station."""
    sightings = [(0, 1), (1_000, None), (2_000, 2), (9_000, 2), (20_000, 3)]
    rows = [("t", 0, i, ms, "red", "RL001", station, "a", None) for i, (ms, station) in enumerate(sightings)]
    work = fresh_dir(spark, "unplaced-test")
    for part in (rows[:3], rows[3:]):
        publish_records(spark.createDataFrame(part, ARRIVAL), f"{work}/arrivals", MESSAGE_ID, num_files=1)
        updates = trains.stay_updates(record_stream(spark, f"{work}/arrivals", ARRIVAL, max_files_per_trigger=1))
        run_available(updates, checkpoint=f"{work}/checkpoint", sink=ChangelogSink(f"{work}/changes", MESSAGE_ID), state_partitions=1)
    alerts = trains.stuck_trains(spark, f"{work}/changes", 5_000).collect()
    assert [(r.offset, r.station_id, r.since_ms, r.until_ms) for r in alerts] == [(2, 2, 2_000, 20_000)]


def test_settled_sightings_leave_the_state(spark, monkeypatch):
    """A stay that began before what is kept is still named by its first sighting."""
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    monkeypatch.setattr(trains, "KEEP_MS", 10)
    state, told = State(), []
    columns = ["train_id", "key_timestamp", *MESSAGE_ID, "station_id", "line"]
    import pandas as pd
    for i, (ms, station) in enumerate([(0, 1), (5, 2), (20, 2), (40, 2), (60, 3), (61, 3)]):
        batch = pd.DataFrame([("A", ms, "t", 0, i, station, "red")], columns=columns)
        told += [row for frame in trains._watch(("A",), iter([batch]), state) for row in frame.itertuples(index=False)]
    assert len(state.get[0]) == 2 and all(r.valid for r in told)
    assert {(r.offset, r.since_ms) for r in told} == {(0, 0), (1, 5), (4, 60)}


def test_late_arrival_joins_two_periods(spark):
    rows = [("t", 0, i, ms, "red", train, 1, "a", None) for i, (ms, train) in enumerate([(0, "A"), (90, "B"), (300, "A"), (401, "C"), (195, "B")])]

    def run(arrivals, work):
        run_available(arrivals, checkpoint=f"{work}/checkpoint", sink=trains.PeriodTable(f"{work}/periods", 105), output_mode="append")

    for parts in (1, 3):
        found = network.service_periods(trains.stored_periods(spark, _delivered(spark, "periods-test", rows, parts, run) + "/periods"))
        assert [tuple(r) for r in found.collect()] == [("red", 0, 401, 5, 3, None)]
    without = network.service_periods(network.joined_periods(network.service_spans(spark.createDataFrame(rows[:4], ARRIVAL), 105), 105))
    assert sorted(tuple(r) for r in without.collect()) == [("red", 0, 90, 2, 2, 210), ("red", 300, 401, 2, 2, None)]


def test_weather_by_the_hour(spark):
    hour = 3_600_000
    readings = spark.createDataFrame([("w", 0, 0, hour + 10, "windy"), ("w", 0, 1, hour + 10, "cloudy"), ("w", 0, 2, 3 * hour, "sunny")],
                                     "topic string, partition int, offset long, key_timestamp long, status string")
    found = sorted(tuple(r) for r in weather.status_periods(readings, hour, 3 * hour + 5).collect())
    assert found == [(1, "cloudy", hour + 10, 2 * hour), (1, "sunny", hour, hour + 10), (2, "cloudy", 2 * hour, 3 * hour), (3, "sunny", 3 * hour, 3 * hour + 6)]
    assert [tuple(r) for r in weather.status_periods(readings.limit(0), 5, 6).collect()] == [(0, "sunny", 5, 7)]


def test_missing_ranges_are_listed(spark):
    rows = spark.createDataFrame([("t", 0, o) for o in (5, 5, 6, 9, 3_000_000_009)] + [("t", 1, 7)], "topic string, partition int, offset long")
    missing = feeds.missing_ranges(rows, bucket=4)
    assert sorted(tuple(r) for r in missing.collect()) == [("t", 0, 7, 8), ("t", 0, 10, 3_000_000_008)]
    assert sorted(tuple(r) for r in feeds.completeness(rows, missing).collect()) == [
        ("t", 0, 5, 3_000_000_009, 4, 1, 3_000_000_001, 2), ("t", 1, 7, 7, 1, 0, 0, 0)]


def test_late_calls_join_stored_days(spark, small, tmp_path):
    records = calls.call_records(spark, small)
    for part in (0, 1):
        ops.daily_summary(records.where(F.col("offset") % 2 == part)).write.mode("append").parquet(str(tmp_path / "days"))
    at_once = calls.call_type_spread(spark, small)
    added = ops.type_spread(spark.read.parquet(str(tmp_path / "days")))
    assert spark_rows(added) == spark_rows(at_once)
    month = F.trunc(F.to_date("call_date_time"), "month")
    exact = {tuple(r)[:2]: tuple(r)[2:] for r in records.where("call_date_time is not null").groupBy(month, "original_crime_type_name").agg(
        F.count(F.lit(1)), F.count_distinct("address")).collect()}
    months = at_once.where("period = 'month'").collect()
    assert len(months) == len(exact)
    for r in months:
        n, addresses = exact[r.period_start, r.original_crime_type_name]
        assert r.calls == n and abs(r.addresses - addresses) <= 0.05 * addresses


def test_payload_drift_shows_a_changed_type(spark, tmp_path):
    # Made-up payloads, one with a repeated name inside and outside, one damaged.
    texts = [(7, '{"a": 1, "b": {"x": 1, "x": 2}}'), (7, '{"a": "1", "a": "2"}'), (8, '{"a": [true], "c": false}'), (8, '{"a": null'), (8, "{}")]
    rows = [(None, t.encode(), CALL_TOPIC, 0, i, dt.datetime(2025, month, 3), 0) for i, (month, t) in enumerate(texts)]
    table = spark.createDataFrame(rows + rows[:1], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    table.write.parquet(str(tmp_path / "call_feed.parquet"))
    found = {(r.month.month, r.field, r.json_type): r.messages for r in calls.call_payload_drift(spark, str(tmp_path)).collect()}
    assert found == {(7, "a", "number"): 1, (7, "a", "string"): 1, (7, "b", "object"): 1, (7, "b", "absent"): 1, (7, "c", "absent"): 2,
                     (8, "a", "array"): 1, (8, "a", "absent"): 1, (8, "b", "absent"): 2, (8, "c", "boolean"): 1, (8, "c", "absent"): 1}


def test_payload_fields_are_sorted_and_named_once(spark):
    # Made-up payloads. Of a repeated name the first value counts.
    texts = ['{"b": null, "a": "x", "c": [1]}', '{"a": "x", "c": [1], "b": null}', '{"b": 1.5, "a": true, "b": "x"}', "{}", "[]", None]
    rows = [("t", 0, i, dt.datetime(2025, 7, 3), text) for i, text in enumerate(texts)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value string")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    found = {r.offset: [tuple(f) for f in r.fields] for r in ops.payload_fields(messages).collect()}
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    three = [("a", "string"), ("b", "null"), ("c", "array")]
    assert found == {0: three, 1: three, 2: [("a", "boolean"), ("b", "number")], 3: []}


def test_periods_are_stored_train_by_train(spark):
    rows = [("t", 0, i, 10 * i, "red", train, 1, "a", None) for i, train in enumerate("ABA")]
    periods = network.joined_periods(network.service_spans(spark.createDataFrame(rows, ARRIVAL), 105), 105)
    assert sorted((r.train_id, r.start_ms, r.end_ms, r.arrivals) for r in periods.collect()) == [("A", 0, 20, 2), ("B", 0, 20, 1)]
