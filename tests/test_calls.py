"""Call jobs: results against reference SQL on stored tables, and golden cases on
small made-up messages."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from signalyard.operators import calls as ops
from signalyard.plans import calls as plans
from signalyard.schemas import ENVELOPE
from tests.conftest import assert_same_rows

ORACLE_CASES = [
    ("call_records", plans.CALL_RECORDS_SQL),
    ("call_publish", plans.CALL_PUBLISH_SQL),
    ("call_type_variants", plans.CALL_TYPE_VARIANTS_SQL),
    ("hourly_call_counts", plans.HOURLY_CALL_COUNTS_SQL),
    ("hourly_outcome_counts", plans.HOURLY_OUTCOME_COUNTS_SQL),
    ("call_feed_quarantine", plans.CALL_FEED_QUARANTINE_SQL),
    ("epoch_millis_key", plans.EPOCH_MILLIS_KEY_SQL),
    ("topic_source", plans.TOPIC_SOURCE_SQL),
    ("topic_pattern_source", plans.TOPIC_PATTERN_SOURCE_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(getattr(plans, name)(spark, tables), sql, tables)


def _feed(spark, payloads, topic="dispatch.service-calls.v1"):
    """Made-up call messages for the tests, one per payload, offsets in order."""
    base = dt.datetime(2025, 7, 1, 12, 0, tzinfo=dt.timezone.utc)
    rows = [(None, p if p is None or isinstance(p, bytes) else p.encode("utf-8"), topic, 0, i,
             base, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


def _call(time, kind="Traffic Stop", disposition="ADV", **extra):
    record = {"crime_id": "1", "original_crime_type_name": kind, "call_date_time": time,
              "disposition": disposition}
    record.update(extra)
    return json.dumps(record)


def test_hour_windows_drop_null_times(spark):
    feed = _feed(spark, [_call("2025-07-01T10:00:00.000"), _call("2025-07-01T10:59:59.000"),
                         _call("2025-07-01T11:00:00.000"), _call(None)])
    counts = ops.count_calls_by_hour(ops.parse_calls(feed))
    got = {(r.window_start.hour, r["count"]) for r in counts.collect()}
    assert got == {(10, 2), (11, 1)}


def test_code_match_is_exact(spark):
    feed = _feed(spark, [_call("2025-07-01T10:00:00.000", disposition=d)
                         for d in ["ADV", "adv", "ZZZ", None, " ADV"]])
    codes = spark.createDataFrame([("ADV", "Advised")], "disposition_code string, description string")
    labelled = ops.label_counts(ops.count_calls_by_hour(ops.parse_calls(feed)), codes)
    rows = labelled.collect()
    assert [(r.disposition, r.description, r["count"]) for r in rows] == [("ADV", "Advised", 1)]
    assert labelled.columns.count("disposition") == 1


def test_parse_edge_payloads(spark):
    # Made-up broken payloads: truncated JSON, an array, a bare string, invalid UTF-8,
    # other time layouts and a number where text is expected.
    payloads = ['{"crime_id": "7", "original_crime_ty', '[{"crime_id": "1"}]', '"a line"',
                b'\xff\xfe garbled \x86', b'{"crime_id": "9\xff"}', None,
                _call("07/04/2025 17:42"), _call("2025-07-04T17:42:00.0"),
                _call("2025-02-30T10:00:00.000"), '{"crime_id": 5}']
    rows = ops.parse_calls(_feed(spark, payloads)).orderBy("offset").collect()
    for r in rows[:6]:
        assert all(r[f] is None for f in ops.CALL_FIELDS), r
    assert rows[6].crime_id == "1" and rows[6].call_date_time is None
    assert rows[7].call_date_time is None
    assert rows[8].call_date_time is None
    assert rows[9].crime_id == "5"


def test_quarantine_reasons(spark):
    # Made-up payloads, several deliberately corrupted (invalid UTF-8, truncated JSON).
    payloads = [None, b'\xff\xfe', '{"crime_id"', '"text"', _call(None), _call("07/04/2025 17:42"),
                json.dumps({"crime_id": "1"}), _call("2025-07-04T17:42:00.000")]
    classified = ops.classify_calls(_feed(spark, payloads)).orderBy("offset").collect()
    assert [r.reason for r in classified] == [
        "null_value", "bad_json", "bad_json", "bad_json", "missing_call_time",
        "missing_call_time", "missing_call_time", None]
    assert classified[-1].outcome == "valid"


def test_time_parse_ignores_session_zone(spark):
    feed = _feed(spark, [_call("2025-07-04T17:42:00.000")])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        millis = ops.epoch_millis_key(ops.parse_calls(feed)).first().key_ms
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert millis == int(dt.datetime(2025, 7, 4, 17, 42, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_publish_round_trip(spark, small):
    published = plans.call_publish(spark, small)
    back = published.select("partition", "offset", ops.payload_object(
        F.col("value").cast("binary")).alias("c"))
    reparsed = ops.parse_calls(back.select("partition", "offset",
                                           F.to_json("c").cast("binary").alias("value")),
                               keep=("partition", "offset"))
    records = plans.call_records(spark, small).join(published.select("partition", "offset"),
                                                    ["partition", "offset"])
    assert reparsed.exceptAll(records.select(*reparsed.columns)).count() == 0
    assert records.count() == published.count()
    sample = json.loads(published.first().value)
    assert set(sample) == set(ops.CALL_FIELDS)


def test_inspect_replaces_invalid_bytes(spark, small):
    inspected = {(r.partition, r.offset): r.value_text
                 for r in plans.call_feed_inspect(spark, small).collect()
                 if r.topic == "dispatch.service-calls.v1"}
    raw = spark.read.parquet(f"{small}/call_feed.parquet").where(
        "topic = 'dispatch.service-calls.v1'").collect()
    for r in raw:
        want = None if r.value is None else bytes(r.value).decode("utf-8", errors="replace")
        assert inspected[(r.partition, r.offset)] == want


def test_quarantine_writes_both_outcomes(spark, small, tmp_path):
    out = str(tmp_path / "calls")
    quarantined = plans.call_feed_quarantine(spark, small, output_path=out)
    written = spark.read.parquet(out)
    assert written.where("outcome = 'quarantined'").count() == quarantined.count()
    valid = written.where("outcome = 'valid'")
    assert valid.where("call_date_time is null").count() == 0
    distinct = plans.topic_source(spark, small).count()
    assert valid.count() + quarantined.count() == distinct


def test_delivery_lag_against_plain_python(spark, small):
    got = {r.day: r for r in plans.call_delivery_lag(spark, small).collect()}
    records = plans.distinct_calls(spark, small, ["call_date_time"]).join(
        spark.read.parquet(f"{small}/call_feed.parquet").select(
            "topic", "partition", "offset", "timestamp").distinct(),
        ["topic", "partition", "offset"]).where("call_date_time is not null").collect()
    by_day = {}
    for r in records:
        lag = (r.timestamp - r.call_date_time).total_seconds()
        by_day.setdefault(r.call_date_time.date(), []).append(lag)
    assert set(got) == set(by_day)
    for day, lags in by_day.items():
        lags.sort()
        row = got[day]
        assert row.calls == len(lags)
        assert row.max_lag_s == pytest.approx(lags[-1])
        assert row.late_over_1h == sum(1 for x in lags if x > 3600)
        assert row.late_over_24h == sum(1 for x in lags if x > 86400)
        assert row.p50_lag_s in lags
        rank = lags.index(row.p50_lag_s)
        assert abs(rank - 0.5 * len(lags)) <= max(2, 0.01 * len(lags)) + lags.count(row.p50_lag_s)


def test_utc_rendering_across_a_repeated_local_hour(spark):
    from signalyard.functions.times import utc_day, utc_text
    # 09:30 UTC on 2025-11-02 is 01:30 in Los Angeles, an hour that happens twice there.
    times = ["2025-11-02T08:30:00.000", "2025-11-02T09:30:00.000", "1969-12-31T23:59:59.999"]
    feed = _feed(spark, [_call(t) for t in times])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = ops.parse_calls(feed).select(
            utc_text(F.col("call_date_time")).alias("text"),
            utc_day(F.col("call_date_time")).cast("string").alias("day")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.text for r in rows] == times
    assert [r.day for r in rows] == ["2025-11-02", "2025-11-02", "1969-12-31"]


def test_only_one_json_object_counts_as_a_call(spark):
    # Made-up payloads, most of them not one JSON object.
    call = '{"call_date_time": "2025-07-01T10:00:00.000", "disposition": "ADV"}'
    texts = [call, f" {call}\n", f"{call} xyz", call + call, f"{call},{call}", call.replace('"', "'"), f"[{call}]", call[:-1],
             call[:-1] + ', "x": NaN}', call[:-1] + ', "x": -Infinity}', f"{call}] [{{}}"]
    messages = spark.createDataFrame(
        [(t.encode(), "dispatch.service-calls.v1", 0, i) for i, t in enumerate(texts)],
        "value binary, topic string, partition int, offset long")
    good = {0, 1}
    assert {r.offset for r in ops.parse_calls(messages).where("disposition = 'ADV'").collect()} == good
    assert {r.offset for r in ops.with_reason(messages).where("reason = 'bad_json'").collect()} == set(range(len(texts))) - good
    assert [r["count"] for r in ops.count_calls_by_hour(ops.parse_calls(messages)).collect()] == [2]


def test_surge_is_judged_against_the_four_weeks_before(spark):
    start = dt.date(2025, 7, 1)
    days = {0: 1, 10: 2, 27: 4, 28: 4, 29: 9}
    rows = [("Noise", f"{start + dt.timedelta(days=d)} 12:00:00") for d, n in days.items() for _ in range(n)]
    calls = spark.createDataFrame(rows, "original_crime_type_name string, t string").withColumn("call_date_time", F.to_timestamp("t"))
    # Day 28: 4 calls after 7 in 28 days, of which the sum of squares is 21: (112 - 7)^2 > 9 * 784.
    # Day 29: 9 calls after 2 + 4 + 4: (252 - 10)^2 > 9 * (28 * 36 - 100).
    found = [(r.day, r.calls, r.usual) for r in ops.surges(calls).orderBy("day").collect()]
    assert found == [(start + dt.timedelta(days=28), 4, 0.25), (start + dt.timedelta(days=29), 9, 10 / 28)]


def test_payload_is_parsed_once(spark, small):
    calls = ops.parse_calls(spark.read.parquet(f"{small}/call_feed.parquet"))
    assert calls._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_copies_count_once_among_fields(spark):
    fields = spark.createDataFrame([("t", 0, 1, "m", [("a", "string")]), ("t", 0, 1, "m", [("a", "string")]), ("t", 0, 2, "m", [])],
                                   "topic string, partition int, offset long, month string, fields array<struct<field: string, json_type: string>>")
    assert {tuple(r) for r in ops.count_fields(fields).collect()} == {("m", "a", "string", 1), ("m", None, None, 2)}
