"""Streams: the final state equals the batch result, late rows update only their
window, and a restart on the same checkpoint neither loses nor double counts."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from signalyard.operators import calls as ops
from signalyard.plans.avro_feeds import feed_replay
from signalyard.schemas import ENVELOPE, MESSAGE_ID
from signalyard.session import fresh_dir
from signalyard.sources.topics import (kafka_messages, offline_topic_stream, publish_envelope, publish_records, publish_shares,
                                       record_stream, replay)
from signalyard.streaming import board
from signalyard.streaming.board import FeedFailure, LiveBoard, current_page
from signalyard.streaming.runner import (ChangelogSink, checkpoint_settings, latest_state, read_changes, run_available,
                                         session_settings, start)
from tests.conftest import spark_rows


def _messages(spark, times, start_offset=0):
    """Made-up call messages of one type and code, one per call time."""
    rows = []
    for i, t in enumerate(times):
        payload = json.dumps({"original_crime_type_name": "Noise", "disposition": "ADV",
                              "call_date_time": t})
        rows.append((None, payload.encode(), "dispatch.service-calls.v1", 0, start_offset + i,
                     dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc), 0))
    return spark.createDataFrame(rows, ENVELOPE)


def _codes(spark):
    return spark.createDataFrame([("ADV", "Advised")], "disposition_code string, description string")


def test_quarantine_classification_is_stateless_on_streams(spark):
    work = fresh_dir(spark, "classify-test")
    topic = f"{work}/topic"
    publish_envelope(_messages(spark, ["2025-07-01T10:00:00.000", "bad"]), topic)
    stream = ops.classify_calls(offline_topic_stream(spark, topic))
    run_available(stream, checkpoint=f"{work}/checkpoint", sink=ChangelogSink(f"{work}/out"),
                  output_mode="append")
    reasons = sorted((r.reason or "") for r in read_changes(spark, f"{work}/out").collect())
    assert reasons == ["", "missing_call_time"]


def test_compacted_changelog_keeps_the_state(spark):
    work = fresh_dir(spark, "compact-test")
    whole, compacted = ChangelogSink(f"{work}/whole"), ChangelogSink(f"{work}/compacted", ["k"], compact_every=3)
    for batch_id in range(12):
        batch = spark.createDataFrame([(batch_id % 5, batch_id), (100 + batch_id, 0)], "k int, v int")
        whole(batch, batch_id)
        compacted(batch, batch_id)
    states = [latest_state(spark, f"{work}/{name}", ["k"], ["v"]) for name in ("whole", "compacted")]
    assert spark_rows(states[0]) == spark_rows(states[1])
    left = {r.batch_id for r in read_changes(spark, f"{work}/compacted").select("batch_id").distinct().collect()}
    assert min(left) >= 5 and max(left) == 11


def test_changelog_stream_applies_deletes_across_batches(spark):
    from signalyard.operators import turnstiles as tur
    from signalyard.sources.topics import publish_records, record_stream
    schema = ("topic string, partition int, offset long, key_timestamp long, station_id int, "
              "station_name string, num_entries long")
    work = fresh_dir(spark, "changelog-test")
    first = spark.createDataFrame([("t", 0, 0, 10, 1, "a", 5), ("t", 0, 1, 11, 2, "b", 7)], schema)
    # Made-up delete marker for station 1 in a later batch: no name and no entries.
    second = spark.createDataFrame([("t", 0, 2, 12, 1, None, None)], schema)
    publish_records(first, f"{work}/in", ["offset"])
    publish_records(second, f"{work}/in", ["offset"])
    stream = record_stream(spark, f"{work}/in", first.schema, max_files_per_trigger=1)
    run_available(tur.changelog_latest(stream.dropDuplicates(["topic", "partition", "offset"])),
                  checkpoint=f"{work}/checkpoint", sink=ChangelogSink(f"{work}/changes"))
    state = latest_state(spark, f"{work}/changes", ["station_id"],
                         ["station_name", "num_entries", "key_timestamp"])
    rows = [(r.station_id, r.station_name) for r in tur.drop_deletes(state).collect()]
    assert rows == [(2, "b")]


def _board_feeds(spark, tables, work):
    names = [("stops", ["stop_id"]), ("arrivals", MESSAGE_ID), ("turnstile_readings", MESSAGE_ID), ("weather_readings", MESSAGE_ID)]
    feeds = []
    for name, order in names:
        table = spark.read.parquet(f"{tables}/{name}.parquet").distinct()
        feeds.append((table, f"{work}/{name}", order))
    return feeds


def test_live_board_shows_defaults_and_reports_a_failed_feed(spark, small):
    work = fresh_dir(spark, "live-board-empty")
    feeds = _board_feeds(spark, small, work)
    for i, (table, path, order) in enumerate(feeds):
        publish_records(table if i == 0 else table.limit(0), path, order)
    streams = [record_stream(spark, path, table.schema) for table, path, _ in feeds]
    LiveBoard(*streams, work, trigger={"availableNow": True}, state_partitions=1).run()
    page = current_page(spark, work)
    assert page.count() > 0
    shown = page.select("train_a", "train_b", "turnstile_count", "temperature_label", "status_label").distinct().collect()
    assert [tuple(r) for r in shown] == [("---", "---", 0, 70, "Sunny")]

    broken = streams[2].withColumn("station_id", F.raise_error(F.lit("made up for the test")).cast("int"))
    publish_records(feeds[2][0], feeds[2][1], feeds[2][2])
    board = LiveBoard(streams[0], streams[1], broken, streams[3], fresh_dir(spark, "live-board-broken"), state_partitions=1,
                      refresh_seconds=1)
    with pytest.raises(FeedFailure, match="counts"):
        board.run(seconds=60)
    assert not any(query.isActive for query in board.queries.values())


def test_replay_keeps_partitions_and_order(spark, small):
    messages = feed_replay(spark, small, prefix="again.")
    stored = spark.read.parquet(f"{small}/call_feed.parquet").select(F.concat(F.lit("again."), "topic"), "partition", "offset", "key", "value")
    calls = messages.where("topic not like '%transit%'")
    assert spark_rows(calls) == spark_rows(stored.distinct())
    sent = []

    def send(batch):
        # What each task would hand to the broker, in its order.
        sent.extend(batch.withColumns({"task": F.spark_partition_id(), "at": F.monotonically_increasing_id()}).collect())

    def check():
        by_partition = {}
        for r in sorted(sent, key=lambda r: r["at"]):
            by_partition.setdefault((r.topic, r.partition), []).append((r.task, r.offset))
        for rows in by_partition.values():
            assert len({task for task, _ in rows}) == 1 and [o for _, o in rows] == sorted(o for _, o in rows)

    replay(messages, send)
    check()
    assert len(sent) == messages.count()
    assert set(kafka_messages(messages).columns) == {"key", "value", "topic", "partition"}

    sent.clear()
    work = fresh_dir(spark, "replay-test")
    for part in (0, 1):
        publish_records(messages.where(F.col("offset") % 2 == part), f"{work}/stored", MESSAGE_ID)
        replay(record_stream(spark, f"{work}/stored", messages.schema), send, checkpoint=f"{work}/checkpoint",
               trigger={"availableNow": True}).awaitTermination()
        if part == 0:
            check()
    assert len(sent) == messages.count() == len({(r.topic, r.partition, r.offset) for r in sent})


def test_state_is_readable_while_old_batches_are_removed(spark):
    work = fresh_dir(spark, "compact-read-test")
    sink = ChangelogSink(f"{work}/changes", ["k"], compact_every=2)
    for batch_id in range(3):
        sink(spark.createDataFrame([(batch_id % 2, batch_id)], "k int, v int"), batch_id)
    state = latest_state(spark, f"{work}/changes", ["k"], ["v"])
    sink(spark.createDataFrame([(5, 3)], "k int, v int"), 3)
    assert spark_rows(state) == {(0, 2): 1, (1, 1): 1}


def _batches(spark, stream, work, *columns):
    seen = []
    run_available(stream, checkpoint=f"{work}/seen", output_mode="append",
                  sink=lambda batch, batch_id: seen.append(tuple(batch.agg(*columns).first())))
    return seen


def test_shares_hold_each_message_once(spark):
    topic = f"{fresh_dir(spark, 'shares-test')}/topic"
    folders = publish_shares(_messages(spark, ["2025-07-01T10:00:00.000"] * 50), topic, 4, records_per_file=10)
    files = spark.read.parquet(topic).groupBy("share", F.input_file_name().alias("file")).count().collect()
    assert len(folders) == 4 and {r.share for r in files} == {0, 1, 2, 3}
    assert sum(r["count"] for r in files) == 50 and max(r["count"] for r in files) <= 10
    # With fewer messages than folders, the others are there and empty.
    for folder in publish_shares(_messages(spark, [None]), f"{topic}-small", 4, records_per_file=10):
        stream = offline_topic_stream(spark, folder, max_files_per_trigger=1)
        run_available(stream, checkpoint=f"{folder}-checkpoint", sink=ChangelogSink(f"{folder}-out"))


def test_local_checkpoint_settings_end_with_the_start(spark, tmp_path):
    inside = checkpoint_settings(spark, str(tmp_path))
    assert inside
    with session_settings(spark, inside):
        assert checkpoint_settings(spark, str(tmp_path)) == {}
    assert checkpoint_settings(spark, str(tmp_path)) == inside
