"""The jobs' written outputs: logs, per-topic messages, published records and the
capture poll, read back and checked against the returned results."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from signalyard.plans import avro_feeds, calls, transit
from tests.conftest import spark_rows


def test_unknown_halves_go_to_the_log(spark, small, tmp_path):
    out = str(tmp_path / "halves")
    marked = transit.known_station_events(spark, small, log_path=out)
    written = spark.read.parquet(out)
    unknown = written.where("outcome = 'unknown'")
    assert unknown.where("known").count() == 0
    assert unknown.count() == marked.where(~F.col("known")).count()
    assert written.count() == marked.count()


def test_no_task_writes_all_known_halves(spark, small, tmp_path):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        transit.known_station_events(spark, small, log_path=str(tmp_path / "halves"))
    finally:
        spark.conf.set(coalesce, before)
    assert len(list((tmp_path / "halves" / "outcome=known").glob("part-*.parquet"))) > 1


def test_arrivals_are_written_under_their_station_topic(spark, small, tmp_path):
    out = str(tmp_path / "topics")
    routed = transit.arrival_topic_fanout(spark, small, topics_path=out)
    written = spark.read.parquet(out)
    assert written.count() == routed.count()
    per_topic = {r.topic: r["count"] for r in written.groupBy("topic").count().collect()}
    expected = {r.target_topic: r["count"] for r in routed.groupBy("target_topic").count().collect()}
    assert per_topic == expected
    sample = json.loads(bytes(written.first().value).decode("utf-8"))
    assert {"station_id", "train_id", "direction", "line"} <= set(sample)


def test_station_records_are_published_keyed_by_station(spark, small, tmp_path):
    out = str(tmp_path / "stations")
    records = transit.station_transform(spark, small, topic_path=out)
    written = spark.read.parquet(out).collect()
    assert len(written) == records.count()
    for row in written[:20]:
        value = json.loads(bytes(row.value).decode("utf-8"))
        assert bytes(row.key).decode("utf-8") == str(value["station_id"])
        assert value["line"] in ("red", "blue", "green")
    assert {r.topic for r in written} == {"transit.metro.stations.table.v1"}


def test_call_messages_are_published(spark, small, tmp_path):
    out = str(tmp_path / "calls")
    published = calls.call_publish(spark, small, topic_path=out)
    written = spark.read.parquet(out)
    assert written.count() == published.count()
    assert written.where("key is not null").count() == 0
    got = spark_rows(written.select(F.col("value").cast("string").alias("value")))
    assert got == spark_rows(published.select("value"))


def test_counts_from_the_written_call_table(spark, small, tmp_path):
    from signalyard.operators import calls as ops
    out = str(tmp_path / "calls")
    calls.call_feed_quarantine(spark, small, output_path=out)
    typed = spark.read.parquet(out).where("outcome = 'valid'")
    from_table = ops.count_calls_by_hour(typed)
    assert spark_rows(from_table) == spark_rows(calls.hourly_call_counts(spark, small))


def test_feed_jobs_on_empty_tables(spark, small, tmp_path):
    for name in ("call_feed", "arrivals", "turnstile_readings", "weather_readings", "stops"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    tables = str(tmp_path)
    for job in (calls.call_feed_quarantine, calls.call_publish, avro_feeds.avro_publish, avro_feeds.avro_ingest_all_feeds,
                transit.arrival_topic_fanout, transit.known_station_events, transit.station_transform):
        assert job(spark, tables).count() == 0, job.__name__


def test_avro_messages_lie_by_topic(spark, small, tmp_path):
    published = avro_feeds.avro_publish(spark, small, path=str(tmp_path / "out"))
    topics = {p.name.removeprefix("topic=") for p in (tmp_path / "out" / "outcome=published").iterdir() if p.is_dir()}
    assert topics == {r.topic for r in published.select("topic").distinct().collect()}
