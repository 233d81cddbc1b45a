"""Schema-registry Avro publishing and ingest of the arrival, turnstile and weather
feeds over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.common import distinct_messages
from signalyard.schemas import MESSAGE_ID
from signalyard.session import fresh_dir
from signalyard.sources import avro
from signalyard.sources.sinks import write_outcomes
from signalyard.sources.tables import read_table
from signalyard.sources.topics import replay, write_kafka

# Feed name, stored table and value layout of each published feed.
FEEDS = [("arrival", "arrivals", avro.ARRIVAL_VALUE),
         ("turnstile", "turnstile_readings", avro.TURNSTILE_VALUE),
         ("weather", "weather_readings", avro.WEATHER_VALUE)]

KEY_FIELDS = [("key_timestamp", "long")]


def encode_feed(records: DataFrame, feed: str, value_fields, key_schema_id: int = 1,
                value_schema_id: int = 1) -> DataFrame:
    """Each record as key and value messages, plus ``rejected_field`` naming the
    first non-union field that is null (then key and value are null)."""
    return records.select(
        F.lit(feed).alias("feed"), *MESSAGE_ID,
        avro.encode(KEY_FIELDS, key_schema_id).alias("key"),
        avro.encode(value_fields, value_schema_id).alias("value"),
        avro.rejected_field(value_fields).alias("rejected_field"))


def encoded_feeds(spark: SparkSession, tables_dir: str, key_schema_id: int = 1,
                  value_schema_id: int = 1) -> DataFrame:
    parts = []
    for feed, table, fields in FEEDS:
        cols = ["key_timestamp"] + [name for name, _ in fields]
        records = distinct_messages(read_table(spark, tables_dir, table).select(*MESSAGE_ID, *cols))
        parts.append(encode_feed(records, feed, fields, key_schema_id, value_schema_id))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def avro_publish(spark: SparkSession, tables_dir: str, key_schema_id: int = 1,
                 value_schema_id: int = 1, path: str | None = None) -> DataFrame:
    """Arrival, turnstile and weather records as Avro key and value messages;
    records breaking their value schema are set aside. Both are written under ``path``
    (a fresh folder when none is given, see :func:`write_feeds`)."""
    path = path or f"{fresh_dir(spark, 'avro-publish')}/messages"
    written = write_feeds(encoded_feeds(spark, tables_dir, key_schema_id, value_schema_id), path)
    return written.where(F.col("outcome") == "published").select("feed", *MESSAGE_ID, "key", "value")


def write_feeds(encoded: DataFrame, path: str) -> DataFrame:
    """Write, in one pass, the messages to their topics, ``path/outcome=published/topic=...``,
    and the rejected records with their offending field under ``path/outcome=rejected``."""
    return write_outcomes(encoded.select(
        "feed", *MESSAGE_ID, "key", "value", "rejected_field",
        F.when(F.col("rejected_field").isNull(), "published").otherwise("rejected")
        .alias("outcome")), path, ["outcome", "topic"])


def feed_replay(spark: SparkSession, tables_dir: str, prefix: str = "", servers: str | None = None) -> DataFrame:
    """Every stored message of all feeds once, as it is to be sent again to ``prefix`` plus
    its topic: the service calls' bytes as stored, damaged ones too, and the Avro messages
    of arrivals, turnstiles and weather. With ``servers`` they are sent to that broker."""
    columns = [*MESSAGE_ID, "key", "value"]
    calls = distinct_messages(read_table(spark, tables_dir, "call_feed").select(*columns))
    others = encoded_feeds(spark, tables_dir).where(F.col("rejected_field").isNull())
    messages = calls.unionByName(others.select(*columns)).withColumn("topic", F.concat(F.lit(prefix), "topic"))
    if servers:
        replay(messages, lambda batch: write_kafka(batch, servers))
    return messages


def decode_arrivals(messages: DataFrame) -> DataFrame:
    """Typed arrival rows from Avro arrival messages."""
    values = avro.decode(messages, "value", avro.ARRIVAL_VALUE)
    keyed = avro.decode(values, "key", KEY_FIELDS)
    return keyed.select(*MESSAGE_ID, "key_timestamp",
                        *[name for name, _ in avro.ARRIVAL_VALUE])


def avro_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arrival messages of the Avro publisher decoded back into arrivals."""
    messages = encoded_feeds(spark, tables_dir).where((F.col("feed") == "arrival") & F.col("rejected_field").isNull())
    return decode_arrivals(messages)


def ingest_feeds(messages: DataFrame, path: str, value_schema_id: int = 1) -> DataFrame:
    """Decode the messages of all feeds. Good ones go to one typed table per feed,
    ``path/<feed>``; those that do not fit their feed's schema go to ``path/set-aside``,
    bytes unchanged, with ``reason`` and ``schema_id``. Returns what was set aside."""
    bad = None
    for feed, _, fields in FEEDS:
        own = avro.decode(messages.where(F.col("feed") == feed), "value", fields, schema_id=value_schema_id, reason="reason")
        good = avro.decode(own.where(F.col("reason").isNull()), "key", KEY_FIELDS)
        good.select(*MESSAGE_ID, "key_timestamp", *(name for name, _ in fields)).write.parquet(f"{path}/{feed}")
        faulty = own.where(F.col("reason").isNotNull()).select(
            "feed", *MESSAGE_ID, "key", "value", "reason", F.col("reason_schema_id").alias("schema_id"))
        bad = faulty if bad is None else bad.unionByName(faulty)
    bad.write.parquet(f"{path}/set-aside")
    return messages.sparkSession.read.schema(bad.schema).parquet(f"{path}/set-aside")


def table_schema(fields) -> str:
    """The columns of the typed table that messages with these value fields give."""
    named = [(name, kind[-1] if isinstance(kind, list) else kind) for name, kind in fields]
    return ", ".join(f"`{name}` {kind}" for name, kind in [
        ("topic", "string"), ("partition", "int"), ("offset", "long"), *KEY_FIELDS, *named])


def avro_ingest_all_feeds(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The published Avro messages of all feeds decoded back into typed tables under
    ``path`` (a fresh folder when none is given); returns their rows together, null in
    the columns that a feed lacks."""
    path = path or f"{fresh_dir(spark, 'avro-ingest')}/feeds"
    ingest_feeds(avro_publish(spark, tables_dir), path)
    rows = None
    for feed, _, fields in FEEDS:
        own = spark.read.schema(table_schema(fields)).parquet(f"{path}/{feed}").select(F.lit(feed).alias("feed"), "*")
        rows = own if rows is None else rows.unionByName(own, allowMissingColumns=True)
    return rows


AVRO_INGEST_SQL = """
SELECT topic, "partition", "offset", key_timestamp, station_id, train_id, direction,
       train_status, prev_station_id, prev_direction
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM arrivals)
WHERE station_id IS NOT NULL AND train_id IS NOT NULL AND direction IS NOT NULL
  AND train_status IS NOT NULL
"""
