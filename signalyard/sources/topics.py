"""Topic sources and sinks.

A topic is either a Kafka topic (read with the ``kafka`` format when the connector
is on the classpath) or a topic-shaped folder of parquet files holding the message
envelope (key, value, topic, partition, offset, timestamp, timestampType). Both give
the same DataFrame, so every job downstream is the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.schemas import ENVELOPE

# Topic names of the feeds.
CALL_TOPIC = "dispatch.service-calls.v1"
EXAMPLE_TOPIC = "sandbox.example.lines"
ARRIVAL_TOPIC_PREFIX = "transit.metro.station.arrivals."
ARRIVAL_TOPIC_PATTERN = r"^transit\.metro\.station\.arrivals\..*"
STATIONS_TABLE_TOPIC = "transit.metro.stations.table.v1"
SUMMARY_TOPIC = "TURNSTILE_SUMMARY"
# Topic of captured station rows: the capture prefix plus the table name.
STATION_CAPTURE_TOPIC = "CONNECT-stations"


def whole_name_match(topic: Column, pattern: str) -> Column:
    """True when the whole topic name matches ``pattern``, as a Kafka pattern
    subscription does (``rlike`` alone would accept a match anywhere in the name)."""
    return topic.rlike(rf"^(?:{pattern})\z")


def kafka_reader(spark: SparkSession, servers: str, *, topic: str | None = None,
                 pattern: str | None = None, starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None, stream: bool = True):
    """A Kafka reader subscribed to one topic or a pattern, from the earliest
    offset unless a checkpoint says otherwise. Needs the Kafka connector jar."""
    reader = (spark.readStream if stream else spark.read).format("kafka")
    reader = reader.option("kafka.bootstrap.servers", servers)
    if topic is not None:
        reader = reader.option("subscribe", topic)
    else:
        reader = reader.option("subscribePattern", pattern)
    reader = reader.option("startingOffsets", starting_offsets)
    if stream and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader


def topic_messages(feed: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic; the equality filter reaches the parquet scan."""
    return feed.where(F.col("topic") == F.lit(topic))


def literal_prefix(pattern: str) -> str:
    """The literal text every match of ``pattern`` starts with, when the pattern
    opens with plain (or backslash-escaped) characters; empty otherwise."""
    body = pattern[1:] if pattern.startswith("^") else pattern
    prefix, i = [], 0
    while i < len(body):
        ch = body[i]
        if ch == "\\" and i + 1 < len(body) and not body[i + 1].isalnum():
            prefix.append(body[i + 1])
            i += 2
            continue
        if ch in ".^$*+?{}[]()|\\":
            break
        prefix.append(ch)
        i += 1
    # A quantifier may follow the last literal and make it optional.
    if i < len(body) and body[i] in "*?{" and prefix:
        prefix.pop()
    return "".join(prefix)


def pattern_messages(feed: DataFrame, pattern: str) -> DataFrame:
    """Messages of every topic whose whole name matches ``pattern``. The pattern's
    literal prefix, if any, is also applied as a ``startswith`` filter, which the
    parquet scan can use to skip row groups; the regular expression cannot."""
    condition = whole_name_match(F.col("topic"), pattern)
    prefix = literal_prefix(pattern)
    if prefix and "|" not in pattern:
        condition = F.col("topic").startswith(prefix) & condition
    return feed.where(condition)


def offline_topic_stream(spark: SparkSession, path: str, *,
                         max_files_per_trigger: int | None = None,
                         max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream a topic-shaped parquet folder, oldest files first.

    ``max_files_per_trigger`` caps a micro-batch; folders written by
    :func:`publish_envelope` hold at most ``records_per_file`` messages per file,
    so one file per trigger caps the batch at that many messages.
    ``max_bytes_per_trigger`` caps it by the size of its files instead.
    """
    return record_stream(spark, path, ENVELOPE, max_files_per_trigger=max_files_per_trigger,
                         max_bytes_per_trigger=max_bytes_per_trigger)


def publish_records(records: DataFrame, path: str, order: list[str], *,
                    records_per_file: int | None = None, num_files: int | None = None,
                    mode: str = "append") -> None:
    """Append records to a parquet folder in ``order``, as a producer appends to a
    topic. With ``records_per_file`` no file holds more than that many records;
    with ``num_files`` the records are split into that many ranges of about equal
    size, one file each. A file-driven stream reading one file per trigger then
    sees micro-batches of that size."""
    if num_files:
        out = records.repartitionByRange(num_files, *order)
    else:
        out = records.repartitionByRange(*order)
    writer = out.sortWithinPartitions(*order).write.mode(mode)
    if records_per_file:
        writer = writer.option("maxRecordsPerFile", records_per_file)
    writer.parquet(path)


def publish_envelope(messages: DataFrame, path: str, *, records_per_file: int | None = None,
                     num_files: int | None = None, mode: str = "append") -> None:
    """Append messages in the envelope layout to a topic-shaped parquet folder in
    offset order (see :func:`publish_records`)."""
    out = messages.select(*[F.col(f.name).cast(f.dataType) for f in ENVELOPE.fields])
    publish_records(out, path, ["topic", "partition", "offset"],
                    records_per_file=records_per_file, num_files=num_files, mode=mode)


def publish_shares(messages: DataFrame, path: str, count: int, *, records_per_file: int) -> list[str]:
    """Publish messages as :func:`publish_envelope` does, dealt by their ids to ``count``
    folders of about the same size, each in offset order. As many streams can then read
    the topic side by side. Returns the folders; one without messages is empty."""
    spark = messages.sparkSession
    folders = [f"{path}/share={i}" for i in range(count)]
    for folder in folders:
        target = spark._jvm.org.apache.hadoop.fs.Path(folder)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(target)
    order = ["share", "offset", "partition", "topic"]
    share = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(count)).alias("share")
    (messages.select(*[F.col(f.name).cast(f.dataType) for f in ENVELOPE.fields], share)
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("append").option("maxRecordsPerFile", records_per_file).partitionBy("share").parquet(path))
    return folders


def record_stream(spark: SparkSession, path: str, schema, *,
                  max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder of published records, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


def keyed_json(records: DataFrame, key: Column, fields: list[str]) -> DataFrame:
    """Records as messages: key text and a JSON value of ``fields`` (nulls kept);
    the record's other columns are kept beside them, replacing any earlier key
    and value."""
    value = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    return records.withColumns({"key": key.cast("string"), "value": value})


def kafka_messages(messages: DataFrame) -> DataFrame:
    """The columns a Kafka sink takes: key and value as bytes, the topic that each message
    goes to and, where it is given, the partition. Other columns are left out."""
    kinds = {"key": "binary", "value": "binary", "topic": "string", "partition": "int"}
    return messages.select(*[F.col(name).cast(kind).alias(name) for name, kind in kinds.items()
                             if name != "partition" or name in messages.columns])


def in_send_order(messages: DataFrame) -> DataFrame:
    """Messages laid out so that one task sends all of a topic's partition, in ascending
    offset. A single sender is what keeps a partition's order."""
    return messages.repartition("topic", "partition").sortWithinPartitions("topic", "partition", "offset")


def replay(messages: DataFrame, send: Callable[[DataFrame], None], *, checkpoint: str | None = None,
           trigger: dict | None = None):
    """Send stored messages (``topic, partition, offset, key, value``) again, each to its
    own partition number and in the order of its offsets. ``send`` takes a batch, for
    example ``lambda batch: write_kafka(batch, "broker:9092")``.

    A table is sent at once. A stream is sent batch by batch, needs a ``checkpoint``, and
    its query is returned; started again, it goes on with the first batch that was not
    sent whole. That batch may be repeated, but none is lost.
    """
    if not messages.isStreaming:
        send(in_send_order(messages))
        return None
    writer = (messages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: send(in_send_order(batch))))
    return (writer.trigger(**trigger) if trigger else writer).start()


def write_kafka(messages: DataFrame, servers: str, *, checkpoint: str | None = None,
                trigger: dict | None = None):
    """Send messages (``key``, ``value``, ``topic``) to a Kafka broker. A batch is sent
    at once; a stream is started, needs a ``checkpoint``, and its query is returned.
    Sending is at least once. Needs the Kafka connector jar."""
    out = kafka_messages(messages)
    if not messages.isStreaming:
        # Without idempotence, a retried request could overtake a later one.
        (out.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("kafka.enable.idempotence", "true").save())
        return None
    writer = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).start()


def inspect_messages(feed: DataFrame) -> DataFrame:
    """Every message with key and payload as text, for inspection.

    Invalid UTF-8 sequences become U+FFFD; a null key or value stays null.
    """
    return feed.select(
        "topic", "partition", "offset", "timestamp",
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("value_text"),
    )


def utf8_text(raw: Column) -> Column:
    """Bytes decoded as UTF-8 with each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))
