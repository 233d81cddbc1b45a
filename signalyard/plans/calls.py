"""Service-call jobs over a folder of stored tables (``call_feed``, ``radio_codes``).

Each function takes the session and the folder and returns the job's result as a
DataFrame. Reference SQL constants beside them state the same results for DuckDB
over the same tables, registered as views under their table names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators import calls as ops
from signalyard.functions.times import utc_day
from signalyard.operators.common import distinct_messages
from signalyard.session import fresh_dir
from signalyard.sources.sinks import write_messages, write_outcomes
from signalyard.sources.tables import read_table, stored
from signalyard.sources.topics import (ARRIVAL_TOPIC_PATTERN, CALL_TOPIC, inspect_messages,
                                       pattern_messages, topic_messages)

COUNT_FIELDS = ["original_crime_type_name", "disposition", "call_date_time"]


def call_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "call_feed")


def radio_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "radio_codes")


def distinct_calls(spark: SparkSession, tables_dir: str, fields=ops.CALL_FIELDS) -> DataFrame:
    """Parsed calls of the call topic, one per message. Parsing happens before the
    de-duplicating shuffle so only the needed fields cross it. Copies are removed
    by message id: with long text fields that measured faster than hashing whole
    rows, and it keeps filters on parsed fields above the de-duplication."""
    messages = topic_messages(call_feed(spark, tables_dir), CALL_TOPIC)
    return distinct_messages(ops.parse_calls(messages, fields), exact_copies=False)


def call_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed call rows, one per message of the call topic."""
    return distinct_calls(spark, tables_dir).drop("topic")


def hourly_call_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per type, disposition and event-time hour, without the code lookup."""
    return ops.count_calls_by_hour(distinct_calls(spark, tables_dir, COUNT_FIELDS))


def hourly_call_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly call counts labelled with their code description (batch form of the
    flagship stream; the stream's final table equals this)."""
    counts = ops.count_calls_by_hour(distinct_calls(spark, tables_dir, COUNT_FIELDS))
    return ops.label_counts(counts, radio_codes(spark, tables_dir))


def hourly_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per code description and hour, codes of the same meaning added up."""
    calls = distinct_calls(spark, tables_dir, ["disposition", "call_date_time"])
    return ops.count_outcomes_by_hour(calls, radio_codes(spark, tables_dir))


def call_feed_quarantine(spark: SparkSession, tables_dir: str,
                         output_path: str | None = None) -> DataFrame:
    """Call messages set aside with the reason they cannot be used. The valid calls and
    the quarantined messages are written in one pass under ``output_path`` (a fresh
    folder when none is given), to ``outcome=valid`` and ``outcome=quarantined``, each
    partitioned by the UTC ``event_month`` of the call time, so time-range reports read
    only their months."""
    output_path = output_path or f"{fresh_dir(spark, 'call-quarantine')}/calls"
    messages = topic_messages(call_feed(spark, tables_dir), CALL_TOPIC)
    classified = distinct_messages(ops.classify_calls(messages), exact_copies=False)
    dated = classified.withColumn("event_month", F.trunc(utc_day(F.col("call_date_time")), "month"))
    written = write_outcomes(dated, output_path, ["outcome", "event_month"])
    return written.where(F.col("outcome") == "quarantined").select("partition", "offset", "reason")


def epoch_millis_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each call's message key in epoch milliseconds of its own call time."""
    return ops.epoch_millis_key(distinct_calls(spark, tables_dir, ["call_date_time"]))


def call_publish(spark: SparkSession, tables_dir: str, topic_path: str | None = None,
                 topic: str = CALL_TOPIC) -> DataFrame:
    """Each call whose payload is a JSON object as one keyless JSON message that
    reads back equal to the call record, published to the topic-shaped folder
    ``topic_path`` (a fresh one when none is given)."""
    messages = topic_messages(call_feed(spark, tables_dir), CALL_TOPIC)
    calls = distinct_messages(ops.classify_calls(messages), exact_copies=False).where(
        "reason is null or reason = 'missing_call_time'")
    out = calls.select("partition", "offset", F.lit(topic).alias("topic"), F.lit(None).alias("key"),
                       ops.call_json(calls).alias("value"))
    published = write_messages(out, topic_path or f"{fresh_dir(spark, 'call-publish')}/messages",
                               ["partition", "offset"])
    return published.select("partition", "offset", "key", F.col("value").cast("string").alias("value"))


def call_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late calls reach the topic, per event-time day: the input for choosing
    the watermark of the late-bounded stream."""
    messages = topic_messages(call_feed(spark, tables_dir), CALL_TOPIC)
    calls = distinct_messages(ops.parse_calls(messages, ["call_date_time"],
                                              keep=("topic", "partition", "offset", "timestamp")),
                              exact_copies=False)
    return ops.delivery_lag(calls)


def call_type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per raw type name, grouped under a normalized key (trimmed, spaces
    collapsed, lower case) with the number of variants of each key."""
    return ops.type_variants(distinct_calls(spark, tables_dir, ["original_crime_type_name"]))


def call_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a call type came in far more often than in the four weeks before."""
    return ops.surges(distinct_calls(spark, tables_dir, ["original_crime_type_name", "call_date_time"]))


def call_type_spread(spark: SparkSession, tables_dir: str, summaries_path: str | None = None) -> DataFrame:
    """Call types ranked per day and month, and from how many addresses their calls came.
    A summary per day and type is added to ``summaries_path`` (a fresh folder when none is
    given); everything else comes from the summaries stored there."""
    path = summaries_path or f"{fresh_dir(spark, 'call-spread')}/summaries"
    summaries = ops.daily_summary(distinct_calls(spark, tables_dir, ["original_crime_type_name", "call_date_time", "address"]))
    summaries.write.mode("append").parquet(path)
    return ops.type_spread(spark.read.schema(summaries.schema).parquet(path))


def call_payload_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields the call messages carry and of what type, month by month."""
    messages = topic_messages(call_feed(spark, tables_dir), CALL_TOPIC)
    # Objects that repeat a name count like others.
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        fields = stored(ops.payload_fields(messages), "payload-fields")
    finally:
        spark.conf.set(setting, before)
    return ops.payload_drift(stored(ops.count_fields(fields), "payload-counts"))


def call_feed_inspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the feed, all topics, with key and payload as text."""
    return inspect_messages(distinct_messages(call_feed(spark, tables_dir).select(
        "topic", "partition", "offset", "timestamp", "key", "value")))


def topic_source(spark: SparkSession, tables_dir: str, topic: str = CALL_TOPIC) -> DataFrame:
    """The messages of one topic in the message envelope, each once."""
    return distinct_messages(topic_messages(call_feed(spark, tables_dir), topic))


def topic_pattern_source(spark: SparkSession, tables_dir: str,
                         pattern: str = ARRIVAL_TOPIC_PATTERN) -> DataFrame:
    """Messages of every table whose whole topic name matches ``pattern``."""
    parts = [call_feed(spark, tables_dir).select(
        "topic", "partition", "offset", F.lit(None).cast("long").alias("key_timestamp"))]
    for name in ("arrivals", "turnstile_readings", "weather_readings"):
        parts.append(read_table(spark, tables_dir, name).select(
            "topic", "partition", "offset", "key_timestamp"))
    matched = [pattern_messages(p, pattern) for p in parts]
    union = matched[0]
    for part in matched[1:]:
        union = union.unionByName(part)
    return distinct_messages(union)


# Reference SQL (DuckDB) for the call jobs. Shared steps: distinct messages of the
# call topic, payload text only when valid UTF-8 holding a JSON object, strict
# UTC parse of the call time.
_CALLS_CTE = r"""
WITH msgs AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", value
    FROM call_feed WHERE topic = 'dispatch.service-calls.v1'
), txt AS (
    SELECT "partition", "offset", value, try(decode(value)) AS t FROM msgs
), obj AS (
    SELECT "partition", "offset", value,
           CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT'
                THEN t::JSON END AS j
    FROM txt
), calls AS (
    SELECT "partition", "offset", value, j,
           j->>'$.original_crime_type_name' AS original_crime_type_name,
           j->>'$.disposition' AS disposition,
           CASE WHEN regexp_full_match(j->>'$.call_date_time',
                                       '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
                THEN try_strptime(j->>'$.call_date_time', '%Y-%m-%dT%H:%M:%S.%g') END
               AS call_date_time
    FROM obj
)
"""

_TIME_SQL = ("CASE WHEN regexp_full_match(j->>'$.{0}', "
             "'\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}') "
             "THEN try_strptime(j->>'$.{0}', '%Y-%m-%dT%H:%M:%S.%g') END AS {0}")

CALL_RECORDS_SQL = _CALLS_CTE + "SELECT \"partition\", \"offset\", " + ", ".join(
    _TIME_SQL.format(name) if name in ops.TIME_FIELDS else f"j->>'$.{name}' AS {name}"
    for name in ops.CALL_FIELDS) + " FROM calls"

HOURLY_CALL_COUNTS_SQL = _CALLS_CTE + """
SELECT original_crime_type_name, disposition,
       date_trunc('hour', call_date_time) AS window_start,
       date_trunc('hour', call_date_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS "count"
FROM calls WHERE call_date_time IS NOT NULL
GROUP BY ALL
"""

HOURLY_CALL_STATS_SQL = _CALLS_CTE + """
SELECT c.original_crime_type_name, c.disposition,
       date_trunc('hour', c.call_date_time) AS window_start,
       date_trunc('hour', c.call_date_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS "count", r.description
FROM calls c JOIN radio_codes r ON c.disposition = r.disposition_code
WHERE c.call_date_time IS NOT NULL
GROUP BY ALL
"""

HOURLY_OUTCOME_COUNTS_SQL = _CALLS_CTE + """
SELECT r.description,
       date_trunc('hour', c.call_date_time) AS window_start,
       date_trunc('hour', c.call_date_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS "count"
FROM calls c JOIN radio_codes r ON c.disposition = r.disposition_code
WHERE c.call_date_time IS NOT NULL
GROUP BY ALL
"""

CALL_FEED_QUARANTINE_SQL = _CALLS_CTE + """
SELECT "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN j IS NULL THEN 'bad_json'
            ELSE 'missing_call_time' END AS reason
FROM calls WHERE call_date_time IS NULL
"""

CALL_TYPE_VARIANTS_SQL = _CALLS_CTE + r"""
SELECT lower(trim(regexp_replace(original_crime_type_name, '\s+', ' ', 'g'))) AS type_key,
       original_crime_type_name, count(*) AS calls,
       count(*) OVER (PARTITION BY lower(trim(regexp_replace(original_crime_type_name, '\s+', ' ', 'g'))))
           AS variants
FROM calls GROUP BY original_crime_type_name
"""

EPOCH_MILLIS_KEY_SQL = _CALLS_CTE + """
SELECT "partition", "offset", epoch_ms(call_date_time) AS key_ms FROM calls
"""

TOPIC_SOURCE_SQL = """
SELECT DISTINCT ON ("partition", "offset") key, value, topic, "partition", "offset",
       "timestamp", "timestampType"
FROM call_feed WHERE topic = 'dispatch.service-calls.v1'
"""

TOPIC_PATTERN_SOURCE_SQL = r"""
SELECT DISTINCT topic, "partition", "offset", key_timestamp FROM (
    SELECT topic, "partition", "offset", NULL::BIGINT AS key_timestamp FROM call_feed
    UNION ALL SELECT topic, "partition", "offset", key_timestamp FROM arrivals
    UNION ALL SELECT topic, "partition", "offset", key_timestamp FROM turnstile_readings
    UNION ALL SELECT topic, "partition", "offset", key_timestamp FROM weather_readings
) WHERE regexp_full_match(topic, '^transit\.metro\.station\.arrivals\..*')
"""

_PUBLISHED_FIELD_SQL = ("CASE WHEN regexp_full_match(j->>'$.{0}', "
                        "'\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}') "
                        "THEN strftime(try_strptime(j->>'$.{0}', '%Y-%m-%dT%H:%M:%S.%g'), "
                        "'%Y-%m-%dT%H:%M:%S.%g') END")

CALL_PUBLISH_SQL = _CALLS_CTE + "SELECT \"partition\", \"offset\", NULL::BLOB AS key, json_object(" + \
    ", ".join(f"'{name}', " + (_PUBLISHED_FIELD_SQL.format(name) if name in ops.TIME_FIELDS
                               else f"j->>'$.{name}'") for name in ops.CALL_FIELDS) + \
    ")::VARCHAR AS value FROM calls WHERE j IS NOT NULL"
