"""Service-call jobs: parse call messages, validate them, count calls per type,
disposition and event-time hour, and label the counts from the code table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalyard.functions.times import parse_utc_time, utc_day, utc_text
from signalyard.operators.common import distinct_messages
from signalyard.schemas import CALL

CALL_FIELDS = [f.name for f in CALL.fields]
TIME_FIELDS = [f.name for f in CALL.fields if isinstance(f.dataType, T.TimestampType)]


# Strict JSON: no quotes other than double ones, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SEAL = "_seal"


def computed_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a costly ``value``, which is computed once however often the function
    names it. Named in several places of an expression, it may be computed for each."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def single_object(value: Column, object_type: str) -> Column:
    """A payload parsed as ``object_type``, a map or a struct with a field ``_seal``; null when the value is null, not valid UTF-8 or
    not one JSON object and nothing else.

    The parser stops after the first value it finds, so the text is read as the first of
    two elements of an array. The second names the hash of the text, which the text itself
    cannot hold: whatever follows the object keeps it from being found in its place.
    """
    text = value.cast("string")
    seal = F.xxhash64(text).cast("string")
    sealed = F.concat(F.lit("["), text, F.lit(f',{{"{_SEAL}":"'), seal, F.lit('"}]'))
    parsed = F.from_json(sealed, f"array<{object_type}>", STRICT_JSON)
    whole = lambda found: F.when((F.size(found) == 2) & (F.get(found, F.lit(1))[_SEAL].cast("string") == seal), F.get(found, F.lit(0)))
    return F.when(F.is_valid_utf8(text), computed_once(parsed, whole))


def payload_object(value: Column, fields: Sequence[str] = CALL_FIELDS) -> Column:
    """Struct of the requested fields, as text, from a JSON object payload; null when the
    value is no such payload (see :func:`single_object`). Only the needed fields are
    materialised; every field travels as text, so that time layouts can be checked
    strictly afterwards. A repeated key gives its last value."""
    sealed = single_object(value, f"struct<{', '.join(f'`{name}` string' for name in [*fields, _SEAL])}>")
    return computed_once(sealed, lambda found: found.dropFields(_SEAL))


def _typed(fields: Sequence[str]) -> list[Column]:
    """The call fields of a parsed payload ``_obj``, times as timestamps."""
    return [(parse_utc_time(F.col("_obj")[name]) if name in TIME_FIELDS else F.col("_obj")[name]).alias(name)
            for name in fields]


def parse_calls(messages: DataFrame, fields: Sequence[str] = CALL_FIELDS,
                keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Typed call rows, one per message, with the ``keep`` envelope columns.

    Fields take the text of the same-named top-level key (absent keys and JSON
    null give null). Time fields are timestamps read as
    ``yyyy-MM-dd'T'HH:mm:ss.SSS`` in UTC; other text gives null for that field
    only. A payload that is null, not valid UTF-8 or not one JSON object gives all
    nulls (see :func:`payload_object`). The parsed payload comes out of a generator, which
    keeps later filters on its fields from being pushed below the parse and evaluated
    twice.
    """
    parsed = messages.select(*keep, F.explode(F.array(payload_object(F.col("value"), fields))).alias("_obj"))
    return parsed.select(*keep, *_typed(fields))


def with_reason(messages: DataFrame, fields: Sequence[str] = CALL_FIELDS) -> DataFrame:
    """Messages with their payload parsed once into ``_obj`` and the ``reason`` why they
    are unusable, null for a usable call.

    ``null_value``: no payload. ``bad_json``: not valid UTF-8 text holding one JSON
    object. ``missing_call_time``: call_date_time absent, null or not of the form
    ``yyyy-MM-dd'T'HH:mm:ss.SSS``. ``fields`` must name call_date_time.
    """
    parsed = messages.withColumn("_obj", payload_object(F.col("value"), fields))
    return parsed.withColumn("reason", F.when(F.col("value").isNull(), F.lit("null_value"))
                             .when(F.col("_obj").isNull(), F.lit("bad_json"))
                             .when(parse_utc_time(F.col("_obj.call_date_time")).isNull(), F.lit("missing_call_time")))


def classify_calls(messages: DataFrame) -> DataFrame:
    """Every call message with its quarantine ``reason`` (null for a valid call)
    and its call fields, so valid and quarantined messages can be written in one
    pass, partitioned by ``outcome``. The payload is parsed once."""
    return with_reason(messages).select(
        "topic", "partition", "offset", "reason", *_typed(CALL_FIELDS),
        F.when(F.col("reason").isNull(), "valid").otherwise("quarantined").alias("outcome"))


def count_calls_by_hour(calls: DataFrame) -> DataFrame:
    """Calls per type, disposition and tumbling event-time hour [start, end).

    Calls without a usable call time are dropped; null types and dispositions
    form groups of their own. Works on batch and streaming frames.
    """
    counted = (calls.where(F.col("call_date_time").isNotNull())
               .groupBy("original_crime_type_name", "disposition",
                        F.window("call_date_time", "1 hour").alias("w"))
               .count())
    return counted.select("original_crime_type_name", "disposition",
                          F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "count")


def disposition_lookup(codes: DataFrame) -> DataFrame:
    """The code table with its key renamed to match the call stream."""
    return codes.withColumnRenamed("disposition_code", "disposition")


def label_counts(counts: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach each count's code description; unmatched dispositions drop out.

    The counts are aggregated before the join, so the join sees one row per group,
    not one per call. Matching is exact (case and spaces matter) and the output
    keeps a single ``disposition`` column.
    """
    lookup = disposition_lookup(codes).select("disposition", "description")
    return counts.join(lookup, on="disposition", how="inner").select(
        "original_crime_type_name", "disposition", "window_start", "window_end",
        "count", "description")


def count_outcomes_by_hour(calls: DataFrame, codes: DataFrame) -> DataFrame:
    """Calls per code description and event-time hour, so codes sharing a meaning
    add up. Counts per disposition first, then labels, then sums per description."""
    per_code = (calls.where(F.col("call_date_time").isNotNull())
                .groupBy("disposition", F.window("call_date_time", "1 hour").alias("w"))
                .count())
    lookup = disposition_lookup(codes).select("disposition", "description")
    return (per_code.join(lookup, on="disposition", how="inner")
            .groupBy("description", F.col("w.start").alias("window_start"),
                     F.col("w.end").alias("window_end"))
            .agg(F.sum("count").cast("long").alias("count")))


def call_json(calls: DataFrame) -> Column:
    """One JSON object per call with all fourteen fields; nulls written as null and
    times in the feed's own UTC layout, so the text parses back to the same instant."""
    fields = []
    for name in CALL_FIELDS:
        if name in TIME_FIELDS:
            fields.append(utc_text(F.col(name)).alias(name))
        else:
            fields.append(F.col(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def epoch_millis_key(calls: DataFrame) -> DataFrame:
    """Message key of each call in epoch milliseconds of its own event time, so
    republishing gives the same keys; null when the call time is null."""
    return calls.select("partition", "offset",
                        F.unix_millis(F.col("call_date_time")).alias("key_ms"))


def delivery_lag(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per event-time day (UTC): calls with a usable time, and how late they were
    delivered (envelope time minus call time, in seconds): approximate median,
    95th and 99th percentiles (relative rank error 1 / ``accuracy``), the
    maximum, and calls delivered more than one and more than 24 hours late. The
    figures to size the watermark of the late-bounded stream."""
    lag = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("call_date_time"))) / 1e6
    timed = calls.where(F.col("call_date_time").isNotNull()).select(
        utc_day(F.col("call_date_time")).alias("day"), lag.alias("lag_s"))
    quantiles = F.percentile_approx("lag_s", [0.5, 0.95, 0.99], accuracy)
    return (timed.groupBy("day")
            .agg(F.count(F.lit(1)).alias("calls"), quantiles.alias("_q"),
                 F.max("lag_s").alias("max_lag_s"),
                 F.count(F.when(F.col("lag_s") > 3600, 1)).alias("late_over_1h"),
                 F.count(F.when(F.col("lag_s") > 86400, 1)).alias("late_over_24h"))
            .select("day", "calls", F.col("_q")[0].alias("p50_lag_s"),
                    F.col("_q")[1].alias("p95_lag_s"), F.col("_q")[2].alias("p99_lag_s"),
                    "max_lag_s", "late_over_1h", "late_over_24h"))


def type_key(name: Column) -> Column:
    """Call type name trimmed, inner runs of white space collapsed and lower-cased,
    so spelling variants of one type share a key."""
    return F.lower(F.trim(F.regexp_replace(name, r"\s+", " ")))


def type_variants(calls: DataFrame) -> DataFrame:
    """Calls per raw type name beside the normalized key it falls under and the
    number of raw variants sharing that key. Counting happens per raw name first
    (a partial aggregate), so only the short list of names is regrouped."""
    per_name = calls.groupBy("original_crime_type_name").agg(F.count(F.lit(1)).alias("calls"))
    keyed = per_name.withColumn("type_key", type_key(F.col("original_crime_type_name")))
    variants = F.count(F.lit(1)).over(Window.partitionBy("type_key"))
    return keyed.select("type_key", "original_crime_type_name", "calls",
                        variants.alias("variants"))


def surges(calls: DataFrame, days: int = 28, least_variance: int = 784) -> DataFrame:
    """Days on which a call type came in far more often than in the ``days`` before:
    more than three standard deviations above their mean, a deviation below 1 counting
    as 1. Days without calls count as 0; a day is judged once the feed covers the days
    before it. Compared in whole numbers, so no rounding decides."""
    daily = (calls.where(F.col("call_date_time").isNotNull())
             .groupBy("original_crime_type_name", utc_day(F.col("call_date_time")).alias("day"))
             .agg(F.count(F.lit(1)).alias("calls")).withColumn("_n", F.unix_date("day")))
    first = F.lit(daily.agg(F.min("_n")).first()[0]).cast("int")
    before = Window.partitionBy("original_crime_type_name").orderBy("_n").rangeBetween(-days, -1)
    usual = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    judged = daily.withColumns({"_s": usual(F.col("calls")), "_q": usual(F.col("calls") * F.col("calls"))})
    above = days * F.col("calls") - F.col("_s")
    spread = F.greatest(days * F.col("_q") - F.col("_s") * F.col("_s"), F.lit(least_variance))
    return judged.where((F.col("_n") - days >= first) & (above > 0) & (above * above > 9 * spread)).select(
        "original_crime_type_name", "day", "calls", (F.col("_s") / days).alias("usual"))


def daily_summary(calls: DataFrame) -> DataFrame:
    """Calls per UTC day and type with a sketch of their addresses. Summaries of further
    calls can be stored beside earlier ones, also for the same days."""
    timed = calls.where(F.col("call_date_time").isNotNull())
    # 2^16 registers: a standard error of 0.4 %.
    return timed.groupBy(utc_day(F.col("call_date_time")).alias("day"), "original_crime_type_name").agg(
        F.count(F.lit(1)).alias("calls"), F.hll_sketch_agg("address", F.lit(16)).alias("address_sketch"))


def type_spread(summaries: DataFrame) -> DataFrame:
    """Call types ranked by their calls per day and month, with the number of different
    addresses, from daily summaries alone."""
    periods = F.inline(F.array(F.struct(F.lit("day").alias("period"), F.col("day").alias("period_start")),
                               F.struct(F.lit("month").alias("period"), F.trunc("day", "month").alias("period_start"))))
    added = summaries.select("*", periods).groupBy("period", "period_start", "original_crime_type_name").agg(
        F.sum("calls").alias("calls"), F.hll_sketch_estimate(F.hll_union_agg("address_sketch")).cast("double").alias("addresses"))
    rank = F.rank().over(Window.partitionBy("period", "period_start").orderBy(F.desc("calls")))
    return added.select("period", "period_start", "original_crime_type_name", "calls", rank.alias("rank"), "addresses")


# JSON types by the first letters of the type that a value is read as, tried in this order:
# most values are texts or null.
JSON_TYPES = {"STRING": "string", "VOID": "null", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array"}


def payload_fields(messages: DataFrame) -> DataFrame:
    """The fields of each message whose payload is one JSON object, as an array of
    ``field, json_type``, with the UTC ``month`` of its delivery."""
    payload = F.col("_payload")
    kind = lambda value: F.coalesce(*[F.when(F.schema_of_variant(value).startswith(name), F.lit(json)) for name, json in JSON_TYPES.items()],
                                    F.lit("number"))
    field = lambda name, value: F.struct(name.alias("field"), kind(value).alias("json_type"))
    names = F.array_distinct(F.map_keys(payload))
    # Only where a name is repeated are values looked up by name, which gives the first of them.
    fields = F.when(F.size(names) == F.size(payload), F.zip_with(F.map_keys(payload), F.map_values(payload), field)).otherwise(
        F.transform(names, lambda name: field(name, F.try_element_at(payload, name))))
    # As in parse_calls, the generator keeps the payload from being parsed for each use.
    parsed = messages.select("topic", "partition", "offset", "timestamp",
                             F.explode(F.array(single_object(F.col("value"), "map<string, variant>"))).alias("_payload"))
    return parsed.where(payload.isNotNull()).select(
        "topic", "partition", "offset", F.trunc(utc_day(F.col("timestamp")), "month").alias("month"), F.sort_array(fields).alias("fields"))


def count_fields(fields: DataFrame) -> DataFrame:
    """Messages per ``month, field, json_type`` from stored :func:`payload_fields`, each
    message once, with the null field for all messages of the month.

    Few different lists of fields occur, so copies are told apart by a number for the list
    and not by the list itself, which keeps the rows of that step narrow."""
    number = F.xxhash64("fields").alias("shape")
    once = distinct_messages(fields.select("topic", "partition", "offset", "month", number), exact_copies=False)
    shapes = fields.select("fields").distinct().select(number, "fields")
    everyone = F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type"))
    counts = once.groupBy("month", "shape").agg(F.count(F.lit(1)).alias("messages"))
    return (counts.join(shapes, "shape").select("month", "messages", F.inline(F.array_append("fields", everyone)))
            .groupBy("month", "field", "json_type").agg(F.sum("messages").alias("messages")))


def payload_drift(counts: DataFrame) -> DataFrame:
    """Messages per month, field and type of value; ``absent`` counts those that lack a field
    which any message has. ``counts`` has ``month, field, json_type, messages``, with the null
    field for all messages of the month."""
    months = counts.where("field is null").select("month", F.col("messages").alias("all"))
    present = counts.where("field is not null")
    fields = present.select("field").distinct()
    having = present.groupBy("month", "field").agg(F.sum("messages").alias("having"))
    # A row for each month and field: a few hundred, whatever the number of messages.
    absent = months.crossJoin(fields).join(having, ["month", "field"], "left").select(
        "month", "field", F.lit("absent").alias("json_type"), (F.col("all") - F.coalesce("having", F.lit(0))).alias("messages"))
    return present.unionByName(absent.where("messages > 0"))
