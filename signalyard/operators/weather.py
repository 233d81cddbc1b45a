"""Weather jobs: the current reading, display labels, seasons and the on-the-hour
filter of the feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions import transit as fx
from signalyard.functions.times import MS_PER_HOUR, utc_date
from signalyard.operators.sequence import DEFAULT_BUCKET_MS, previous_in_sequence
from signalyard.schemas import MESSAGE_ID

SEQ = ["key_timestamp", "topic", "partition", "offset"]


def latest_weather(readings: DataFrame, order: Sequence[str] = SEQ) -> DataFrame:
    """Exactly one row: temperature and status of the newest reading by ``order``
    (the event sequence, so late deliveries compete by event time), or 70.0 and
    sunny when there are none. A global partial aggregate: one candidate per
    task, then one row."""
    newest = F.max_by(F.struct("temperature", "status"), F.struct(*[F.col(c) for c in order]))
    row = readings.agg(newest.alias("_w"))
    return row.select(
        F.coalesce(F.col("_w.temperature"), F.lit(fx.DEFAULT_TEMPERATURE).cast("float"))
        .alias("temperature"),
        F.coalesce(F.col("_w.status"), F.lit(fx.DEFAULT_STATUS)).alias("status"))


def weather_labels(readings: DataFrame) -> DataFrame:
    return readings.select(*MESSAGE_ID,
                           fx.temperature_label(F.col("temperature")).alias("temperature_label"),
                           fx.status_label(F.col("status")).alias("status_label"))


def board_weather(current: DataFrame) -> DataFrame:
    return current.select(fx.temperature_label(F.col("temperature")).alias("temperature_label"),
                          fx.status_label(F.col("status")).alias("status_label"))


def season_baselines(readings: DataFrame, winter: Sequence[int] = fx.WINTER_MONTHS,
                     summer: Sequence[int] = fx.SUMMER_MONTHS) -> DataFrame:
    month = F.month(utc_date(F.col("key_timestamp")))
    return readings.select(*MESSAGE_ID, month.alias("month"),
                           fx.season(month, winter, summer).alias("season"),
                           fx.season_baseline(month, winter, summer).alias("baseline"))


def on_the_hour(readings: DataFrame) -> DataFrame:
    """Readings taken in minute 0 of an hour (UTC), fields unchanged."""
    minute = F.pmod(F.floor(F.col("key_timestamp") / 60_000), F.lit(60))
    return readings.where(minute == 0).select(*MESSAGE_ID, "key_timestamp", "temperature",
                                              "status")


def status_periods(readings: DataFrame, first_ms: int, last_ms: int) -> DataFrame:
    """The weather between two moments, hour by hour: ``hour, status, from_ms, to_ms``, with
    the hour counted from the epoch. A reading's status holds until the next one, the default
    before the first. Event rows find their weather by an ordinary join on their hour."""
    facts = readings.select(*SEQ, "status", F.lit(0).alias("_all"))
    linked = previous_in_sequence(facts, ["_all"], SEQ, ["key_timestamp", "status"], F.floor(F.col("key_timestamp") / DEFAULT_BUCKET_MS))
    past = linked.select(F.coalesce("prev_status", F.lit(fx.DEFAULT_STATUS)).alias("status"),
                         F.coalesce("prev_key_timestamp", F.lit(first_ms)).alias("from_ms"), F.col("key_timestamp").alias("to_ms"))
    newest = facts.agg(F.max_by(F.struct("status", "key_timestamp"), F.struct(*SEQ)).alias("last")).select(
        F.coalesce("last.status", F.lit(fx.DEFAULT_STATUS)).alias("status"),
        F.coalesce("last.key_timestamp", F.lit(first_ms)).alias("from_ms"), F.lit(last_ms + 1).alias("to_ms"))
    clipped = past.unionByName(newest).select("status", F.greatest("from_ms", F.lit(first_ms)).alias("from_ms"),
                                              F.least("to_ms", F.lit(last_ms + 1)).alias("to_ms")).where("from_ms < to_ms")
    hours = F.sequence(F.floor(F.col("from_ms") / MS_PER_HOUR), F.floor((F.col("to_ms") - 1) / MS_PER_HOUR))
    start = F.col("hour") * MS_PER_HOUR
    return clipped.withColumn("hour", F.explode(hours)).select(
        "hour", "status", F.greatest("from_ms", start).alias("from_ms"), F.least("to_ms", start + MS_PER_HOUR).alias("to_ms"))


def running_times(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """How long each line's trains ran in each kind of weather, and how long the same parts
    of their trips usually take. A trip is split where the weather changes on the way; usual
    is the mean duration on its section. Trips that took no time are left out."""
    section = ["line", "from_station_id", "from_direction", "to_station_id"]
    timed = trips.select(*section, "start_ms", "end_ms", (F.col("end_ms") - F.col("start_ms")).alias("ms")).where("ms > 0")
    first, last = timed.agg(F.min("start_ms"), F.max("end_ms")).first()
    usual = timed.groupBy(*section).agg(F.avg("ms").alias("usual"))
    hours = F.sequence(F.floor(F.col("start_ms") / MS_PER_HOUR), F.floor((F.col("end_ms") - 1) / MS_PER_HOUR))
    parts = timed.join(usual, section).withColumn("hour", F.explode(hours)).join(
        status_periods(readings, first or 0, last or 0), "hour")
    shared = F.least("end_ms", "to_ms") - F.greatest("start_ms", "from_ms")
    return (parts.withColumn("shared", shared).where("shared > 0").groupBy("line", "status")
            .agg(F.sum("shared").alias("running_ms"), F.sum(F.col("usual") * F.col("shared") / F.col("ms")).alias("usual_ms"))
            .withColumn("ratio", F.col("running_ms") / F.col("usual_ms")))
