"""Turnstile jobs: message counts and rider totals per station, the keyed changelog
reading of the topic, and the counts as the board shows them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions import transit as fx
from signalyard.functions.times import hour_of_day, hour_start, weekday
from signalyard.operators.common import latest_by_key
from signalyard.schemas import MESSAGE_ID

SEQ = ["key_timestamp", "topic", "partition", "offset"]


def message_counts(readings: DataFrame) -> DataFrame:
    """Messages per station, whatever their entries (the board's summary count).
    Partial aggregation keeps a station with most of the readings spread out."""
    return readings.groupBy("station_id").agg(F.count(F.lit(1)).alias("count"))


def rider_totals(readings: DataFrame) -> DataFrame:
    """Riders per station: the sum of num_entries over all messages."""
    return readings.groupBy("station_id").agg(F.sum("num_entries").cast("long").alias("entries"))


def upsert_counts(readings: DataFrame) -> DataFrame:
    """Message counts when messages keyed by the same timestamp replace each other:
    the latest message (greatest topic, partition, offset) per key_timestamp
    survives, and survivors are counted per station."""
    survivors = latest_by_key(readings, ["key_timestamp"], MESSAGE_ID, ["station_id"])
    return message_counts(survivors)


def changelog_table(readings: DataFrame) -> DataFrame:
    """The topic read as a table keyed by station: the newest message (by event
    sequence) per station wins, and a winning message without a value (null name
    and null entries) deletes the station."""
    return drop_deletes(changelog_latest(readings))


def changelog_latest(readings: DataFrame) -> DataFrame:
    """Newest message per station by event sequence, delete markers included; as
    an update-mode stream this is the table's state, since update mode cannot
    emit a delete."""
    return latest_by_key(readings, ["station_id"], SEQ,
                         ["station_name", "num_entries", "key_timestamp"])


def drop_deletes(latest: DataFrame) -> DataFrame:
    """Stations whose newest message carries a value (a message with neither name
    nor entries deletes its station). Apply only after taking the newest row."""
    return latest.where(F.col("station_name").isNotNull() | F.col("num_entries").isNotNull())


def summary_records(counts: DataFrame) -> DataFrame:
    """Counts in the summary record layout: upper-case STATION_ID and COUNT."""
    return counts.select(F.col("station_id").alias("STATION_ID"), F.col("count").alias("COUNT"))


def latest_summary_counts(records: DataFrame) -> DataFrame:
    """Each station's count as its newest summary record says (by batch number),
    overwriting, never adding."""
    latest = latest_by_key(records, ["STATION_ID"], ["batch_id"], ["COUNT"])
    return latest.select(F.col("STATION_ID").alias("station_id"), F.col("COUNT").alias("count"))


def station_counts(registry: DataFrame, counts: DataFrame) -> DataFrame:
    """Each registered (line, station) with its station's count, matched on the
    station alone (a station on two lines shows it on both); 0 without messages."""
    return (registry.select("line", "station_id").join(counts, "station_id", "left")
            .select("line", "station_id",
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("turnstile_count")))


def day_types(readings: DataFrame) -> DataFrame:
    """Hour of day, weekday number and both day classes of each reading (UTC)."""
    ts = F.col("key_timestamp")
    return readings.select(*MESSAGE_ID, hour_of_day(ts).alias("hour"),
                           weekday(ts).alias("weekday"), fx.day_class(ts).alias("day_class"),
                           fx.calendar_class(ts).alias("calendar_class"))


def hourly_observed(readings: DataFrame) -> DataFrame:
    """Riders counted per station and UTC clock hour."""
    return (readings.groupBy("station_id", hour_start(F.col("key_timestamp")).alias("hour_start"))
            .agg(F.sum("num_entries").cast("long").alias("observed")))


def compare_with_expected(observed: DataFrame, ridership: DataFrame, curve: DataFrame) -> DataFrame:
    """Observed riders per station and hour beside the hour's expected riders: the
    station's average for the calendar day class of the hour spread by the hourly
    curve. expected is null when that average or the hour's share is unknown; ratio is
    observed / expected, null when expected is null or 0."""
    ms = F.unix_millis(F.col("hour_start"))
    with_keys = observed.withColumn("_hour", hour_of_day(ms)).withColumn(
        "_class", fx.calendar_class(ms))
    rides = ridership.select("station_id", "weekday_rides", "saturday_rides", "sunday_rides")
    ratios = curve.select(F.col("hour").alias("_hour"), "ridership_ratio")
    joined = with_keys.join(rides, "station_id", "left").join(ratios, "_hour", "left")
    riders = (F.when(F.col("_class") == "saturday", F.col("saturday_rides"))
              .when(F.col("_class") == "sunday", F.col("sunday_rides"))
              .otherwise(F.col("weekday_rides")))
    expected = fx.entries_per_step(riders, F.col("ridership_ratio"), F.lit(1.0))
    out = joined.select("station_id", "hour_start", "observed", expected.alias("expected"))
    return out.withColumn(
        "ratio", F.when(F.col("expected") != 0, F.col("observed") / F.col("expected")))
