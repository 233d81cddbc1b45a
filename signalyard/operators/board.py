"""The live status board and the merged feed its single handler consumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions import transit as fx
from signalyard.sources.topics import ARRIVAL_TOPIC_PREFIX, STATIONS_TABLE_TOPIC, SUMMARY_TOPIC


def status_board(registry: DataFrame, occupancy: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per registered (line, station): colour, name, order, the trains at
    platforms a and b ('---' when empty) and the turnstile count. Built only from
    the latest state per key, so it does not depend on arrival order of the feeds."""
    trains = (occupancy.groupBy("line", "station_id")
              .agg(F.max(F.when(F.col("direction") == "a", F.col("train_id"))).alias("train_a"),
                   F.max(F.when(F.col("direction") == "b", F.col("train_id"))).alias("train_b")))
    board = (registry.join(trains, ["line", "station_id"], "left")
             .join(counts.select("line", "station_id", "turnstile_count"),
                   ["line", "station_id"], "left"))
    return board.select(
        "line", "station_id", "station_name", "order",
        fx.line_color_code(F.col("line")).alias("color_code"),
        fx.empty_platform_label(F.col("train_a")).alias("train_a"),
        fx.empty_platform_label(F.col("train_b")).alias("train_b"),
        F.coalesce(F.col("turnstile_count"), F.lit(0)).cast("long").alias("turnstile_count"))


def merge_feeds(stations: DataFrame, arrivals: DataFrame, summaries: DataFrame) -> DataFrame:
    """Station, arrival and summary records in one feed, columns aligned by name;
    columns a feed lacks are null."""
    station_rows = stations.select(F.lit("station").alias("feed"),
                                   F.col("station_id").cast("long").alias("station_id"), "line")
    arrival_rows = arrivals.select(F.lit("arrival").alias("feed"),
                                   F.col("station_id").cast("long").alias("station_id"),
                                   "line", "train_id")
    summary_rows = summaries.select(F.lit("summary").alias("feed"),
                                    F.col("station_id").cast("long").alias("station_id"),
                                    F.col("count").cast("long").alias("count"))
    merged = station_rows.unionByName(arrival_rows, allowMissingColumns=True).unionByName(
        summary_rows, allowMissingColumns=True)
    return merged.select("feed", "station_id", "line", "train_id", "count")


def route_topic(topic, stations_topic: str = STATIONS_TABLE_TOPIC):
    """Route of a consumed topic by the handler's rules, tried in order: the
    stations table topic, arrival topics by prefix, the summary topic, else ignored."""
    return (F.when(topic == F.lit(stations_topic), F.lit("station"))
            .when(topic.startswith(ARRIVAL_TOPIC_PREFIX), F.lit("arrival"))
            .when(topic == F.lit(SUMMARY_TOPIC), F.lit("summary"))
            .otherwise(F.lit("ignored")))
