"""Station jobs: the line transform, line membership, the per-line station lists
and topology, the station registry, ordering, and the constrained bulk load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions import transit as fx
from signalyard.operators.sequence import global_row_number
from signalyard.sources.topics import STATION_CAPTURE_TOPIC

# Limits of the station table's text columns, in characters.
COLUMN_LIMITS = {"direction_id": 1, "stop_name": 70, "station_name": 70,
                 "station_descriptive_name": 200}
# Columns the station table declares NOT NULL besides its key; ``order`` may be null.
REQUIRED_COLUMNS = ["direction_id", "stop_name", "station_name", "station_descriptive_name",
                    "station_id", "red", "blue", "green"]

STOP_COLUMNS = ["stop_id", "direction_id", "stop_name", "station_name",
                "station_descriptive_name", "station_id", "order", "red", "blue", "green"]


def transform_stations(stops: DataFrame, strict: bool = False) -> DataFrame:
    """One transformed station record per stop record: key (station id as text),
    station_id, station_name, order and a single line name, plus the stop_id the
    record came from. Stateless, so it runs the same on a stream."""
    return stops.select(
        F.col("station_id").cast("string").alias("key"),
        "station_id", "station_name", "order",
        fx.line_from_flags(F.col("red"), F.col("blue"), F.col("green"), strict).alias("line"),
        "stop_id")


def station_registry(transformed: DataFrame) -> DataFrame:
    """Current station list per line: for each (line, station_id) the record with
    the largest stop_id wins (then the greatest name, then order; nulls lowest).

    An order-insensitive maximum, so records may arrive in any order or across
    micro-batches; runs as an update-mode aggregate on a stream.
    """
    winner = F.max(F.struct("stop_id", "station_name", "order")).alias("_w")
    return (transformed.groupBy("line", "station_id").agg(winner)
            .select("line", "station_id", F.col("_w.station_name").alias("station_name"),
                    F.col("_w.order").alias("order")))


def line_membership(stops: DataFrame) -> DataFrame:
    """One row per stop and line whose flag is set, in a single scan; unflagged stops
    belong to no line and a stop with two flags appears twice."""
    flags = F.array(*[F.struct(F.lit(line).alias("line"), F.col(line).alias("flag"))
                      for line in fx.LINES])
    exploded = stops.select(F.inline(flags), "stop_id", "station_id", "station_name", "order")
    return exploded.where(F.col("flag")).select("line", "stop_id", "station_id",
                                                "station_name", "order")


def route_order(order_col: str = "order", tie_col: str = "stop_id"):
    """Route order: order ascending with nulls last, then the tie column."""
    return [F.col(order_col).asc_nulls_last(), F.col(tie_col).asc()]


def distinct_stations(membership: DataFrame, key: str = "station_name") -> DataFrame:
    """Collapse each line's stops to one row per ``key`` (station name by default),
    keeping the first stop in route order and its station_id, order and stop_id."""
    first = F.min_by(
        F.struct("station_id", "order", "stop_id", "station_name"),
        F.struct(F.col("order").isNull(), F.col("order"), F.col("stop_id"), F.col("station_id")),
    ).alias("_first")
    kept = membership.groupBy("line", key).agg(first)
    cols = {"station_id": "_first.station_id", "order": "_first.order",
            "stop_id": "_first.stop_id", "station_name": "_first.station_name"}
    cols.pop(key)
    return kept.select("line", key, *[F.col(v).alias(k) for k, v in cols.items()]).select(
        "line", "station_name", "station_id", "order", "stop_id")


def line_topology(stations: DataFrame) -> DataFrame:
    """Position of each station on its line and its neighbours: prev (the a side)
    and next (the b side), null past the ends. One window per line; a line holds a
    few hundred stations at most."""
    w = Window.partitionBy("line").orderBy(*route_order())
    return stations.select(
        "line", F.row_number().over(w).alias("position"), "station_id", "station_name",
        F.lag("station_id").over(w).alias("prev_station_id"),
        F.lead("station_id").over(w).alias("next_station_id"))


def stops_in_order(stops: DataFrame) -> DataFrame:
    """All stops numbered 1..n by order (nulls last), then stop_id."""
    numbered = global_row_number(stops.select("stop_id", "order"), ["order", "stop_id"], "rank",
                                 nulls_last=["order"])
    return numbered.select(F.col("rank").cast("int").alias("rank"), "stop_id", "order")


def board_order(registry: DataFrame) -> DataFrame:
    """Display order of the board: lines alphabetically, stations numbered from 1 by
    order (nulls last), then station_id."""
    w = Window.partitionBy("line").orderBy(*route_order("order", "station_id"))
    return registry.select("line", F.row_number().over(w).alias("board_position"),
                           "station_id", "order")


def load_violations(stops: DataFrame) -> DataFrame:
    """Every (stop_id, rule) broken by at least one row: primary_key (repeated or
    null stop_id), not_null (a required column is null) and length (a text column
    longer than its limit, in characters)."""
    repeated = (stops.groupBy("stop_id").count()
                .where((F.col("count") > 1) | F.col("stop_id").isNull())
                .select("stop_id", F.lit("primary_key").alias("rule")))
    not_null = F.when(F.greatest(*[F.col(c).isNull() for c in REQUIRED_COLUMNS]),
                      F.lit("not_null"))
    too_long = F.when(F.greatest(*[F.coalesce(F.char_length(c) > limit, F.lit(False))
                                   for c, limit in COLUMN_LIMITS.items()]), F.lit("length"))
    row_rules = (stops.select("stop_id", F.explode(F.array(not_null, too_long)).alias("rule"))
                 .where(F.col("rule").isNotNull()))
    return repeated.unionByName(row_rules).distinct()


def capture_rows(stops: DataFrame, mark: int | None = None,
                 topic: str = STATION_CAPTURE_TOPIC) -> DataFrame:
    """Rows whose stop_id exceeds ``mark`` (all rows when None) as JSON messages
    with the ten stop columns, nulls written as null."""
    rows = stops if mark is None else stops.where(F.col("stop_id") > F.lit(mark))
    value = F.to_json(F.struct(*[F.col(c) for c in STOP_COLUMNS]), {"ignoreNullFields": "false"})
    return rows.select(F.lit(topic).alias("topic"), "stop_id", value.alias("value"))


def station_names(stops: DataFrame) -> DataFrame:
    """Name of each station id: that of its stop with the smallest stop_id."""
    return stops.groupBy("station_id").agg(
        F.min_by("station_name", F.struct("stop_id", "station_name")).alias("station_name"))


def shared_topics(names: DataFrame, topic: Column) -> DataFrame:
    """Station ids whose per-station topic (``topic``, computed from the name) is
    shared with at least one other station id: one row per such station, with the
    number of stations on its topic."""
    topics = names.select("station_id", topic.alias("target_topic")).where(
        F.col("target_topic").isNotNull())
    per_topic = F.count(F.lit(1)).over(Window.partitionBy("target_topic"))
    return (topics.withColumn("station_count", per_topic)
            .where(F.col("station_count") > 1)
            .select("target_topic", "station_id", "station_count"))
