"""Streams that keep the status board's state: one stateful query per feed, each
writing its changed keys per micro-batch to its own changelog. The board is then
rebuilt from the latest row per key of every changelog, so it does not depend on
how the feeds interleave or how their micro-batches are cut."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators import arrivals as arr
from signalyard.operators import board as brd
from signalyard.operators import stations as st
from signalyard.operators import turnstiles as tur
from signalyard.operators import weather as wx
from signalyard.sources.topics import keyed_json
from signalyard.streaming.runner import ChangelogSink, current_changes, latest_state, remove_folder, start

REGISTRY_KEYS = ["line", "station_id"]
PLATFORM_KEYS = ["line", "station_id", "direction"]
BOARD_TRIGGER = {"processingTime": "5 seconds"}
PAGE_SECONDS = 10

# Key of each state stream's changelog; the weather is a single row.
STATE_KEYS = {"registry": REGISTRY_KEYS, "platforms": PLATFORM_KEYS, "counts": ["station_id"], "weather": []}


def registry_updates(stops: DataFrame) -> DataFrame:
    """Registry upserts from stop records (update mode)."""
    return st.station_registry(st.transform_stations(stops))


def platform_updates(arrivals: DataFrame) -> DataFrame:
    """Latest event per platform from arrivals (update mode). A clear in a later
    micro-batch overrides a set from an earlier one, since state keeps the
    latest by event sequence, not by batch."""
    return arr.latest_platform_state(arr.platform_events(arrivals))


def count_updates(readings: DataFrame) -> DataFrame:
    """Running message count per station (update mode)."""
    return tur.message_counts(readings)


def weather_updates(readings: DataFrame) -> DataFrame:
    """The newest reading as one global state row (update mode). The defaults are
    applied when the board is read, so no reading yet means no row yet."""
    newest = F.max_by(F.struct("temperature", "status"),
                      F.struct(*[F.col(c) for c in wx.SEQ]))
    return readings.agg(newest.alias("_w")).select(
        F.col("_w.temperature").alias("temperature"), F.col("_w.status").alias("status"))


def summary_messages(counts: DataFrame) -> DataFrame:
    """Count changes as summary messages: station id as key, JSON value with the
    upper-case fields STATION_ID and COUNT."""
    records = tur.summary_records(counts)
    return keyed_json(records, F.col("STATION_ID"), ["STATION_ID", "COUNT"]).select("key", "value")


def start_board(stops: DataFrame, arrivals: DataFrame, readings: DataFrame, weather: DataFrame,
                work: str, *, trigger: dict | None = None, state_partitions: int | None = None) -> dict:
    """Start the board's four state streams side by side, each with its checkpoint
    and changelog under ``work``; returns the running queries by name. Restarted on
    the same folder they carry on. :func:`board_from_state` and
    :func:`weather_from_state` read the board at any time meanwhile."""
    streams = {"registry": registry_updates(stops), "platforms": platform_updates(arrivals),
               "counts": count_updates(readings), "weather": weather_updates(weather)}
    queries = {}
    for name, stream in streams.items():
        sink = ChangelogSink(changes_path(work, name), STATE_KEYS[name])
        sink.create(stream.sparkSession, stream.schema)
        queries[name] = start(stream, checkpoint=f"{work}/{name}-checkpoint", sink=sink, output_mode="update",
                              trigger=trigger or BOARD_TRIGGER, name=f"board_{name}", state_partitions=state_partitions)
    return queries


def changes_path(work: str, name: str) -> str:
    """Where the named state stream of the board keeps its changelog."""
    return f"{work}/{name}-changes"


def board_from_state(spark: SparkSession, registry_path: str, platforms_path: str,
                     counts_path: str) -> DataFrame:
    """The status board from the latest state per key of the three changelogs."""
    registry = latest_state(spark, registry_path, REGISTRY_KEYS, ["station_name", "order"])
    state = latest_state(spark, platforms_path, PLATFORM_KEYS, ["train_id", "train_status"])
    counts = latest_state(spark, counts_path, ["station_id"], ["count"])
    occupancy = arr.platform_occupancy(state, registry)
    return brd.status_board(registry, occupancy, tur.station_counts(registry, counts))


def weather_from_state(spark: SparkSession, weather_path: str) -> DataFrame:
    """Current weather from its changelog (the last emitted row), or the defaults
    before any reading."""
    return wx.latest_weather(current_changes(spark, weather_path), order=["batch_id"])


def page_from_state(spark: SparkSession, work: str) -> DataFrame:
    """The whole status page from the streams' latest state: the board in display order
    with the weather on every row. Feeds without any message leave their defaults."""
    board = board_from_state(spark, *(changes_path(work, name) for name in ("registry", "platforms", "counts")))
    positions = st.board_order(board).select("line", "station_id", "board_position")
    # The weather is one row.
    labels = wx.board_weather(weather_from_state(spark, changes_path(work, "weather")))
    return board.join(positions, ["line", "station_id"]).crossJoin(F.broadcast(labels)).select(
        "line", "board_position", "station_id", "station_name", "order", "color_code", "train_a", "train_b",
        "turnstile_count", "temperature_label", "status_label")


class FeedFailure(RuntimeError):
    """A feed of the live board ended with an error."""


class LiveBoard:
    """The status page as one service over the station, arrival, turnstile and weather feeds.

    All four run at the same time, are started and stopped together and carry on where they
    were when started again on the same ``work`` folder. :meth:`run` refreshes the page's
    table every ``refresh_seconds``; if a feed fails, it stops the others and raises a
    :class:`FeedFailure` that names the feed.
    """

    def __init__(self, stops: DataFrame, arrivals: DataFrame, readings: DataFrame, weather: DataFrame, work: str, *,
                 refresh_seconds: float = PAGE_SECONDS, trigger: dict | None = None, state_partitions: int | None = None):
        self.spark, self.work, self.refresh_seconds = stops.sparkSession, work, refresh_seconds
        self._start = lambda: start_board(stops, arrivals, readings, weather, work, trigger=trigger,
                                          state_partitions=state_partitions)
        self.queries: dict = {}
        self._pages: list[str] = []

    def start(self) -> None:
        self.queries = self._start()

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def check(self) -> None:
        """Stop everything and raise a :class:`FeedFailure` if a feed has failed."""
        for name, query in self.queries.items():
            if error := query.exception():
                self.stop()
                raise FeedFailure(f"the board's feed '{name}' failed: {error}") from error

    def refresh(self) -> None:
        """Write the page as it is now. Readers keep the last one until this one is whole."""
        path = f"{self.work}/page/version={time.time_ns()}"
        page_from_state(self.spark, self.work).write.parquet(path)
        self._pages.append(path)
        if len(self._pages) > 2:
            remove_folder(self.spark, self._pages.pop(0))

    def run(self, seconds: float | None = None) -> None:
        """Keep the page current until the feeds end, :meth:`stop` is called or ``seconds``
        have passed; the last page shows all that was processed."""
        if not self.queries:
            self.start()
        end = None if seconds is None else time.monotonic() + seconds
        try:
            while any(query.isActive for query in self.queries.values()) and (end is None or time.monotonic() < end):
                self.refresh()
                due = time.monotonic() + self.refresh_seconds
                while time.monotonic() < min(due, end or due) and any(q.isActive for q in self.queries.values()):
                    self.check()
                    time.sleep(0.1)
        finally:
            self.stop()
        self.check()
        self.refresh()


def current_page(spark: SparkSession, work: str) -> DataFrame:
    """The newest page that :class:`LiveBoard` has written."""
    pages = spark.read.parquet(f"{work}/page")
    newest = pages.agg(F.max("version")).first()[0]
    return pages.where(F.col("version") == F.lit(newest)).drop("version")
