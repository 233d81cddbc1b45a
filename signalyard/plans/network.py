"""Jobs on the running of the network over a folder of stored tables (``arrivals``,
``stops``, ``weather_readings`` and, for the audit, every feed): ``(spark, tables_dir) ->
DataFrame``, with DuckDB reference SQL beside them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import arrivals as arr
from signalyard.operators import feeds, network
from signalyard.operators import stations as st
from signalyard.operators import weather as wx
from signalyard.plans.streams import feed_stream
from signalyard.plans.transit import arrivals, section_travel_times, stops, weather
from signalyard.schemas import MESSAGE_ID
from signalyard.session import fresh_dir
from signalyard.sources.tables import read_table, stored
from signalyard.streaming import trains
from signalyard.streaming.runner import ChangelogSink, run_available

TRIP_COLUMNS = ["key_timestamp", "line", "train_id", "station_id", "direction", "prev_station_id"]


def quickest_journeys(spark: SparkSession, tables_dir: str, change_ms: int = network.CHANGE_MS) -> DataFrame:
    """The quickest journey between every two stations, changes of line included, by the
    trains' real running times."""
    sections = stored(section_travel_times(spark, tables_dir), "sections")
    return network.quickest_journeys(sections, st.line_membership(stops(spark, tables_dir)), change_ms)


def skipped_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations that trains ran past or reported twice on their way along the line."""
    stations = st.distinct_stations(st.line_membership(stops(spark, tables_dir)), "station_id")
    return network.skipped_stops(arrivals(spark, tables_dir, TRIP_COLUMNS), stations)


def service_periods(spark: SparkSession, tables_dir: str, limit_ms: int = network.SERVICE_LIMIT_MS,
                    records_per_file: int | None = None) -> DataFrame:
    """When each line really ran and how long service broke off in between, kept current by
    a stream over the arrivals."""
    work = fresh_dir(spark, "service-periods")
    messages = feed_stream(spark, tables_dir, "arrivals", work, records_per_file)
    run_available(messages, checkpoint=f"{work}/checkpoint", sink=trains.PeriodTable(f"{work}/periods", limit_ms),
                  output_mode="append", name="service_periods")
    return network.service_periods(trains.stored_periods(spark, f"{work}/periods"))


def stuck_trains(spark: SparkSession, tables_dir: str, limit_ms: int = trains.STAY_LIMIT_MS,
                 records_per_file: int | None = None) -> DataFrame:
    """Alerts for trains that stood at one station for more than ``limit_ms``, kept by a
    stream that remembers where each train was seen."""
    work = fresh_dir(spark, "stuck-trains")
    # The stream forgets what is settled, so stored arrivals come to it in the order of their time.
    updates = trains.stay_updates(feed_stream(spark, tables_dir, "arrivals", work, records_per_file, span_ms=trains.KEEP_MS // 2))
    changes = ChangelogSink(f"{work}/changes", MESSAGE_ID)
    changes.create(spark, updates.schema)
    run_available(updates, checkpoint=f"{work}/checkpoint", sink=changes, name="stuck_trains")
    return trains.stuck_trains(spark, f"{work}/changes", limit_ms)


def running_times_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much slower or faster than usual each line's trains run in each kind of weather."""
    trips = arr.trips(arrivals(spark, tables_dir, TRIP_COLUMNS))
    return wx.running_times(trips, weather(spark, tables_dir, ["key_timestamp", "status"]))


def arrival_forecast(spark: SparkSession, tables_dir: str, split: str = "2026-06-01T00:00:00+00:00") -> DataFrame:
    """Where and when each train that arrives from ``split`` on arrives next, learned from
    the arrivals before."""
    return arr.arrival_forecast(arrivals(spark, tables_dir, TRIP_COLUMNS), int(datetime.fromisoformat(split).timestamp() * 1000))


def feed_completeness(spark: SparkSession, tables_dir: str, ranges_path: str | None = None) -> DataFrame:
    """Lost and doubled messages of all feeds by topic and partition. Every missing range is
    written to ``ranges_path`` (a fresh folder when none is given)."""
    messages = None
    for name in ("call_feed", "arrivals", "turnstile_readings", "weather_readings"):
        own = read_table(spark, tables_dir, name).select(*MESSAGE_ID)
        messages = own if messages is None else messages.unionByName(own)
    path = ranges_path or f"{fresh_dir(spark, 'feed-completeness')}/missing"
    ranges = feeds.missing_ranges(messages)
    ranges.write.parquet(path)
    return feeds.completeness(messages, spark.read.schema(ranges.schema).parquet(path))


# ---- reference SQL (DuckDB) -------------------------------------------------

_SEEN_CTE = """
a AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM arrivals)"""

_TRIPS_CTE = _SEEN_CTE + """, seen AS (
    SELECT *, lag(station_id) OVER w AS seen_station, lag(direction) OVER w AS seen_direction, lag(key_timestamp) OVER w AS start_ms,
           lag(topic) OVER w AS start_topic, lag("partition") OVER w AS start_partition, lag("offset") OVER w AS start_offset
    FROM a WHERE line IN ('red', 'blue', 'green')
    WINDOW w AS (PARTITION BY line, train_id ORDER BY key_timestamp, topic, "partition", "offset")
), trips AS (
    SELECT line, seen_station AS from_station, CASE WHEN seen_direction = 'a' THEN 'a' ELSE 'b' END AS from_direction,
           station_id AS to_station, start_ms, key_timestamp AS end_ms, key_timestamp - start_ms AS ms,
           start_topic, start_partition, start_offset
    FROM seen WHERE prev_station_id = seen_station
)"""

SKIPPED_STOPS_SQL = "WITH " + _SEEN_CTE + """, flags AS (
    SELECT 'red' AS line, * FROM stops WHERE red UNION ALL SELECT 'blue', * FROM stops WHERE blue
    UNION ALL SELECT 'green', * FROM stops WHERE green
), places AS (
    SELECT line, station_id, row_number() OVER (PARTITION BY line ORDER BY "order" NULLS LAST, stop_id) AS place
    FROM (SELECT DISTINCT ON (line, station_id) * FROM flags ORDER BY line, station_id, "order" NULLS LAST, stop_id)
), runs AS (
    SELECT *, CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END AS side,
           count(*) FILTER (WHERE prev_station_id IS NULL) OVER (PARTITION BY line, train_id
               ORDER BY key_timestamp, topic, "partition", "offset") AS run
    FROM a WHERE line IN ('red', 'blue', 'green')
), steps AS (
    SELECT r.*, p.place, lag(p.place) OVER w AS prev_place, lag(side) OVER w AS prev_side
    FROM runs r JOIN places p USING (line, station_id)
    WINDOW w AS (PARTITION BY r.line, r.train_id, r.run ORDER BY r.key_timestamp, r.topic, r."partition", r."offset")
)
SELECT topic, "partition", "offset", p.station_id, 'skipped' AS kind, s.line, train_id
FROM steps s JOIN places p ON p.line = s.line AND p.place > least(s.place, prev_place) AND p.place < greatest(s.place, prev_place)
UNION ALL
SELECT topic, "partition", "offset", station_id, 'repeated', line, train_id FROM steps WHERE place = prev_place AND side = prev_side
"""

SERVICE_PERIODS_SQL = "WITH " + _SEEN_CTE + """, b AS (
    SELECT *, CASE WHEN key_timestamp - lag(key_timestamp) OVER w <= 600000 THEN 0 ELSE 1 END AS begins
    FROM a WHERE line IN ('red', 'blue', 'green') WINDOW w AS (PARTITION BY line ORDER BY key_timestamp)
), p AS (
    SELECT *, sum(begins) OVER (PARTITION BY line ORDER BY key_timestamp) AS period FROM b
), g AS (
    SELECT line, min(key_timestamp) AS start_ms, max(key_timestamp) AS end_ms, count(*) AS arrivals,
           count(DISTINCT train_id) AS trains FROM p GROUP BY line, period
)
SELECT *, lead(start_ms) OVER (PARTITION BY line ORDER BY start_ms) - end_ms AS gap_ms FROM g
"""

STUCK_TRAINS_SQL = "WITH " + _SEEN_CTE + """, s AS (
    SELECT *, lag(station_id) OVER (PARTITION BY train_id ORDER BY key_timestamp, topic, "partition", "offset") AS before FROM a
), stays AS (
    SELECT *, lead(key_timestamp) OVER (PARTITION BY train_id ORDER BY key_timestamp, topic, "partition", "offset") AS until_ms
    FROM s WHERE before IS DISTINCT FROM station_id
)
SELECT topic, "partition", "offset", train_id, line, station_id, key_timestamp AS since_ms, until_ms FROM stays
WHERE coalesce(until_ms, (SELECT max(key_timestamp) FROM a)) - key_timestamp > 240000
"""

RUNNING_TIMES_BY_WEATHER_SQL = "WITH " + _TRIPS_CTE + """, w AS (
    SELECT DISTINCT ON (topic, "partition", "offset") * FROM weather_readings
), spells AS (
    SELECT status, key_timestamp AS from_ms, lead(key_timestamp, 1, 9000000000000000) OVER (
        ORDER BY key_timestamp, topic, "partition", "offset") AS to_ms FROM w
    UNION ALL SELECT 'sunny', -9000000000000000, coalesce(min(key_timestamp), 9000000000000000) FROM w
), timed AS (
    SELECT *, avg(ms) OVER (PARTITION BY line, from_station, from_direction, to_station) AS usual FROM trips WHERE ms > 0
), parts AS (
    SELECT line, status, usual, ms, least(end_ms, to_ms) - greatest(start_ms, from_ms) AS shared
    FROM timed JOIN spells ON from_ms < end_ms AND to_ms > start_ms
)
SELECT line, status, sum(shared)::BIGINT AS running_ms, sum(usual * shared / ms) AS usual_ms, running_ms / usual_ms AS ratio
FROM parts WHERE shared > 0 GROUP BY line, status
"""

ARRIVAL_FORECAST_SQL = "WITH " + _TRIPS_CTE + """, learned AS (
    SELECT * FROM trips WHERE end_ms < 1780272000000
), led AS (
    SELECT DISTINCT ON (line, from_station, from_direction) line, from_station, from_direction, to_station
    FROM (SELECT line, from_station, from_direction, to_station, count(*) AS n FROM learned GROUP BY ALL)
    ORDER BY line, from_station, from_direction, n DESC, to_station
), usual AS (
    SELECT line, from_station, from_direction, median(ms) AS ms FROM learned GROUP BY ALL
)
SELECT a.topic, a."partition", a."offset", a.line, a.station_id, a.train_id, led.to_station AS next_station_id,
       coalesce(usual.ms, (SELECT median(ms) FROM learned))::DOUBLE AS predicted_ms, t.ms AS observed_ms
FROM (SELECT *, station_id AS from_station, CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END AS from_direction FROM a) a
LEFT JOIN led USING (line, from_station, from_direction) LEFT JOIN usual USING (line, from_station, from_direction)
LEFT JOIN trips t ON t.start_topic = a.topic AND t.start_partition = a."partition" AND t.start_offset = a."offset"
WHERE a.line IN ('red', 'blue', 'green') AND a.key_timestamp >= 1780272000000
"""

FEED_COMPLETENESS_SQL = """
WITH m AS (
    SELECT topic, "partition", "offset" FROM call_feed UNION ALL SELECT topic, "partition", "offset" FROM arrivals
    UNION ALL SELECT topic, "partition", "offset" FROM turnstile_readings UNION ALL SELECT topic, "partition", "offset" FROM weather_readings
), c AS (
    SELECT topic, "partition", "offset", count(*) AS n FROM m GROUP BY ALL
), d AS (
    SELECT *, "offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS step FROM c
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       (sum(n) - count(*))::BIGINT AS copies, (max("offset") - min("offset") + 1 - count(*))::BIGINT AS missing,
       count(*) FILTER (WHERE step > 1) AS gaps
FROM d GROUP BY topic, "partition"
"""
