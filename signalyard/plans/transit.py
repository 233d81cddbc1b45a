"""Transit board jobs over a folder of stored tables (``stops``, ``arrivals``,
``turnstile_readings``, ``weather_readings``, ``ridership_seed``,
``ridership_curve``, ``call_feed`` for topic routing).

Each function takes the session and the folder and returns its result. Topic
tables are reduced to one row per message (topic, partition, offset) after
selecting only the columns a job needs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions import transit as fx
from signalyard.operators import arrivals as arr
from signalyard.operators import board as brd
from signalyard.operators import ridership as rid
from signalyard.operators import stations as st
from signalyard.operators import turnstiles as tur
from signalyard.operators import weather as wx
from signalyard.operators.common import distinct_messages
from signalyard.schemas import MESSAGE_ID
from signalyard.session import fresh_dir
from signalyard.sources.sinks import capture_once, load_stations, write_messages, write_outcomes
from signalyard.sources.tables import read_table
from signalyard.sources.topics import (ARRIVAL_TOPIC_PREFIX, STATION_CAPTURE_TOPIC,
                                       STATIONS_TABLE_TOPIC, keyed_json)


def _messages(spark: SparkSession, tables_dir: str, name: str, columns: list[str]) -> DataFrame:
    table = read_table(spark, tables_dir, name)
    return distinct_messages(table.select(*MESSAGE_ID, *[c for c in columns if c not in MESSAGE_ID]))


def stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stops")


def arrivals(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return _messages(spark, tables_dir, "arrivals", columns)


def readings(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return _messages(spark, tables_dir, "turnstile_readings", columns)


def weather(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return _messages(spark, tables_dir, "weather_readings", columns)


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.station_registry(st.transform_stations(stops(spark, tables_dir)))


ARRIVAL_COLUMNS = ["key_timestamp", "station_id", "train_id", "direction", "train_status",
                   "prev_station_id", "prev_direction", "line"]

# ---- stations -------------------------------------------------------------


def station_transform(spark, tables_dir, topic_path: str | None = None):
    """Stops as transformed station records with one line each, keyed by station
    id, published as JSON to the stations table topic under ``topic_path`` (a fresh
    folder when none is given)."""
    records = st.transform_stations(stops(spark, tables_dir)).drop("stop_id")
    fields = ["station_id", "station_name", "order", "line"]
    messages = keyed_json(records, F.col("station_id"), fields).withColumn("topic", F.lit(STATIONS_TABLE_TOPIC))
    published = write_messages(messages, topic_path or f"{fresh_dir(spark, 'station-transform')}/messages", fields)
    return published.select(F.col("key").cast("string").alias("key"), *fields)


def station_registry(spark, tables_dir):
    """Current stations per line, the record from the largest stop_id winning."""
    return registry(spark, tables_dir)


def line_membership(spark, tables_dir):
    """Each stop once per line whose flag it carries."""
    return st.line_membership(stops(spark, tables_dir))


def distinct_stations(spark, tables_dir, key: str = "station_name"):
    """Each line's stops collapsed to distinct station names in route order."""
    return st.distinct_stations(st.line_membership(stops(spark, tables_dir)), key)


def line_topology(spark, tables_dir):
    """Position and neighbours of each distinct station on its line."""
    return st.line_topology(distinct_stations(spark, tables_dir))


def stops_in_order(spark, tables_dir):
    """All stops numbered by route order."""
    return st.stops_in_order(stops(spark, tables_dir))


def station_slug(spark, tables_dir):
    """Topic-safe slug of every station name."""
    names = stops(spark, tables_dir).where(F.col("station_name").isNotNull()).select(
        "station_name").distinct()
    return names.select("station_name", fx.station_slug(F.col("station_name")).alias("slug"))


def station_load(spark, tables_dir, target: str | None = None):
    """Rule violations that refuse the bulk load of the stops into the station
    table; when there are none, the typed table is written to ``target`` (a fresh folder
    when none is given)."""
    return load_stations(stops(spark, tables_dir), target or f"{fresh_dir(spark, 'station-load')}/stations")


def station_capture(spark, tables_dir, mark: int | None = None,
                    output_path: str | None = None):
    """Stop rows above the high-water mark as JSON capture messages.

    With an explicit ``mark`` only the rows are computed. Otherwise the capture
    appends to ``output_path`` (a fresh folder when none is given) and takes its
    mark from the largest stop_id already committed there, so a second run over
    the same table captures nothing."""
    if mark is not None:
        return st.capture_rows(stops(spark, tables_dir), mark)
    target = output_path or f"{fresh_dir(spark, 'station-capture')}/{STATION_CAPTURE_TOPIC}"
    return capture_once(stops(spark, tables_dir), target)


def shared_station_topics(spark, tables_dir):
    """Per-station arrival topics shared by several station ids, with those ids."""
    names = st.station_names(stops(spark, tables_dir))
    topic = F.concat(F.lit(ARRIVAL_TOPIC_PREFIX), fx.station_slug(F.col("station_name")),
                     F.lit(".v1"))
    return st.shared_topics(names, topic)


def board_order(spark, tables_dir):
    """Board rows in display order, numbered within each line."""
    return st.board_order(registry(spark, tables_dir))


# ---- arrivals -------------------------------------------------------------


def route_by_line(spark, tables_dir):
    """Arrivals of the red, green and blue lines."""
    return arr.board_lines(arrivals(spark, tables_dir, ["line"])).select(*MESSAGE_ID, "line")


def departure_events(spark, tables_dir):
    """A departure from every arrival naming its previous station and direction."""
    return arr.departures(arrivals(spark, tables_dir, ["line", "train_id", "prev_station_id",
                                                       "prev_direction", "key_timestamp"]))


def known_station_events(spark, tables_dir, log_path: str | None = None):
    """Arrival and departure halves tagged known or unknown against the registry;
    they are written in one pass, split by ``known``, under ``log_path`` (a fresh folder
    when none is given), the unknown ones forming the log."""
    halves = arr.event_halves(arrivals(spark, tables_dir, ["line", "station_id", "prev_station_id",
                                                           "prev_direction"]))
    marked = arr.mark_known(halves, registry(spark, tables_dir))
    outcome = F.when(F.col("known"), "known").otherwise("unknown").alias("outcome")
    return write_outcomes(marked.select("*", outcome), log_path or f"{fresh_dir(spark, 'station-events')}/events",
                          ["outcome"], gather=False).select(*marked.columns)


def previous_stop(spark, tables_dir):
    """Each sighting with its train's previous station and direction."""
    return arr.previous_stop(arrivals(spark, tables_dir, ["key_timestamp", "line", "train_id",
                                                          "station_id", "direction"]))


def section_travel_times(spark, tables_dir):
    """Typical and slow running times between successive stations on each line."""
    return arr.section_times(arrivals(spark, tables_dir, ["key_timestamp", "line", "train_id", "station_id",
                                                          "direction", "prev_station_id"]))


def ridership_seed_refresh(spark, tables_dir, curve_path: str | None = None):
    """The ridership seed rebuilt from the turnstile readings; the hourly curve is written
    to ``curve_path`` (a fresh folder when none is given)."""
    counted = readings(spark, tables_dir, ["key_timestamp", "station_id", "num_entries"])
    rid.observed_curve(counted).write.parquet(curve_path or f"{fresh_dir(spark, 'ridership')}/ridership_curve")
    return rid.observed_seed(counted, st.station_names(stops(spark, tables_dir)))


def train_status_label(spark, tables_dir):
    """Train status codes decoded into labels and a broken-down flag."""
    return arr.status_labels(arrivals(spark, tables_dir, ["train_status"]))


def train_id_format(spark, tables_dir):
    """Train ids rebuilt from line and run number."""
    return arr.train_id_check(read_table(spark, tables_dir, "arrivals"))


def arrival_topic_fanout(spark, tables_dir, topics_path: str | None = None):
    """The per-station topic each arrival belongs on. Every arrival is written, as
    a JSON message keyed by its event time, under its target topic in ``topics_path`` (a
    fresh folder when none is given)."""
    names = st.station_names(stops(spark, tables_dir))
    routed = arr.station_topics(arrivals(spark, tables_dir, ARRIVAL_COLUMNS), names)
    messages = keyed_json(routed, F.col("key_timestamp"), ARRIVAL_COLUMNS[1:]).withColumns(
        {"source_topic": F.col("topic"), "topic": F.col("target_topic")})
    published = write_messages(messages, topics_path or f"{fresh_dir(spark, 'arrival-topics')}/messages",
                               ["source_topic", "partition", "offset", "station_id"])
    return published.select(F.col("source_topic").alias("topic"), "partition", "offset", "station_id",
                            F.col("topic").alias("target_topic"))


def train_headways(spark, tables_dir):
    """Time between consecutive trains at each platform."""
    return arr.headways(arrivals(spark, tables_dir, ["key_timestamp", "line", "station_id",
                                                     "direction", "train_id"]))


def train_dwell(spark, tables_dir):
    """How long each train stood at each platform before departing it."""
    return arr.dwell_times(arrivals(spark, tables_dir, ["key_timestamp", "line", "train_id",
                                                        "station_id", "direction",
                                                        "prev_station_id", "prev_direction"]))


def line_service_status(spark, tables_dir):
    """Arrivals, trains and train status counts per line and day."""
    return arr.line_service_status(arrivals(spark, tables_dir, ["key_timestamp", "line", "train_id",
                                                                "train_status"]))


def platform_occupancy(spark, tables_dir):
    """The train standing at each registered platform after all arrivals."""
    events = arr.platform_events(arrivals(spark, tables_dir, ARRIVAL_COLUMNS))
    return arr.platform_occupancy(arr.latest_platform_state(events), registry(spark, tables_dir))


def platform_history(spark, tables_dir):
    """The periods in which each train stood at a registered platform."""
    return arr.platform_periods(arrivals(spark, tables_dir, ARRIVAL_COLUMNS), registry(spark, tables_dir))


# ---- turnstiles and ridership -----------------------------------------------


def turnstile_count(spark, tables_dir):
    """Turnstile messages per station."""
    return tur.message_counts(readings(spark, tables_dir, ["station_id"]))


def turnstile_entries(spark, tables_dir):
    """Riders per station, summed over all messages."""
    return tur.rider_totals(readings(spark, tables_dir, ["station_id", "num_entries"]))


def turnstile_upsert_count(spark, tables_dir):
    """Message counts when messages sharing a timestamp key replace each other."""
    return tur.upsert_counts(readings(spark, tables_dir, ["key_timestamp", "station_id"]))


def turnstile_changelog(spark, tables_dir):
    """The turnstile topic as a table keyed by station."""
    return tur.changelog_table(readings(spark, tables_dir,
                                        ["key_timestamp", "station_id", "station_name",
                                         "num_entries"]))


def station_counts(spark, tables_dir):
    """Each registered station's message count on every line that has it."""
    return tur.station_counts(registry(spark, tables_dir), turnstile_count(spark, tables_dir))


def day_type(spark, tables_dir):
    """Hour and day classes of each turnstile reading."""
    return tur.day_types(readings(spark, tables_dir, ["key_timestamp"]))


def station_ridership(spark, tables_dir):
    """Average rides per station from its first seed row."""
    return rid.station_ridership(stops(spark, tables_dir),
                                 read_table(spark, tables_dir, "ridership_seed"))


def expected_ridership(spark, tables_dir, step_seconds: int = rid.DEFAULT_STEP_SECONDS,
                       per_hour: bool = False, day_class: str = "weekday"):
    """Expected entries per station, hour and step from averages and the curve."""
    return rid.expected_entries(station_ridership(spark, tables_dir),
                                read_table(spark, tables_dir, "ridership_curve"),
                                step_seconds, per_hour, day_class)


def station_hourly_entries(spark, tables_dir):
    """Riders counted per station and UTC clock hour, copies once."""
    return tur.hourly_observed(readings(spark, tables_dir, ["key_timestamp", "station_id",
                                                            "num_entries"])).withColumnRenamed(
        "observed", "entries")


def turnstile_vs_expected(spark, tables_dir):
    """Riders counted per station and hour against the expected riders."""
    observed = tur.hourly_observed(readings(spark, tables_dir, ["key_timestamp", "station_id",
                                                                "num_entries"]))
    return tur.compare_with_expected(observed, station_ridership(spark, tables_dir),
                                     read_table(spark, tables_dir, "ridership_curve"))


def ridership_by_weather(spark, tables_dir):
    """How each station's entries differ from the usual in each kind of weather."""
    return rid.weather_effect(readings(spark, tables_dir, ["key_timestamp", "station_id", "num_entries"]),
                              weather(spark, tables_dir, ["key_timestamp", "status"]))


def ridership_forecast(spark, tables_dir, split: str = "2026-06-01T00:00:00+00:00"):
    """Entries forecast for the readings from ``split`` on, learned from those before."""
    return rid.forecast(readings(spark, tables_dir, ["key_timestamp", "station_id", "num_entries"]),
                        int(datetime.fromisoformat(split).timestamp() * 1000))


# ---- weather --------------------------------------------------------------

WEATHER_COLUMNS = ["key_timestamp", "temperature", "status"]


def latest_weather(spark, tables_dir):
    """The current weather: newest reading, or the defaults."""
    return wx.latest_weather(weather(spark, tables_dir, WEATHER_COLUMNS))


def weather_label(spark, tables_dir):
    """Weather readings rendered for display."""
    return wx.weather_labels(weather(spark, tables_dir, WEATHER_COLUMNS))


def season_baseline(spark, tables_dir):
    """Season and baseline temperature of each reading's month."""
    return wx.season_baselines(weather(spark, tables_dir, ["key_timestamp"]))


def weather_on_the_hour(spark, tables_dir):
    """Weather readings taken in minute 0 of an hour."""
    return wx.on_the_hour(weather(spark, tables_dir, WEATHER_COLUMNS))


def board_weather(spark, tables_dir):
    """The board's weather line."""
    return wx.board_weather(latest_weather(spark, tables_dir))


# ---- the board --------------------------------------------------------------


def status_board(spark, tables_dir):
    """The live status board from the registry, platforms and counts."""
    reg = registry(spark, tables_dir)
    events = arr.platform_events(arrivals(spark, tables_dir, ARRIVAL_COLUMNS))
    occupancy = arr.platform_occupancy(arr.latest_platform_state(events), reg)
    counts = tur.station_counts(reg, turnstile_count(spark, tables_dir))
    return brd.status_board(reg, occupancy, counts)


def merge_feeds(spark, tables_dir):
    """Station, arrival and summary records as one feed."""
    return brd.merge_feeds(st.transform_stations(stops(spark, tables_dir)),
                           arrivals(spark, tables_dir, ["station_id", "line", "train_id"]),
                           turnstile_count(spark, tables_dir))


def route_by_topic(spark, tables_dir, stations_topic: str = brd.STATIONS_TABLE_TOPIC):
    """Route class of every consumed topic name."""
    topics = None
    for name in ("call_feed", "arrivals", "turnstile_readings", "weather_readings"):
        part = read_table(spark, tables_dir, name).select("topic")
        topics = part if topics is None else topics.unionByName(part)
    distinct = topics.distinct()
    return distinct.select("topic", brd.route_topic(F.col("topic"), stations_topic).alias("route"))


# ---- reference SQL (DuckDB) -------------------------------------------------
# Shared steps: one row per message of a topic table; stations transformed to one
# line each (red, else blue, else green); the registry keeps, per line and
# station, the record of the largest stop_id (then greatest name, then order).

_LINE_CASE = "CASE WHEN red THEN 'red' WHEN blue THEN 'blue' ELSE 'green' END"

_REGISTRY_CTE = f"""
transformed AS (
    SELECT stop_id, station_id, station_name, "order", {_LINE_CASE} AS line FROM stops
), registry AS (
    SELECT line, station_id, station_name, "order" FROM (
        SELECT *, row_number() OVER (PARTITION BY line, station_id
            ORDER BY stop_id DESC, station_name DESC NULLS LAST, "order" DESC NULLS LAST) AS rn
        FROM transformed) WHERE rn = 1
)"""

_ARRIVALS_CTE = """
a AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM arrivals)"""

_READINGS_CTE = """
t AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM turnstile_readings)"""

_WEATHER_CTE = """
w AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM weather_readings)"""

_MEMBERSHIP_CTE = """
m AS (
    SELECT 'red' AS line, stop_id, station_id, station_name, "order" FROM stops WHERE red
    UNION ALL SELECT 'blue', stop_id, station_id, station_name, "order" FROM stops WHERE blue
    UNION ALL SELECT 'green', stop_id, station_id, station_name, "order" FROM stops WHERE green
)"""

_DISTINCT_STATIONS_CTE = _MEMBERSHIP_CTE + """, d AS (
    SELECT line, station_name, station_id, "order", stop_id FROM (
        SELECT *, row_number() OVER (PARTITION BY line, station_name
            ORDER BY "order" ASC NULLS LAST, stop_id, station_id) AS rn FROM m) WHERE rn = 1
)"""

_SLUG = ("replace(replace(replace(replace(lower({0}), '/', '_and_'), ' ', '_'), '-', '_'), "
         "'''', '')")

_OCCUPANCY_CTE = _REGISTRY_CTE + "," + _ARRIVALS_CTE + """, ab AS (
    SELECT * FROM a WHERE line IN ('red', 'blue', 'green')
), ev AS (
    SELECT line, prev_station_id AS station_id,
           CASE WHEN prev_direction = 'a' THEN 'a' ELSE 'b' END AS direction,
           NULL::VARCHAR AS train_id, NULL::INTEGER AS train_status,
           key_timestamp, topic, "partition", "offset", 0 AS phase
    FROM ab WHERE prev_station_id IS NOT NULL AND prev_direction IS NOT NULL
    UNION ALL
    SELECT line, station_id, CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END,
           train_id, train_status, key_timestamp, topic, "partition", "offset", 1
    FROM ab
), last_event AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line, station_id, direction
        ORDER BY key_timestamp DESC, topic DESC, "partition" DESC, "offset" DESC, phase DESC) AS rn
        FROM ev) WHERE rn = 1
), sides AS (
    SELECT DISTINCT r.line, r.station_id, s.direction
    FROM registry r, (VALUES ('a'), ('b')) s(direction)
), occupancy AS (
    SELECT s.line, s.station_id::INTEGER AS station_id, s.direction, l.train_id, l.train_status
    FROM sides s LEFT JOIN last_event l
      ON l.line = s.line AND l.station_id = s.station_id AND l.direction = s.direction
)"""

COUNTS_CTE = _READINGS_CTE + """, counts AS (
    SELECT station_id, count(*)::BIGINT AS "count" FROM t GROUP BY station_id
)"""

_RIDERSHIP_CTE = """
first_seed AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY
        try_strptime(month_beginning, '%m/%d/%Y') NULLS FIRST, avg_weekday_rides NULLS FIRST,
        avg_saturday_rides NULLS FIRST, avg_sunday_holiday_rides NULLS FIRST) AS rn
        FROM ridership_seed) WHERE rn = 1
), ridership AS (
    SELECT s.station_id,
           round_even(f.avg_weekday_rides, 0)::BIGINT AS weekday_rides,
           round_even(f.avg_saturday_rides, 0)::BIGINT AS saturday_rides,
           round_even(f.avg_sunday_holiday_rides, 0)::BIGINT AS sunday_rides
    FROM (SELECT DISTINCT station_id FROM stops) s LEFT JOIN first_seed f USING (station_id)
)"""

_INITCAP = ("array_to_string(list_transform(string_split(replace({0}, '_', ' '), ' '), "
            "lambda x: upper(x[1]) || lower(x[2:])), ' ')")

_LATEST_WEATHER_CTE = _WEATHER_CTE + """, newest AS (
    SELECT temperature, status FROM w
    ORDER BY key_timestamp DESC, topic DESC, "partition" DESC, "offset" DESC LIMIT 1
), current_weather AS (
    SELECT coalesce((SELECT temperature FROM newest), 70.0::FLOAT) AS temperature,
           coalesce((SELECT status FROM newest), 'sunny') AS status
)"""

STATION_TRANSFORM_SQL = f"""
SELECT CAST(station_id AS VARCHAR) AS key, station_id, station_name, "order",
       {_LINE_CASE} AS line
FROM stops
"""

STATION_REGISTRY_SQL = "WITH " + _REGISTRY_CTE + " SELECT * FROM registry"

LINE_MEMBERSHIP_SQL = "WITH " + _MEMBERSHIP_CTE + " SELECT * FROM m"

DISTINCT_STATIONS_SQL = "WITH " + _DISTINCT_STATIONS_CTE + " SELECT * FROM d"

LINE_TOPOLOGY_SQL = "WITH " + _DISTINCT_STATIONS_CTE + """
SELECT line, row_number() OVER w AS position, station_id, station_name,
       lag(station_id) OVER w AS prev_station_id, lead(station_id) OVER w AS next_station_id
FROM d WINDOW w AS (PARTITION BY line ORDER BY "order" ASC NULLS LAST, stop_id)
"""

STOPS_IN_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY "order" ASC NULLS LAST, stop_id) AS rank, stop_id, "order"
FROM stops
"""

STATION_SLUG_SQL = f"""
SELECT station_name, {_SLUG.format('station_name')} AS slug
FROM (SELECT DISTINCT station_name FROM stops WHERE station_name IS NOT NULL)
"""

STATION_LOAD_SQL = """
SELECT DISTINCT stop_id, rule FROM (
    SELECT stop_id, 'primary_key' AS rule FROM stops
    GROUP BY stop_id HAVING count(*) > 1 OR stop_id IS NULL
    UNION ALL
    SELECT stop_id, 'not_null' FROM stops
    WHERE direction_id IS NULL OR stop_name IS NULL OR station_name IS NULL
       OR station_descriptive_name IS NULL OR station_id IS NULL OR red IS NULL
       OR blue IS NULL OR green IS NULL
    UNION ALL
    SELECT stop_id, 'length' FROM stops
    WHERE length(direction_id) > 1 OR length(stop_name) > 70 OR length(station_name) > 70
       OR length(station_descriptive_name) > 200
)
"""

SHARED_STATION_TOPICS_SQL = f"""
WITH names AS (
    SELECT station_id, station_name FROM (
        SELECT station_id, station_name, row_number() OVER (PARTITION BY station_id
            ORDER BY stop_id, station_name NULLS FIRST) AS rn FROM stops) WHERE rn = 1
), topics AS (
    SELECT station_id,
           'transit.metro.station.arrivals.' || {_SLUG.format('station_name')} || '.v1'
               AS target_topic
    FROM names WHERE station_name IS NOT NULL
)
SELECT target_topic, station_id, count(*) OVER (PARTITION BY target_topic) AS station_count
FROM topics QUALIFY station_count > 1
"""

STATION_CAPTURE_SQL = """
SELECT 'CONNECT-stations' AS topic, stop_id,
       json_object('stop_id', stop_id, 'direction_id', direction_id, 'stop_name', stop_name,
                   'station_name', station_name,
                   'station_descriptive_name', station_descriptive_name,
                   'station_id', station_id, 'order', "order", 'red', red, 'blue', blue,
                   'green', green)::VARCHAR AS value
FROM stops
"""

BOARD_ORDER_SQL = "WITH " + _REGISTRY_CTE + """
SELECT line, row_number() OVER (PARTITION BY line ORDER BY "order" ASC NULLS LAST, station_id)
       AS board_position, station_id, "order"
FROM registry
"""

ROUTE_BY_LINE_SQL = "WITH " + _ARRIVALS_CTE + """
SELECT topic, "partition", "offset", line FROM a WHERE line IN ('red', 'green', 'blue')
"""

DEPARTURE_EVENTS_SQL = "WITH " + _ARRIVALS_CTE + """
SELECT topic, "partition", "offset", line, train_id, prev_station_id AS station_id,
       prev_direction AS direction, key_timestamp
FROM a WHERE prev_station_id IS NOT NULL AND prev_direction IS NOT NULL
"""

KNOWN_STATION_EVENTS_SQL = "WITH " + _REGISTRY_CTE + "," + _ARRIVALS_CTE + """, halves AS (
    SELECT topic, "partition", "offset", 'arrival' AS half, line,
           station_id::BIGINT AS station_id FROM a
    UNION ALL
    SELECT topic, "partition", "offset", 'departure', line, prev_station_id FROM a
    WHERE prev_station_id IS NOT NULL AND prev_direction IS NOT NULL
)
SELECT h.*, EXISTS (SELECT 1 FROM registry r
                    WHERE r.line = h.line AND r.station_id = h.station_id) AS known
FROM halves h
"""

PREVIOUS_STOP_SQL = "WITH " + _ARRIVALS_CTE + """
SELECT topic, "partition", "offset", line, train_id, station_id, direction,
       lag(station_id) OVER w AS derived_prev_station_id,
       lag(direction) OVER w AS derived_prev_direction
FROM a WINDOW w AS (PARTITION BY line, train_id
                    ORDER BY key_timestamp, topic, "partition", "offset")
"""

TRAIN_STATUS_LABEL_SQL = "WITH " + _ARRIVALS_CTE + """
SELECT topic, "partition", "offset", train_status,
       CASE coalesce(train_status, 0) WHEN 0 THEN 'out of service' WHEN 1 THEN 'in service'
            WHEN 2 THEN 'broken down' END AS status_label,
       coalesce(train_status = 2, false) AS broken
FROM a
"""

TRAIN_ID_FORMAT_SQL = r"""
SELECT line, train_id, run_number,
       upper(substr(line, 1, 1)) || 'L' || printf('%03d', run_number) AS formatted
FROM (SELECT DISTINCT line, train_id, TRY_CAST(substr(train_id, 3) AS BIGINT) AS run_number
      FROM arrivals
      WHERE line IS NOT NULL AND regexp_full_match(train_id, '\p{L}L[0-9]+'))
"""

ARRIVAL_TOPIC_FANOUT_SQL = "WITH " + _ARRIVALS_CTE + f""", names AS (
    SELECT station_id, station_name FROM (
        SELECT station_id, station_name, row_number() OVER (PARTITION BY station_id
            ORDER BY stop_id, station_name NULLS FIRST) AS rn FROM stops) WHERE rn = 1
)
SELECT a.topic, a."partition", a."offset", a.station_id,
       'transit.metro.station.arrivals.' || {_SLUG.format('n.station_name')} || '.v1'
           AS target_topic
FROM a JOIN names n USING (station_id)
"""

TRAIN_HEADWAYS_SQL = "WITH " + _ARRIVALS_CTE + """, p AS (
    SELECT *, CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END AS side FROM a
    WHERE line IN ('red', 'blue', 'green')
), l AS (
    SELECT topic, "partition", "offset", line, station_id, side AS direction, train_id,
           lag(train_id) OVER w AS prev_train_id,
           key_timestamp - lag(key_timestamp) OVER w AS headway_ms,
           row_number() OVER w AS rn
    FROM p WINDOW w AS (PARTITION BY line, station_id, side
                        ORDER BY key_timestamp, topic, "partition", "offset")
)
SELECT topic, "partition", "offset", line, station_id, direction, train_id, prev_train_id,
       headway_ms
FROM l WHERE rn > 1
"""

TRAIN_DWELL_SQL = "WITH " + _ARRIVALS_CTE + """, ab AS (
    SELECT * FROM a WHERE line IN ('red', 'blue', 'green')
), ev AS (
    SELECT line, prev_station_id AS station_id,
           CASE WHEN prev_direction = 'a' THEN 'a' ELSE 'b' END AS direction,
           train_id, key_timestamp, topic, "partition", "offset", 0 AS phase
    FROM ab WHERE prev_station_id IS NOT NULL AND prev_direction IS NOT NULL
    UNION ALL
    SELECT line, station_id, CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END,
           train_id, key_timestamp, topic, "partition", "offset", 1 FROM ab
), linked AS (
    SELECT *, lag(phase) OVER w AS prev_phase, lag(train_id) OVER w AS prev_train_id,
           lag(key_timestamp) OVER w AS prev_ts
    FROM ev WINDOW w AS (PARTITION BY line, station_id, direction
                         ORDER BY key_timestamp, topic, "partition", "offset", phase)
)
SELECT line, station_id::INTEGER AS station_id, direction, train_id, prev_ts AS arrival_ms,
       key_timestamp AS departure_ms, key_timestamp - prev_ts AS dwell_ms
FROM linked WHERE phase = 0 AND prev_phase = 1 AND prev_train_id = train_id
"""

LINE_SERVICE_STATUS_SQL = "WITH " + _ARRIVALS_CTE + """
SELECT line, CAST(epoch_ms(key_timestamp) AS DATE) AS day, count(*) AS arrivals,
       count(DISTINCT train_id) AS trains,
       count(*) FILTER (WHERE coalesce(train_status, 0) = 1) AS in_service,
       count(*) FILTER (WHERE coalesce(train_status, 0) = 0) AS out_of_service,
       count(*) FILTER (WHERE coalesce(train_status, 0) = 2) AS broken_down
FROM a WHERE line IN ('red', 'blue', 'green')
GROUP BY ALL
"""

PLATFORM_OCCUPANCY_SQL = "WITH " + _OCCUPANCY_CTE + " SELECT * FROM occupancy"

PLATFORM_HISTORY_SQL = "WITH " + _REGISTRY_CTE + "," + _ARRIVALS_CTE + """, ab AS (
    SELECT * FROM a WHERE line IN ('red', 'blue', 'green')
), ev AS (
    SELECT line, prev_station_id AS station_id, CASE WHEN prev_direction = 'a' THEN 'a' ELSE 'b' END AS direction,
           train_id, train_status, key_timestamp, topic, "partition", "offset", 0 AS phase
    FROM ab WHERE prev_station_id IS NOT NULL AND prev_direction IS NOT NULL
    UNION ALL
    SELECT line, station_id, CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END,
           train_id, train_status, key_timestamp, topic, "partition", "offset", 1 FROM ab
), followed AS (
    SELECT *, lead(key_timestamp) OVER (PARTITION BY line, station_id, direction
                                        ORDER BY key_timestamp, topic, "partition", "offset", phase) AS to_ms
    FROM ev SEMI JOIN registry USING (line, station_id)
)
SELECT topic, "partition", "offset", line, station_id::INTEGER AS station_id, direction, train_id, train_status,
       key_timestamp AS from_ms, to_ms
FROM followed WHERE phase = 1
"""

RIDERSHIP_BY_WEATHER_SQL = "WITH " + _READINGS_CTE + "," + _WEATHER_CTE + """, reported AS (
    SELECT key_timestamp AS since, arg_max(status, (topic, "partition", "offset")) AS status FROM w GROUP BY ALL
), matched AS (
    SELECT station_id, coalesce(status, 'sunny') AS status, num_entries,
           avg(num_entries) OVER (PARTITION BY station_id, key_timestamp // 3600000 % 24) AS usual
    FROM t ASOF LEFT JOIN reported ON t.key_timestamp >= reported.since
)
SELECT station_id, status, count(*) AS readings, sum(num_entries)::BIGINT AS entries, sum(usual) AS usual_entries,
       CASE WHEN sum(usual) <> 0 THEN sum(num_entries) / sum(usual) END AS ratio
FROM matched GROUP BY ALL
"""

TURNSTILE_COUNT_SQL = "WITH " + COUNTS_CTE + " SELECT * FROM counts"

TURNSTILE_ENTRIES_SQL = "WITH " + _READINGS_CTE + """
SELECT station_id, sum(num_entries)::BIGINT AS entries FROM t GROUP BY station_id
"""

TURNSTILE_UPSERT_COUNT_SQL = "WITH " + _READINGS_CTE + """, survivors AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key_timestamp
        ORDER BY topic DESC, "partition" DESC, "offset" DESC) AS rn FROM t) WHERE rn = 1
)
SELECT station_id, count(*)::BIGINT AS "count" FROM survivors GROUP BY station_id
"""

TURNSTILE_CHANGELOG_SQL = "WITH " + _READINGS_CTE + """, latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id
        ORDER BY key_timestamp DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn
        FROM t) WHERE rn = 1
)
SELECT station_id, station_name, num_entries, key_timestamp FROM latest
WHERE station_name IS NOT NULL OR num_entries IS NOT NULL
"""

STATION_COUNTS_SQL = "WITH " + _REGISTRY_CTE + "," + COUNTS_CTE + """
SELECT r.line, r.station_id, coalesce(c."count", 0)::BIGINT AS turnstile_count
FROM registry r LEFT JOIN counts c USING (station_id)
"""

DAY_TYPE_SQL = "WITH " + _READINGS_CTE + """
SELECT topic, "partition", "offset",
       hour(epoch_ms(key_timestamp))::INTEGER AS hour,
       (isodow(epoch_ms(key_timestamp)) - 1)::INTEGER AS weekday,
       'weekday' AS day_class,
       CASE isodow(epoch_ms(key_timestamp)) WHEN 6 THEN 'saturday' WHEN 7 THEN 'sunday'
            ELSE 'weekday' END AS calendar_class
FROM t
"""

STATION_RIDERSHIP_SQL = "WITH " + _RIDERSHIP_CTE + " SELECT * FROM ridership"

EXPECTED_RIDERSHIP_SQL = "WITH " + _RIDERSHIP_CTE + """
SELECT r.station_id, c.hour, c.ridership_ratio,
       CASE WHEN r.weekday_rides IS NOT NULL
            THEN greatest(floor(r.weekday_rides * c.ridership_ratio / 300.0), 0)::BIGINT
       END AS expected_entries
FROM ridership r JOIN ridership_curve c ON c.hour BETWEEN 0 AND 23
"""

STATION_HOURLY_ENTRIES_SQL = "WITH " + _READINGS_CTE + """
SELECT station_id, epoch_ms(key_timestamp // 3600000 * 3600000) AS hour_start,
       sum(num_entries)::BIGINT AS entries
FROM t GROUP BY ALL
"""

TURNSTILE_VS_EXPECTED_SQL = "WITH " + _RIDERSHIP_CTE + "," + _READINGS_CTE + """, o AS (
    SELECT station_id, epoch_ms(key_timestamp // 3600000 * 3600000) AS hour_start,
           sum(num_entries)::BIGINT AS observed
    FROM t GROUP BY ALL
), e AS (
    SELECT o.*, floor(CASE isodow(o.hour_start) WHEN 6 THEN r.saturday_rides
                           WHEN 7 THEN r.sunday_rides ELSE r.weekday_rides END
                      * c.ridership_ratio) AS riders,
           CASE WHEN riders < 0 THEN 0 ELSE riders END::BIGINT AS expected
    FROM o LEFT JOIN ridership r USING (station_id)
           LEFT JOIN ridership_curve c ON c.hour = hour(o.hour_start)
)
SELECT station_id, hour_start, observed, expected,
       CASE WHEN expected <> 0 THEN observed / expected END AS ratio
FROM e
"""

LATEST_WEATHER_SQL = "WITH " + _LATEST_WEATHER_CTE + " SELECT * FROM current_weather"

WEATHER_LABEL_SQL = "WITH " + _WEATHER_CTE + f"""
SELECT topic, "partition", "offset", trunc(temperature)::INTEGER AS temperature_label,
       {_INITCAP.format('status')} AS status_label
FROM w
"""

BOARD_WEATHER_SQL = "WITH " + _LATEST_WEATHER_CTE + f"""
SELECT trunc(temperature)::INTEGER AS temperature_label,
       {_INITCAP.format('status')} AS status_label
FROM current_weather
"""

SEASON_BASELINE_SQL = "WITH " + _WEATHER_CTE + """
SELECT topic, "partition", "offset", month(epoch_ms(key_timestamp))::INTEGER AS month,
       CASE WHEN month(epoch_ms(key_timestamp)) IN (1, 2, 3, 10, 11) THEN 'winter'
            WHEN month(epoch_ms(key_timestamp)) IN (6, 7, 8) THEN 'summer'
            ELSE 'other' END AS season,
       CASE WHEN month(epoch_ms(key_timestamp)) IN (1, 2, 3, 10, 11) THEN 40.0
            WHEN month(epoch_ms(key_timestamp)) IN (6, 7, 8) THEN 85.0
            ELSE 70.0 END::DOUBLE AS baseline
FROM w
"""

WEATHER_ON_THE_HOUR_SQL = "WITH " + _WEATHER_CTE + """
SELECT topic, "partition", "offset", key_timestamp, temperature, status FROM w
WHERE minute(epoch_ms(key_timestamp)) = 0
"""

STATUS_BOARD_SQL = "WITH " + _OCCUPANCY_CTE + "," + COUNTS_CTE + """
SELECT r.line, r.station_id, r.station_name, r."order",
       CASE r.line WHEN 'blue' THEN '#1E90FF' WHEN 'red' THEN '#DC143C'
                   WHEN 'green' THEN '#32CD32' ELSE '0xFFFFFF' END AS color_code,
       coalesce(oa.train_id, '---') AS train_a, coalesce(ob.train_id, '---') AS train_b,
       coalesce(c."count", 0)::BIGINT AS turnstile_count
FROM registry r
LEFT JOIN occupancy oa ON oa.line = r.line AND oa.station_id = r.station_id AND oa.direction = 'a'
LEFT JOIN occupancy ob ON ob.line = r.line AND ob.station_id = r.station_id AND ob.direction = 'b'
LEFT JOIN counts c ON c.station_id = r.station_id
"""

MERGE_FEEDS_SQL = "WITH " + _ARRIVALS_CTE + "," + COUNTS_CTE + f"""
SELECT 'station' AS feed, station_id::BIGINT AS station_id, {_LINE_CASE} AS line,
       NULL::VARCHAR AS train_id, NULL::BIGINT AS "count" FROM stops
UNION ALL
SELECT 'arrival', station_id::BIGINT, line, train_id, NULL FROM a
UNION ALL
SELECT 'summary', station_id::BIGINT, NULL, NULL, "count" FROM counts
"""

ROUTE_BY_TOPIC_SQL = """
SELECT topic,
       CASE WHEN topic = 'transit.metro.stations.table.v1' THEN 'station'
            WHEN starts_with(topic, 'transit.metro.station.arrivals.') THEN 'arrival'
            WHEN topic = 'TURNSTILE_SUMMARY' THEN 'summary'
            ELSE 'ignored' END AS route
FROM (SELECT topic FROM call_feed UNION SELECT topic FROM arrivals
      UNION SELECT topic FROM turnstile_readings UNION SELECT topic FROM weather_readings)
"""
