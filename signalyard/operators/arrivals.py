"""Train arrival jobs: routing by line, departures, registry checks, previous stops,
headways, labels, train ids, per-station topics and platform occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions import transit as fx
from signalyard.functions.times import utc_date
from signalyard.operators.sequence import DEFAULT_BUCKET_MS, previous_in_sequence
from signalyard.schemas import MESSAGE_ID
from signalyard.sources.topics import ARRIVAL_TOPIC_PREFIX

# Order of events across the per-station arrival topics: offsets do not compare
# across topics, so the event time leads and the message position breaks ties.
SEQ = ["key_timestamp", "topic", "partition", "offset"]

TRAIN_ID_PATTERN = r"^\p{L}L[0-9]+\z"


def board_lines(arrivals: DataFrame) -> DataFrame:
    """Arrivals of the red, blue and green lines, compared exactly; any other line,
    other case and null are discarded."""
    return arrivals.where(F.col("line").isin(*fx.LINES))


def departures(arrivals: DataFrame) -> DataFrame:
    """A departure from each arrival that names both a previous station and a
    previous direction, at the arrival's own line, train and time."""
    return (arrivals.where(F.col("prev_station_id").isNotNull() & F.col("prev_direction").isNotNull())
            .select(*MESSAGE_ID, "line", "train_id",
                    F.col("prev_station_id").cast("long").alias("station_id"),
                    F.col("prev_direction").alias("direction"), "key_timestamp"))


def event_halves(arrivals: DataFrame) -> DataFrame:
    """Each arrival as its 'arrival' half at (line, station_id) and, when it names
    its previous station and direction, a 'departure' half at the previous station."""
    arrival = F.struct(F.lit("arrival").alias("half"),
                       F.col("station_id").cast("long").alias("station_id"))
    departure = F.when(F.col("prev_station_id").isNotNull() & F.col("prev_direction").isNotNull(),
                       F.struct(F.lit("departure").alias("half"),
                                F.col("prev_station_id").cast("long").alias("station_id")))
    exploded = arrivals.select(*MESSAGE_ID, "line",
                               F.explode(F.array(arrival, departure)).alias("_h"))
    return exploded.where(F.col("_h").isNotNull()).select(
        *MESSAGE_ID, F.col("_h.half").alias("half"), "line",
        F.col("_h.station_id").alias("station_id"))


def registry_pairs(registry: DataFrame) -> DataFrame:
    """Distinct (line, station_id) pairs of the registry with station ids widened."""
    return registry.select("line", F.col("station_id").cast("long").alias("station_id")).distinct()


def mark_known(halves: DataFrame, registry: DataFrame) -> DataFrame:
    """Tag each half as known when its (line, station) pair is registered. Lines
    compare exactly and a null line is never known."""
    pairs = registry_pairs(registry).withColumn("known", F.lit(True))
    return (halves.join(pairs, ["line", "station_id"], "left")
            .select(*MESSAGE_ID, "half", "line", "station_id",
                    F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def previous_stop(arrivals: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Each sighting with the station and direction of the same train's preceding
    sighting on its line (by event sequence); null on the first."""
    base = arrivals.select(*MESSAGE_ID, "key_timestamp", "line", "train_id", "station_id",
                           "direction")
    bucket = F.floor(F.col("key_timestamp") / bucket_ms)
    linked = previous_in_sequence(base, ["line", "train_id"], SEQ, ["station_id", "direction"],
                                  bucket, prefix="derived_prev_")
    return linked.select(*MESSAGE_ID, "line", "train_id", "station_id", "direction",
                         "derived_prev_station_id", "derived_prev_direction")


def headways(arrivals: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Time since the previous train at the same platform (line, station, side),
    for every arrival that has a predecessor there."""
    base = board_lines(arrivals).select(
        *MESSAGE_ID, "key_timestamp", "line", "station_id",
        fx.normalized_direction(F.col("direction")).alias("direction"), "train_id")
    bucket = F.floor(F.col("key_timestamp") / bucket_ms)
    linked = previous_in_sequence(base, ["line", "station_id", "direction"], SEQ,
                                  ["key_timestamp", "train_id"], bucket)
    return linked.where(F.col("prev_key_timestamp").isNotNull()).select(
        *MESSAGE_ID, "line", "station_id", "direction", "train_id",
        F.col("prev_train_id"),
        (F.col("key_timestamp") - F.col("prev_key_timestamp")).alias("headway_ms"))


SECTION = ["line", "from_station_id", "from_direction", "to_station_id"]


def trips(arrivals: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Trips between successive stations: the section (line, station left, side and station
    reached), when the trip began and ended, and the message of the sighting that it began
    with (``seen_...``). An arrival is a trip if the station it names as the previous one is
    where its train was last seen."""
    base = board_lines(arrivals).select(*MESSAGE_ID, "key_timestamp", "line", "train_id", "station_id",
                                        "direction", "prev_station_id")
    seen = previous_in_sequence(base, ["line", "train_id"], SEQ, [*MESSAGE_ID, "station_id", "direction", "key_timestamp"],
                                F.floor(F.col("key_timestamp") / bucket_ms), prefix="seen_")
    return seen.where(F.col("prev_station_id") == F.col("seen_station_id")).select(
        "line", F.col("seen_station_id").alias("from_station_id"),
        fx.normalized_direction(F.col("seen_direction")).alias("from_direction"),
        F.col("station_id").alias("to_station_id"), F.col("seen_key_timestamp").alias("start_ms"),
        F.col("key_timestamp").alias("end_ms"), *[f"seen_{c}" for c in MESSAGE_ID])


def section_times(arrivals: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Typical and slow running times between successive stations: per section, the number
    of trips and the durations that half and nine tenths of them do not exceed."""
    timed = trips(arrivals, bucket_ms).select(*SECTION, (F.col("end_ms") - F.col("start_ms")).alias("ms"))
    exceeded = lambda share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY ms)").cast("long")
    return timed.groupBy(*SECTION).agg(
        F.count(F.lit(1)).alias("trips"), exceeded(0.5).alias("median_ms"), exceeded(0.9).alias("p90_ms"))


def status_labels(arrivals: DataFrame) -> DataFrame:
    return arrivals.select(*MESSAGE_ID, "train_status",
                           fx.train_status_label(F.col("train_status")).alias("status_label"),
                           fx.is_broken_down(F.col("train_status")).alias("broken"))


def train_id_check(arrivals: DataFrame) -> DataFrame:
    """Distinct (line, train_id) pairs with the train id rebuilt from the line and
    the run number, to check ids against their lines."""
    pairs = (arrivals.where(F.col("line").isNotNull()
                            & F.col("train_id").rlike(TRAIN_ID_PATTERN))
             .select("line", "train_id").distinct())
    run = F.substring(F.col("train_id"), 3, 1 << 20).try_cast("long")
    return pairs.select("line", "train_id", run.alias("run_number"),
                        fx.train_id(F.col("line"), run).alias("formatted"))


def station_topics(arrivals: DataFrame, names: DataFrame) -> DataFrame:
    """The per-station topic of each arrival, named from its station's slug.
    Stations sharing a name share a topic; arrivals of unknown stations drop out."""
    topics = names.select(
        "station_id",
        F.concat(F.lit(ARRIVAL_TOPIC_PREFIX), fx.station_slug(F.col("station_name")),
                 F.lit(".v1")).alias("target_topic"))
    return arrivals.join(topics, "station_id", "inner")


def platform_events(arrivals: DataFrame) -> DataFrame:
    """Each board-line arrival as a clear of the platform it left (phase 0, when it
    names both previous station and direction) and a set of the platform it
    reached (phase 1), at the arrival's sequence."""
    clear = F.when(
        F.col("prev_station_id").isNotNull() & F.col("prev_direction").isNotNull(),
        F.struct(F.lit(0).alias("phase"),
                 F.col("prev_station_id").cast("long").alias("station_id"),
                 fx.normalized_direction(F.col("prev_direction")).alias("direction"),
                 F.lit(None).cast("string").alias("train_id"),
                 F.lit(None).cast("int").alias("train_status")))
    fill = F.struct(F.lit(1).alias("phase"),
                    F.col("station_id").cast("long").alias("station_id"),
                    fx.normalized_direction(F.col("direction")).alias("direction"),
                    F.col("train_id"), F.col("train_status"))
    events = board_lines(arrivals).select(*SEQ, "line", F.explode(F.array(clear, fill)).alias("_e"))
    return events.where(F.col("_e").isNotNull()).select(
        *SEQ, "line", "_e.phase", "_e.station_id", "_e.direction", "_e.train_id",
        "_e.train_status")


def latest_platform_state(events: DataFrame) -> DataFrame:
    """Last event per platform: the train of a set, or nulls after a clear. A
    partial aggregate, so it also runs as an update-mode stream, where a clear
    in a later micro-batch overrides an earlier set."""
    last = F.max_by(F.struct("train_id", "train_status"),
                    F.struct(*[F.col(c) for c in SEQ], F.col("phase"))).alias("_s")
    return (events.groupBy("line", "station_id", "direction").agg(last)
            .select("line", "station_id", "direction", F.col("_s.train_id").alias("train_id"),
                    F.col("_s.train_status").alias("train_status")))


def platform_occupancy(state: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per registered (line, station) and side a and b with the train the
    platform holds, or nulls. Events at unregistered stations were never applied
    to a registered platform, so joining the registry at read time ignores them."""
    pairs = registry_pairs(registry)
    sides = pairs.select("line", "station_id",
                         F.explode(F.array(F.lit("a"), F.lit("b"))).alias("direction"))
    return (sides.join(state, ["line", "station_id", "direction"], "left")
            .select("line", F.col("station_id").cast("int").alias("station_id"), "direction",
                    "train_id", "train_status"))


def platform_periods(arrivals: DataFrame, registry: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """The periods in which trains stood at registered platforms, each named by the
    message of its arrival: from the arrival to the platform's next event, whichever
    train causes it. ``to_ms`` is null while no event has followed."""
    platform = ["line", "station_id", "direction"]
    stay = [*MESSAGE_ID, "key_timestamp", "phase", "train_id", "train_status"]
    events = platform_events(arrivals).join(registry_pairs(registry), ["line", "station_id"], "left_semi")
    followed = previous_in_sequence(events, platform, [*SEQ, "phase"], stay,
                                    F.floor(F.col("key_timestamp") / bucket_ms))
    closed = followed.select(*platform, *[F.col(f"prev_{c}").alias(c) for c in stay], F.col("key_timestamp").alias("to_ms"))
    last = F.max_by(F.struct(*stay), F.struct(*SEQ, "phase")).alias("_last")
    still = events.groupBy(*platform).agg(last).select(*platform, "_last.*", F.lit(None).cast("long").alias("to_ms"))
    return closed.unionByName(still).where(F.col("phase") == 1).select(
        *MESSAGE_ID, "line", F.col("station_id").cast("int").alias("station_id"), "direction", "train_id", "train_status",
        F.col("key_timestamp").alias("from_ms"), "to_ms")


def line_service_status(arrivals: DataFrame) -> DataFrame:
    """Per board line and UTC day of the event: arrivals, distinct trains, and
    arrivals whose train was in service, out of service (or without a status)
    and broken down."""
    code = F.coalesce(F.col("train_status"), F.lit(0))
    return (board_lines(arrivals)
            .groupBy("line", utc_date(F.col("key_timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("arrivals"),
                 F.count_distinct("train_id").alias("trains"),
                 F.count(F.when(code == 1, 1)).alias("in_service"),
                 F.count(F.when(code == 0, 1)).alias("out_of_service"),
                 F.count(F.when(code == 2, 1)).alias("broken_down")))


def dwell_times(arrivals: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """How long each train stood at a platform: from its arrival (the set of the
    platform) to its own departure from it (the clear issued by its next
    arrival), when no other event reached the platform in between.

    Platform events carry the train that caused them; each departure looks up
    the previous event at its platform (in event sequence, departures before
    arrivals at the same sequence), computed per time bucket like the other
    order-dependent jobs.
    """
    depart = F.when(
        F.col("prev_station_id").isNotNull() & F.col("prev_direction").isNotNull(),
        F.struct(F.lit(0).alias("phase"),
                 F.col("prev_station_id").cast("long").alias("station_id"),
                 fx.normalized_direction(F.col("prev_direction")).alias("direction")))
    arrive = F.struct(F.lit(1).alias("phase"), F.col("station_id").cast("long").alias("station_id"),
                      fx.normalized_direction(F.col("direction")).alias("direction"))
    events = (board_lines(arrivals)
              .select(*SEQ, "line", "train_id", F.explode(F.array(depart, arrive)).alias("_e"))
              .where(F.col("_e").isNotNull())
              .select(*SEQ, "line", "train_id", "_e.phase", "_e.station_id", "_e.direction"))
    linked = previous_in_sequence(events, ["line", "station_id", "direction"], [*SEQ, "phase"],
                                  ["phase", "train_id", "key_timestamp"],
                                  F.floor(F.col("key_timestamp") / bucket_ms))
    stays = linked.where((F.col("phase") == 0) & (F.col("prev_phase") == 1)
                         & (F.col("prev_train_id") == F.col("train_id")))
    return stays.select("line", F.col("station_id").cast("int").alias("station_id"), "direction",
                        "train_id", F.col("prev_key_timestamp").alias("arrival_ms"),
                        F.col("key_timestamp").alias("departure_ms"),
                        (F.col("key_timestamp") - F.col("prev_key_timestamp")).alias("dwell_ms"))


def arrival_forecast(arrivals: DataFrame, split_ms: int, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Where and when each train that arrives from ``split_ms`` on arrives next, learned
    from the trips that ended before.

    The next station is where most trips from the platform led, and the time to it the
    median of theirs; platforms without a trip take the median of all. ``observed_ms`` is
    how long the trip from there really took, null if none followed.
    """
    every = trips(arrivals, bucket_ms).withColumn("ms", F.col("end_ms") - F.col("start_ms"))
    learned = every.where(F.col("end_ms") < split_ms)
    platform = ["line", "from_station_id", "from_direction"]
    led = learned.groupBy(*platform, "to_station_id").agg(F.count(F.lit(1)).alias("n")).groupBy(*platform).agg(
        F.min_by("to_station_id", F.struct(-F.col("n"), "to_station_id")).alias("next_station_id"))
    usual = learned.groupBy(*platform).agg(F.median("ms").alias("usual_ms")).join(led, platform)
    overall = F.lit(learned.agg(F.median("ms")).first()[0]).cast("double")
    followed = every.select(*[F.col(f"seen_{c}").alias(c) for c in MESSAGE_ID], F.col("ms").alias("observed_ms"))
    later = board_lines(arrivals).where(F.col("key_timestamp") >= split_ms).select(
        *MESSAGE_ID, "line", "station_id", "train_id", F.col("station_id").alias("from_station_id"),
        fx.normalized_direction(F.col("direction")).alias("from_direction"))
    return later.join(usual, platform, "left").join(followed, MESSAGE_ID, "left").select(
        *MESSAGE_ID, "line", "station_id", "train_id", "next_station_id",
        F.coalesce("usual_ms", overall).alias("predicted_ms"), "observed_ms")
