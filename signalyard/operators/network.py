"""Jobs on the network of lines: quickest journeys with changes, stations that trains ran
past, and the periods in which each line ran."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions import transit as fx
from signalyard.operators.arrivals import SEQ, board_lines
from signalyard.operators.sequence import DEFAULT_BUCKET_MS, previous_in_sequence
from signalyard.operators.stations import route_order
from signalyard.schemas import MESSAGE_ID
from signalyard.sources.tables import stored

CHANGE_MS = 300_000
SERVICE_LIMIT_MS = 600_000


def quickest_journeys(sections: DataFrame, stations: DataFrame, change_ms: int = CHANGE_MS) -> DataFrame:
    """The quickest journey between every two stations that one connects: its time, the
    number of changes (the fewest among equally quick journeys) and the stations on the way.

    ``sections`` are running times between successive stations, ``stations`` the stations of
    each line. A change between lines takes ``change_ms`` wherever a station is on both.
    Journeys are joined end to end, which doubles their possible length in every round, until
    none gets quicker: a handful of rounds. The work depends on the size of the network, not
    on the number of trips; each round compares all pairs of journeys that meet.
    """
    known = stations.select("line", "station_id").distinct()
    stop = lambda line, station: F.struct(F.col(line).alias("line"), F.col(station).alias("station_id"))
    on_line = lambda end: known.withColumnRenamed("station_id", end)
    rides = (sections.join(on_line("from_station_id"), ["line", "from_station_id"], "left_semi")
             .join(on_line("to_station_id"), ["line", "to_station_id"], "left_semi")
             .where("from_station_id != to_station_id")
             .select(stop("line", "from_station_id").alias("start"), stop("line", "to_station_id").alias("end"),
                     F.col("median_ms").alias("ms"), F.lit(0).alias("changes"), F.array("from_station_id", "to_station_id").alias("route")))
    changes = known.join(known.withColumnRenamed("line", "other"), "station_id").where("line != other").select(
        stop("line", "station_id").alias("start"), stop("other", "station_id").alias("end"),
        F.lit(change_ms).cast("long").alias("ms"), F.lit(1).alias("changes"), F.array("station_id").alias("route"))

    def best(journeys: DataFrame, *ends: str) -> DataFrame:
        choice = F.min(F.struct("ms", "changes", F.size("route").alias("stops"), "route")).alias("best")
        return journeys.groupBy(*ends).agg(choice).select(*ends, "best.ms", "best.changes", "best.route")

    found, before = stored(best(rides.unionByName(changes), "start", "end"), "journeys"), None
    while (now := found.agg(F.count(F.lit(1)), F.sum("ms"), F.sum("changes"), F.sum(F.size("route"))).first()) != before:
        before = now
        onward = found.select(F.col("start").alias("end"), F.col("end").alias("last"), F.col("ms").alias("more_ms"),
                              F.col("changes").alias("more_changes"), F.expr("slice(route, 2, size(route))").alias("rest"))
        longer = found.join(onward, "end").where("start != last").select(
            "start", F.col("last").alias("end"), (F.col("ms") + F.col("more_ms")).alias("ms"),
            (F.col("changes") + F.col("more_changes")).alias("changes"), F.concat("route", "rest").alias("route"))
        found = stored(best(found.unionByName(longer), "start", "end"), "journeys")
    between = found.withColumns({"from_station_id": F.col("start.station_id"), "to_station_id": F.col("end.station_id")})
    return best(between.where("from_station_id != to_station_id"), "from_station_id", "to_station_id").withColumnRenamed("ms", "travel_ms")


def skipped_stops(arrivals: DataFrame, stations: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Stations that trains ran past (``skipped``) or reported twice (``repeated``), one row
    for each and the arrival that shows it.

    ``stations`` has one row per line and station. Each arrival is compared with the one
    before it in its train's run, whichever way the train goes; an arrival without a previous
    station begins a run. Arrivals elsewhere than at the line's stations are passed over.
    """
    place = F.row_number().over(Window.partitionBy("line").orderBy(*route_order())).alias("place")
    places = stations.select("line", "station_id", place)
    reports = board_lines(arrivals).select(
        *MESSAGE_ID, "key_timestamp", "line", "train_id", "station_id",
        fx.normalized_direction(F.col("direction")).alias("direction"), F.col("prev_station_id").isNull().alias("begins"))
    # The beginning of a run parts it from the one before, wherever it lies.
    placed = reports.join(places, ["line", "station_id"], "left").where("place is not null or begins")
    followed = previous_in_sequence(placed, ["line", "train_id"], SEQ, ["place", "direction"], F.floor(F.col("key_timestamp") / bucket_ms))
    steps = followed.where("not begins and place is not null and prev_place is not null")
    between = F.sequence(F.least("place", "prev_place") + 1, F.greatest("place", "prev_place") - 1)
    skipped = steps.where("abs(place - prev_place) > 1").select(*MESSAGE_ID, "line", "train_id", F.explode(between).alias("place"))
    skipped = skipped.join(places, ["line", "place"]).withColumn("kind", F.lit("skipped"))
    repeated = steps.where("place = prev_place and direction = prev_direction").withColumn("kind", F.lit("repeated"))
    columns = [*MESSAGE_ID, "station_id", "kind", "line", "train_id"]
    return skipped.select(*columns).unionByName(repeated.select(*columns))


def service_spans(arrivals: DataFrame, limit_ms: int = SERVICE_LIMIT_MS) -> DataFrame:
    """Arrivals of each train on each board line added up over stretches shorter than
    ``limit_ms``, which no break in service can part."""
    return board_lines(arrivals).groupBy("line", "train_id", F.floor(F.col("key_timestamp") / limit_ms)).agg(
        F.min("key_timestamp").alias("start_ms"), F.max("key_timestamp").alias("end_ms"),
        F.count(F.lit(1)).alias("arrivals")).select("line", "train_id", "start_ms", "end_ms", "arrivals")


def joined_periods(spans: DataFrame, limit_ms: int = SERVICE_LIMIT_MS) -> DataFrame:
    """Spans and periods of service joined wherever they overlap or follow each other within
    ``limit_ms``: one row per period and train, with the period's bounds and the train's
    arrivals."""
    stretch = F.floor(F.col("start_ms") / limit_ms).alias("stretch")
    # Spans that begin in one stretch belong together. Only these are put in order, and their
    # number depends on the time covered alone.
    stretches = spans.groupBy("line", stretch).agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"))
    ordered = Window.partitionBy("line").orderBy("stretch")
    reached = F.max("end_ms").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start_ms") - reached <= limit_ms, 0).otherwise(1)
    numbered = stretches.withColumn("begins", begins).withColumn("period", F.sum("begins").over(ordered))
    whole = Window.partitionBy("line", "period")
    periods = numbered.select("line", "stretch", F.min("start_ms").over(whole).alias("start_ms"), F.max("end_ms").over(whole).alias("end_ms"))
    return (spans.select("line", "train_id", stretch, "arrivals").join(periods, ["line", "stretch"])
            .groupBy("line", "start_ms", "end_ms", "train_id").agg(F.sum("arrivals").alias("arrivals"))
            .select("line", "train_id", "start_ms", "end_ms", "arrivals"))


def service_periods(periods: DataFrame) -> DataFrame:
    """Periods of service with their number of trains and the gap until the next one."""
    following = F.lead("start_ms").over(Window.partitionBy("line").orderBy("start_ms"))
    added = periods.groupBy("line", "start_ms", "end_ms").agg(F.sum("arrivals").alias("arrivals"), F.count("train_id").alias("trains"))
    return added.select("line", "start_ms", "end_ms", "arrivals", "trains", (following - F.col("end_ms")).alias("gap_ms"))
