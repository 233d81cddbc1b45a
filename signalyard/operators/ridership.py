"""Ridership model: station averages from the seed table and expected entries per
hour from the hourly curve, without the simulation's random noise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions import transit as fx
from signalyard.functions.times import MS_PER_HOUR, hour_of_day, utc_date, weekday
from signalyard.operators.weather import status_periods
from signalyard.schemas import MESSAGE_ID

# Seconds per simulation step.
DEFAULT_STEP_SECONDS = 300
# Readings of the common pattern that a station's own readings are weighed against.
PATTERN_WEIGHT = 8


def station_ridership(stations: DataFrame, seed: DataFrame) -> DataFrame:
    """Weekday, Saturday and Sunday average rides of each station from its first
    seed row (earliest month as a date, then the smallest averages), rounded half
    to even; nulls for a station without seed rows."""
    month = F.try_to_timestamp(F.col("month_beginning"), F.lit("MM/dd/yyyy"))
    first = F.min_by(
        F.struct("avg_weekday_rides", "avg_saturday_rides", "avg_sunday_holiday_rides"),
        F.struct(month.alias("m"), F.col("avg_weekday_rides"), F.col("avg_saturday_rides"),
                 F.col("avg_sunday_holiday_rides")),
    ).alias("_first")
    firsts = seed.groupBy("station_id").agg(first)
    ids = stations.select("station_id").distinct()
    return ids.join(firsts, "station_id", "left").select(
        "station_id",
        F.bround("_first.avg_weekday_rides", 0).cast("long").alias("weekday_rides"),
        F.bround("_first.avg_saturday_rides", 0).cast("long").alias("saturday_rides"),
        F.bround("_first.avg_sunday_holiday_rides", 0).cast("long").alias("sunday_rides"))


# Ridership figure used for each day class.
RIDERS_BY_DAY_CLASS = {"weekday": "weekday_rides", "saturday": "saturday_rides",
                       "sunday": "sunday_rides"}


def expected_entries(ridership: DataFrame, curve: DataFrame,
                     step_seconds: int = DEFAULT_STEP_SECONDS, per_hour: bool = False,
                     day_class: str = "weekday") -> DataFrame:
    """Expected entries per station, hour of day (0-23 present in the curve) and
    step: riders × hourly ratio / divisor, floored and at least 0.

    Riders are the weekday average by default, as the ridership model applies it
    to every day; ``day_class`` 'saturday' or 'sunday' uses that day's average.

    The divisor is by default the step length in seconds, the ridership model's rule;
    ``per_hour`` divides by the number of steps per hour instead. Each station is
    spread over the 24 hours by an explode, then matched to the curve by hour.
    """
    divisor = (3600.0 / step_seconds) if per_hour else float(step_seconds)
    hours = ridership.select("station_id", F.col(RIDERS_BY_DAY_CLASS[day_class]).alias("riders"),
                             F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    ratios = curve.where(F.col("hour").between(0, 23)).select("hour", "ridership_ratio")
    return hours.join(ratios, "hour", "inner").select(
        "station_id", "hour", "ridership_ratio",
        fx.entries_per_step(F.col("riders"), F.col("ridership_ratio"),
                            F.lit(divisor)).alias("expected_entries"))


def observed_seed(readings: DataFrame, names: DataFrame) -> DataFrame:
    """Monthly ridership per station in the form of the ridership seed, from what the
    turnstiles counted. Averages are over all weekdays, Saturdays and Sundays of the
    calendar month, with or without readings. ``names`` has ``station_id, station_name``."""
    day = utc_date(F.col("key_timestamp"))
    daily = readings.select("station_id", "num_entries", F.trunc(day, "month").alias("_month"),
                            F.weekday(day).alias("_weekday"))
    classes = {"avg_weekday_rides": (0, 4), "avg_saturday_rides": (5, 5), "avg_sunday_holiday_rides": (6, 6)}
    sums = daily.groupBy("station_id", "_month").agg(
        F.sum("num_entries").alias("month_total"),
        *(F.sum(F.when(F.col("_weekday").between(*days), F.col("num_entries")).otherwise(0)).alias(name)
          for name, days in classes.items()))
    dates = F.sequence("_month", F.last_day("_month"))
    average = lambda name, days: (F.col(name) / F.size(F.filter(dates, lambda d: F.weekday(d).between(*days)))).alias(name)
    return sums.join(names, "station_id", "left").select(
        "station_id", "station_name", F.date_format("_month", "MM/'01'/yyyy").alias("month_beginning"),
        *(average(name, days) for name, days in classes.items()), "month_total")


def observed_curve(readings: DataFrame) -> DataFrame:
    """Each hour's share of all entries, ``hour, ridership_ratio`` for the hours 0 to 23."""
    hours = readings.groupBy(hour_of_day(F.col("key_timestamp")).alias("hour")).agg(F.sum("num_entries").alias("n"))
    total = F.lit(hours.agg(F.sum("n")).first()[0])
    return readings.sparkSession.range(24).select(F.col("id").cast("int").alias("hour")).join(hours, "hour", "left").select(
        "hour", F.coalesce(F.col("n") / total, F.lit(0.0)).alias("ridership_ratio"))


def weather_effect(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Per station and weather status: its readings, their entries, and the entries
    usual for the station at the same hours of the day. A reading's weather is the latest
    one reported by then, or the default before any report."""
    first, last = readings.agg(F.min("key_timestamp"), F.max("key_timestamp")).first()
    timed = readings.select("station_id", "key_timestamp", "num_entries", F.floor(F.col("key_timestamp") / MS_PER_HOUR).alias("hour"))
    matched = timed.join(status_periods(weather, first or 0, last or 0), "hour").where(
        "key_timestamp >= from_ms and key_timestamp < to_ms")
    hours = matched.groupBy("station_id", "status", hour_of_day(F.col("key_timestamp")).alias("_hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("num_entries").alias("entries"))
    same_hour = Window.partitionBy("station_id", "_hour")
    usual = F.col("n") * F.sum("entries").over(same_hour) / F.sum("n").over(same_hour)
    return (hours.withColumn("usual", usual).groupBy("station_id", "status")
            .agg(F.sum("n").alias("readings"), F.sum("entries").cast("long").alias("entries"),
                 F.sum("usual").alias("usual_entries"))
            .withColumn("ratio", F.when(F.col("usual_entries") != 0, F.col("entries") / F.col("usual_entries"))))


def _busyness(cells: DataFrame, stations: DataFrame, overall: Column, slot: str) -> tuple[DataFrame, DataFrame]:
    """How busy each ``slot`` is against the mean, over all stations and at each station.
    A station's own readings are weighed against ``PATTERN_WEIGHT`` readings that follow
    the common pattern, so that a few of them do not make a pattern of their own."""
    common = cells.groupBy(slot).agg(F.try_divide(F.try_divide(F.sum("total"), F.sum("n")), overall).alias(f"{slot}_common"))
    own = (cells.groupBy("station_id", slot).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
           .join(stations, "station_id").join(common, slot)
           .select("station_id", slot, ((F.try_divide("total", "station_mean") + PATTERN_WEIGHT * F.col(f"{slot}_common"))
                                        / (F.col("n") + PATTERN_WEIGHT)).alias(f"{slot}_own")))
    return common, own


def forecast(readings: DataFrame, split_ms: int) -> DataFrame:
    """Each reading from ``split_ms`` on with the entries forecast for it from earlier
    readings: its station's mean, scaled by how busy the station is at that hour of the
    day and on that day of the week.

    An unknown station gets the overall mean and the pattern of all stations, an unknown
    hour or weekday no scaling; without earlier readings the forecast is null.
    """
    timed = readings.withColumns({"hour": hour_of_day(F.col("key_timestamp")), "weekday": weekday(F.col("key_timestamp"))})
    past, later = timed.where(F.col("key_timestamp") < split_ms), timed.where(F.col("key_timestamp") >= split_ms)
    overall = F.lit(past.agg(F.avg("num_entries")).first()[0]).cast("double")
    cells = past.groupBy("station_id", "hour", "weekday").agg(F.count("num_entries").alias("n"), F.sum("num_entries").alias("total"))
    stations = cells.groupBy("station_id").agg(F.try_divide(F.sum("total"), F.sum("n")).alias("station_mean"))
    predicted, joined = F.coalesce("station_mean", overall), later.join(stations, "station_id", "left")
    for slot in ("hour", "weekday"):
        common, own = _busyness(cells, stations, overall, slot)
        joined = joined.join(common, slot, "left").join(own, ["station_id", slot], "left")
        predicted = predicted * F.coalesce(f"{slot}_own", f"{slot}_common", F.lit(1.0))
    return joined.select(
        *MESSAGE_ID, "station_id", "key_timestamp", F.col("num_entries").cast("long").alias("observed"),
        F.greatest(predicted, F.when(overall.isNotNull(), F.lit(0.0))).alias("predicted"))
