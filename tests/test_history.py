"""Platform periods, weather effects, forecasts and current calls."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from signalyard.operators import ridership as rid
from signalyard.plans import calls, transit
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_jobs_equal_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(transit.platform_history(spark, folder), transit.PLATFORM_HISTORY_SQL, folder)
    assert_same_rows(transit.ridership_by_weather(spark, folder), transit.RIDERSHIP_BY_WEATHER_SQL, folder)


def test_open_periods_are_the_occupied_platforms(spark, small):
    standing = transit.platform_history(spark, small).where("to_ms is null")
    occupied = transit.platform_occupancy(spark, small).where("train_id is not null")
    columns = ["line", "station_id", "direction", "train_id", "train_status"]
    assert sorted(standing.select(columns).collect()) == sorted(occupied.select(columns).collect())


def test_forecast_learns_from_the_past_only(spark):
    hour = 3_600_000
    schema = "topic string, partition int, offset long, station_id int, key_timestamp long, num_entries int"
    past = [("t", 0, 0, 1, 0, 10), ("t", 0, 1, 1, hour, 30), ("t", 0, 2, 2, 0, 20), ("t", 0, 3, 2, hour, 60)]

    def forecast(entries, known=past):
        later = [("t", 0, 4, 1, 24 * hour, entries), ("t", 0, 5, 3, 25 * hour, entries)]
        table = spark.createDataFrame(known + later, schema)
        return {r.station_id: r.predicted for r in rid.forecast(table, 24 * hour).collect()}

    # Means: station 1 has 20, all have 30, hour 0 has 15, hour 1 has 45.
    assert forecast(0) == forecast(1_000) == {1: 10.0, 3: 45.0}
    assert forecast(5, known=[]) == {1: None, 3: None}


def test_forecast_follows_the_pattern_of_each_station(spark):
    hour = 3_600_000
    # Station 1 is busy at hour 0, station 2 at hour 1; Mondays (days 4, 11, ...) have twice the riders.
    entries = lambda station, day, at: (90 if at == station - 1 else 10) * (2 if day % 7 == 4 else 1)
    rows = [("t", 0, 4 * day + 2 * at + station, station, (24 * day + at) * hour, entries(station, day, at))
            for day in range(98) for at in (0, 1) for station in (1, 2)]
    table = spark.createDataFrame(rows, "topic string, partition int, offset long, station_id int, key_timestamp long, num_entries int")
    later = rid.forecast(table, 91 * 24 * hour).collect()
    assert len(later) == 28
    assert all(abs(r.predicted - r.observed) < 0.5 * r.observed for r in later)
