"""Transit jobs: results against reference SQL on stored tables, golden cases of
the column functions, and property tests of the order-dependent operators
against plain sequential versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from signalyard.functions import transit as fx
from signalyard.operators import arrivals as arr
from signalyard.operators import ridership as rid
from signalyard.operators import stations as st
from signalyard.operators import turnstiles as tur
from signalyard.operators import weather as wx
from signalyard.operators.sequence import global_row_number, previous_in_sequence
from signalyard.plans import transit as plans
from tests.conftest import assert_same_rows

ORACLE_NAMES = sorted(n[:-4].lower() for n in dir(plans)
                      if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("name", ORACLE_NAMES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    sql = getattr(plans, name.upper() + "_SQL")
    assert_same_rows(getattr(plans, name)(spark, tables), sql, tables)


def _one(spark, expr, schema, *values):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("x")).first().x


def test_station_slug(spark):
    names = ["Western/O'Hare Branch", "Sox-35th", " Two  Spaces", "Ünion, St."]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.slug for r in df.select(fx.station_slug(F.col("name")).alias("slug")).collect()]
    assert got == ["western_and_ohare_branch", "sox_35th", "_two__spaces", "ünion,_st."]


def test_line_from_flags(spark):
    rows = [(True, True, False), (False, False, False), (None, True, None), (False, False, True)]
    df = spark.createDataFrame(rows, "red boolean, blue boolean, green boolean")
    loose = [r.x for r in df.select(fx.line_from_flags(F.col("red"), F.col("blue")).alias("x")).collect()]
    strict = [r.x for r in df.select(fx.line_from_flags(F.col("red"), F.col("blue"), F.col("green"),
                                                        strict=True).alias("x")).collect()]
    assert loose == ["red", "green", "blue", "green"]
    assert strict == ["red", None, "blue", "green"]


def test_train_labels_and_ids(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (7,), (0,)], "c int")
    out = df.select(fx.train_status_label(F.col("c")).alias("l"),
                    fx.is_broken_down(F.col("c")).alias("b")).collect()
    assert [(r.l, r.b) for r in out] == [("in service", False), ("broken down", True),
                                         ("out of service", False), (None, False),
                                         ("out of service", False)]
    ids = spark.createDataFrame([("blue", 7), ("red", 1234), ("green", 0)], "line string, n long")
    assert [r.x for r in ids.select(fx.train_id(F.col("line"), F.col("n")).alias("x")).collect()] \
        == ["BL007", "RL1234", "GL000"]


def test_weather_labels_and_seasons(spark):
    df = spark.createDataFrame([(-3.7, "partly_cloudy"), (71.9, "sunny"), (None, None)],
                               "t float, s string")
    out = df.select(fx.temperature_label(F.col("t")).alias("t"),
                    fx.status_label(F.col("s")).alias("s")).collect()
    assert [(r.t, r.s) for r in out] == [(-3, "Partly Cloudy"), (71, "Sunny"), (None, None)]
    months = spark.createDataFrame([(1,), (7,), (12,), (4,)], "m int")
    got = [(r.s, r.b) for r in months.select(fx.season(F.col("m")).alias("s"),
                                              fx.season_baseline(F.col("m")).alias("b")).collect()]
    assert got == [("winter", 40.0), ("summer", 85.0), ("other", 70.0), ("other", 70.0)]


def test_ridership_rounding_and_expected(spark):
    stations = spark.createDataFrame([(1,), (2,), (3,)], "station_id int")
    seed = spark.createDataFrame(
        [(1, "02/01/2026", 9.0, 9.0, 9.0), (1, "12/01/2025", 602.5, 603.5, 0.5),
         (2, "01/01/2026", 22811.6, 1.0, 1.0)],
        "station_id int, month_beginning string, avg_weekday_rides double, "
        "avg_saturday_rides double, avg_sunday_holiday_rides double")
    rides = {r.station_id: r for r in rid.station_ridership(stations, seed).collect()}
    assert (rides[1].weekday_rides, rides[1].saturday_rides, rides[1].sunday_rides) == (602, 604, 0)
    assert rides[3].weekday_rides is None
    curve = spark.createDataFrame([(h, 0.125) for h in range(25)], "hour int, ridership_ratio double")
    ridership = rid.station_ridership(stations, seed)
    expected = {(r.station_id, r.hour): r.expected_entries
                for r in rid.expected_entries(ridership, curve).collect()}
    assert expected[(2, 5)] == 9 and expected[(3, 5)] is None and (2, 24) not in expected
    per_hour = {(r.station_id, r.hour): r.expected_entries
                for r in rid.expected_entries(ridership, curve, per_hour=True).collect()}
    assert per_hour[(2, 5)] == 237
    saturday = {(r.station_id, r.hour): r.expected_entries for r in
                rid.expected_entries(ridership, curve, day_class="saturday").collect()}
    assert saturday[(1, 5)] == 0 and saturday[(2, 5)] == 0
    assert len(expected) == 3 * 24


def test_counts_sums_and_latest(spark):
    readings = spark.createDataFrame([(1, 3), (1, 0), (1, 4)], "station_id int, num_entries long")
    assert tur.message_counts(readings).first()["count"] == 3
    assert tur.rider_totals(readings).first().entries == 7
    summaries = spark.createDataFrame([(9, 5, 0), (9, 3, 1)], "STATION_ID int, COUNT long, batch_id long")
    assert tur.latest_summary_counts(summaries).first()["count"] == 3
    none = spark.createDataFrame([], "key_timestamp long, topic string, partition int, offset long, "
                                     "temperature float, status string")
    row = wx.latest_weather(none).collect()
    assert [(r.temperature, r.status) for r in row] == [(70.0, "sunny")]


def _arrival(seq, line, train, station, direction, prev_station=None, prev_direction=None,
             status=1):
    return ("transit.metro.station.arrivals.s.v1", 0, seq, 1000 * seq, station, train, direction,
            status, prev_station, prev_direction, line)


ARRIVAL_SCHEMA = ("topic string, partition int, offset long, key_timestamp long, station_id int, "
                  "train_id string, direction string, train_status int, prev_station_id long, "
                  "prev_direction string, line string")


def _occupancy(spark, arrivals, stations=(1, 2)):
    registry = spark.createDataFrame([("blue", s, "n", s) for s in stations],
                                     "line string, station_id int, station_name string, order int")
    events = arr.platform_events(spark.createDataFrame(arrivals, ARRIVAL_SCHEMA))
    state = arr.platform_occupancy(arr.latest_platform_state(events), registry)
    return {(r.station_id, r.direction): r.train_id for r in state.collect()}


def test_platform_golden_cases(spark):
    got = _occupancy(spark, [_arrival(1, "blue", "X", 1, "b"), _arrival(2, "blue", "X", 2, "b", 1, "b")])
    assert got[(1, "b")] is None and got[(2, "b")] == "X"
    got = _occupancy(spark, [_arrival(1, "blue", "X", 1, "b"), _arrival(2, "blue", "Y", 1, "b"),
                             _arrival(3, "blue", "X", 2, "b", 1, "b")])
    assert got[(1, "b")] is None and got[(2, "b")] == "X"
    got = _occupancy(spark, [_arrival(1, "blue", "X", 1, "b"),
                             _arrival(2, "blue", "X", 99, "b", 1, "b")])
    assert got[(1, "b")] is None and len(got) == 4
    got = _occupancy(spark, [_arrival(1, "blue", "X", 1, "a", 1, "a")])
    assert got[(1, "a")] == "X"
    got = _occupancy(spark, [_arrival(1, "blue", "X", 1, "A")])
    assert got[(1, "b")] == "X" and got[(1, "a")] is None


def test_platform_matches_sequential_fold(spark):
    rng = random.Random(7)
    arrivals = []
    for seq in range(400):
        station = rng.choice([1, 2, 3, 4, 77])
        prev = rng.choice([None, 1, 2, 3, 4, 88])
        arrivals.append(_arrival(rng.randrange(200), rng.choice(["blue", "blue", "red", None]),
                                 rng.choice(["X", "Y", "Z"]), station, rng.choice(["a", "b", "B"]),
                                 prev, None if prev is None else rng.choice(["a", "b", None])))
        arrivals[-1] = arrivals[-1][:2] + (seq,) + arrivals[-1][3:]
    # Sequential fold: apply events in (time, topic, partition, offset) order.
    state = {}
    registered = {("blue", s) for s in (1, 2, 3, 4)}
    for a in sorted(arrivals, key=lambda a: (a[3], a[0], a[1], a[2])):
        line = a[10]
        if line not in ("red", "blue", "green"):
            continue
        if a[8] is not None and a[9] is not None and (line, a[8]) in registered:
            state[(a[8], "a" if a[9] == "a" else "b")] = None
        if (line, a[4]) in registered:
            state[(a[4], "a" if a[6] == "a" else "b")] = a[5]
    got = _occupancy(spark, arrivals, stations=(1, 2, 3, 4))
    want = {(s, d): state.get((s, d)) for s in (1, 2, 3, 4) for d in ("a", "b")}
    assert got == want


def test_previous_in_sequence_matches_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["g1", "g2", None]), rng.randrange(50_000), i, rng.randrange(100))
            for i in range(600)]
    df = spark.createDataFrame(rows, "g string, t long, id long, v int")
    # Small buckets force many bucket boundaries and empty buckets between rows.
    got = previous_in_sequence(df, ["g"], ["t", "id"], ["v"], F.floor(F.col("t") / 997))
    want = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("g").orderBy("t", "id")))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.select(*got.columns).collect()))


def test_global_row_number(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, 1, 2, 3]), rng.randrange(30)) for _ in range(300)]
    df = spark.createDataFrame(rows, "o int, k int")
    ranked = global_row_number(df, ["o", "k"], nulls_last=["o"], num_partitions=7).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 301))
    by_rank = [(r.o, r.k) for r in sorted(ranked, key=lambda r: r["rank"])]
    assert by_rank == sorted(rows, key=lambda x: (x[0] is None, x[0] or 0, x[1]))


def test_dwell_golden_cases(spark):
    arrivals = spark.createDataFrame(
        [_arrival(1, "blue", "X", 1, "b"), _arrival(5, "blue", "X", 2, "b", 1, "b"),
         _arrival(6, "blue", "Y", 1, "b"), _arrival(7, "blue", "Z", 1, "b"),
         _arrival(9, "blue", "Y", 2, "b", 1, "b")], ARRIVAL_SCHEMA)
    rows = [(r.station_id, r.train_id, r.dwell_ms) for r in arr.dwell_times(arrivals).collect()]
    # X stood 4 s at 1/b; Y's stay was interrupted by Z's arrival, so it has no row.
    assert rows == [(1, "X", 4000)]


def test_previous_in_sequence_with_null_times(spark):
    rows = [("g", None, 1, 10), ("g", None, 2, 20), ("g", 5, 3, 30), ("g", 100_000, 4, 40),
            (None, None, 5, 50), (None, 7, 6, 60)]
    df = spark.createDataFrame(rows, "g string, t long, id long, v int")
    got = previous_in_sequence(df, ["g"], ["t", "id"], ["v"], F.floor(F.col("t") / 1000))
    want = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("g").orderBy("t", "id")))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.select(*got.columns).collect()))


def test_distinct_stations_by_name_or_id(spark):
    # Made-up stops: ids 10 and 11 share a name on blue; id 20 has two spellings on red.
    rows = [(1, "Harbor", 10, 5, False, True), (2, "Harbor", 11, 7, False, True),
            (3, "Elm St", 20, 1, True, False), (4, "Elm Street", 20, 2, True, False),
            (5, "Solo", 30, None, False, False)]
    stops = spark.createDataFrame(rows, "stop_id int, station_name string, station_id int, "
                                        "order int, red boolean, blue boolean").withColumn(
        "green", F.col("stop_id") == 5)
    membership = st.line_membership(stops)
    by_name = {(r.line, r.station_name): r.station_id
               for r in st.distinct_stations(membership).collect()}
    assert by_name == {("blue", "Harbor"): 10, ("red", "Elm St"): 20, ("red", "Elm Street"): 20,
                       ("green", "Solo"): 30}
    by_id = {(r.line, r.station_id): r.station_name
             for r in st.distinct_stations(membership, key="station_id").collect()}
    assert by_id == {("blue", 10): "Harbor", ("blue", 11): "Harbor", ("red", 20): "Elm St",
                     ("green", 30): "Solo"}
    topology = {(r.line, r.position): (r.station_id, r.prev_station_id, r.next_station_id)
                for r in st.line_topology(st.distinct_stations(membership, key="station_id"))
                .collect()}
    assert topology[("blue", 1)] == (10, None, 11) and topology[("blue", 2)] == (11, 10, None)
    assert topology[("green", 1)] == (30, None, None)


def test_registry_tie_rules(spark):
    # Made-up transformed records for one (line, station).
    rows = [("blue", 7, "Old Name", 3, 100), ("blue", 7, "Alpha", 1, 200),
            ("blue", 7, "Beta", None, 200), ("blue", 7, "Beta", 2, 200), ("red", 7, "Red", 9, 50)]
    records = spark.createDataFrame(rows, "line string, station_id int, station_name string, "
                                          "order int, stop_id int")
    got = {(r.line, r.station_id): (r.station_name, r.order)
           for r in st.station_registry(records).collect()}
    assert got == {("blue", 7): ("Beta", 2), ("red", 7): ("Red", 9)}
    shuffled = records.orderBy(F.rand(seed=3)).repartition(3)
    assert {(r.line, r.station_id): (r.station_name, r.order)
            for r in st.station_registry(shuffled).collect()} == got


def test_upsert_count_keeps_latest_per_key(spark):
    # Made-up readings: two messages share key 1000; the later position wins.
    rows = [("t", 0, 1, 1000, 5), ("t", 0, 2, 1000, 6), ("t", 0, 3, 2000, 5), ("t", 0, 4, 3000, 6)]
    readings = spark.createDataFrame(rows, "topic string, partition int, offset long, "
                                           "key_timestamp long, station_id int")
    upserts = {r.station_id: r["count"] for r in tur.upsert_counts(readings).collect()}
    counts = {r.station_id: r["count"] for r in tur.message_counts(readings).collect()}
    assert upserts == {5: 1, 6: 2}
    assert counts == {5: 2, 6: 2}


def test_late_weather_reading_does_not_win(spark):
    # Made-up readings: offset 2 is delivered last but was taken earliest.
    rows = [("w", 0, 0, 2000, 50.5, "cloudy"), ("w", 0, 1, 3000, 61.0, "sunny"),
            ("w", 0, 2, 1000, -4.0, "windy")]
    readings = spark.createDataFrame(rows, "topic string, partition int, offset long, "
                                           "key_timestamp long, temperature float, status string")
    current = wx.latest_weather(readings).collect()
    assert [(r.temperature, r.status) for r in current] == [(61.0, "sunny")]


def test_known_halves_compare_lines_exactly(spark):
    registry = spark.createDataFrame([("blue", 1, "a", 1)],
                                     "line string, station_id int, station_name string, order int")
    arrivals = spark.createDataFrame(
        [_arrival(1, "blue", "X", 1, "a", 1, "b"), _arrival(2, "Blue", "X", 1, "a"),
         _arrival(3, None, "X", 1, "a")], ARRIVAL_SCHEMA)
    got = {(r.offset, r.half): r.known
           for r in arr.mark_known(arr.event_halves(arrivals), registry).collect()}
    assert got == {(1, "arrival"): True, (1, "departure"): True, (2, "arrival"): False,
                   (3, "arrival"): False}


def test_headways_and_previous_stop_golden(spark):
    arrivals = spark.createDataFrame(
        [_arrival(1, "red", "X", 1, "b"), _arrival(4, "red", "Y", 1, "A"),
         _arrival(6, "red", "Z", 1, "a"), _arrival(9, "purple", "W", 1, "b"),
         _arrival(2, "red", None, 2, "a"), _arrival(3, "red", None, 3, "b")], ARRIVAL_SCHEMA)
    gaps = {r.offset: (r.direction, r.prev_train_id, r.headway_ms)
            for r in arr.headways(arrivals).collect()}
    # 'A' is side b, so Y follows X at 1/b; Z is the first train at 1/a; purple is not a board line.
    assert gaps == {4: ("b", "X", 3000)}
    prev = {r.offset: (r.derived_prev_station_id, r.derived_prev_direction)
            for r in arr.previous_stop(arrivals).collect()}
    assert prev[2] == (None, None) and prev[3] == (2, "a")
    assert prev[1] == (None, None) and prev[9] == (None, None)


def test_counts_shared_across_lines_and_ratio_rules(spark):
    registry = spark.createDataFrame([("red", 1), ("blue", 1), ("green", 2)],
                                     "line string, station_id int")
    counts = spark.createDataFrame([(1, 4), (9, 7)], "station_id int, count long")
    got = {(r.line, r.station_id): r.turnstile_count
           for r in tur.station_counts(registry, counts).collect()}
    assert got == {("red", 1): 4, ("blue", 1): 4, ("green", 2): 0}

    saturday = dt.datetime(2026, 1, 3, 5, 0)  # a Saturday, 05:00 UTC
    observed = spark.createDataFrame([(1, saturday, 10), (2, saturday, 3), (3, saturday, 8), (4, saturday, 8)],
                                     "station_id int, hour_start timestamp, observed long")
    ridership = spark.createDataFrame([(1, 1000, 16, 5), (2, 0, 0, 0), (4, 9, None, 9)],
                                      "station_id int, weekday_rides long, saturday_rides long, "
                                      "sunday_rides long")
    curve = spark.createDataFrame([(5, 0.25)], "hour int, ridership_ratio double")
    rows = {r.station_id: (r.expected, r.ratio)
            for r in tur.compare_with_expected(observed, ridership, curve).collect()}
    # Saturday figure 16 × 0.25 = 4; a zero expectation, a missing station and a missing
    # average give no ratio.
    assert rows == {1: (4, 2.5), 2: (0, None), 3: (None, None), 4: (None, None)}


def test_train_id_is_the_whole_text(spark):
    pairs = spark.createDataFrame([("blue", "BL007"), ("blue", "BL007\n"), ("blue", "BL7x")], "line string, train_id string")
    assert [r.formatted for r in arr.train_id_check(pairs).collect()] == ["BL007"]


def test_running_times_between_stations(spark):
    from signalyard.operators import arrivals as arr

    rows, offset = [], 0
    for run, ms in enumerate((100, 200, 300, 1000)):
        for station, at, previous in ((1, 0, None), (2, ms, 1), (4, ms + 50, 3)):
            rows.append(("t", 0, offset, at, "red", f"RL00{run}", station, "a" if run else "A", previous))
            offset += 1
    table = spark.createDataFrame(rows, "topic string, partition int, offset long, key_timestamp long, line string, "
                                        "train_id string, station_id int, direction string, prev_station_id long")
    found = {tuple(r) for r in arr.section_times(table).collect()}
    assert found == {("red", 1, "a", 2, 3, 300, 1000), ("red", 1, "b", 2, 1, 100, 100)}


def test_seed_rebuilt_from_readings(spark):
    from signalyard.operators import ridership as rid

    day = 86_400_000
    first = 20_270 * day  # Tuesday, 2025-07-01
    rows = [(7, first, 46), (7, first + 4 * day + 3_600_000, 8), (7, first + 5 * day, 6), (8, first, 0)]
    readings = spark.createDataFrame(rows, "station_id int, key_timestamp long, num_entries long")
    names = spark.createDataFrame([(7, "Loop")], "station_id int, station_name string")
    found = {tuple(r) for r in rid.observed_seed(readings, names).collect()}
    assert found == {(7, "Loop", "07/01/2025", 2.0, 2.0, 1.5, 60), (8, None, "07/01/2025", 0.0, 0.0, 0.0, 0)}
    curve = {r.hour: r.ridership_ratio for r in rid.observed_curve(readings).collect()}
    assert len(curve) == 24 and curve[0] == 52 / 60 and curve[1] == 8 / 60
