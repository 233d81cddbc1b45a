"""Streams that watch the trains: alerts for trains that stand too long, and the periods in
which each line runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from signalyard.operators.network import SERVICE_LIMIT_MS, joined_periods, service_spans
from signalyard.schemas import MESSAGE_ID
from signalyard.streaming.runner import current_changes, latest_state, remove_folder

STAY_LIMIT_MS = 240_000
# Sightings older than this against their train's newest one are settled.
KEEP_MS = 45 * 86_400_000

STAY_VALUES = ["train_id", "line", "station_id", "since_ms", "until_ms", "valid", "seen_ms"]
_STAYS = ("topic string, partition int, offset long, train_id string, line string, station_id int, "
          "since_ms long, until_ms long, valid boolean, seen_ms long")
_STAY_COLUMNS = [field.split()[0] for field in _STAYS.split(", ")]
_SIGHTING = ["key_timestamp", *MESSAGE_ID, "station_id", "line"]
_STATE = ("key_timestamp array<long>, topic array<string>, partition array<int>, offset array<long>, "
          "station_id array<int>, line array<string>")


def _stays(sightings: list[tuple]) -> dict[tuple, tuple]:
    """Successive sightings at one station as stays, by the message of the first: line,
    station, since when, and until when if the train was seen elsewhere after."""
    stays, first = {}, None
    for sighting in sightings:
        if first is None or sighting[4] != first[4]:
            if first is not None:
                stays[first[1:4]] = (first[5], first[4], first[0], sighting[0])
            first = sighting
    stays[first[1:4]] = (first[5], first[4], first[0], None)
    return stays


def _values(column: pd.Series) -> list:
    """The plain values of a column, None where one is missing. Whole numbers beside missing
    ones come as floats."""
    values = column.tolist()
    return [None if value != value else int(value) for value in values] if column.dtype.kind == "f" else values


def _watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a train's new sightings and report the stays that they change. The current stay
    is always reported, with the time of the newest sighting."""
    old = list(zip(*state.get)) if state.exists else []
    new = [row for batch in batches for row in zip(*(_values(batch[name]) for name in _SIGHTING))]
    by_place = {s[:4]: s for s in old + new}
    sightings = [by_place[place] for place in sorted(by_place)]
    before, now, newest = _stays(old) if old else {}, _stays(sightings), sightings[-1][0]
    current = list(now)[-1]
    rows = [(*stay, key[0], *values, True, newest) for stay, values in now.items() if stay == current or before.get(stay) != values]
    rows += [(*stay, key[0], *values, False, newest) for stay, values in before.items() if stay not in now]
    # Keep whole stays, so that each is still known by its first sighting.
    settled = sum(s[0] < newest - KEEP_MS for s in sightings)
    first = max(i for i, s in enumerate(sightings[:settled + 1]) if s[1:4] in now)
    state.update(tuple(map(list, zip(*sightings[first:]))))
    # One call for each train and batch: a single block of plain values is the quickest way to a frame.
    yield pd.DataFrame(np.array(rows, dtype=object), columns=_STAY_COLUMNS, dtype=object)


def stay_updates(arrivals: DataFrame) -> DataFrame:
    """The stays of every train at a station as arrivals come in (update mode), each named by
    the message of its first sighting. A late message may move, split or end stays that were
    reported before; one that no longer holds comes again with ``valid`` false."""
    return arrivals.select("train_id", *_SIGHTING).groupBy("train_id").applyInPandasWithState(
        _watch, _STAYS, _STATE, "update", GroupStateTimeout.NoTimeout)


def stuck_trains(spark: SparkSession, changes_path: str, limit_ms: int = STAY_LIMIT_MS) -> DataFrame:
    """One alert per stay longer than ``limit_ms`` from the changelog of
    :func:`stay_updates`. A train that was not seen elsewhere yet counts as standing until
    the newest message of the whole feed, so the alert is there while the train is."""
    stays = latest_state(spark, changes_path, MESSAGE_ID, STAY_VALUES)
    # A train's newest sighting never goes back, so the changes hold it without the latest of each stay.
    clock = F.lit(current_changes(spark, changes_path).agg(F.max("seen_ms")).first()[0]).cast("long")
    return stays.where(F.col("valid") & (F.coalesce("until_ms", clock) - F.col("since_ms") > limit_ms)).select(
        *MESSAGE_ID, "train_id", "line", "station_id", "since_ms", "until_ms")


class PeriodTable:
    """foreachBatch target that keeps the lines' periods of service current: each batch is
    joined with the periods stored by the one before, and a late arrival may join two of
    them. Periods are stored train by train, so that none has to fit into one row. A batch that is repeated after a failure starts from the same stored periods."""

    def __init__(self, path: str, limit_ms: int = SERVICE_LIMIT_MS):
        self.path, self.limit_ms = path.rstrip("/"), limit_ms
        self.written: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spans = service_spans(batch, self.limit_ms)
        if batch_id:
            spans = spans.unionByName(batch.sparkSession.read.schema(spans.schema).parquet(f"{self.path}/version={batch_id - 1}"))
        folder = f"{self.path}/version={batch_id}"
        joined_periods(spans, self.limit_ms).write.mode("overwrite").parquet(folder)
        self.written.append(folder)
        if len(self.written) > 3:
            remove_folder(batch.sparkSession, self.written.pop(0))


def stored_periods(spark: SparkSession, path: str) -> DataFrame:
    """The newest periods that a :class:`PeriodTable` has stored."""
    versions = spark.read.parquet(path)
    return versions.where(F.col("version") == F.lit(versions.agg(F.max("version")).first()[0])).drop("version")
