"""Shared fixtures: one local session for the whole run, the stored tables by scale,
and a comparison of a job's result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from signalyard.session import build_session, use_checkpoint_dir

TABLES = ["call_feed", "radio_codes", "stops", "arrivals", "turnstile_readings",
          "weather_readings", "ridership_seed", "ridership_curve"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "signalyard-tests", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="signalyard-tests-")
        use_checkpoint_dir(session, root)
    yield session


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) if abs(value) < 1e5 else float(f"{value:.11g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, tables_dir: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    rel = con.sql(sql)
    cols = ", ".join(f'"{c}"' for c in columns)
    rows = con.execute(f"SELECT {cols} FROM ({sql})").fetchall() if rel is not None else []
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, sql: str, tables_dir: str):
    """The job's rows equal the reference SQL's rows as a multiset."""
    got = spark_rows(df)
    want = duckdb_rows(sql, tables_dir, df.columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
