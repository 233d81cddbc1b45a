"""Column functions against plain-Python versions on generated inputs. Each
property evaluates all its generated cases in one DataFrame."""

from __future__ import annotations

import math
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from signalyard.functions import transit as fx
from signalyard.sources import avro

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)


def _slug(name: str) -> str:
    return name.lower().replace("/", "_and_").replace(" ", "_").replace("-", "_").replace("'", "")


def _label(status: str) -> str:
    return " ".join(w[:1].upper() + w[1:].lower() for w in status.replace("_", " ").split(" "))


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_slug_matches_plain_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.s for r in df.select(fx.station_slug(F.col("name")).alias("s")).collect()]
    # Case mapping of a few scripts differs between engines; compare where Python's
    # lower-casing keeps the length, which covers the letters station names use.
    for name, slug in zip(names, got):
        if len(name.lower()) == len(name):
            assert slug == _slug(name)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="abcxyz_ ABC", max_size=20), min_size=1, max_size=60))
def test_status_label_matches_plain_python(spark, statuses):
    df = spark.createDataFrame([(s,) for s in statuses], "s string")
    got = [r.x for r in df.select(fx.status_label(F.col("s")).alias("x")).collect()]
    assert got == [_label(s) for s in statuses]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["red", "blue", "green", "Purple"]),
                          st.integers(min_value=0, max_value=10 ** 12)), min_size=1, max_size=60))
def test_train_id_matches_plain_python(spark, pairs):
    df = spark.createDataFrame(pairs, "line string, n long")
    got = [r.x for r in df.select(fx.train_id(F.col("line"), F.col("n")).alias("x")).collect()]
    assert got == [f"{line[0].upper()}L{n:03d}" for line, n in pairs]


def _varint(n: int) -> bytes:
    z = ((n << 1) ^ (n >> 63)) & ((1 << 64) - 1)
    out = bytearray()
    while True:
        if z >> 7:
            out.append((z & 0x7F) | 0x80)
            z >>= 7
        else:
            out.append(z)
            return bytes(out)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=-2 ** 31, max_value=2 ** 31 - 1),
                          st.one_of(st.none(), st.text(max_size=12)),
                          st.integers(min_value=-2 ** 63, max_value=2 ** 63 - 1),
                          st.floats(width=32, allow_nan=False)),
                min_size=1, max_size=40))
def test_avro_round_trip_and_bytes(spark, rows):
    fields = [("a", "int"), ("b", ["null", "string"]), ("c", "long"), ("d", "float")]
    df = spark.createDataFrame(rows, "a int, b string, c long, d float")
    encoded = df.select("*", avro.encode(fields, 9).alias("v")).collect()
    for row in encoded:
        want = bytes([0]) + (9).to_bytes(4, "big") + _varint(row.a)
        if row.b is None:
            want += b"\x00"
        else:
            raw = row.b.encode("utf-8")
            want += b"\x02" + _varint(len(raw)) + raw
        want += _varint(row.c) + struct.pack("<f", row.d)
        assert bytes(row.v) == want
    back = avro.decode(df.select(avro.encode(fields, 9).alias("v")), "v", fields).drop("v")
    for got, src in zip(back.collect(), df.collect()):
        assert (got.a, got.b, got.c) == (src.a, src.b, src.c)
        assert got.d == src.d or (math.isnan(got.d) and math.isnan(src.d))


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=1, max_value=5000),
       st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 20_000)),
                min_size=1, max_size=80))
def test_bucketed_lag_matches_window_lag(spark, width, rows):
    from collections import Counter

    from pyspark.sql import Window

    from signalyard.operators.sequence import previous_in_sequence
    data = spark.createDataFrame([(g, t, i, i * 10) for i, (g, t) in enumerate(rows)],
                                 "g string, t long, id long, v long")
    got = previous_in_sequence(data, ["g"], ["t", "id"], ["v"], F.floor(F.col("t") / width))
    want = data.withColumn("prev_v", F.lag("v").over(Window.partitionBy("g").orderBy("t", "id")))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.select(*got.columns).collect()))
