"""Sources and codecs: Avro byte vectors and round trips, the code list, the
stations CSV and text line publishing on files the tests write themselves."""

from __future__ import annotations

import json
import struct

import pytest
from pyspark.sql import functions as F

from signalyard.plans import avro_feeds
from signalyard.sources import avro, files
from signalyard.sources.files import read_stations_csv
from signalyard.sources.topics import kafka_messages


def _zigzag_varint(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        byte = z & 0x7F
        z >>= 7
        if z:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def _brute_avro(values, fields, schema_id) -> bytes:
    """Plain-Python Avro encoding of one flat record, as a check of the job."""
    out = bytearray([0]) + schema_id.to_bytes(4, "big")
    for value, (_, kind) in zip(values, fields):
        if isinstance(kind, list):
            if value is None:
                out += b"\x00"
                continue
            out += b"\x02"
            kind = [k for k in kind if k != "null"][0]
        if kind in ("int", "long"):
            out += _zigzag_varint(value)
        elif kind == "string":
            raw = value.encode("utf-8")
            out += _zigzag_varint(len(raw)) + raw
        elif kind == "float":
            out += struct.pack("<f", value)
    return bytes(out)


def test_turnstile_vector(spark):
    df = spark.createDataFrame([(1, "a", 2)], "station_id int, station_name string, num_entries long")
    value = df.select(avro.encode(avro.TURNSTILE_VALUE, 1).alias("v")).first().v
    assert bytes(value).hex() == "000000000102026104"


def test_arrival_encoding_matches_plain_python(spark):
    rows = [(1, "BL007", "a", 1, None, None), (-5, "RL1234", "b", 2, 1 << 40, "a"),
            (2 ** 31 - 1, "ÜL9", "b", 0, -(2 ** 63), "b"), (0, "", "a", 1, 0, "")]
    schema = ("station_id int, train_id string, direction string, train_status int, "
              "prev_station_id long, prev_direction string")
    df = spark.createDataFrame(rows, schema)
    got = [bytes(r.v) for r in df.select(avro.encode(avro.ARRIVAL_VALUE, 3).alias("v")).collect()]
    assert got == [_brute_avro(r, avro.ARRIVAL_VALUE, 3) for r in rows]
    back = avro.decode(df.select(avro.encode(avro.ARRIVAL_VALUE, 3).alias("v")), "v",
                       avro.ARRIVAL_VALUE).drop("v").collect()
    assert [tuple(r) for r in back] == rows


def test_weather_float_round_trip(spark):
    rows = [(-3.7, "partly_cloudy"), (0.0, "sunny"), (1e-30, "windy")]
    df = spark.createDataFrame(rows, "temperature float, status string")
    encoded = df.select("*", avro.encode(avro.WEATHER_VALUE, 1).alias("v"))
    for r in encoded.collect():
        assert bytes(r.v)[5:9] == struct.pack("<f", r.temperature)
    back = avro.decode(encoded.select("v"), "v", avro.WEATHER_VALUE).drop("v").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.collect()]


def test_rejects_null_in_plain_field(spark):
    df = spark.createDataFrame([(None, "x", 1), (1, None, 2), (1, "y", 3)],
                               "station_id int, station_name string, num_entries long")
    out = df.select(avro.encode(avro.TURNSTILE_VALUE, 1).alias("v"),
                    avro.rejected_field(avro.TURNSTILE_VALUE).alias("r")).collect()
    assert [(r.v is None, r.r) for r in out] == [(True, "station_id"), (True, "station_name"),
                                                 (False, None)]


def test_publish_writes_messages_and_rejections(spark, small, tmp_path):
    encoded = avro_feeds.encoded_feeds(spark, small)
    out = str(tmp_path / "avro")
    avro_feeds.write_feeds(encoded, out)
    written = spark.read.parquet(out)
    rejected = written.where("outcome = 'rejected'")
    assert rejected.where("rejected_field is null").count() == 0
    assert written.where("outcome = 'published'").count() == avro_feeds.avro_publish(spark, small).count()
    assert rejected.count() + avro_feeds.avro_publish(spark, small).count() == encoded.count()


def test_code_list_keeps_text_codes(spark, tmp_path):
    path = tmp_path / "codes.json"
    path.write_text('[\n {"disposition_code": "07", "description": "Cancelled"},\n'
                    ' {"disposition_code": "CNL", "description": "Cancelled"}\n]\n')
    rows = files.read_code_list(spark, str(path)).collect()
    assert [(r.disposition, r.description) for r in rows] == [("07", "Cancelled"),
                                                               ("CNL", "Cancelled")]


def test_stations_csv_types_and_quoting(spark, tmp_path):
    # Made-up stations file with a quoted comma, leading space, empty fields and TRUE/FALSE.
    path = tmp_path / "stations.csv"
    path.write_text(
        "stop_id,direction_id,stop_name,station_name,station_descriptive_name,station_id,order,"
        "red,blue,green\n"
        '30001,N,"Oak, North", Oak,Oak (Red Line),40010,10,TRUE,FALSE,FALSE\n'
        "30002,S,,Elm,,40020,,FALSE,FALSE,FALSE\n", encoding="utf-8")
    df = files.read_stations_csv(spark, str(path))
    types = dict(df.dtypes)
    assert types["stop_id"] == "int" and types["order"] == "int" and types["red"] == "boolean"
    rows = df.orderBy("stop_id").collect()
    assert rows[0].stop_name == "Oak, North" and rows[0].station_name == " Oak"
    assert rows[1].stop_name is None and rows[1].order is None and rows[1].red is False


def test_text_lines_become_json_strings(spark, tmp_path):
    lines = ['plain line', 'with "quotes" and \\ slash', 'ünïcode', '']
    path = tmp_path / "lines.txt"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    out = files.text_line_messages(spark, str(path)).orderBy("line_no").collect()
    assert [r.line_no for r in out] == [1, 2, 3, 4]
    assert [json.loads(r.value) for r in out] == lines
    assert all(r.key is None for r in out)


def test_text_lines_keep_order_across_splits(spark, tmp_path):
    lines = [f"line {i:05d}" for i in range(20000)]
    path = tmp_path / "many.txt"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 1
        out = files.read_lines(spark, str(path))
        got = [r.value for r in out.orderBy("line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == lines


def test_json_string_helper(spark):
    df = spark.createDataFrame([("a\tb",)], "s string")
    assert json.loads(df.select(files.json_string(F.col("s")).alias("j")).first().j) == "a\tb"


@pytest.mark.parametrize("which", ["small", "odd"])
def test_turnstile_and_weather_round_trip(spark, request, which):
    from collections import Counter
    tables = request.getfixturevalue(which)
    encoded = avro_feeds.encoded_feeds(spark, tables).where("rejected_field is null")
    for feed, table, fields in avro_feeds.FEEDS[1:]:
        messages = encoded.where(F.col("feed") == feed)
        decoded = avro.decode(avro.decode(messages, "value", fields), "key", avro_feeds.KEY_FIELDS)
        names = ["topic", "partition", "offset", "key_timestamp"] + [n for n, _ in fields]
        source = spark.read.parquet(f"{tables}/{table}.parquet").select(*names).distinct()
        for name, kind in fields:
            source = source.where(F.col(name).isNotNull())
        got = Counter(tuple(r) for r in decoded.select(*names).collect())
        want = Counter(tuple(r) for r in source.collect())
        assert got == want, feed


def test_quoted_csv_field_with_quote_and_comma(spark, tmp_path):
    path = tmp_path / "stations.csv"
    path.write_text('stop_id,stop_name\n1,"The ""Loop"", North"\n')
    assert [tuple(r) for r in read_stations_csv(spark, str(path)).collect()] == [(1, 'The "Loop", North')]


def test_kafka_messages_have_the_sink_columns(spark):
    rows = spark.createDataFrame([("7", '{"a":1}', "t", 3)], "key string, value string, topic string, extra int")
    assert [tuple(r) for r in kafka_messages(rows).collect()] == [(b"7", b'{"a":1}', "t")]


def test_messages_that_do_not_fit_are_set_aside(spark):
    # Made-up damage to a good message.
    good = _brute_avro((7, "é", 300), avro.TURNSTILE_VALUE, 1)
    large_int, large_long = good[:5] + b"\xfe\xff\xff\xff\x7f" + good[6:], good[:-2] + b"\xff" * 10 + b"\x01"
    cases = [good, b"\x01" + good[1:], b"\x00\x00\x00\x03\xe7" + good[5:], good[:-1], good[:3], None, large_int, large_long]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(cases)], "i int, v binary")
    rows = avro.decode(df, "v", avro.TURNSTILE_VALUE, schema_id=1, reason="reason").orderBy("i").collect()
    assert [(r.reason, r.reason_schema_id) for r in rows] == [
        (None, 1), ("bad_header", None), ("unknown_schema", 999), ("bad_body", 1), ("bad_header", None), (None, None),
        ("bad_body", 1), ("bad_body", 1)]
    assert (rows[0].station_id, rows[0].station_name, rows[0].num_entries) == (7, "é", 300)
    assert all(r.station_id is None for r in rows[1:])


def test_unknown_union_branches_are_set_aside(spark):
    # Made-up damage: branch -1, then 2, of the union in front of the previous station.
    good = _brute_avro((7, "RL007", "a", 1, None, None), avro.ARRIVAL_VALUE, 1)
    df = spark.createDataFrame([(i, good[:-2] + b + good[-1:]) for i, b in enumerate([b"\x00", b"\x01", b"\x04"])], "i int, v binary")
    rows = avro.decode(df, "v", avro.ARRIVAL_VALUE, schema_id=1, reason="reason").orderBy("i").collect()
    assert [r.reason for r in rows] == [None, "bad_body", "bad_body"]


def test_all_feeds_come_back(spark, small):
    rows = avro_feeds.avro_ingest_all_feeds(spark, small)
    turnstiles = spark.read.parquet(f"{small}/turnstile_readings.parquet").distinct().where("station_name is not null")
    names = ["topic", "partition", "offset", "key_timestamp", "station_id", "station_name", "num_entries"]
    back = rows.where("feed = 'turnstile'").select(names)
    assert back.count() == turnstiles.count() and back.exceptAll(turnstiles.select(names)).isEmpty()
