"""Schema-registry Avro messages for flat records, without an extra jar: encoded with
built-in column expressions, decoded in Arrow batches.

Wire format: byte 0, the schema id as 4 bytes big-endian, then the Avro binary
encoding of the record: int and long as zig-zag varints, string as a varint byte
length and UTF-8 bytes, float as 4 little-endian IEEE-754 bytes, and a
``[null, T]`` union as branch index (0 or 1) followed by the value.

When the ``spark-avro`` package is on the classpath, ``to_avro`` / ``from_avro``
give the same record bytes; this module covers the flat field types the feeds use.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Record layouts as (field, type); a list type is a union with null.
TIMESTAMP_KEY = [("timestamp", "long")]
ARRIVAL_VALUE = [("station_id", "int"), ("train_id", "string"), ("direction", "string"),
                 ("train_status", "int"), ("prev_station_id", ["null", "long"]),
                 ("prev_direction", ["null", "string"])]
TURNSTILE_VALUE = [("station_id", "int"), ("station_name", "string"), ("num_entries", "long")]
WEATHER_VALUE = [("temperature", "float"), ("status", "string")]

SPARK_TYPES = {"int": T.IntegerType, "long": T.LongType, "float": T.FloatType, "string": T.StringType}
ARROW_TYPES = {"int": pa.int32(), "long": pa.int64(), "float": pa.float32(), "string": pa.string()}
HEADER_BYTES = 5


def header(schema_id: int) -> Column:
    return F.lit(bytes([0]) + int(schema_id).to_bytes(4, "big"))


# ---- encoding ------------------------------------------------------------------


def _zigzag(n: Column) -> Column:
    n = n.cast("long")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def _hex_byte(b: Column) -> Column:
    return F.lpad(F.hex(b), 2, "0")


def _varint(n: Column) -> Column:
    """Zig-zag varint of an int or long: 7 bits per byte, low groups first, high
    bit set on every byte but the last."""
    z = _zigzag(n)

    def shifted(k: Column) -> Column:
        return F.call_function("shiftrightunsigned", z, (k * 7).cast("int"))

    groups = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda k: (k == 0) | (shifted(k) != 0))
    # The tenth byte is always the last: a shift by 70 bits would wrap on the JVM.
    hexed = F.transform(groups, lambda k: _hex_byte(F.when(
        (k < 9) & (shifted(k + 1) != 0), shifted(k).bitwiseAND(F.lit(127)).bitwiseOR(F.lit(128)))
        .otherwise(shifted(k).bitwiseAND(F.lit(127)))))
    return F.unhex(F.array_join(hexed, ""))


def _float_bytes(x: Column) -> Column:
    """4 little-endian bytes of a float's IEEE-754 bits (NaN canonical)."""
    bits = F.call_function("reflect", F.lit("java.lang.Float"), F.lit("floatToIntBits"),
                           x.cast("float")).cast("int")
    return F.unhex(F.concat(*[_hex_byte(F.shiftright(bits, 8 * k).bitwiseAND(F.lit(255)))
                              for k in range(4)]))


def _string(s: Column) -> Column:
    return F.concat(_varint(F.octet_length(s)), F.encode(s, "UTF-8"))


def _plain(value: Column, kind: str) -> Column:
    if kind in ("int", "long"):
        return _varint(value)
    if kind == "float":
        return _float_bytes(value)
    if kind == "string":
        return _string(value)
    raise ValueError(f"unsupported Avro type {kind}")


def _field(value: Column, kind) -> Column:
    if isinstance(kind, list):
        branch = [k for k in kind if k != "null"][0]
        return F.when(value.isNull(), F.lit(bytes([0]))).otherwise(
            F.concat(F.lit(bytes([2])), _plain(value, branch)))
    return _plain(value, kind)


def rejected_field(fields: Sequence[tuple]) -> Column:
    """Name of the first non-union field that is null (the record cannot be
    encoded), or null when the record is valid."""
    checks = [F.when(F.col(n).isNull(), F.lit(n)) for n, t in fields if not isinstance(t, list)]
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def encode(fields: Sequence[tuple], schema_id: int) -> Column:
    """Wire-format message of the columns named by ``fields``; null when a
    non-union field is null."""
    body = F.concat(header(schema_id), *[_field(F.col(n), t) for n, t in fields])
    return F.when(rejected_field(fields).isNull(), body)


# ---- decoding ------------------------------------------------------------------


def _varint_at(data: bytes, at: int, bits: int = 64) -> tuple[int, int]:
    """(value, position after it) of the zig-zag varint that starts at ``at``; a
    ValueError if it does not fit ``bits`` bits."""
    raw = shift = 0
    while True:
        byte = data[at]
        at += 1
        raw |= (byte & 127) << shift
        if raw >> bits or shift > 63:
            raise ValueError("the number is too large for its field")
        if byte < 128:
            return (raw >> 1) ^ -(raw & 1), at
        shift += 7


def _record(data: bytes, fields: Sequence[tuple]) -> list:
    """The values of one message's fields; an IndexError if it ends too early, a
    ValueError if it holds what its fields cannot."""
    values, at = [], HEADER_BYTES
    for _, kind in fields:
        if isinstance(kind, list):
            branch, at = _varint_at(data, at)
            if not 0 <= branch < len(kind):
                raise ValueError("the union has no such branch")
            kind = kind[branch]
        if kind == "null":
            values.append(None)
            continue
        if kind == "float":
            size, end = 4, at + 4
        else:
            size, at = _varint_at(data, at, 32 if kind == "int" else 64)
            end = at + size if kind == "string" else at
        if end > len(data) or end < at:
            raise IndexError("the message ends inside a field")
        values.append(struct.unpack_from("<f", data, at)[0] if kind == "float"
                      else data[at:end].decode() if kind == "string" else size)
        at = end
    return values


def header_fault(data: bytes, schema_id: int | None) -> tuple[str | None, int | None]:
    """What is wrong with a message's header, if anything, and the schema id in it."""
    if len(data) < HEADER_BYTES or data[0]:
        return "bad_header", None
    found = int.from_bytes(data[1:HEADER_BYTES], "big", signed=True)
    return ("unknown_schema" if schema_id not in (None, found) else None), found


def decode(df: DataFrame, raw: str, fields: Sequence[tuple], *, schema_id: int | None = None,
           reason: str | None = None) -> DataFrame:
    """Add one column per field, decoded from the wire-format message in ``raw``.

    A message that does not fit has null fields. With ``reason`` that column says why:
    ``bad_header`` (shorter than the header, or its first byte is not 0),
    ``unknown_schema`` (not ``schema_id``, if one is given) or ``bad_body`` (it ends
    before the record does, or holds text that is not UTF-8, a number too large for its
    field or an unknown union branch), null for a good message;
    ``<reason>_schema_id`` is the schema id found. A null message stays null throughout.
    Whole Arrow batches are decoded at once.
    """
    kinds = [next(k for k in kind if k != "null") if isinstance(kind, list) else kind for _, kind in fields]
    added = [T.StructField(name, SPARK_TYPES[kind]()) for (name, _), kind in zip(fields, kinds)]
    if reason:
        added += [T.StructField(reason, T.StringType()), T.StructField(f"{reason}_schema_id", T.IntegerType())]
    kept = [f for f in df.schema.fields if f.name not in {x.name for x in added}]
    types = [ARROW_TYPES[kind] for kind in kinds]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, faults, ids = [], [], []
            for data in batch.column(batch.schema.get_field_index(raw)).to_pylist():
                fault, found = (None, None) if data is None else header_fault(data, schema_id)
                values = [None] * len(fields)
                if data is not None and fault is None:
                    try:
                        values = _record(data, fields)
                    except (IndexError, ValueError):
                        fault = "bad_body"
                rows.append(values)
                faults.append(fault)
                ids.append(found)
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)]
            if reason:
                columns += [pa.array(faults, pa.string()), pa.array(ids, pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(f.name)) for f in kept), *columns],
                names=[f.name for f in kept + added])

    return df.mapInArrow(decoded, T.StructType(kept + added))
