"""Audit of stored messages: which are missing and which are stored more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.operators.sequence import previous_in_sequence
from signalyard.schemas import MESSAGE_ID

POSITION = ["topic", "partition"]


def missing_ranges(messages: DataFrame, bucket: int = 1_000_000) -> DataFrame:
    """Every unbroken range of offsets that no message has, between the first and the last
    one of its partition. Partitions are read in buckets of offsets, in separate tasks."""
    present = messages.select(*MESSAGE_ID).distinct()
    linked = previous_in_sequence(present, POSITION, ["offset"], ["offset"], F.floor(F.col("offset") / bucket))
    return linked.where(F.col("offset") - F.col("prev_offset") > 1).select(
        *POSITION, (F.col("prev_offset") + 1).alias("first_offset"), (F.col("offset") - 1).alias("last_offset"))


def completeness(messages: DataFrame, missing: DataFrame) -> DataFrame:
    """Per topic and partition: the offsets covered, distinct messages, further copies,
    missing offsets and the ranges that they form (see :func:`missing_ranges`)."""
    counted = messages.groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("rows"))
    partitions = counted.groupBy(*POSITION).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("messages"),
        (F.sum("rows") - F.count(F.lit(1))).alias("copies"))
    gaps = missing.groupBy(*POSITION).agg(F.sum(F.col("last_offset") - F.col("first_offset") + 1).alias("missing"),
                                          F.count(F.lit(1)).alias("gaps"))
    return partitions.join(gaps, POSITION, "left").fillna(0, ["missing", "gaps"])
