"""Order-dependent operators that stay spread out when one key holds a large share
of the rows.

``previous_in_sequence`` is ``lag`` over a group ordered by a sequence, computed in
time buckets: the window runs per (group, bucket), and only the first row of each
bucket looks up the last row of the group's previous non-empty bucket, from a table
with one row per (group, bucket). A hot group is thus split across many tasks.

``global_row_number`` numbers rows 1..n in a total order without sending every row
through one task: rows fall into key ranges cut from a bounded sample, each range is
numbered on its own and offset by the sizes of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the time buckets, in the units of the bucketing column (milliseconds).
DEFAULT_BUCKET_MS = 86_400_000


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def previous_in_sequence(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                         carry: Sequence[str], bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the preceding row
    of the same group in ``order`` (null on a group's first row).

    ``bucket`` must be non-decreasing along ``order`` within a group (for example
    the event time divided by a fixed width). Group columns compare null-safely
    (they travel as one struct), so a null key is a group of its own.

    One shuffle by (group, bucket) feeds a window that gives every row the row
    before it in its bucket; the last row of each bucket (a partial aggregate,
    one row per group and bucket) is lagged across buckets and joined back on
    the same keys, so the large side is not shuffled again.
    """
    # A null bucket (null event time) sorts first, like the null time itself.
    data = (df.withColumn("_g", F.struct(*[F.col(g) for g in group]))
            .withColumn("_bucket", F.coalesce(bucket.cast("long"), F.lit(-(2 ** 63))))
            .withColumn("_row", F.struct(*[F.col(c) for c in carry])))
    within = Window.partitionBy("_g", "_bucket").orderBy(*_cols(order))
    windowed = data.withColumn("_lag", F.lag("_row").over(within))

    # Last row of each (group, bucket) as a partial aggregate of the input, so a
    # hot bucket reaches the reducer as one row per task.
    lasts = data.groupBy("_g", "_bucket").agg(
        F.max_by("_row", F.struct(*_cols(order))).alias("_last"))
    carried = lasts.select("_g", "_bucket", F.lag("_last").over(
        Window.partitionBy("_g").orderBy("_bucket")).alias("_carry"))

    linked = windowed.join(carried, ["_g", "_bucket"], "left")
    previous = F.coalesce(F.col("_lag"), F.col("_carry"))
    return linked.select(*df.columns,
                         *[previous[c].alias(prefix + c) for c in carry])


def _sort_key(df: DataFrame, order: Sequence[str], nulls_last: Sequence[str]) -> tuple[Column, list]:
    """A struct whose natural ordering (nulls first) equals ascending ``order``
    with the ``nulls_last`` columns' nulls moved to the end, and its field types."""
    types = dict(df.dtypes)
    parts, kinds = [], []
    for name in order:
        if name in nulls_last:
            parts.append(F.col(name).isNull())
            kinds.append("boolean")
        parts.append(F.col(name))
        kinds.append(types[name])
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)]), kinds


def global_row_number(df: DataFrame, order: Sequence[str], name: str = "rank",
                      nulls_last: Sequence[str] = (), num_partitions: int | None = None,
                      sample_per_bucket: int = 50) -> DataFrame:
    """Number rows 1..n by ascending ``order`` (nulls first, except for the
    ``nulls_last`` columns; ties in any arrangement).

    Bucket boundaries come from a bounded sample of the sort keys; each row's
    bucket is then a pure function of its own key, so the count per bucket and
    the numbering within buckets always agree, however often either is
    recomputed. Rows are numbered within their bucket and offset by the sizes of
    the buckets before it (one row per bucket meets in one place).
    """
    if num_partitions is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key, types = _sort_key(df, order, nulls_last)
    keyed = df.withColumn("_key", key)
    total = keyed.count()
    fraction = min(1.0, num_partitions * sample_per_bucket / max(total, 1))
    sample = sorted((tuple(r._key) for r in keyed.select("_key").sample(fraction=fraction, seed=17)
                     .collect()), key=_tuple_order)
    bounds = [sample[len(sample) * i // num_partitions] for i in range(1, num_partitions)] if sample else []
    literals = [F.struct(*[F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in
                           enumerate(zip(bound, types))])
                for bound in sorted(set(bounds), key=_tuple_order)]
    bucketed = keyed.withColumn("_bucket", _bucket_of(F.col("_key"), literals, 0, len(literals)))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_bucket").orderBy("_key")
    numbered = bucketed.join(F.broadcast(starts), "_bucket").withColumn(
        name, F.col("_start") + F.row_number().over(within))
    return numbered.drop("_key", "_bucket", "_start")


def _bucket_of(key: Column, bounds: list[Column], low: int, high: int) -> Column:
    """Number of ``bounds[low:high]`` at or below ``key`` plus ``low``, by a balanced
    tree of comparisons: log2(k) comparisons per row for k buckets."""
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    return F.when(key < bounds[middle], _bucket_of(key, bounds, low, middle)).otherwise(
        _bucket_of(key, bounds, middle + 1, high))


def _tuple_order(values: tuple):
    """Python ordering of sort-key tuples that matches Spark's (nulls first)."""
    return tuple((v is not None, v if v is not None else 0) for v in values)
