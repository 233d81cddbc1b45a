"""Building blocks shared by the jobs: message de-duplication and the latest value per
key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.schemas import MESSAGE_ID


def distinct_messages(df: DataFrame, id_cols: Sequence[str] = MESSAGE_ID,
                      exact_copies: bool = True) -> DataFrame:
    """One row per message: copies of a message (same topic, partition and offset)
    collapse to one.

    When copies are exact (as an at-least-once ingest delivers them), the rows are
    de-duplicated whole, which plans as a hash aggregate keyed by the row; with
    ``exact_copies=False`` one arbitrary row per id is kept, which needs a sort.
    Select only the columns a job needs before calling this, so the shuffle
    carries narrow rows. Message ids are near-unique, so the shuffle is evenly
    spread whatever the skew of the payload keys.
    """
    if exact_copies:
        return df.distinct()
    return df.dropDuplicates(list(id_cols))


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  values: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, keeping ``values``.

    Runs as a partial aggregate (one candidate per key per task before the
    shuffle), so a key holding a large share of the rows does not land whole on
    one task. Works on batch and streaming frames alike.
    """
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    winner = F.max_by(F.struct(*[F.col(v) for v in values]), order_struct).alias("_latest")
    return (df.groupBy(*keys).agg(winner)
            .select(*[F.col(k) for k in keys], *[F.col(f"_latest.{v}").alias(v) for v in values]))
