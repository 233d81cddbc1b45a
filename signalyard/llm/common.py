"""Shared pieces of the corpus operators: staged tables, streamed text columns and
word tables that live as long as a Python worker."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.session import fresh_dir

ROWS_AT_ONCE = 256


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and read it back, so
    that later steps neither recompute it nor depend on the executors that made it."""
    path = f"{fresh_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(text: str | Column = "text") -> Column:
    """The text as a string, a null one as the empty string."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of one document row, by which results find their text again.
    Rows that are equal in id and text share it, and so share their results."""
    return F.xxhash64(F.col(doc_id).cast("string"), whole_text(text))


def row_slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE
               ) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds what a worker holds as Python
    objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class WordTable:
    """Values by word, computed once per worker. Beyond ``limit`` words, values of
    further words are dropped again after use, so memory stays bounded while every
    word still gets its value."""

    def __init__(self, compute: Callable[[set[str]], dict], known: dict | None = None,
                 limit: int = 400_000):
        self.compute, self.limit = compute, limit
        self.table = dict(known or {})

    def values(self, words: list) -> list:
        """The value of each word, in order."""
        new = set(words).difference(self.table)
        if new:
            full = len(self.table) > self.limit
            self.table.update(self.compute(new))
        values = list(map(self.table.__getitem__, words))
        if new and full:
            for word in new:
                self.table.pop(word, None)
        return values
