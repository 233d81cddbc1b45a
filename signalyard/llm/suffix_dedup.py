"""Removal of long passages that occur more than once, by sorted suffixes.

A string of ``LENGTH`` bytes occurs twice if two suffixes share it as their beginning.
Suffixes are first taken in stretches. In each string the 64 bytes with the smallest hash
are its anchor, which equal strings have at the same place; neighbouring strings with
the same anchor form a stretch. Stretches are range-partitioned by sampled splitters on
their leading hash, the anchor's, sorted within partitions, and compared with their
neighbours, across partition boundaries too. Equal stretches repeat as a whole. Only
stretches that share an anchor but differ are opened, and their single strings are
sorted and compared in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.common import document_key, row_slices, staged, whole_text

LENGTH, ANCHOR = 200, 64
_SOURCE = np.random.default_rng(8_128)
VALUES = _SOURCE.integers(0, 2**64, (2, 256), dtype=np.uint64)
FACTORS = _SOURCE.integers(2**62, 2**64, (2, 8), dtype=np.uint64) | np.uint64(1)
OPEN_AT_ONCE = 1_000_000
SHARE = 10_000


def rolling_hashes(data: np.ndarray, width: int, kind: int = 0) -> np.ndarray:
    """A hash of the ``width`` bytes from every position, by doubling."""
    powers, total, done = VALUES[kind][data], None, 0
    for level, factor in enumerate(FACTORS[kind]):
        span = 1 << level
        if width & span:
            if total is None:
                total = powers
            else:
                n = min(len(total), len(powers) - done)
                total = total[:n] * factor + powers[done:done + n]
            done += span
        if done == width:
            break
        powers = powers[:-span] * factor + powers[span:]
    total = total[:max(0, len(data) - width + 1)]
    return (total ^ (total >> np.uint64(29))) * FACTORS[kind][0]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values, by doubling."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return values if span == width else np.minimum(values[:span - width], values[width - span:])


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first string, the number of strings and the anchor's hash of each stretch."""
    if len(text) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = rolling_hashes(np.frombuffer(text, np.uint8), ANCHOR)
    placed = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    least = _smallest(placed, LENGTH - ANCHOR + 1)
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    return first, np.diff(first, append=len(least)), hashes[(least[first] & np.uint64(2**32 - 1)).astype(np.int64)]


def _stretch_table(docs: DataFrame) -> DataFrame:
    """``anchor, digest, doc, first, n`` of every stretch of ``docs`` (``doc, text``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            columns: list[list[np.ndarray]] = [[] for _ in range(5)]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                first, n, anchor = stretches(text)
                digest = np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in
                                   zip(first.tolist(), (first + n + LENGTH - 1).tolist())], np.uint64)
                for column, x in zip(columns, (anchor.view(np.int64), digest.view(np.int64), np.full(len(n), doc), first, n)):
                    column.append(x)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c).astype(np.int64) if c else [], pa.int64()) for c in columns],
                names=["anchor", "digest", "doc", "first", "n"])

    return docs.mapInArrow(cut, "anchor long, digest long, doc long, first long, n long")


def _compared(table: DataFrame) -> DataFrame:
    """Stretches that repeat as a whole (``whole``) or share an anchor with a different
    one (``differs``), found by comparing neighbours in sorted order."""
    names = ["anchor", "digest", "doc", "first", "n", "whole", "differs", "edge"]

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = previous = None

        def judged(rows: np.ndarray, before: np.ndarray | None, after: np.ndarray | None) -> pa.RecordBatch:
            held = [x for x in (before, rows, after) if x is not None]
            both = np.concatenate(held, axis=1)
            at = slice(int(before is not None), both.shape[1] - int(after is not None))
            anchor = both[0, 1:] == both[0, :-1]
            whole = anchor & (both[1, 1:] == both[1, :-1])
            differs = anchor & ~whole
            flags = [np.concatenate(([False], x)) | np.concatenate((x, [False])) for x in (whole, differs)]
            flags = [x[at] for x in flags]
            edge = np.zeros(rows.shape[1], bool)
            edge[0] |= before is None
            edge[-1] |= after is None
            kept = flags[0] | flags[1] | edge
            return pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (*rows, *flags, edge)], names=names)

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(i).to_numpy() for i in range(5)])
            if rest is not None:
                yield judged(rest, previous, rows[:, :1])
                previous = rest[:, -1:]
            rest = rows
        if rest is not None:
            yield judged(rest, previous, None)

    order = ["anchor", "digest", "doc", "first"]
    found = staged(table.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        neighbours, ", ".join(f"{n} {'boolean' if i > 4 else 'long'}" for i, n in enumerate(names))), "stretches")
    # A partition's first and last rows have neighbours elsewhere: two rows per partition.
    edges = found.where("edge")
    alike = edges.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("same"))
    anchors = alike.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    solved = edges.join(alike, ["anchor", "digest"]).join(anchors, "anchor").select(
        *names[:5], (F.col("whole") | (F.col("same") > 1)).alias("whole"), (F.col("differs") | (F.col("kinds") > 1)).alias("differs"))
    return found.where("not edge").select(*names[:7]).union(solved).where("whole or differs")


def _opened(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """``doc, first, n`` of runs of strings that also stand in another stretch with the
    same anchor. The strings of an anchor with very many stretches are shared out among
    several tasks by their hash."""
    shares = staged(mixed.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / SHARE).alias("shares")), "anchors")
    wanted = mixed.join(shares, "anchor").groupBy("doc").agg(
        F.collect_list(F.struct("anchor", "first", "n", "shares")).alias("wanted"))
    cuts = (docs.join(wanted, "doc").select("doc", "text", F.inline("wanted"))
            .select("anchor", "doc", "first", F.expr("substring(text, int(first) + 1, int(n) + %d)" % (LENGTH - 1)).alias("piece"),
                    "shares", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
            anchor, one, two, doc, at = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((two, one, anchor))
            same = np.ones(len(order) - 1, bool)
            for column in (anchor, one, two):
                same &= column[order][1:] == column[order][:-1]
            hit = order[np.concatenate(([False], same)) | np.concatenate((same, [False]))]
            doc, at = doc[hit], at[hit]
            order = np.lexsort((at, doc))
            doc, at = doc[order], at[order]
            new = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + 1)))) if len(doc) else at
            last = np.append(new[1:], len(at)) - 1 if len(new) else new
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (doc[new], at[new], at[last] - at[new] + 1)],
                                              names=["doc", "first", "n"])

        held, size, last = [], 0, None
        for batch in row_slices(batches, 4096):
            anchor, doc, first, shares, share = (batch.column(i).to_numpy() for i in (0, 1, 2, 4, 5))
            pieces = batch.column(3).to_pylist()
            lengths = np.array([len(p) for p in pieces])
            data = np.frombuffer(b"".join(pieces), np.uint8)
            starts = np.cumsum(lengths) - lengths
            counts = lengths - LENGTH + 1
            row = np.repeat(np.arange(len(pieces)), counts)
            within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            one, two = (rolling_hashes(data, LENGTH, kind)[starts[row] + within] for kind in (0, 1))
            anchor = anchor ^ (share << 40)
            own = (shares[row] == 1) | (one % shares[row].astype(np.uint64) == share[row].astype(np.uint64))
            columns = [x[own] for x in (anchor[row], one, two, doc[row], first[row] + within)]
            if size > OPEN_AT_ONCE and len(columns[0]):
                other = columns[0] != last
                cut = int(np.argmax(other)) if other.any() else len(other)
                held.append([x[:cut] for x in columns])
                columns = [x[cut:] for x in columns]
                if len(columns[0]):
                    yield repeated(held)
                    held, size = [], 0
            if len(columns[0]):
                held.append(columns)
                last = columns[0][-1]
            size += len(row)
        if held:
            yield repeated(held)

    return (cuts.repartition("anchor", "share").sortWithinPartitions("anchor", "share")
            .mapInArrow(compare, "doc long, first long, n long"))


def remove_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", texts: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row, after removing
    each byte that lies in a string of 200 bytes which also starts elsewhere, in the same
    text or another; with ``texts``, also the bytes that stay, as ``kept``.

    All occurrences go, the first too. Null, empty and short texts lose nothing. Repeated
    rows count as occurrences of each other. Other columns are ignored.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    keyed = docs.select(F.col(doc_id).alias("doc_id"), document_key(doc_id, text).alias("doc"), whole_text(text).cast("binary").alias("text"))
    found = staged(_compared(_stretch_table(keyed.select("doc", "text"))), "repeats")
    opened = _opened(keyed.select("doc", "text"), found.where("differs"))
    spans = (found.where("whole").select("doc", "first", "n").union(opened)
             .groupBy("doc").agg(F.collect_set(F.struct("first", "n")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            rows = []
            for value, own in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                kept, removed, runs, end = [], 0, 0, 0
                for first, n in sorted((s["first"], s["n"]) for s in own or ()):
                    if first > end or not runs:
                        kept.append(value[end:first])
                        runs += 1
                        end = first
                    removed += max(0, first + n + LENGTH - 1 - end)
                    end = max(end, first + n + LENGTH - 1)
                kept = b"".join((*kept, value[end:]))
                rows.append((len(value), removed, runs, hashlib.sha256(kept).hexdigest(), kept if texts else None))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    result = keyed.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return result if texts else result.drop("kept")
