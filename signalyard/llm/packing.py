"""Packing of tokenised documents into training sequences of equal length.

Documents are cut only where they exceed a sequence. How the pieces share sequences is a
cutting-stock problem over the histogram of their lengths: a linear program chooses how
often to use each pattern of lengths, new patterns are priced by a knapsack, and the
rounded patterns are dealt to the pieces by their rank within their length. Only the
histogram and the patterns, both bounded by the sequence length, pass through the driver.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from signalyard.llm.common import WordTable, document_key, row_slices, staged, whole_text

CLASSES = 128
PART = "\x01"
WORDS_AT_ONCE = 1024


class Encoder:
    """Token ids of texts as little-endian 32-bit bytes, for tokenizers that drop white
    space and never join what it parts. Ids are kept by word; a word of letters, with or
    without a final mark, takes them from its lower-case form."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.part = self._ids(PART)
        self.folds = self._ids("Ab,") == self._ids("ab ,")
        self.cores = WordTable(self._encode, limit=500_000)
        self.words = WordTable(self._compose, limit=300_000)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode(self, words: Iterable[str]) -> dict[str, bytes]:
        plain = [w for w in words if PART not in w]
        ids = {w: self._ids(w) for w in words if PART in w}
        for start in range(0, len(plain), WORDS_AT_ONCE):
            some = plain[start:start + WORDS_AT_ONCE]
            found = np.array(self.tokenizer.encode_batch_fast([f" {PART} ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = [*np.flatnonzero(found == np.frombuffer(self.part, "<u4")[0]).tolist(), len(found)]
            raw = found.tobytes()
            ids.update((w, raw[4 * a:4 * b]) for w, a, b in zip(some, [0, *(e + 1 for e in ends)], ends))
        return ids

    def _compose(self, words: Iterable[str]) -> dict[str, bytes]:
        words = list(words)
        cores, marks = [], []
        for word in words:
            mark = word[-1:] if word[-1:] in (".", ",") else ""
            core = word[:-1] if mark else word
            if self.folds and core.isalpha() and "Σ" not in core and "İ" not in core:
                cores.append(core.lower())
                marks.append(mark)
            else:
                cores.append(word)
                marks.append("")
        ends = dict(zip(("", ".", ","), self.cores.values(["", ".", ","])))
        return {w: ids + ends[m] for w, ids, m in zip(words, self.cores.values(cores), marks)}

    def encode(self, text: str) -> bytes:
        return b"".join(self.words.values(text.replace("\n", " ").split(" ")))


ENCODERS: dict[int, Encoder] = {}


def worker_encoder(tokenizer: str) -> Encoder:
    """This worker's encoder for the tokenizer, kept from task to task."""
    if hash(tokenizer) not in ENCODERS:
        ENCODERS.clear()
        ENCODERS[hash(tokenizer)] = Encoder(tokenizer)
    return ENCODERS[hash(tokenizer)]


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int, *, doc_id: str = "doc_id",
                    text: str = "text", with_ids: bool = False) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens, row`` of every document's pieces:
    as many whole sequences as it fills, and the rest; with ``with_ids`` also their
    ``token_ids``, little-endian 32-bit numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = int(end_id).to_bytes(4, "little")
    names = ["doc_id", "row", "start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in row_slices(batches):
            at, columns, ids_of = [], [[] for _ in names[2:]], []
            for i, value in enumerate(batch.column(2).to_pylist()):
                ids = memoryview(encoder.encode(value) + end)
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = ids[4 * start:4 * (start + size)]
                    at.append(i)
                    for column, x in zip(columns, (start, len(piece) // 4, zlib.crc32(piece), total)):
                        column.append(x)
                    if with_ids:
                        ids_of.append(bytes(piece))
            at = pa.array(at, pa.int32())
            own = [batch.column(0).take(at), batch.column(1).take(at), *(pa.array(c, pa.int64()) for c in columns)]
            if with_ids:
                own.append(pa.array(ids_of, pa.binary()))
            yield pa.RecordBatch.from_arrays(own, names=names + ["token_ids"] * with_ids)

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("doc_id"), document_key(doc_id, text).alias("row"), whole_text(text).alias("text"))
            .mapInArrow(cut, f"doc_id {kind}, row long, start long, length long, ids_crc32 long, doc_tokens long"
                        + ", token_ids binary" * with_ids))


def length_classes(counts: dict[int, int], most: int = CLASSES) -> np.ndarray:
    """The lengths, at most ``most``, up to which pieces are rounded for the plan. They lie
    close together where many pieces are, so that little room is lost; up to ``most``
    different lengths, none is."""
    lengths = sorted(counts)

    def classes(loss: float) -> list[int]:
        ends, pieces, lost = lengths[:1], 0, 0
        for length in lengths:
            lost += pieces * (length - ends[-1])
            if lost > loss:
                ends.append(length)
                pieces = lost = 0
            ends[-1] = length
            pieces += counts[length]
        return ends

    low, high = -1.0, float(sum(counts.values())) * max(lengths, default=0)
    if len(lengths) <= most:
        return np.array(lengths, np.int64)
    while high - low > 1:
        middle = (low + high) / 2
        low, high = (low, middle) if len(classes(middle)) <= most else (middle, high)
    return np.array(classes(high), np.int64)


def best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` that fits, by dynamic programming: for one
    size after the other, the best value of each room when any number of it may be added."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for i in np.flatnonzero(worth > 0):
        size = sizes[i]
        rows = capacity // size + 1
        table = np.full(rows * size, -np.inf)
        table[:capacity + 1] = value[:rows * size]
        gain = worth[i] * np.arange(rows)[:, None]
        table = (np.maximum.accumulate(table.reshape(rows, size) - gain) + gain).ravel()[:capacity + 1]
        better = table > value + 1e-12
        value[better], last[better] = table[better], i
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while last[room] >= 0:
        pattern[last[room]] += 1
        room -= sizes[last[room]]
    return float(pattern @ worth), pattern


def fractional_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often to use each, by column generation on the linear program
    that covers ``demand`` with the fewest sequences. It ends once no pattern can save
    more than the share ``gap`` of them."""
    patterns = np.diag(capacity // sizes).astype(np.int64)
    inverse = np.diag(1 / np.diag(patterns))
    use = inverse @ demand
    while True:
        price, pattern = best_pattern(sizes, inverse.sum(axis=0), capacity)
        if price <= 1 + max(gap, 1e-9):
            return patterns, use
        change = inverse @ pattern
        limits = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(limits))
        patterns[out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        use = np.maximum(inverse @ demand, 0)


def sequence_plan(histogram: dict[int, int], capacity: int, gap: float = 0.001) -> np.ndarray:
    """Rows ``size, first rank, first sequence, copies``: of the pieces of a size, those
    from ``first rank`` on go to consecutive sequences, ``copies`` to each."""
    sizes = np.array(sorted(histogram), np.int64)
    left = np.array([histogram[s] for s in sizes.tolist()], np.int64)
    if not len(sizes):
        return np.zeros((0, 4), np.int64)
    used: list[tuple[np.ndarray, int]] = []
    for pattern, times in zip(*fractional_patterns(sizes, left.astype(float), capacity, gap)):
        held = pattern > 0
        times = min(int(times + 1e-6), int((left[held] // pattern[held]).min()))
        if times > 0:
            used.append((pattern, times))
            left = left - times * pattern
    room: list[int] = []
    rest: list[np.ndarray] = []
    for i in range(len(sizes) - 1, -1, -1):
        for _ in range(int(left[i])):
            at = next((j for j, free in enumerate(room) if free >= sizes[i]), len(room))
            if at == len(room):
                room.append(capacity)
                rest.append(np.zeros(len(sizes), np.int64))
            room[at] -= int(sizes[i])
            rest[at][i] += 1
    plan, sequence, rank = [], 0, np.zeros(len(sizes), np.int64)
    for pattern, times in used + [(pattern, 1) for pattern in rest]:
        for i in np.flatnonzero(pattern):
            plan.append((sizes[i], rank[i], sequence, pattern[i]))
            rank[i] += times * pattern[i]
        sequence += times
    return np.array(sorted(plan), np.int64)


def pack(docs: DataFrame, tokenizer: str, *, end_id: int = 2, size: int = 4096, doc_id: str = "doc_id",
         text: str = "text", with_ids: bool = False) -> DataFrame:
    """Every document's pieces with their place: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset``, offsets without gaps from 0; with ``with_ids`` also
    their ``token_ids``, little-endian 32-bit numbers, to train on.

    ``tokenizer`` is the JSON of a tokenizer. A null or empty text is its end id alone;
    repeated rows are packed each; other columns are ignored.
    """
    spark = docs.sparkSession
    cut = document_pieces(docs, tokenizer, end_id, size, doc_id=doc_id, text=text, with_ids=with_ids)
    whole = staged(cut.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    # Places are found without the ids, which are most of the data and would move with every step.
    pieces = whole.drop("token_ids")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ends = length_classes(counts)
    histogram: Counter = Counter()
    for length, count in counts.items():
        histogram[int(ends[np.searchsorted(ends, length)])] += count
    plan = sequence_plan(histogram, size)
    enough = F.filter(F.lit(ends.tolist()), lambda end: end >= F.col("length")) if len(ends) else F.array()
    pieces = pieces.withColumn("class", F.array_min(enough).cast("long"))
    shared = spark.sparkContext.broadcast(plan)

    # Ranks within a length are counted in parts, so that a common length isn't one task.
    parts = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("row", "start"), F.lit(parts)))
    before = (pieces.groupBy("class", "part").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("class").orderBy("part")) - F.col("count"))
              .drop("count"))
    within = F.row_number().over(Window.partitionBy("class", "part").orderBy("row", "start", "piece")) - 1
    ranked = pieces.withColumn("within", within).join(before, ["class", "part"])

    @F.pandas_udf("long")
    def sequence(size_class: pd.Series, rank: pd.Series) -> pd.Series:
        plan = shared.value
        keys = plan[:, 0] * (1 << 48) + plan[:, 1]
        found = plan[np.searchsorted(keys, size_class.to_numpy() * (1 << 48) + rank.to_numpy(), side="right") - 1]
        return pd.Series(found[:, 2] + (rank.to_numpy() - found[:, 1]) // found[:, 3])

    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "row", "start", "piece")
    placed = (ranked.withColumn("sequence_id", sequence("class", F.col("before") + F.col("within")))
              .withColumn("offset", F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    if not with_ids:
        return placed.select(*columns)
    # The places grow with the corpus, so they are joined in parts and never pass through the driver.
    return placed.hint("shuffle_hash").join(whole.select("piece", "token_ids"), "piece").select(*columns, "token_ids")
