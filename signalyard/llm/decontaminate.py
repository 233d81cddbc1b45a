"""Documents that hold passages of benchmark items.

A window is ``width`` consecutive words of an item, or all words of a shorter one. For a
window to occur, each of its word shingles must, so it is enough to look for one: the
rarest in the corpus. Documents report only where such a shingle stands, with the words
around it; these reports are joined with the windows, those that would start before the
document or end after it are dropped by position and length, and the rest are compared
word for word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.common import row_slices, staged, whole_text
from signalyard.llm.words import normal_bytes, run_hashes, word_hashes

SHINGLE = 3
FEWEST_BITS, MOST_BITS = 16, 28
FLUSH = 200_000


def _slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The slot of each hash, its leading bits, in a table of a power of two."""
    return (hashes >> np.uint64(65 - len(table).bit_length())).astype(np.int64)


def _shingles(words: np.ndarray, wanted: dict[int, np.ndarray]):
    """Positions and hashes of the shingles that may be wanted, by their length."""
    for length, table in wanted.items():
        hashes = run_hashes(words, length)
        at = np.flatnonzero(table[_slots(hashes, table)])
        yield at, hashes[at].view(np.int64)


def item_windows(items: DataFrame, width: int, *, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``item_id, n_words, words, shingles`` of each distinct window; shingles are the
    hashes of its word shingles in order."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            rows = []
            for item, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                normal = normal_bytes(value)
                words, hashes = normal.decode().split(" "), word_hashes(normal)
                words = [w for w in words if w]
                n = min(width, len(words))
                shingles = run_hashes(hashes, min(SHINGLE, n)).view(np.int64) if n else ()
                rows += [(item, n, words[i:i + n], shingles[i:i + n - min(SHINGLE, n) + 1].tolist())
                         for i in range(len(words) - n + 1) if n]
            kinds = [pa.string(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                             names=["item_id", "n", "words", "shingles"])

    return (items.select(F.col(item_id).cast("string").alias("item_id"), whole_text(text).cast("binary").alias("text"))
            .mapInArrow(windows, "item_id string, n int, words array<string>, shingles array<long>")
            .dropDuplicates(["item_id", "words"]))


def _slot_tables(shingles: DataFrame) -> dict[int, np.ndarray]:
    """For each shingle length, which slots its hashes fall in. A table has 16 to 32 slots
    for each shingle, so that few others pass, but never over ``2 ** MOST_BITS`` bytes.
    ``shingles`` has ``length, shingle``, each once."""
    tables = {}
    for length, n in shingles.groupBy("length").count().collect():
        bits = min(max(n.bit_length() + 4, FEWEST_BITS), MOST_BITS)
        slots = (shingles.where(F.col("length") == length)
                 .select(F.shiftrightunsigned("shingle", 64 - bits).alias("slot")).distinct().toArrow())
        tables[length] = np.zeros(1 << bits, bool)
        tables[length][slots.column(0).to_numpy()] = True
    return tables


def shingle_counts(docs: DataFrame, wanted: dict[int, np.ndarray], text: str = "text") -> DataFrame:
    """``shingle, n``: how often each wanted shingle stands in all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())],
                                              names=["shingle", "n"])

        for batch in row_slices(batches):
            found = [h for t in batch.column(0).to_pylist() for _, h in _shingles(word_hashes(normal_bytes(t)), wanted)]
            if found:
                values, times = np.unique(np.concatenate(found), return_counts=True)
                counts.update(dict(zip(values.tolist(), times.tolist())))
            if len(counts) > FLUSH:
                yield flush()
                counts.clear()
        yield flush()

    return (docs.select(whole_text(text).cast("binary")).mapInArrow(counted, "shingle long, n long")
            .groupBy("shingle").agg(F.sum("n").alias("n")))


def _reports(docs: DataFrame, wanted: dict[int, np.ndarray], width: int, doc_id: str, text: str) -> DataFrame:
    """Each document's number of words, and where wanted shingles stand in it, with up
    to ``width`` words on either side."""
    found = pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("before", pa.int32()),
                       ("words", pa.list_(pa.string()))])

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            totals, hits = [], []
            for value in batch.column(1).to_pylist():
                normal = normal_bytes(value)
                hashes, own, words = word_hashes(normal), [], None
                for at, shingles in _shingles(hashes, wanted):
                    if len(at):
                        words = words or normal.split()
                    for i, shingle in zip(at.tolist(), shingles.tolist()):
                        first = max(0, i - width)
                        own.append({"shingle": shingle, "at": i, "before": i - first,
                                    "words": [w.decode() for w in words[first:i + width]]})
                totals.append(len(hashes))
                hits.append(own)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), pa.array(hits, pa.list_(found))],
                                             names=["doc_id", "n_words", "found"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).cast("binary").alias("text"))
            .mapInArrow(reported, f"doc_id {kind}, n_words long, found array<struct<shingle long, at long, "
                                  "before int, words array<string>>>")
            .withColumn("row", F.monotonically_increasing_id()))


def benchmark_hits(docs: DataFrame, items: DataFrame, *, width: int = 13, doc_id: str = "doc_id",
                   text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` for every row of ``docs``: its words, those
    inside any occurrence of an item's window, and the items with occurring windows,
    sorted as strings.

    Null and empty texts have no words; an item without words has no window. Repeated
    documents are judged each, repeated items once; a null item id marks words but is
    not listed. Without items nothing is hit.
    """
    windows = staged(item_windows(items, width, item_id=item_id, text=item_text), "windows")
    windows = windows.withColumn("length", F.least("n", F.lit(SHINGLE)))
    spread = windows.select("item_id", "n", "words", "length", F.posexplode("shingles").alias("offset", "shingle"))
    counts = shingle_counts(docs, _slot_tables(spread.select("length", "shingle").distinct()), text)
    rarest = staged(
        spread.join(counts.withColumnRenamed("n", "times"), "shingle", "left").groupBy("words", "n", "length")
        .agg(F.min(F.struct(F.coalesce("times", F.lit(0)), "shingle", "offset")).alias("rarest"),
             F.collect_set("item_id").alias("items"))
        .select("words", F.col("n").alias("size"), "length", "rarest.shingle", "rarest.offset", "items"), "prefixes")
    reports = staged(_reports(docs, _slot_tables(rarest.select("length", "shingle").distinct()), width, doc_id, text),
                     "reports")
    start = F.col("at") - F.col("offset")
    hits = (reports.select("row", "n_words", F.inline("found")).withColumnRenamed("words", "around")
            .join(rarest, "shingle")
            .where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
            .where(F.slice("around", F.greatest(F.col("before") - F.col("offset") + 1, F.lit(1)), F.col("size")) == F.col("words"))
            .select("row", F.explode(F.sequence(start, start + F.col("size") - 1)).alias("word"), "items"))
    words = hits.groupBy("row").agg(F.countDistinct("word").alias("n_hit"))
    found = hits.select("row", F.explode("items").alias("item")).groupBy("row").agg(
        F.array_sort(F.collect_set("item")).alias("item_ids"))
    return (reports.select("row", "doc_id", "n_words").join(words, "row", "left").join(found, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def contaminated() -> Column:
    """Whether at least a twentieth of a document's words, and at least one, are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
