"""Near-duplicate documents by SimHash fingerprints, found by pigeonring filtering.

A 64-bit fingerprint is a ring of eight segments. If two fingerprints differ in at most
``distance`` bits, then from some segment on every chain of consecutive segments stays
within its share of the budget: after l segments at most l * distance / 8 bits differ.
For a distance of 3 the chain's first two segments are equal and at most one of the next
three differs, so fingerprints meet on four equal segments of five; longer chains are
then checked up to the whole ring, which is the Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.common import row_slices, staged, whole_text
from signalyard.llm.components import connected_components, spanning_links

SEGMENTS, BITS = 8, 8
SEED = 42
GROUP_BLOCK = 2048
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """The SimHash of a text: a bit is set if more than half of its shingles' XXH64
    hashes have it. Letters A-Z count as lower case; words end at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    n = len(words) - words_per_shingle + 1
    joined = b" ".join(words)
    if n < 1:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:n - 1]]
    digest = xxhash.xxh64_intdigest
    total = np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        some = slice(at, min(at + HASHES_AT_ONCE, n))
        hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in
                           zip(starts[some], ends[some.start + words_per_shingle - 1:])], dtype=">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big")


def fingerprints(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                 words_per_shingle: int = 3) -> DataFrame:
    """``doc_id, bits`` for every row, the fingerprint as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            bits = [fingerprint(t, words_per_shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))],
                names=["doc_id", "bits"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).cast("binary").alias("text"))
            .mapInArrow(hashed, f"doc_id {kind}, bits long"))


def _meeting_keys(bits: str):
    """Keys on which close fingerprints meet: for each start on the ring, the first two
    segments and two of the next three, with the start and the one left out."""
    segment = lambda i: F.shiftrightunsigned(F.col(bits), BITS * (i % SEGMENTS)).bitwiseAND(255)
    keys = []
    for start in range(SEGMENTS):
        for left_out in (2, 3, 4):
            key = F.lit(start * SEGMENTS + left_out).cast("long")
            for i in (0, 1, *(x for x in (2, 3, 4) if x != left_out)):
                key = F.shiftleft(key, BITS).bitwiseOR(segment(start + i))
            keys.append(key)
    return F.array(*keys)


def _close_pairs(distance: int):
    budgets = np.arange(1, SEGMENTS + 1) * distance // SEGMENTS

    def close(a: np.ndarray, b: np.ndarray, key: int) -> np.ndarray:
        """Which pairs keep every chain from the key's first segment within budget."""
        start = key >> (4 * BITS) >> 3
        differ = np.bitwise_xor(a, b).view(np.uint64)
        turn = np.uint64(BITS * start)
        if start:
            differ = (differ >> turn) | (differ << np.uint64(64 - int(turn)))
        chain = np.cumsum(np.bitwise_count(np.ascontiguousarray(differ).view(np.uint8)
                                           .reshape(*differ.shape, 8)), axis=-1)
        return (chain <= budgets).all(axis=-1)

    return close


def close_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints ``bits`` that differ in at most
    ``distance`` bits: of every group that meets on a key, enough to connect what is
    connected. Large groups are compared block against block in separate tasks."""
    if not 0 <= distance <= 3:
        raise ValueError("the meeting keys hold for up to 3 differing bits")
    keyed = prints.select("bits", F.explode(_meeting_keys("bits")).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    block = F.pmod(F.xxhash64("bits"), F.col("blocks"))
    grouped = (keyed.join(sizes.withColumn("blocks", F.ceil(F.col("size") / GROUP_BLOCK)), "key")
               .withColumn("own", block)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "bits"))
    return spanning_links(grouped, ["key", "x", "y"], "bits", _close_pairs(distance))


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                    words_per_shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row: fingerprints within
    ``distance`` bits are linked, and a component is named by its smallest id.

    Null and empty texts have the fingerprint zero and link like any other; texts of
    fewer words than a shingle are hashed whole. Copies share a fingerprint and cost one
    comparison together. A null id keeps its row but never names a component.
    """
    own = staged(fingerprints(docs, doc_id=doc_id, text=text, words_per_shingle=words_per_shingle),
                 "fingerprints")
    distinct = own.groupBy("bits").agg(F.min("doc_id").alias("least"))
    roots = connected_components(close_links(distinct.select("bits"), distance))
    labelled = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))
    names = labelled.groupBy("root").agg(F.min("least").alias("component_id"))
    named = labelled.join(names, "root").select("bits", "component_id")
    return own.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
