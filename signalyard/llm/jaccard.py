"""Documents joined by the Jaccard similarity of their word shingles, by partitioning the
universe of shingles.

Two sets with a similarity of 0.8 differ in at most a ninth of their joint size. So the
universe is cut into one segment more than sets of a size band may differ in: of any two
similar sets, some segment then holds the same shingles. Some segments are twice as wide. In
those a set is also known by its neighbourhood, which is the segment less any one shingle, so
that they also find sets differing in one. Each wide segment makes another one dispensable. A set
gives up those where a match would cost most and tell least, which are the emptiest.

What meets in a segment is verified exactly. First each set is compared with the one it meets
most often, which joins most groups of near copies. Where sets of different groups still
meet, all of them are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.common import document_key, row_slices, staged, whole_text
from signalyard.llm.components import connected_components
from signalyard.llm.words import mixed, run_hashes, word_hashes
from signalyard.streaming.runner import session_settings

# Similar: 100 * intersection >= 80 * union. Sizes then differ by a factor of 1.25 at most.
WIDE_SHARE = 8
ENTRIES_AT_ONCE = 1 << 20
BLOCK_SHINGLES = 1 << 20
KEY_BYTES = 6
PAIRS_PER_SET = 4
# Lets Spark's own Bloom filter drop rows before a join shuffles them, whatever their number. The
# filter takes 8 MB at most, and is only built from a side that has a condition.
EARLY_FILTER = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(8 << 23),
}
# Lower case for A-Z and one space for all white space.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))


def shingles(text: bytes, width: int = 5) -> np.ndarray:
    """The sorted hashes of a text's different runs of ``width`` words; a shorter text is one
    run, one without words none."""
    words = word_hashes(text.translate(NORMAL))
    return np.unique(run_hashes(words, min(width, max(len(words), 1))))


def digest(hashes: np.ndarray) -> int | None:
    """A signed 64-bit number for a set, null for an empty one."""
    total = mixed(hashes).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(hashes))
    return int(mixed(total).view(np.int64)[0]) if len(hashes) else None


def shingle_sets(texts: DataFrame, width: int = 5) -> DataFrame:
    """``n, sid`` beside the columns of ``texts`` but ``text``: the size of each text's set
    and its digest."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            sets = [shingles(t, width) for t in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([len(s) for s in sets], pa.int64()), pa.array([digest(s) for s in sets], pa.int64())],
                names=[*batch.schema.names[:-1], "n", "sid"])

    others = texts.drop("text").schema
    return texts.select(*others.names, "text").mapInArrow(
        hashed, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "n long", "sid long"]))


# ---- signatures ---------------------------------------------------------------------


@lru_cache(1 << 16)
def band(size: int) -> tuple[int, int]:
    """The number of a size's band and the band's largest size. A set's similar sets that are
    smaller lie in its own band or in the one before."""
    number, least = 0, 1
    while (following := -(-5 * least // 4)) <= size:
        number, least = number + 1, following
    return number, following - 1


def signature(hashes: np.ndarray, number: int, largest: int, probes: bool) -> np.ndarray:
    """Keys of a set among those of band ``number``. Similar sets share one that is odd for
    at least one of them; a set that only waits to be found, ``probes`` being false, has
    even keys."""
    differences = 2 * largest // 9
    if not differences:
        return np.zeros(0, np.uint64)
    count = differences + 1
    wide = -(-count // WIDE_SHARE)
    # The first segments are two slots wide. Slots keep the order of the hashes.
    slots = np.concatenate((np.arange(0, 2 * wide, 2), np.arange(2 * wide, count + wide + 1)))
    bounds = np.searchsorted((hashes >> np.uint64(32)).astype(np.int64), -(-(slots << 32) // (count + wide)))
    values = mixed(hashes)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    whole, sizes = sums[bounds[1:]] - sums[bounds[:-1]], np.diff(bounds)
    salt = mixed(np.arange(count, dtype=np.uint64) + np.uint64(number << 32 | 1))

    # Wide segments with enough in them make up for as many of the emptiest.
    near, chosen = np.zeros(count, bool), np.ones(count, bool)
    near[:wide] = sizes[:wide] > 2
    emptiest = np.argsort(sizes, kind="stable")
    near[emptiest[:near.sum()]] = False
    chosen[emptiest[:near.sum()]] = False
    end = bounds[wide]
    segment = np.repeat(np.arange(wide), sizes[:wide])
    keys = np.concatenate((mixed(whole ^ salt), mixed((whole[segment] - values[:end]) ^ salt[segment])))
    asks = np.concatenate((chosen, near[segment])) & probes
    return keys & ~np.uint64(1) | asks.astype(np.uint64)


def meetings(texts: DataFrame, total: int, width: int = 5) -> DataFrame:
    """``key, sid``: the different sets that meet on a key, if any of them asks for it. Keys
    travel in buckets, whose number grows with the ``total`` size of all sets."""
    buckets = 1 + total // ENTRIES_AT_ONCE

    def packed(keys: list[np.ndarray], sids: list[int]) -> pa.RecordBatch:
        owners = np.repeat(np.array(sids, np.int64), [len(k) for k in keys])
        joined = np.concatenate(keys)
        bucket = ((joined >> np.uint64(24)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bucket, joined, owners = bucket[order], joined[order], owners[order]
        bounds = [*np.flatnonzero(np.diff(bucket, prepend=-1)).tolist(), len(bucket)]
        # Six bytes of each key, and each set once. The second bit marks a set's first key: with many
        # buckets most hold one key of a set, where a count would take nearly as much as the key.
        first = np.ones(len(owners), bool)
        first[1:] = (owners[1:] != owners[:-1]) | (bucket[1:] != bucket[:-1])
        joined = joined & ~np.uint64(2) | first.astype(np.uint64) << np.uint64(1)
        short = joined.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
        columns = [], []
        for a, b in zip(bounds[:-1], bounds[1:]):
            columns[0].append(short[a:b].tobytes())
            columns[1].append(owners[a:b][first[a:b]].tobytes())
        return pa.RecordBatch.from_arrays([pa.array(bucket[bounds[:-1]]), *(pa.array(c, pa.binary()) for c in columns)],
                                          names=["bucket", "keys", "sids"])

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sids, held, seen = [], [], 0, set()
        for batch in row_slices(batches):
            for text in batch.column(0).to_pylist():
                hashes = shingles(text, width)
                sid = digest(hashes)
                if sid is None or sid in seen:
                    continue
                seen.add(sid)
                number, largest = band(len(hashes))
                own = signature(hashes, number, largest, True)
                larger = signature(hashes, number + 1, band(largest + 1)[1], False)
                keys += [own, larger]
                sids += [sid, sid]
                held += len(own) + len(larger)
                if held >= ENTRIES_AT_ONCE:
                    yield packed(keys, sids)
                    keys, sids, held, seen = [], [], 0, set()
        if held:
            yield packed(keys, sids)

    def shared(parts: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        short, sids = (np.frombuffer(b"".join(column), kind) for column, kind in zip(zip(*parts), (np.uint8, np.int64)))
        keys = np.zeros((len(short) // KEY_BYTES, 8), np.uint8)
        keys[:, :KEY_BYTES] = short.reshape(-1, KEY_BYTES)
        keys = keys.view(np.uint64).ravel()
        sids = sids[np.cumsum(keys >> np.uint64(1) & np.uint64(1), dtype=np.int64) - 1]
        order = np.lexsort((sids, keys >> np.uint64(2)))
        asks, keys, sids = (keys[order] & np.uint64(1)).astype(np.int64), keys[order] >> np.uint64(2), sids[order]
        starts = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
        new = np.concatenate((np.ones(min(len(keys), 1), bool), (keys[1:] != keys[:-1]) | (sids[1:] != sids[:-1])))
        good = (np.add.reduceat(new.astype(np.int64), starts) > 1) & (np.add.reduceat(asks, starts) > 0)
        kept = new & np.repeat(good, np.diff(np.append(starts, len(keys))))
        return pa.RecordBatch.from_arrays([pa.array(keys[kept].view(np.int64)), pa.array(sids[kept])], names=["key", "sid"])

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, last = [], None
        for batch in row_slices(batches, 16):
            for bucket, *part in zip(*(column.to_pylist() for column in batch.columns)):
                if bucket != last and parts:
                    yield shared(parts)
                    parts = []
                last = bucket
                parts.append(part)
        if parts:
            yield shared(parts)

    return (texts.select("text").mapInArrow(signed, "bucket long, keys binary, sids binary")
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(met, "key long, sid long"))


# ---- verification -------------------------------------------------------------------


def sketch(hashes: np.ndarray) -> np.ndarray:
    """A vector with over a bit for each member of a set, in which every member flips one.
    Two vectors never differ in more bits than their sets differ in members. Its length is a
    power of two, so that a longer one can be folded to the length of a shorter one."""
    bits = 128
    while 5 * bits < 6 * len(hashes):
        bits *= 2
    flips = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.uint64)


def _folded(sketches: list[np.ndarray]) -> np.ndarray:
    """The sketches at the length of the shortest."""
    words = min(map(len, sketches))
    return np.array([np.bitwise_xor.reduce(s.reshape(-1, words), axis=0) for s in sketches])


def _possible(sketches: np.ndarray, sizes: np.ndarray, group: np.ndarray, i: int) -> np.ndarray:
    """The sets after the ``i``-th, of other groups, that may be similar to it."""
    others = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
    differ = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
    return others[9 * differ <= sizes[others] + sizes[i]]


def _similar_links(sids: list[int], groups: list[int], data: list[bytes]) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets of those given, but for sets whose ``groups`` are
    connected already."""
    sets = [np.frombuffer(d, np.uint64) for d in data]
    sizes, sketches, group = np.array([len(s) for s in sets]), _folded([sketch(s) for s in sets]), np.array(groups)
    for i in range(len(sets) - 1):
        others = _possible(sketches, sizes, group, i)
        while len(others):
            j, others = int(others[0]), others[1:]
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                yield sids[i], sids[j]
                group[group == group[j]] = group[i]
                others = others[group[others] != group[i]]


def _by_group(groups: DataFrame, data: DataFrame, judge: Callable[[tuple, dict], list[tuple]], schema: str) -> DataFrame:
    """Rows that ``judge`` makes of each group of ``key, part, sid, root``; it gets the
    group and its members' root and ``data`` by ``sid``. Groups must be bounded."""
    names = [column.split()[0] for column in schema.split(", ")]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, last, found = {}, None, []
        for batch in row_slices(batches):
            for key, part, sid, root, own in zip(*(column.to_pylist() for column in batch.columns)):
                if (key, part) != last:
                    found += judge(last, members) if len(members) > 1 else []
                    members, last = {}, (key, part)
                members[sid] = root, own
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], pa.int64()) for i in range(len(names))], names=names)
            found = []
        found = judge(last, members) if len(members) > 1 else []
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], pa.int64()) for i in range(len(names))], names=names)

    return (groups.join(data.toDF("sid", "data"), "sid").select("key", "part", "sid", "root", "data").repartition("key", "part")
            .sortWithinPartitions("key", "part").mapInArrow(judged, schema))


def verified_links(groups: DataFrame, met: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the similar sets of each group. Sets with the same ``root``
    are known to be connected. Sketches tell first which sets may be similar to another of
    the group; only those are sent whole. Where that leaves few pairs, each of them becomes a
    group of its own, so that it is compared once, on however many keys it meets."""

    def hopeful(group: tuple, members: dict) -> list[tuple]:
        sids, roots = list(members), np.array([root for root, _ in members.values()])
        sizes = np.array([int.from_bytes(data[:8], "little") for _, data in members.values()])
        sketches = _folded([np.frombuffer(data[8:], np.uint64) for _, data in members.values()])
        kept, pairs = np.zeros(len(sids), bool), []
        for i in range(len(sids) - 1):
            others = _possible(sketches, sizes, roots, i)
            kept[others] = True
            kept[i] |= len(others) > 0
            if len(pairs) <= PAIRS_PER_SET * len(sids):
                pairs += [(i, j) for j in others[:PAIRS_PER_SET * len(sids) + 1].tolist()]
        if len(pairs) > PAIRS_PER_SET * len(sids):
            return [(*group, sids[i], int(roots[i])) for i in np.flatnonzero(kept).tolist()]
        return [(sids[i] ^ sids[j], -1, sids[k], int(roots[k])) for i, j in pairs for k in (i, j)]

    def linked(group: tuple, members: dict) -> list[tuple]:
        return list(_similar_links(list(members), [root for root, _ in members.values()], [data for _, data in members.values()]))

    left = staged(_by_group(groups, met.select("sid", "sketch"), hopeful, "key long, part long, sid long, root long").dropDuplicates(), "possible-links")
    # Few of the sets that meet are left, so the others' shingles need not be shuffled. No part is below -1.
    links = _by_group(left.where("part >= -1"), met.select("sid", "shingles"), linked, "a long, b long").dropDuplicates()
    with session_settings(links.sparkSession, EARLY_FILTER):
        return staged(links, "similar-links")


def met_sets(texts: DataFrame, width: int = 5) -> DataFrame:
    """``sid, sketch, shingles`` of each text's set; the sketch begins with the set's size."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            sets = [shingles(t, width) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([digest(s) for s in sets], pa.int64()),
                 pa.array([len(s).to_bytes(8, "little") + sketch(s).tobytes() for s in sets], pa.binary()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], names=["sid", "sketch", "shingles"])

    return texts.select("text").mapInArrow(hashed, "sid long, sketch binary, shingles binary")


def texts_of(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """The ``texts`` whose ``row`` is in ``chosen``, which has the size ``n`` of each one's set."""
    return texts.join(chosen.where("n > 0").select("row"), "row", "left_semi")


def similar_sets(texts: DataFrame, own: DataFrame, width: int = 5) -> DataFrame:
    """``node, root`` for every set that is similar to another, directly or through others.
    ``texts`` has ``row, text``, and ``own`` the ``row, n, sid`` of each."""
    met = staged(meetings(texts, own.agg(F.sum("n")).first()[0] or 0, width), "meetings")
    # One text for each set that meets another.
    chosen = own.join(met.select("sid").distinct(), "sid", "left_semi").groupBy("sid").agg(F.min("row").alias("row"), F.first("n").alias("n"))
    chosen = staged(chosen, "met-rows")
    with session_settings(texts.sparkSession, EARLY_FILTER):
        sets = staged(met_sets(texts_of(texts, chosen), width), "met-sets")

    # Each set with the one that it meets most often among those that stand for a key.
    stands = met.groupBy("key").agg(F.min_by("sid", F.xxhash64("key", "sid")).alias("other"))
    often = met.join(stands, "key").where("sid != other").groupBy("sid", "other").agg(F.count(F.lit(1)).alias("times"))
    pairs = often.groupBy("sid").agg(F.max_by("other", F.struct("times", "other")).alias("other"))
    first = pairs.select(F.xxhash64("sid", "other").alias("key"), F.lit(0).cast("long").alias("part"), F.explode(F.array("sid", "other")).alias("sid"))
    links = verified_links(first.withColumn("root", F.col("sid")), sets)
    roots = connected_components(links)

    # Keys on which different groups still meet; those with the same members count once.
    known = met.join(chosen.select("sid", "n"), "sid").join(roots.withColumnRenamed("node", "sid"), "sid", "left").select(
        "key", "sid", "n", F.coalesce("root", "sid").alias("root"))
    known = staged(known, "open-meetings")
    open_keys = known.groupBy("key").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("members"), F.sum("n").alias("size"),
        F.bit_xor(F.xxhash64("sid")).alias("x"), F.bit_xor(F.xxhash64("sid", F.lit(1))).alias("y")).where("low < high").groupBy(
        "members", "x", "y").agg(F.min("key").alias("key"), F.first("size").alias("size"))
    # Large groups are compared block against block, in separate tasks.
    blocks = F.ceil(F.col("size") / BLOCK_SHINGLES)
    block = F.pmod(F.xxhash64("sid"), F.col("blocks"))
    rest = known.join(open_keys.select("key", blocks.alias("blocks")), "key").withColumn("own", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("part"), "sid", "root")
    return connected_components(links.union(verified_links(rest, sets)))


def similar_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row: documents whose sets of ``width``-word
    shingles have a Jaccard similarity of 0.8 or more are linked, and a component is named by
    its smallest id.

    Letters A-Z count as lower case. A text of fewer words is one shingle; null texts and
    those without words have none and are linked with nothing. Copies share a set and are
    compared together. A null id keeps its row but never names a component of others. Sets are told
    apart by 64-bit digests: among a billion different texts, one pair may be confused.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), document_key(doc_id, text).alias("row"), whole_text(text).cast("binary").alias("text"))
    own = staged(shingle_sets(texts, width), "shingle-sets")
    distinct = own.where("sid is not null").groupBy("sid").agg(F.min("doc_id").alias("least"))
    labelled = distinct.join(similar_sets(texts, own, width).withColumnRenamed("node", "sid"), "sid", "left").select(
        "sid", "least", F.coalesce("root", "sid").alias("root"))
    names = labelled.groupBy("root").agg(F.min("least").alias("component_id"))
    named = staged(labelled.join(names, "root").select("sid", "component_id"), "components")
    return own.join(named, "sid", "left").select("doc_id", F.col("n").alias("n_shingles"),
                                                 F.when(F.col("sid").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
