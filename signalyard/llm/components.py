"""Connected components of links too many for one machine."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.common import staged

PAIRS_AT_ONCE = 1 << 18


def _root(parents: list[int], node: int) -> int:
    while parents[node] != node:
        parents[node] = parents[parents[node]]
        node = parents[node]
    return node


def _group_links(key: int, nodes: np.ndarray, close: Callable) -> list[tuple[int, int]]:
    """Links that connect what ``close`` connects within one group: at most one for
    each node, whatever the number of close pairs."""
    nodes = np.unique(nodes)
    n = len(nodes)
    parents, links = list(range(n)), []
    step = max(1, PAIRS_AT_ONCE // max(n, 1))
    for start in range(0, n - 1, step):
        rows = nodes[start:start + step]
        at, other = np.nonzero(close(rows[:, None], nodes[None, start + 1:], key))
        for i, j in zip((at + start).tolist(), (other + start + 1).tolist()):
            if i < j and (a := _root(parents, i)) != (b := _root(parents, j)):
                parents[max(a, b)] = min(a, b)
                links.append((int(nodes[i]), int(nodes[j])))
    return links


def spanning_links(grouped: DataFrame, keys: list[str], node: str, close: Callable) -> DataFrame:
    """Links ``a, b`` between the nodes of each group of ``keys`` that
    ``close(a, b, first key)`` accepts. Groups must be bounded in size; they are read
    one after another in key order."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * (len(keys) + 1)

        def flush(columns: list[np.ndarray]) -> pa.RecordBatch:
            changed = np.zeros(len(columns[-1]), bool)
            for column in columns[:-1]:
                changed[1:] |= column[1:] != column[:-1]
            bounds = [0, *np.flatnonzero(changed).tolist(), len(changed)]
            links = [link for a, b in zip(bounds[:-1], bounds[1:]) if b - a > 1
                     for link in _group_links(int(columns[0][a]), columns[-1][a:b], close)]
            return pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [np.concatenate((old, batch.column(i).to_numpy(zero_copy_only=False)))
                       for i, old in enumerate(rest)]
            last = np.ones(len(columns[-1]), bool)
            for column in columns[:-1]:
                last &= column == column[-1]
            cut = len(last) - int(last.sum())
            rest = [column[cut:] for column in columns]
            if cut:
                yield flush([column[:cut] for column in columns])
        if len(rest[-1]):
            yield flush(rest)

    columns = [F.col(k).cast("long").alias(k) for k in keys] + [F.col(node).cast("long").alias(node)]
    return (grouped.select(*columns).repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(linked, "a long, b long").dropDuplicates())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``): the smallest node that it
    can reach. Nodes move to smaller neighbours in alternating large-star and
    small-star steps; each round is written to the shared folder, and none collects a
    node's neighbours."""

    def smallest(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("u").agg(F.min("v").alias("m"))
        return pairs.join(least.select("u", F.least("u", "m").alias("m")), "u")

    def large_star(edges: DataFrame) -> DataFrame:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        return smallest(both).where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))

    def small_star(edges: DataFrame) -> DataFrame:
        down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        moved = smallest(down)
        return (moved.select(F.col("v").alias("a"), F.col("m").alias("b"))
                .union(moved.select(F.col("u").alias("a"), F.col("m").alias("b")))
                .where("a != b").dropDuplicates())

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = staged(links.select("a", "b").where("a != b"), "links")
    before = None
    while (now := state(edges)) != before:
        before = now
        edges = staged(small_star(large_star(edges)), "links")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b"), F.col("b")).dropDuplicates())
