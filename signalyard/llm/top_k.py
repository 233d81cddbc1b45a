"""Exact top-k search by inner product over sparse integer vectors.

Rows are searched exhaustively, block of queries against block of candidates. In a
block, candidates are inverted into postings per term; each query row adds its weighted
postings, one term after another, into a dense array of scores, takes the k best by
partition selection, and the blocks' winners are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192


def quantized(vector: str | Column, scale: int = 256) -> Column:
    """Each component x as floor(scale * x); null if the vector is null or holds a
    null, NaN or infinite component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x)
                   | (F.abs(x.cast("double")) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _block_scores(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k best rows of one candidate block for every query of one query block."""
    ids = rows["vec_id"].to_numpy()
    lists = rows["terms"].combine_chunks()
    values = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    owner = np.repeat(np.arange(len(ids)), lengths)
    term = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keep = np.flatnonzero(values)
    keep = keep[np.argsort(term[keep], kind="stable")]
    bounds = np.searchsorted(term[keep], np.arange((term.max() + 2) if len(term) else 1))
    postings = [(owner[keep[a:b]], values[keep[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]
    out: list[tuple[np.ndarray, ...]] = []
    for query, weights in zip(queries["vec_id"].to_pylist(), queries["terms"].to_pylist()):
        scores = np.zeros(len(ids), np.int64)
        for (at, value), weight in zip(postings, weights):
            if weight:
                scores[at] += weight * value
        others = np.flatnonzero(ids != query)
        if len(others) > k:
            own = scores[others]
            least = np.partition(own, len(own) - k)[len(own) - k]
            others = others[own >= least]
        best = others[np.lexsort((ids[others], -scores[others]))[:k]]
        out.append((np.full(len(best), query), ids[best], scores[best]))
    columns = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in zip(*out)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns or [[], [], []])),
                    schema=pa.schema([(n, pa.int64()) for n in ("query_id", "vec_id", "score")]))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-scoring rows of ``vectors`` for each row of ``queries``, as
    ``query_id, rank, vec_id, score``; ties go to the smaller id.

    Both inputs have ``vec_id long, terms array<long>``, position by term; a shorter
    vector has zeros for its missing terms. Rows with a null id or vector take no part.
    Rows that repeat an id and its vector count once. A query never finds its own id.
    """
    def clean(df: DataFrame) -> DataFrame:
        return (df.select(F.col("vec_id").cast("long"), "terms").dropna()
                .dropDuplicates(["vec_id", "terms"]))

    queries, vectors = clean(queries), clean(vectors)
    blocks_q = max(1, -(-queries.count() // QUERY_BLOCK))
    blocks_v = max(1, -(-vectors.count() // CANDIDATE_BLOCK))
    number = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = queries.withColumns({"q": number(blocks_q).cast("int"), "v": every(blocks_v)})
    right = vectors.withColumns({"v": number(blocks_v).cast("int"), "q": every(blocks_q)})
    found = (left.groupBy("q", "v").cogroup(right.groupBy("q", "v"))
             .applyInArrow(lambda a, b: _block_scores(a, b, k),
                           "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.dropDuplicates().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
