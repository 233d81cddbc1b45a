"""Toxicity scores from a linear model over hashed words.

Features are words, word stems, word pairs and pairs with one word skipped, hashed into
a fixed number of coordinates and counted once per text. Weights are learned by
FTRL-proximal logistic regression: every coordinate has its own learning rate, and an L1
penalty leaves most weights at zero, so the model is a short list that every task gets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.common import row_slices, whole_text
from signalyard.llm.words import normal_bytes, run_hashes, stem_hashes

BITS = 20
STEMS = (None, 5, 7)


@dataclass(frozen=True)
class Model:
    """Non-zero weights by coordinate, and the score's offset."""

    coordinates: np.ndarray
    weights: np.ndarray
    offset: float

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << BITS, np.float32)
        table[self.coordinates] = self.weights
        return table


def features(text: bytes) -> np.ndarray:
    """The coordinates of a text's words, stems, pairs and skipping pairs."""
    words, *stems = stem_hashes(normal_bytes(text), STEMS)
    runs = [run_hashes(words, 1), run_hashes(words, 2), run_hashes(words, 2, gap=1),
            *(run_hashes(stem, 1) for stem in stems)]
    return (np.concatenate(runs) >> np.uint64(64 - BITS)).astype(np.int64)


def fit(rows: list[tuple[np.ndarray, int]], *, rate: float = 1.0, smooth: float = 1.0,
        l1: float = 8.0, l2: float = 1.0, passes: int = 6) -> Model:
    """FTRL-proximal logistic regression over (distinct coordinates, label) rows. The
    offset starts at the log odds of label 1 among the rows."""
    positive = sum(label for _, label in rows)
    offset = float(np.log((positive + 1) / (len(rows) - positive + 1)))
    pulls, squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(z: np.ndarray, root: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((smooth + root) / rate + l2))

    for _ in range(passes):
        for active, label in rows:
            at = np.append(active, 1 << BITS)
            z, n = pulls[at], squares[at]
            root = np.sqrt(n)
            own = weights(z, root)
            slope = _chance(own.sum() + offset) - label
            pulls[at] = z + slope - (np.sqrt(n + slope * slope) - root) / rate * own
            squares[at] = n + slope * slope
    final = weights(pulls, np.sqrt(squares))
    kept = np.flatnonzero(final[:-1])
    return Model(kept.astype(np.int32), final[kept].astype(np.float32), offset + float(final[-1]))


def _chance(value: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(value, -35, 35))))


def train(docs: DataFrame, labels: DataFrame, *, most_rows: int = 16_000) -> Model:
    """Learn from up to ``most_rows`` rows of ``labels`` (``doc_id, label``), taken in
    the order of a hash of their id, with the texts of ``docs`` (``doc_id, text``).

    Labels that are null or without a document are left out; an id labelled both ways
    counts as 1. Without any labelled document every text gets the score one half.
    """
    chosen = (labels.dropna().groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))

    def active(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            found = [np.unique(features(t)).astype(np.int32).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), batch.column(2)],
                                             names=["doc_id", "active", "label"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(3)))]
        rows.sort(key=lambda row: (hash(row[0]) * 2_654_435_761 % 2**32, row))
        model = fit([(np.frombuffer(seen, np.int32), label) for _, seen, label in rows])
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.coordinates.tobytes()]), pa.array([model.weights.tobytes()]), pa.array([model.offset])],
            names=["coordinates", "weights", "offset"])

    # At most ``most_rows`` short rows are broadcast, and as many are learned in one task.
    rows = (docs.select("doc_id", whole_text().cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
            .mapInArrow(active, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, active binary, label int")
            .repartition(1).mapInArrow(learn, "coordinates binary, weights binary, offset double").first())
    if rows is None:
        return Model(np.zeros(0, np.int32), np.zeros(0, np.float32), 0.0)
    return Model(np.frombuffer(rows["coordinates"], np.int32), np.frombuffer(rows["weights"], np.float32),
                 rows["offset"])


def score(docs: DataFrame, model: Model, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` for every row: the chance, from 0 to 1, that its text is toxic.
    Null and empty texts get the score of a text without known words. Only the text is
    looked at; repeated rows are scored each, and other columns are ignored."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.dense()
        for batch in row_slices(batches):
            scores = []
            for value in batch.column(1).to_pylist():
                at = features(value)
                scores.append(_chance(table[np.unique(at[table[at] != 0])].sum() + model.offset))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).cast("binary").alias("text"))
            .mapInArrow(scored, f"doc_id {kind}, score double"))
