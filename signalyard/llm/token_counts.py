"""Token counts per document for a SentencePiece BPE model.

No piece of such a model continues past a space, so a text's tokens are the tokens of
its pre-tokens: a run of spaces with what follows up to the next space. Counts are
looked up on the map side in two tiers. The first is a compact table of the corpus's
frequent pre-tokens, broadcast to every task; the second is a table that each Python
worker fills with the pre-tokens it meets. Pre-tokens are never shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.common import WordTable, row_slices, whole_text

SPACED = re.compile(r" *[^ ]+(?: +\Z)?| +\Z")


@lru_cache(maxsize=2)
def load_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model, loaded once per process. Models with pieces that continue past a
    space, or that normalise text, cannot be counted by pre-token."""
    loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any("▁" in loaded.id_to_piece(i).lstrip("▁")
           for i in range(loaded.get_piece_size())):
        raise ValueError("the model has pieces that continue past a space")
    return loaded


def pre_tokens(text: str) -> list[str]:
    """The text's pre-tokens without their first space, which the model puts before
    every text it encodes."""
    if "▁" in text:
        text = text.replace("▁", " ")
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [part[1:] for part in SPACED.findall(f" {text}")]
    return text.split(" ")


def piece_counts(model: bytes, words) -> dict[str, int]:
    words = list(words)
    return dict(zip(words, map(len, load_model(model).encode(words, num_threads=1))))


def frequent_pre_tokens(docs: DataFrame, text: str = "text", *, most: int = 65_536,
                        per_task: int = 4_096) -> list[str]:
    """The corpus's most frequent pre-tokens. Each task reports the ``per_task``
    leading ones of its share, so the merge handles a bounded summary per task."""

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in row_slices(batches):
            for value in batch.column(0).to_pylist():
                counts.update(pre_tokens(value))
            if len(counts) > 64 * per_task:
                counts = Counter(dict(counts.most_common(16 * per_task)))
        top = [(word, n) for word, n in counts.most_common(per_task) if len(word) <= 64]
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())],
            names=["word", "n"])

    summary = docs.select(whole_text(text).alias("text")).mapInArrow(leading, "word string, n long")
    rows = (summary.groupBy("word").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "word").limit(most).collect())
    return [row["word"] for row in rows]


def count_tokens(docs: DataFrame, model: bytes, *, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``, without begin, end or
    other added tokens.

    A null text counts as empty and has no tokens; repeated rows are counted each;
    a null id is kept; other columns are ignored.
    """
    known = piece_counts(model, frequent_pre_tokens(docs, text))
    shared = docs.sparkSession.sparkContext.broadcast((model, known))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value
        table = worker_table(model, known)
        for batch in row_slices(batches):
            totals = [sum(table.values(pre_tokens(t))) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(totals, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema[doc_id].dataType.simpleString()
    narrow = docs.select(F.col(doc_id).alias("doc_id"),
                         F.octet_length(whole_text(text)).cast("long").alias("n_bytes"),
                         whole_text(text).alias("text"))
    return narrow.mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long")


TABLES: dict[int, WordTable] = {}


def worker_table(model: bytes, known: dict[str, int]) -> WordTable:
    """This worker's table for the model, kept from task to task."""
    key = hash(model)
    if key not in TABLES:
        TABLES.clear()
        TABLES[key] = WordTable(lambda words: piece_counts(model, words), known)
    return TABLES[key]
