"""Removal of lines that recur across documents, by log-style templates.

Lines descend a tree of fixed depth: first by their number of words, then by their
leading words, words with digits counting as a variable field. The remaining words of the
lines that reach the same leaf are compared in four fields. Lines that agree in three of
them share a template, whose fourth field is variable, whatever else reaches the leaf. A
template recurs if it stands in enough documents that are unlike each other by their
fingerprints, so copies and near copies of a document count once and do not make its lines
recur. For long lines, two such documents are enough.

A template says something only by its fixed words. Numbers, lone brackets and short lines never
recur, and short sentences only word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.common import document_key, row_slices, staged, whole_text
from signalyard.llm.simhash import fingerprint

LEADING, FIELDS = 3, 4
# Fingerprints of near copies differ in at most so many bits, those of unrelated texts in about 32.
NEAR_BITS = 12
PARTS = 1024
# Least letters, in bytes, in the fixed words of a template with a variable field, and of one without.
FIXED_BYTES, WHOLE_BYTES = 32, 20
NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
DIGIT = re.compile(rb"[0-9]")
VARIABLE = re.compile(rb"\S*[0-9]\S*")


def _hash(value: bytes) -> int:
    return xxhash.xxh3_64_intdigest(value) - 2**63


def _letters(text: bytes) -> int:
    return len(text.translate(None, NO_LETTERS))


def line_signatures(line: bytes) -> tuple[int, int, int, list[int]] | None:
    """The number of words, the leaf, the usable templates and the fields of one line; None
    if it says too little to recur. Bit i stands for the template whose i-th field is
    variable, the last one for the whole line."""
    if DIGIT.search(line):
        line = VARIABLE.sub(b"<*>", line)
    fixed = _letters(line)
    if fixed < WHOLE_BYTES:
        return None
    words = line.split()
    rest = words[LEADING:]
    bounds = [len(rest) * i // FIELDS for i in range(FIELDS + 1)]
    fields = [b" ".join(rest[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    usable = 0
    if fixed >= FIXED_BYTES:
        usable = sum(1 << i for i, field in enumerate(fields) if fixed - _letters(field) >= FIXED_BYTES)
    leaf = _hash(b"%d %b" % (len(words), b" ".join(words[:LEADING])))
    return len(words), leaf, usable or 1 << FIELDS, [_hash(field) for field in fields]


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that may recur: its document with its fingerprint, number and signatures."""
    names = ["doc", "doc_id", "line", "words", "leaf", "usable", "bits", *(f"f{i}" for i in range(FIELDS))]

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            at, rows = [], []
            for i, text in enumerate(batch.column(2).to_pylist()):
                own = [(n, *found) for n, line in enumerate(text.split(b"\n")) if (found := line_signatures(line))]
                bits = fingerprint(text) - 2**63 if own else 0
                rows += [(n, words, leaf, usable, bits, *fields) for n, words, leaf, usable, fields in own]
                at += [i] * len(own)
            table = np.array(rows, np.int64).reshape(len(rows), FIELDS + 5)
            at = pa.array(at, pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), *map(pa.array, table.T)],
                                             names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc", "doc_id", "text").mapInArrow(
        signatures, ", ".join(f"{n} {kind if n == 'doc_id' else 'long'}" for n in names))


def _unlike(prints: Column, most: int) -> Column:
    """Up to ``most`` of the fingerprints, none of which is a near copy of another."""
    return F.aggregate(F.array_sort(prints), F.array().cast("array<bigint>"), lambda kept, x: F.when(
        (F.size(kept) >= most) | F.exists(kept, lambda y: F.bit_count(x.bitwiseXOR(y)) <= NEAR_BITS), kept)
        .otherwise(F.concat(kept, F.array(x))))


def recurring_lines(docs: DataFrame, places: int, long_words: int) -> DataFrame:
    """``doc, lines``: the numbers of each document's lines to drop. A template's first
    occurrence, by document id and line, stays. A line of several recurring templates
    belongs to the most frequent one."""
    lines = staged(_lines(docs), "lines")
    needed = F.when(F.col("words") >= long_words, min(places, 2)).otherwise(places)
    leaves = lines.groupBy("leaf", "words").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= needed)
    templates = F.array_compact(F.array(*(
        F.when(F.col("usable").bitwiseAND(1 << i) != 0, F.xxhash64("leaf", F.lit(i), *(f"f{j}" for j in range(FIELDS) if j != i)))
        for i in range(FIELDS + 1))))
    # Written before it is joined: a join of two plain tables can split a leaf or template
    # that holds very many lines, one with an aggregate cannot.
    shared = staged(lines.join(staged(leaves.select("leaf"), "leaves"), "leaf").select(
        "doc", "doc_id", "line", "words", "bits", F.explode(templates).alias("template")), "shared-lines")
    # In parts by fingerprint, so that no task holds all documents of a very common line.
    found = (shared.groupBy("template", "words", F.pmod(F.xxhash64("bits"), F.lit(PARTS)).alias("part"))
             .agg(F.collect_set("bits").alias("prints"), F.count(F.lit(1)).alias("n"))
             .select("template", "words", _unlike(F.col("prints"), places).alias("prints"), "n")
             .groupBy("template", "words").agg(F.flatten(F.collect_list("prints")).alias("prints"), F.sum("n").alias("n"))
             .where(F.size(_unlike(F.col("prints"), places)) >= needed))
    own = staged(shared.join(staged(found.select("template", "n"), "templates"), "template")
                 .groupBy("doc", "doc_id", "line").agg(F.max(F.struct("n", "template")).alias("most"))
                 .select("doc", "doc_id", "line", "most.template"), "recurring-lines")
    first = own.groupBy("template").agg(F.min(F.struct("doc_id", "doc", "line")).alias("first"))
    return (own.join(staged(first, "first-lines"), "template")
            .where((F.col("doc") != F.col("first.doc")) | (F.col("line") != F.col("first.line")))
            .groupBy("doc").agg(F.collect_set("line").alias("lines")))


def drop_recurring_lines(docs: DataFrame, *, places: int = 5, long_words: int = 50, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and ``n_dropped``, their number.

    A line recurs from ``places`` unlike documents on. Chance doesn't repeat long passages, so
    lines of ``long_words`` words or more recur from two on; a high number switches that off.

    Every row stays, also one that loses all its lines; a null text stays null. Empty
    lines are kept and never recur. Repeated rows lose the same lines. All other columns
    pass through, but for one already called ``n_dropped``, which is replaced.
    """
    own = "__document_key"
    keyed = docs.drop("n_dropped").withColumn(own, document_key(doc_id, text))
    drops = recurring_lines(keyed.select(F.col(own).alias("doc"), F.col(doc_id).alias("doc_id"),
                                         whole_text(text).cast("binary").alias("text")), places, long_words)
    drops = drops.select(F.col("doc").alias(own), F.col("lines").alias("__lines"))
    # The generator splits a text once, not once for each of its lines.
    parted = keyed.join(drops, own, "left").withColumn("__parts", F.explode(F.array(
        F.when(F.col("__lines").isNotNull(), F.split(F.col(text), "\n")))))
    numbers = F.sequence(F.lit(0).cast("long"), F.array_size("__parts").cast("long") - 1)
    kept = F.array_join(F.transform(F.array_except(numbers, "__lines"), lambda i: F.get("__parts", i.cast("int"))), "\n")
    return (parted.withColumns({text: F.when(F.col("__lines").isNull(), F.col(text)).otherwise(kept),
                                "n_dropped": F.coalesce(F.array_size("__lines"), F.lit(0))})
            .drop(own, "__lines", "__parts").select(*docs.drop("n_dropped").columns, "n_dropped"))
