"""Phrases whose words stand together more often than apart, mined by Toivonen's method.

A phrase can only be frequent if its parts are. A sample proposes phrases that are likely
frequent. One pass over all texts then counts exactly the proposed phrases and their
negative border, which are the phrases that are not proposed though their parts are. If none
of the border proves frequent, no frequent phrase was missed. Otherwise one more pass counts
everything that holds a missed phrase. Any frequent phrase not counted before holds one, so
nothing is left after that.

The proposals reach the tasks as a filter of fixed size. A phrase that the filter holds by
mistake is counted in vain and changes no result, so a full filter costs time only.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.llm.common import document_key, row_slices, staged, whole_text
from signalyard.llm.words import mixed

LONGEST = 4
BREAK = b"!"
# Lower case for A-Z, a space for a tab, and one mark for every character that ends a piece.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else 33 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256))
TOKENS_AT_ONCE = 1_000_000
BYTES_AT_ONCE = 1 << 20
FILTER_BITS = 1 << 27
BUCKET_BITS = 1 << 15
BUCKET_BYTES = 1 << 21
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _tokens(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text and the breaks between its pieces, in bounded lists."""
    start = 0
    while start < len(text):
        # A slice ends at white space, so that no word is cut.
        end = start + BYTES_AT_ONCE
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        yield text[start:end].translate(NORMAL).replace(BREAK, b" ! ").split()
        start = end
    yield [BREAK]


def _holds(known: np.ndarray | None, places: np.ndarray) -> np.ndarray:
    """Which places are set in a filter; all are if there is none."""
    if known is None:
        return np.ones(len(places), bool)
    return (known[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def _distinct(words: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct phrase of ``width`` words first begins among the positions
    ``at``, and how often it does. A list of tokens has fewer than 2^21 different words."""
    def packed(first: int, end: int) -> np.ndarray:
        key = np.zeros(len(at), np.int64)
        for i in range(first, end):
            key = key << 21 | words[at + i]
        return key

    if width < 4:
        key = packed(0, width)
    else:
        key, rest = (np.unique(packed(a, a + 2), return_inverse=True)[1] for a in (0, 2))
        key = key << 31 | rest
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return at[first], counts


def _hashes(lang: str, words: Iterable[bytes]) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang.encode())
    return np.array([xxhash.xxh64_intdigest(word, seed) for word in words], np.uint64)


def _longer(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hashes of phrases that go on with one more word each."""
    return mixed(hashes * MULTIPLIER + words)


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FILTER_BITS)).astype(np.int64)


def _counted(lang: str, tokens: list[bytes], starts: int, buckets: int, known: np.ndarray | None,
             missed: np.ndarray | None) -> pa.RecordBatch:
    """Counts of the phrases that begin at the first ``starts`` tokens (see
    :func:`phrase_counts`), one row for each bucket."""
    numbers = defaultdict(count().__next__, {})
    numbers[BREAK]
    words = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
    word_hashes, is_word = _hashes(lang, numbers)[words], words > 0
    hashes = word_hashes
    # The empty phrase first.
    found = [(np.zeros(1, np.int64), np.zeros(1, np.int64), is_word[:starts].sum(keepdims=True), np.zeros(1, np.uint64))]

    # For the phrase at each token: is it one, are its parts proposed, is it proposed
    # itself, and does it hold a missed phrase?
    phrase = parts_proposed = is_word
    around = np.zeros(len(words), bool)
    for width in range(1, LONGEST + 1):
        if width > 1:
            phrase = phrase[:-1] & is_word[width - 1:]
            parts_proposed = proposed[:-1] & proposed[1:]
            around = (around[:-1] | around[1:]) & phrase
            hashes = _longer(hashes[:-1], word_hashes[width - 1:])
        proposed = parts_proposed & _holds(known, _places(hashes))
        chosen = parts_proposed if missed is None else around & ~parts_proposed
        at, counts = _distinct(words, np.flatnonzero(chosen[:starts]), width)
        found.append((at, at + width, counts, hashes[at]))
        if missed is not None:
            around |= phrase & _holds(missed, _places(hashes))

    first, end, counts, hashes = map(np.concatenate, zip(*found))
    bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, counts = bucket[order], counts[order].astype("<u4")
    texts = [b" ".join(tokens[a:b]) for a, b in zip(first[order].tolist(), end[order].tolist())]
    bounds = [*np.flatnonzero(np.diff(bucket, prepend=-1)).tolist(), len(bucket)]
    parts = list(zip(bounds[:-1], bounds[1:]))
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[bounds[:-1]]), pa.repeat(lang, len(parts)), pa.array([b"\n".join(texts[a:b]) for a, b in parts], pa.binary()),
         pa.array([counts[a:b].tobytes() for a, b in parts], pa.binary())], names=["bucket", "lang", "phrases", "counts"])


def _frequent(totals: dict[str, dict[bytes, int]], least: int, known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """The phrases of one bucket that occur often enough."""
    for lang, counts in totals.items():
        by_width: dict[int, list[bytes]] = defaultdict(list)
        for phrase, f in counts.items():
            if f >= least:
                by_width[phrase.count(b" ") + 1 if phrase else 0].append(phrase)
        for width, phrases in by_width.items():
            hashes, *words = [_hashes(lang, column) for column in zip(*(p.split(b" ") for p in phrases))]
            for more in words:
                hashes = _longer(hashes, more)
            places = _places(hashes)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(phrases)), pa.repeat(pa.scalar(width, pa.int32()), len(phrases)),
                 pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(places), pa.array(_holds(known, places)),
                 pa.array([counts[p] for p in phrases], pa.int64())], names=["lang", "width", "phrase", "place", "proposed", "f"])


def phrase_counts(docs: DataFrame, least: int, known: np.ndarray | None = None, missed: np.ndarray | None = None) -> DataFrame:
    """``lang, width, phrase, place, proposed, f`` of phrases of up to four words that occur
    at least ``least`` times in the columns ``lang, text``, and of the empty phrase, which
    stands for every word.

    Counted are all phrases; with a filter ``known`` of proposed phrases, those and their
    negative border; with a filter ``missed`` too, instead the other phrases that hold one
    of it. ``place`` is the phrase's place in filters. Each task adds up what it finds and
    sends the phrases in buckets, whose number grows with the texts."""
    filters = docs.sparkSession.sparkContext.broadcast((known, missed))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = defaultdict(list)
        held = 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                name = lang.as_py()
                for tokens in _tokens(text.as_py()):
                    waiting[name] += tokens
                    held += len(tokens)
                    if held >= TOKENS_AT_ONCE:
                        for key, own in waiting.items():
                            # The last words may begin phrases that go on in the next list.
                            starts = max(0, len(own) - LONGEST + 1)
                            yield _counted(key, own, starts, buckets, *filters.value)
                            waiting[key] = own[starts:]
                        held = 0
        for key, own in waiting.items():
            yield _counted(key, own, len(own), buckets, *filters.value)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, dict[bytes, int]] = {}
        last = None
        for batch in row_slices(batches, 16):
            for bucket, lang, phrases, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if bucket != last:
                    yield from _frequent(totals, least, known=filters.value[0])
                    totals, last = {}, bucket
                own = totals.setdefault(lang, {})
                for phrase, f in zip(phrases.split(b"\n"), np.frombuffer(counts, "<u4").tolist()):
                    own[phrase] = own.get(phrase, 0) + f
        yield from _frequent(totals, least, known=filters.value[0])

    parts = docs.select("lang", F.col("text").cast("binary")).mapInArrow(
        counted, "bucket long, lang string, phrases binary, counts binary")
    return parts.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        added, "lang string, width int, phrase string, place long, proposed boolean, f long")


def _filter(phrases: DataFrame) -> np.ndarray:
    """A filter of the phrases' places. The driver gets one bit for each place, whatever the
    number of phrases."""
    place = F.col("place") + 1
    buckets = phrases.where("width > 0").groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in buckets.toLocalIterator():
        start = (row.bucket - 1) * BUCKET_BITS // 8
        out[start:start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return out


def frequent_phrases(docs: DataFrame, least: int, *, one_in: int = 8) -> DataFrame:
    """``lang, width, phrase, f`` of every phrase of one to four words that occurs at least
    ``least`` times in the texts of its language, and of the empty phrase, whose ``f``
    counts all words. One text in ``one_in`` is the sample; its phrases are proposed from
    three quarters of the occurrences on that a frequent one would have there."""
    sample = docs.where(F.pmod(document_key("lang"), F.lit(one_in)) == 0)
    known = _filter(phrase_counts(sample, max(2, ceil(0.75 * least / one_in))))
    found = staged(phrase_counts(docs, least, known), "phrases")
    missed = found.where((F.col("width") < LONGEST) & ~F.col("proposed"))
    if not missed.isEmpty():
        more = phrase_counts(docs, least, known, _filter(missed)).where("width > 0")
        found = found.union(more)
    return found.select("lang", "width", "phrase", "f")


# ---- scores ------------------------------------------------------------------------


def _part(first: Column | int, words: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, words), " ")


def _weakest_cuts(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of each candidate at the cut with the lowest score."""
    cut = F.explode(F.sequence(F.lit(1), F.col("width") - 1)).alias("k")
    cuts = candidates.select("lang", "phrase", "width", F.col("f").alias("a"), cut)
    for name, part in (("l", _part(1, F.col("k"))), ("r", _part(F.col("k") + 1, F.col("width") - F.col("k")))):
        counts = frequent.where(F.col("width") < LONGEST).select("lang", F.col("phrase").alias("part"), F.col("f").alias(name))
        cuts = cuts.withColumn("part", part).join(counts, ["lang", "part"]).drop("part")
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r) as long)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _within_longer(candidates: DataFrame) -> DataFrame:
    """``lang, phrase, longer``: the most occurrences of a longer candidate around a phrase."""
    width = F.explode(F.sequence(F.lit(2), F.col("width") - 1)).alias("words")
    inner = candidates.where("width > 2").select("lang", "phrase", "width", "f", width)
    first = F.explode(F.sequence(F.lit(1), F.col("width") - F.col("words") + 1)).alias("first")
    inner = inner.select("lang", "phrase", "words", "f", first)
    return inner.groupBy("lang", _part(F.col("first"), F.col("words")).alias("phrase")).agg(F.max("f").alias("longer"))


def collocations(docs: DataFrame, *, text: str = "text", lang: str = "lang", least: int = 30, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of two to four words in each language: ``lang, rank,
    phrase, a, l, r, n, score``.

    Letters A-Z count as lower case, and phrases do not reach across punctuation or line
    breaks. ``a`` is how often the phrase occurs, at least ``least`` times. It is cut in two
    where it holds together worst; ``l`` and ``r`` count the two parts, and the score is
    2,000,000 * a / (l + r), rounded down. ``n`` counts all words of the language. Phrases
    that mostly occur inside a longer one, in four of five cases or more, are left out.

    Null texts count as empty, a null language as ``und``. Repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), whole_text(text).alias("text"))
    frequent = staged(frequent_phrases(texts, least), "frequent-phrases")
    candidates = frequent.where("width > 1")
    scored = _weakest_cuts(candidates, frequent).join(_within_longer(candidates), ["lang", "phrase"], "left").where(
        "longer is null or 100 * cast(longer as decimal(20, 0)) < 80 * cast(a as decimal(20, 0))")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = frequent.where("width = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

