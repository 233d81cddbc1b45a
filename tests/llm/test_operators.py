"""Corpus operators against plain versions, on small rows with the odd cases among them."""

from __future__ import annotations

import os
import random
import re
import textwrap
import zlib
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from signalyard.llm import (collocations, decontaminate, jaccard, license_scan, line_templates, packing, secret_scan,
                            simhash, suffix_dedup, token_counts, top_k, toxicity, whitening)
from signalyard.llm.common import staged
from signalyard.streaming.runner import session_settings
from tests.llm import brute

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row long, doc long, n_dropped int"


def _words(seed, n):
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdeéüst", k=source.randint(1, 9))) for _ in range(n))


PASSAGE = _words(1, 60)
TEXTS = [None, "", " ", "\n\n", "one", "One  two \t three\n", _words(2, 300), _words(2, 300), _words(2, 299) + " other", _words(3, 9000),
         f"{_words(4, 40)} {PASSAGE} {_words(5, 40)}", f"{_words(6, 40)} {PASSAGE} {_words(7, 40)}", PASSAGE, "ab" * 400, "x" * 201, "é" * 150,
         "<s> </s> <|endoftext|> ▁ a▁b  c ", "Two  spaces here. \n", "Don't STOP, it's 12:30... ΟΔΟΣ οδος İi K!", "\x01 \x01a b\x01"]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with null and repeated values, and columns named like the operators' own."""
    rows = [(i, t, None if i % 3 else "en", None if i % 5 == 0 else f"s{i % 2}", None, 7, None, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _rows(df):
    return {row[0]: tuple(row)[1:] for row in df.collect()}


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_top_k_equals_brute_force(spark):
    source = random.Random(5)
    rows = [(i, [source.uniform(-1, 1) if source.random() < 0.6 else 0.0 for _ in range(12)]) for i in range(230)]
    rows += [(300, rows[50][1]), (301, rows[50][1]), (302, None), (303, [None] * 12), (350, [float("nan")] * 12), (400, [float("inf")] * 12), (450, [0.0] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", top_k.quantized("embedding").alias("terms"))
    found = top_k.top_k(vectors.where("vec_id % 50 = 0"), vectors.union(vectors.limit(3)), 5)
    plain = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    assert {tuple(r) for r in found.collect()} == brute.top_k(plain)
    assert top_k.top_k(vectors.limit(0), vectors, 5).count() == 0 == top_k.top_k(vectors, vectors.limit(0), 5).count()


def test_token_counts_equal_the_model(docs):
    with open(_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert _rows(token_counts.count_tokens(docs, model)) == {
        i: (len((t or "").encode()), len(whole.encode(t or ""))) for i, t in enumerate(TEXTS)}
    assert token_counts.count_tokens(docs.limit(0), model).count() == 0


def test_secrets_equal_plain_patterns(spark):
    # Made-up credentials.
    live, example = "9f" * 20, "AKIA" + "EXAMPLE7" * 2
    texts = ["", None, f'é😀 token = "{live}" x', f"PASSWORD: short, secret: token: abcdefgh1234 {example}", f"{example} {example}",
             f"key {example}", "api-key=abcdefghijk apikey='abcd/efgh+1=='", "bare Zz9Zz9Zz9Zz9Zz9Zz9Zz9Zz9Zz9 end"]
    docs = spark.createDataFrame([(i, t, f"s{i}", 3) for i, t in enumerate(texts)], "doc_id long, text string, source string, row int")
    rows = {r.doc_id: r for r in secret_scan.scan_secrets(docs).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i])[1:5] == brute.secrets(text), text
    assert rows[7].spans == "owned:5:32" and rows[7].n_live == 1
    assert rows[4].n_copied == 2 and rows[2].n_live >= 1
    assert secret_scan.scan_secrets(docs.limit(0)).count() == 0


def test_recurring_lines_go_and_copies_stay(spark):
    footer = "Visit page {} of our site for more news today"
    texts = [f"{_words(i, 12)}\n{footer.format(i)}\n{_words(100 + i, 12)}" for i in range(8)]
    copied = f"{_words(50, 12)}\n{_words(51, 12)}\n{_words(52, 12)}"
    texts += [copied] * 9 + [None, "", "\n"]
    rows = [(i, t, 1, 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaf int, n_dropped int")
    kept = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert kept[0].text == texts[0] and all(kept[i].text == texts[i] for i in range(8, len(texts)))
    for i in range(1, 8):
        first, _, last = texts[i].split("\n")
        assert kept[i].text == f"{first}\n{last}" and kept[i].n_dropped == 1
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0


def _kept_lines(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text.split("\n") for r in line_templates.drop_recurring_lines(docs).collect()}
    return [found[i] for i in range(len(texts))]


def test_copies_neither_hide_nor_make_recurring_lines(spark):
    footer, passage = "More stories from our readers every week", _words(70, 200).split()
    copied = f"{_words(60, 30)}\n{footer}\n{_words(61, 30)}"
    near = [" ".join(passage[:i * 9] + ["changed"] + passage[i * 9 + 1:]) + "\nA line that only near copies hold" for i in range(9)]
    kept = _kept_lines(spark, [f"{_words(i, 30)}\n{footer}\n{_words(100 + i, 30)}" for i in range(6)] + [copied] * 20 + near)
    assert [footer in lines for lines in kept[:26]] == [True] + [False] * 25
    assert all(len(lines) == 2 for lines in kept[6:])


def test_inner_lines_of_boilerplate_and_long_lines_recur(spark):
    footer = ["Subscribe to our letter for free", "Our offices are closed on public holidays", "All opinions are those of their authors"]
    kept = _kept_lines(spark, ["\n".join([_words(i, 80), *footer]) for i in range(6)]
                       + [f"{_words(20 + i, 90)}\n{PASSAGE}\n{_words(30 + i, 90)}\nA short line in two documents" for i in range(2)])
    assert [len(lines) for lines in kept] == [4, 1, 1, 1, 1, 1, 4, 3]
    assert PASSAGE in kept[6] and PASSAGE not in kept[7]


def test_ordinary_short_lines_stay(spark):
    """Numbers, brackets, code and short sentences that differ in a word are no boilerplate."""
    cities = ["Paris", "Rome", "Oslo", "Bern", "Lima", "Cairo", "Quito"]
    texts = [f"{_words(i, 40)}\n{i}.5\n}}\n  }}\nThe capital is {city}\nThe largest city is {city}\nreturn None\n| {i} | {i + 1} |"
             for i, city in enumerate(cities)]
    assert _kept_lines(spark, texts) == [text.split("\n") for text in texts]


def test_long_lines_may_be_held_to_the_same_number(spark):
    docs = spark.createDataFrame([(i, f"{_words(i, 90)}\n{PASSAGE}") for i in range(3)], "doc_id long, text string")
    dropped = lambda **more: sorted(r.n_dropped for r in line_templates.drop_recurring_lines(docs, **more).collect())
    assert dropped() == [0, 1, 1] and dropped(long_words=1000) == [0, 0, 0]


def test_lines_of_a_long_document_are_cut_in_linear_time(spark):
    import time
    footer = "\n".join(f"Terms of service, part {_words(1000 + i % 50, 6)}" for i in range(100_000))
    docs = spark.createDataFrame([(i, f"{_words(i, 90)}\n{footer}") for i in range(2)] + [(9, "a\nb")], "doc_id long, text string")
    start = time.monotonic()
    kept = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs, places=1).collect()}
    assert kept[9].text == "a\nb" and kept[1].n_dropped == 100_000 and time.monotonic() - start < 60


def test_other_lines_of_a_leaf_do_not_hide_its_templates(spark):
    names = ["Ada", "Ben", "Cleo", "Dan", "Eve", "Finn"]
    lines = [f"This article was written by {name} for our readers" for name in names]
    lines += [f"This article was first published in the {name} times" for name in names] + ["This article was not very good at all today"]
    kept = _kept_lines(spark, [f"{_words(i, 40)}\n{line}" for i, line in enumerate(lines)])
    assert [len(x) for x in kept] == [2, 1, 1, 1, 1, 1] * 2 + [2]


def test_toxicity_on_held_out_rows(spark):
    # Made-up words stand for insults.
    bad = ["grobnik", "zlorp", "fnarg"]
    texts = [(i, f"{_words(i, 40)} {bad[i % 3].upper() if i % 4 == 0 else ''} {_words(-i, 40)}", int(i % 4 == 0)) for i in range(600)]
    rows = spark.createDataFrame(texts + [(900, None, None), (901, "", 0)], "doc_id long, text string, label int")
    model = toxicity.train(rows.select("doc_id", "text"), rows.where("doc_id < 400 or doc_id >= 900").select("doc_id", "label"))
    scores = {r.doc_id: r.score for r in toxicity.score(rows, model).collect()}
    assert len(model.weights) < 2000
    assert all((scores[i] >= 0.3) == bool(label) for i, _, label in texts[400:])
    assert scores[900] == scores[901] < 0.3
    empty = toxicity.train(rows.select("doc_id", "text"), rows.limit(0).select("doc_id", "label"))
    assert {r.score for r in toxicity.score(rows, empty).collect()} == {0.5}


def test_licenses_by_canonical_text(spark):
    changed = "Copyright (c) 2020 Some One\n\n" + license_scan.MIT_GRANT.upper().replace(",", " ;").replace("\n", "  ")
    texts = [changed, license_scan.MIT_GRANT + " and more", "text\nReleased under the MIT Licence!\nmore", None, "", "copyright"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = _rows(license_scan.scan_licenses(docs, license_scan.known_licenses(spark)))
    assert found == {0: ("MIT", ["MIT"]), 1: (None, []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def _licenses(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = _rows(license_scan.scan_licenses(docs, license_scan.known_licenses(spark)))
    return [found[i][0] for i in range(len(texts))]


def test_whole_texts_of_common_licenses(spark):
    files = sorted((Path(license_scan.__file__).parent / "licenses").iterdir())
    texts = {file.stem: file.read_text(encoding="utf-8") for file in files}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} < set(texts)
    # Other line breaks, but for the notices, which are lines of their own.
    wrapped = ["\n\n".join(part if "(c)" in part.lower() else textwrap.fill(part, width) for part in text.split("\n\n"))
               for width in (50, 71, 100) for text in texts.values()]
    assert _licenses(spark, [*texts.values(), *wrapped]) == list(texts) * 4
    bsd = texts["BSD-3-Clause"].replace("the copyright holder nor", "Some Company nor").replace("THE COPYRIGHT HOLDERS AND", "SOME COMPANY AND")
    gpl = texts["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA")
    assert _licenses(spark, ["BSD 3-Clause License\n\nCopyright (c) 2020, Some Company\n\n" + bsd, gpl, texts["Apache-2.0"].split("APPENDIX")[0],
                             bsd + "No commercial use."]) == ["BSD-3-Clause", "GPL-2.0", "Apache-2.0", None]


def test_copyright_notices_are_no_part_of_a_license(spark):
    notices = ["Copyright The Project Authors", "Copyright Jane Doe 2020", "Copyright (c) 2020 Jane Doe\nAll rights reserved.", "© Jane Doe",
               "(c) 2020 Jane Doe", "# Copyright: Élan", "COPYRIGHT 2020 JANE DOE", "Copyright © 2020 Jane Doe. All Rights Reserved."]
    terms = license_scan.MIT_GRANT.replace(" COPYRIGHT", "\nCOPYRIGHT").replace(" copyright", "\ncopyright")
    assert _licenses(spark, [f"{notice}\n\n{terms}" for notice in notices]) == ["MIT"] * len(notices)
    assert _licenses(spark, [terms.replace("COPYRIGHT HOLDERS BE LIABLE", "COPYRIGHT HOLDERS BE GLAD")]) == [None]


def test_near_duplicates_equal_all_pairs(spark, docs):
    prints = {i: brute.fingerprint(t) for i, t in enumerate(TEXTS)}
    groups = brute.components(prints)
    assert _rows(simhash.near_duplicates(docs)) == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_close_fingerprints_are_all_connected(spark):
    source = random.Random(9)
    values = [source.getrandbits(64) for _ in range(60)]
    for _ in range(600):
        value = source.choice(values)
        for bit in source.sample(range(64), source.randint(1, 5)):
            value ^= 1 << bit
        values.append(value)
    signed = [v - 2**64 if v >> 63 else v for v in set(values)]
    links = simhash.close_links(spark.createDataFrame([(v,) for v in signed], "bits long"))
    roots = {r.node: r.root for r in simhash.connected_components(links).collect()}
    groups = brute.components(dict(zip(signed, (v % 2**64 for v in signed))))
    pairs = {(groups[v], roots.get(v, v)) for v in signed}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_packing_is_a_round_trip(docs):
    with open(_file("word_bpe_49k.json"), encoding="utf-8") as file:
        text = file.read()
    expected = brute.packed(TEXTS, tokenizers.Tokenizer.from_str(text), size=1024)
    rows = packing.pack(docs, text, size=1024).collect()
    assert sorted((r.doc_id, r.start, r.length, r.ids_crc32) for r in rows) == sorted((i, *p) for i, ps in enumerate(expected) for p in ps)
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0, *(a + b for a, b in sorted(pieces))]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 1024
    assert packing.pack(docs.limit(0), text).count() == 0


@pytest.mark.parametrize("lengths", [[50], range(30, 71), range(1, 2000, 3)])
def test_short_pieces_fill_their_sequences(lengths):
    counts = {n: 40_000 // len(lengths) for n in lengths}
    ends = packing.length_classes(counts)
    assert set(ends) <= set(lengths) and ends[-1] == lengths[-1] and len(ends) <= packing.CLASSES
    rounded: dict = {}
    for n, count in counts.items():
        end = int(min(e for e in ends if e >= n))
        rounded[end] = rounded.get(end, 0) + count
    plan = packing.sequence_plan(rounded, 4096).tolist()
    following = {tuple(a): b[1] if a[0] == b[0] else rounded[a[0]] for a, b in zip(plan, [*plan[1:], [0, 0, 0, 0]])}
    used = max(row[2] + (following[tuple(row)] - row[1] - 1) // row[3] for row in plan) + 1
    assert sum(n * count for n, count in counts.items()) >= 0.98 * 4096 * used


def test_best_pattern_equals_a_plain_search():
    rng = np.random.default_rng(3)
    for _ in range(50):
        sizes = np.sort(rng.choice(np.arange(1, 40), 5, replace=False))
        worth, best = rng.random(5) * sizes, [0.0]
        for room in range(1, 80):
            best.append(max([best[-1], *(best[room - s] + w for s, w in zip(sizes, worth) if s <= room)]))
        price, pattern = packing.best_pattern(sizes, worth, 79)
        assert price == pytest.approx(best[-1]) and pattern @ sizes <= 79


def test_packed_ids_can_be_read_back(docs):
    with open(_file("word_bpe_49k.json"), encoding="utf-8") as file:
        text = file.read()
    whole = tokenizers.Tokenizer.from_str(text)
    found: dict = {}
    for r in packing.pack(docs, text, size=1024, with_ids=True).orderBy("doc_id", "start").collect():
        found[r.doc_id] = found.get(r.doc_id, b"") + r.token_ids
    assert found == {i: np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for i, t in enumerate(TEXTS)}


def test_packing_moves_ids_once(docs, capsys):
    with open(_file("word_bpe_49k.json"), encoding="utf-8") as file:
        text = file.read()
    packed = packing.pack(docs.union(docs), text, size=1024, with_ids=True)
    packed.explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert sum("token_ids" in columns for columns in moved) == 1
    rows = packed.collect()
    assert all(len(r.token_ids) == 4 * r.length and zlib.crc32(r.token_ids) == r.ids_crc32 for r in rows)
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows) == 2 * packing.pack(docs, text, size=1024).count()


def test_repeated_passages_equal_brute_force(spark, docs):
    assert _rows(suffix_dedup.remove_repeats(docs)) == dict(enumerate(brute.repeats(TEXTS)))
    assert suffix_dedup.remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("items", [
    [("a", PASSAGE), ("b", PASSAGE.upper()), ("b", PASSAGE), (None, _words(2, 20)), ("c", "One two"), ("d", None), ("e", "!!"), ("f", "stop")], []])
def test_contamination_equals_brute_force(spark, docs, items):
    table = spark.createDataFrame(items, "item_id string, text string")
    hits = decontaminate.benchmark_hits(docs, table).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids"), F.sha2(F.array_join("item_ids", ","), 256), decontaminate.contaminated())
    assert _rows(hits) == dict(enumerate(brute.contamination(TEXTS, items)))


def test_eigenvalues_are_counted_and_found(spark):
    source = np.random.default_rng(1)
    for size in (1, 2, 5, 23, 40):
        turn = np.linalg.qr(source.standard_normal((size, size)))[0]
        # Equal, nearly equal and vanishing eigenvalues among them.
        values = np.sort(source.exponential(size=size))[::-1]
        values[2:4], values[5:6], values[10:] = values[1:2], values[4:5] * (1 - 1e-11), 0
        matrix = turn * values @ turn.T
        assert whitening.eigenvalues_above(matrix, values.mean() * 1.01) == (values > values.mean() * 1.01).sum()
        found, vectors = whitening.leading_components(matrix, 8)
        assert np.allclose(found, values[:8]) and np.allclose(vectors.T @ vectors, np.eye(len(found)))
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-10 * values[0]


def test_whitening_equals_a_plain_version(spark):
    source = random.Random(3)
    rows = [(i, [100 * source.gauss(0, 1 + j) + (900 if j == 2 else 0) for j in range(10)]) for i in range(120)]
    rows += [(7, rows[7][1]), (None, rows[8][1]), (200, None), (201, [None] * 10), (202, [float("nan")] * 10), (203, [float("inf")] + [0.0] * 9), (204, [])]
    table = spark.createDataFrame([(i, v, 1.5) for i, v in rows], "vec_id long, embedding array<double>, whitened double").repartition(3)
    n, expected, shares = brute.whitened(rows)
    found = whitening.whiten(table).collect()
    assert len(found) == 8 * n and {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    for r in found:
        deviation, values = expected[r.vec_id]
        assert r.deviation == deviation and abs(r.explained - shares[r.component - 1]) < 1e-9
        assert abs(abs(r.whitened) - values[r.component - 1]) < 1e-6
    for few in (table.limit(0), table.where("vec_id > 199"), table.where("vec_id = 7")):
        assert whitening.whiten(few).count() == 0


@pytest.mark.parametrize("one_in", [1, 4, 1_000_000])
def test_phrases_equal_brute_force(spark, monkeypatch, one_in):
    """Also where the sample proposes nothing, so that every frequent phrase is missed at first."""
    monkeypatch.setattr(collocations, "TOKENS_AT_ONCE", 50)
    source = random.Random(4)
    words = ["Über", "of", "the", "New", "York", "x/y", "\x1c", "'s"]
    texts = ["".join(source.choice(words) + source.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n"]) for _ in range(60)) for _ in range(150)]
    texts = [t + " in new york city it rains" * (i % 3) for i, t in enumerate(texts)]
    rows = [(source.choice(["en", None, "und", ""]), t) for t in texts] + [("en", None), ("de", ""), ("fr", "one"), ("en", " ".join(["aa"] * 99))]
    docs = spark.createDataFrame([(lang, t, 7) for lang, t in rows], "lang string, text string, width int").repartition(3)
    expected = brute.collocations(rows, 9, 40)
    phrases = collocations.frequent_phrases(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")), 9, one_in=one_in)
    counts, totals = brute.phrase_counts(rows)
    frequent = [(lang, len(p), b" ".join(p).decode(), n) for lang, f in counts.items() for p, n in f.items() if n >= 9]
    assert sorted(map(tuple, phrases.collect())) == sorted(frequent + [(lang, 0, "", n) for lang, n in totals.items() if n >= 9])
    assert len(expected) > 100 and {tuple(r) for r in collocations.collocations(docs, least=9, most=40).collect()} == expected
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_sets_meet_alike_in_any_number_of_buckets(spark):
    # Made-up texts in pairs that differ in their last word.
    words = [" ".join(f"w{i}x{j}" for j in range(80)) for i in range(12)]
    texts = spark.createDataFrame([(f"{w} {end}".encode(),) for w in words for end in ("one", "two")], "text binary")

    def met(total):
        groups = {}
        for row in jaccard.meetings(texts, total).collect():
            groups.setdefault(row.key, []).append(row.sid)
        return {key: sorted(sids) for key, sids in groups.items()}

    few = met(0)
    assert len({tuple(sids) for sids in few.values()}) == 12
    assert met(500 * jaccard.ENTRIES_AT_ONCE) == few


def test_texts_that_meet_nothing_are_dropped_before_the_shuffle(spark):
    texts = spark.range(40).select(F.col("id").alias("row"), F.col("id").cast("string").cast("binary").alias("text"))
    texts, chosen = staged(texts, "texts"), staged(spark.createDataFrame([(3, 9), (5, 1)], "row long, n long"), "chosen")
    with session_settings(spark, jaccard.EARLY_FILTER | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        kept = jaccard.texts_of(texts, chosen)
        assert "might_contain" in kept._jdf.queryExecution().optimizedPlan().toString()
        assert sorted(r.row for r in kept.collect()) == [3, 5]


def test_similar_sets_share_a_key_that_one_asks_for():
    source = np.random.default_rng(6)
    for size in [*range(5, 40), 100, 390, 410, 1500]:
        for _ in range(20):
            pool = source.integers(0, 2**64, 3 * size, dtype=np.uint64)
            one = np.sort(pool[:size])
            # As different as similar sets may be, by leaving out, adding and exchanging.
            lost = int(source.integers(0, size // 5 + 1))
            added = max(0, (5 * (size - lost) - 4 * size) // 4)
            other = np.sort(np.concatenate((source.permutation(one)[lost:], pool[size:size + int(source.integers(0, added + 1))])))
            both = len(np.intersect1d(one, other))
            assert 100 * both >= 80 * (len(one) + len(other) - both)
            if both == len(one) == len(other):
                continue
            keys = []
            for hashes in (one, other):
                number, largest = jaccard.band(len(hashes))
                keys.append(np.concatenate((jaccard.signature(hashes, number, largest, True),
                                            jaccard.signature(hashes, number + 1, jaccard.band(largest + 1)[1], False))))
            shared = np.intersect1d(keys[0] >> np.uint64(1), keys[1] >> np.uint64(1))
            asking = np.concatenate(keys)
            assert np.isin(shared, asking[asking % 2 == 1] >> np.uint64(1)).any(), (size, lost, len(other))


@pytest.mark.parametrize("block", [1 << 20, 300])
def test_similar_documents_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
    source = random.Random(12)
    texts = TEXTS + [_words(40, n) for n in (3, 4, 5, 6, 7, 8, 9, 10, 11)]
    for seed, copies, most in ((50, 60, 12), (51, 40, 4), (52, 10, 20)):
        words = _words(seed, 150).split()
        for _ in range(copies):
            changed = list(words)
            for _ in range(source.randint(0, most)):
                changed[source.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed[source.randint(0, 9):]))
    # Many different texts around one passage.
    texts += [f"{_words(100 + i, 20)} {PASSAGE} {_words(200 + i, 20)}" for i in range(30)]
    rows = [(i * 7 % 1000, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame([(i, t, 3, "x") for i, t in rows], "doc_id long, text string, n int, sid string").repartition(5)
    expected = brute.similar(rows)
    assert len({c for _, c in expected.values()}) > 60
    assert _rows(jaccard.similar_documents(table)) == expected
    assert jaccard.similar_documents(table.limit(0)).count() == 0


def test_pipeline_keeps_rows_without_id_and_one_of_repeated_rows(spark, small):
    rows = [(None, _words(1, 80)), (1, _words(2, 80)), (1, _words(2, 80)), (2, _words(2, 80)), (1, _words(3, 80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_contaminated):
        assert sorted(map(str, stage(spark, docs, small).collect())) == sorted(map(str, docs.collect()))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, small).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[1], rows[4]], key=str)


def test_pipeline_leads_from_raw_texts_to_training_ids(spark, small, tmp_path):
    footer = "Read more stories like this one on our pages every day of the week"
    rows = [(i, f"{_words(i, 90)}\n{footer}", "en", "s") for i in range(7)]
    rows += [(20, rows[3][1], "en", "s"), (21, footer, "en", "s"), (22, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    model = tokenizers.Tokenizer.from_file(_file("word_bpe_49k.json"))
    texts, ids = {}, {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        assert r.length == r.doc_tokens == len(r.token_ids) // 4
        ids[r.doc_id] = np.frombuffer(r.token_ids, "<u4").tolist()
        texts[r.doc_id] = model.decode(ids[r.doc_id][:-1])
    footer_ids = model.decode(model.encode(footer, add_special_tokens=False).ids)
    # One footer and one of two copies stay; the document with nothing but the footer goes.
    assert set(texts) == {*range(7), 22} and [i for i, t in texts.items() if footer_ids in t] == [0]
    assert ids[4] == [*model.encode(rows[4][1].split("\n")[0], add_special_tokens=False).ids, 2]
