"""Plain versions of the corpus operators over lists of rows, for comparison."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def top_k(rows, k=5, every=50):
    vectors = {}
    for vec_id, values in rows:
        if values is not None and all(x is not None and math.isfinite(x) for x in values):
            vectors[vec_id] = [math.floor(256 * float(x)) for x in values]
    out = set()
    for query in (q for q in vectors if q % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        out |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)}
    return out


def secrets(text):
    text, found = text or "", []
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for order, (kind, pattern, group, least) in enumerate((("assign", assign, 2, 8), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
                                                           ("hex", re.compile("[0-9a-f]+"), 0, 32))):
        found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
    return (*(sum(f[2] == kind for f in found) for kind in ("assign", "access", "hex")), hashlib.sha256(joined.encode()).hexdigest())


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(LOWER))
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints):
    """The smallest id reachable from each id over fingerprints at most 3 bits apart."""
    ids, values = list(prints), np.array(list(prints.values()), np.uint64)
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(ids):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 3):
            x, y = sorted((top(a), top(ids[j])))
            root[y] = x
    return {i: top(i) for i in ids}


def repeats(texts, length=200):
    """Bytes, removed bytes, removed runs and digest of the rest, for each text."""
    data = [(t or "").encode() for t in texts]
    seen = defaultdict(int)
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i:i + length]] += 1
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                    hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()))
    return out


def benchmark_words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().translate(LOWER))


def contamination(texts, items, width=13):
    windows = defaultdict(set)
    for item, text in items:
        words = benchmark_words(text)
        n = min(width, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i:i + n])].add(item)
    sizes, out = {len(w) for w in windows}, []
    for text in texts:
        words, hit, found = benchmark_words(text), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= {str(x) for x in own if x is not None}
        joined = ",".join(sorted(found))
        out.append((len(words), len(hit), len(found), hashlib.sha256(joined.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words)))
    return out


def packed(texts, tokenizer, end_id=2, size=4096):
    """Number and checksum of every document's ids."""
    out = []
    for text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        out.append([np.array(ids, "<u4")[i:i + size].tobytes() for i in range(0, len(ids), size)])
    return [[(i * size, len(p) // 4, zlib.crc32(p)) for i, p in enumerate(doc)] for doc in out]


def whitened(rows, components=8):
    """Deviation and the whitened values, up to their signs, of each usable vector, and each component's share."""
    usable = [(i, [math.floor(1024 * x) + 100_000 for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    n, sums = len(usable), [sum(column) for column in zip(*(v for _, v in usable))]
    deviation = [sum((n * x - s) ** 2 for x, s in zip(v, sums)) for _, v in usable]
    centred = np.array([[(n * x - s) / n for x, s in zip(v, sums)] for _, v in usable])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    found = centred @ vectors[:, :components] / np.sqrt(values[:components])
    return n, {i: (d, np.abs(f)) for (i, _), d, f in zip(usable, deviation, found)}, values[:components] / values.sum()


def phrase_counts(rows):
    """Occurrences of each phrase of one to four words, by language, and those of all words."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().translate(LOWER)):
            words = re.findall(rb"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for width in range(1, 5):
                counts[lang].update(tuple(words[i:i + width]) for i in range(len(words) - width + 1))
    return counts, totals


def collocations(rows, least=30, most=2000):
    (counts, totals), out = phrase_counts(rows), set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in candidates.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inside[part] = max(inside[part], a)
        scored = []
        for p, a in candidates.items():
            if 100 * inside[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, b" ".join(p), f[p[:k]], f[p[k:]]))
        out |= {(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:most], 1)}
    return out


def similar(rows, width=5):
    """Set size and smallest reachable id of each document."""
    sets = {}
    for i, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(LOWER))
        sets[i] = frozenset(tuple(words[j:j + width]) for j in range(max(1, len(words) - width + 1))) if words else frozenset()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(list)
    for i, own in sets.items():
        for other, both in Counter(j for s in own for j in holders[s]).items():
            if 100 * both >= 80 * (len(own) + len(sets[other]) - both):
                a, b = sorted((top(i), top(other)))
                root[b] = a
        for s in own:
            holders[s].append(i)
    return {i: (len(s), top(i)) for i, s in sets.items()}
