"""Word hashes of whole texts in a few array passes.

Letters A-Z count as lower case; digits, letters and all bytes from 0x80 on make words,
everything else parts them. A word's hash depends on its bytes alone, so hashes of word
runs are made from those of their words.
"""

from __future__ import annotations

import numpy as np

KEPT = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
             for b in range(256))
_SOURCE = np.random.default_rng(20_240_229)
BYTE_VALUES = _SOURCE.integers(0, 2**64, 256, dtype=np.uint64)
STEP, MIX, RUN = (int(x) | 1 for x in _SOURCE.integers(2**62, 2**64, 3, dtype=np.uint64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _step_powers(n: int) -> list[np.ndarray]:
    """Powers of STEP and of its inverse, up to n of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((STEP, pow(STEP, -1, 2**64))):
            factors = np.full(max(n, 1 << 16), base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """The same hashes with every bit depending on all of a value."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(MIX)
    return values ^ (values >> np.uint64(29))


def normal_bytes(text: bytes) -> bytes:
    """The text with its words in lower case, parted by spaces."""
    return text.translate(KEPT)


def stem_hashes(text: bytes, stems: tuple[int | None, ...]) -> list[np.ndarray]:
    """For each of ``stems``, the hashes of the words' first so many bytes, in order;
    None stands for the whole words. The text must be normalised."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate(([False], data != 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return [np.zeros(0, np.uint64) for _ in stems]
    forward, back = _step_powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * forward[:len(data)], out=sums[1:])
    first, turn = sums[starts], back[starts]
    return [mixed((sums[np.minimum(ends, starts + stem) if stem else ends] - first) * turn)
            for stem in stems]


def word_hashes(text: bytes) -> np.ndarray:
    """The hash of each word of an already normalised text, in order."""
    return stem_hashes(text, (None,))[0]


def run_hashes(words: np.ndarray, width: int, gap: int = 0) -> np.ndarray:
    """The hash of every run of ``width`` words, each ``gap`` words after the last."""
    n = len(words) - (width - 1) * (gap + 1)
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, width + 8 * gap, np.uint64)
    for i in range(width):
        total = total * np.uint64(RUN) + words[i * (gap + 1):i * (gap + 1) + n]
    return mixed(total)
