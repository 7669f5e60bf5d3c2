"""Words of a text and hashes of word windows, computed on whole byte arrays.

A word is a run of bytes other than space and the controls 9 to 13. Hashes
are 64 bits wide and the same in every process.
"""

from __future__ import annotations

import numpy as np

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Texts are hashed in segments of about this many bytes, cut at white space.
SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = np.ones((2, 1), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result (splitmix64)."""
    x = x + np.uint64(_BASE)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(256, dtype=np.uint64))
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]


def powers(n: int) -> np.ndarray:
    """At least ``n`` powers of the base (row 0) and of its inverse (row 1)."""
    global _powers
    if _powers.shape[1] < n:
        size = max(n, 2 * SEGMENT)
        steps = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], dtype=np.uint64).repeat(size, axis=1)
        steps[:, 0] = 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def words(text: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word; ``lower`` hashes A-Z as a-z."""
    parts, at = [], 0
    while at < len(text):
        end = min(at + SEGMENT, len(text))
        gaps = np.flatnonzero(IS_SPACE[text[at:end]])
        while not len(gaps) and end < len(text):  # one word longer than a segment
            more = min(end + SEGMENT, len(text))
            gaps = np.flatnonzero(IS_SPACE[text[end:more]]) + (end - at)
            end = more
        if end < len(text):
            end = at + int(gaps[-1]) + 1
        parts.append(_segment_words(text[at:end], at, lower))
        at = end
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return parts[0] if len(parts) == 1 else tuple(map(np.concatenate, zip(*parts)))


def _segment_words(text: np.ndarray, at: int, lower: bool):
    solid = np.zeros(len(text) + 2, dtype=np.int8)
    solid[1:-1] = ~IS_SPACE[text]
    edges = np.flatnonzero(np.diff(solid))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = powers(len(text) + 1)
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum((_LOWER_BYTE if lower else _BYTE)[text] * power[:len(text)], out=sums[1:])
    return starts + at, ends + at, mix((sums[ends] - sums[starts]) * inverse[starts])


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for j in range(1, size):
        out *= np.uint64(_BASE)
        out += hashes[j:j + n]
    return mix(out)


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window that starts at ``starts``."""
    steps = np.zeros(n_words + 1, dtype=np.int32)
    steps[starts] += 1
    np.subtract.at(steps, starts + size, 1)
    return np.cumsum(steps[:-1]) > 0
