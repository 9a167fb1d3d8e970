"""Vectorised word and shingle hashing of text batches with numpy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A word's hash is a sum
of random byte weights times powers of an odd base, taken from one running sum over a whole block
of texts and then scrambled, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_BYTES = 1 << 19
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Byte classes: 0 white space, 1 letters (and every byte of a non-ASCII character), 2 digits, 3 other signs.
_CLASS = np.array([0 if _SPACE[c] else 2 if 48 <= c <= 57 else 1 if c >= 128 or chr(c).isalpha() else 3
                   for c in range(256)], np.uint8)
_WEIGHT = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}


def scramble(h: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser; spreads every input bit over the result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < size:
        size = max(size, 2 * BLOCK_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def blocks(texts: Sequence[bytes | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges of ``texts`` of about ``limit`` bytes; a longer text forms a range of its own."""
    start = size = 0
    for i, t in enumerate(texts):
        n = len(t) if t else 0
        if size and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n + 1
    if start < len(texts):
        yield start, len(texts)


def _span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _power_tables(len(raw) + 1)
    running = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_WEIGHT[raw] * up[: len(raw)], out=running[1:])
    return scramble((running[ends] - running[starts]) * down[starts])


def word_hashes(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words of the texts in order, offsets: text i has words offsets[i]:offsets[i+1])."""
    joined = b" ".join(t or b"" for t in texts).translate(_LOWER)
    sizes = np.fromiter((len(t) if t else 0 for t in texts), np.int64, len(texts))
    ends_at = np.cumsum(sizes + 1)
    raw = np.frombuffer(joined, np.uint8)
    gap = np.ones(len(raw) + 2, bool)
    gap[1:-1] = _SPACE[raw]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    return _span_hashes(raw, starts, ends), np.concatenate(([0], np.searchsorted(starts, ends_at)))


def token_hashes(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """As ``word_hashes``, but case counts and letters, digits and other signs form separate tokens."""
    raw = np.frombuffer(b" ".join(t or b"" for t in texts), np.uint8)
    sizes = np.fromiter((len(t) if t else 0 for t in texts), np.int64, len(texts))
    kind = np.zeros(len(raw) + 2, np.uint8)
    kind[1:-1] = _CLASS[raw]
    edges = np.flatnonzero(kind[1:] != kind[:-1])
    inside = kind[edges + 1] > 0
    starts, ends = edges[inside], edges[np.flatnonzero(inside) + 1]
    return _span_hashes(raw, starts, ends), np.concatenate(([0], np.searchsorted(starts, np.cumsum(sizes + 1))))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` successive words (empty if there are fewer)."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        out = out * _STEP + hashes[i : i + len(out)]
    return scramble(out)


def shingle_sets(texts: Sequence[bytes | None], n: int) -> Iterator[np.ndarray]:
    """Per text, its sorted distinct ``n``-word shingles; a shorter text is one shingle, no words none."""
    for a, b in blocks(texts):
        hashes, at = word_hashes(texts[a:b])
        rows = grams(hashes, n)
        for i in range(b - a):
            words = int(at[i + 1] - at[i])
            if words >= n:
                found = np.sort(rows[at[i] : at[i + 1] - n + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                yield grams(hashes[at[i] : at[i + 1]], words) if words else np.empty(0, np.uint64)
