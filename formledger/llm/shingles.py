"""Sets of hashed word shingles, computed for many texts at once inside Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 4_000_000

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]  # A-Z count as a-z
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of MurmurHash3)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(max(count, 1), ODD), dtype=np.uint64)


def _word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word ``raw[start:end]``, in stretches of bounded size."""
    sizes, out = ends - starts, np.empty(len(starts), dtype=np.uint64)
    done = np.cumsum(sizes)
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(done, (done[lo - 1] if lo else 0) + CHUNK_BYTES, "right")))
        size = sizes[lo:hi]
        first = np.cumsum(size) - size
        place = np.arange(int(size.sum())) - np.repeat(first, size)
        letters = _BYTE[raw[place + np.repeat(starts[lo:hi], size)]]
        out[lo:hi] = mixed(np.add.reduceat(letters * powers(int(size.max()))[place], first) + size.astype(np.uint64))
        lo = hi
    return out


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of ``words`` words of each UTF-8 text.

    Words are runs of anything but ASCII white space, and A-Z count as a-z.  A text with fewer
    words is one shingle, a text without any has none.
    """
    raw = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    blank = _BLANK[raw]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    hashes = _word_hashes(raw, starts, ends) if len(starts) else np.empty(0, dtype=np.uint64)
    weights = powers(words)
    if len(hashes) >= words:
        shingles = np.zeros(len(hashes) - words + 1, dtype=np.uint64)
        for k in range(words):
            shingles += hashes[k:len(hashes) - words + 1 + k] * weights[k]
        shingles = mixed(shingles)
    last = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]) + 1)
    lo = 0
    for hi in last.tolist():
        if hi - lo >= words:
            yield np.unique(shingles[lo:hi - words + 1])
        elif hi > lo:
            yield mixed(np.array([(hashes[lo:hi] * weights[:hi - lo]).sum() + np.uint64(hi - lo)], dtype=np.uint64))
        else:
            yield np.empty(0, dtype=np.uint64)
        lo = hi


def text_chunks(ids: list, texts: list[str | None], most: int = CHUNK_BYTES) -> Iterator[tuple[list, list[bytes]]]:
    """The rows in chunks of a bounded number of bytes, or of one text."""
    some, raw, size = [], [], 0
    for row, text in zip(ids, texts, strict=True):
        some.append(row)
        raw.append((text or "").encode())
        size += len(raw[-1])
        if size >= most:
            yield some, raw
            some, raw, size = [], [], 0
    if some:
        yield some, raw
