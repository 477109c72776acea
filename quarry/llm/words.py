"""Words of a text as bytes, and numeric fingerprints of runs of words, computed on whole arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Words are runs of digits, letters a to z and everything outside ASCII; other bytes of UTF-8 text part them.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

_BASE = 0x9E3779B97F4A7C15


def words_of(text: str | None) -> bytes:
    """The words of a text in UTF-8, A-Z in lower case, each with one space before it, and a space at the end."""
    words = b" ".join((text or "").encode().translate(_FOLD).split())
    return b" %b " % words if words else b" "


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=3)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    return tuple(np.append(np.uint64(1), np.full((1 << bits) - 1, b, np.uint64)).cumprod()
                 for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def shingles(text: str | None, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints of all runs of ``width`` words, and their weights.

    The weight is 1 for a run that occurs once, and 1 more for each doubling.  Where there are fewer words, they
    make one run together; a text without words has none.
    """
    data = np.frombuffer(words_of((text or "").lower()), np.uint8)
    edges = np.flatnonzero(data == 32)
    if len(edges) < 2:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    up, down = powers(max(16, len(data).bit_length()))
    sums = np.append(np.uint64(0), (data * up[:len(data)]).cumsum())
    width = min(width, len(edges) - 1)
    first, last = edges[:-width], edges[width:]
    runs, counts = np.unique(mix((sums[last] - sums[first]) * down[first]), return_counts=True)
    return runs, np.frexp(counts)[1].astype(np.int64)


def parts_of(runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sorted fingerprints, as many for each run as its weight: what two texts share of them is the smaller weight."""
    if not len(runs) or weights.max() == 1:
        return runs
    nth = np.arange(weights.sum()) - np.repeat(weights.cumsum() - weights, weights)
    of = np.repeat(runs, weights)
    return np.sort(np.where(nth == 0, of, mix(of + nth.astype(np.uint64) * np.uint64(_BASE))))
