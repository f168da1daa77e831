"""Word shingles and MinHash signatures of whole texts, vectorised with NumPy inside tasks.

Words are runs of characters other than ASCII white space; A-Z are lower-cased first. A text's shingle set
holds its distinct runs of ``width`` consecutive words, or its whole word sequence when it has fewer words.
Shingles are 64-bit hashes that depend on the words alone, so equal texts agree on every machine.
"""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
_CACHE_WORDS = 200_000


class WordHashes(dict):
    """64-bit hash per word, remembered for the most recent words of a task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHE_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def _mix(h: np.ndarray) -> np.ndarray:
    """Finish a 64-bit hash so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def shingle_set(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct shingle hashes of one text; empty for a null text or one without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    n = len(words)
    if not n:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, n)
    parts = min(n, width)
    total = np.full(n - parts + 1, parts, np.uint64)
    for i in range(parts):
        total = _mix(total * _ODD[i % 3] + h[i : n - parts + 1 + i])
    return np.unique(total)


def permutations(k: int) -> tuple[np.ndarray, np.ndarray]:
    """The multipliers and offsets of ``k`` hash functions, the same in every process."""
    rng = np.random.default_rng(20240229)
    return rng.integers(1, 2**63, k, dtype=np.uint64) * np.uint64(2) + np.uint64(1), rng.integers(0, 2**63, k, dtype=np.uint64)


def signature(shingles: np.ndarray, multipliers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash signature: per hash function, the smallest 64-bit value over the set."""
    best = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for lo in range(0, len(shingles), 512):
        block = shingles[lo : lo + 512, None] * multipliers + offsets
        best = np.minimum(best, block.min(axis=0))
    return best.view(np.int64)
