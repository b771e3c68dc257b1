"""Words and word shingles of whole texts, as numpy arrays of 64-bit hashes.

Words are the runs between ASCII white space (0x20 and 0x09 to 0x0D) after
lower-casing A to Z.  A text of at least ``size`` words has one shingle per
run of ``size`` words; a shorter one has its whole word sequence as its only
shingle; one without words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def words(text: str | None) -> list[bytes]:
    """``bytes.lower`` and ``bytes.split`` touch ASCII letters and ASCII white space only."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def shingle_hashes(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all shingles in text order, repeats included."""
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(size, len(found))
    out = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        out = out * _STEP + hashes[i : len(hashes) - width + 1 + i]
        out ^= out >> np.uint64(29)
    out *= _MIX
    return out ^ (out >> np.uint64(32))


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingle hashes in ascending order."""
    return np.unique(shingle_hashes(text, size))
