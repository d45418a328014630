"""Words of a text as hashes and byte positions, for operators that compare word runs."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> tuple[bytes, list[bytes]]:
    """The UTF-8 text with A-Z in lower case, and its words between ASCII white space."""
    data = (text or "").encode("utf-8", "replace").lower()
    return data, data.split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A stable 64-bit hash of each word."""
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def word_starts(data: bytes) -> np.ndarray:
    """Byte position at which each word of ``data`` starts."""
    raw = np.frombuffer(data, np.uint8)
    letter = (raw != 32) & ((raw < 9) | (raw > 13))
    before = np.concatenate([[False], letter[:-1]]) if len(raw) else letter
    return np.flatnonzero(letter & ~before)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit values, so that every bit depends on all bits of the input."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * MIX
    return values ^ (values >> np.uint64(32))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words; of all words if there are fewer."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * MIX + hashes[i:i + count]
    return mixed(total)
