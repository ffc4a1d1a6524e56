"""Vectorised word, shingle and set hashes of one text, for use inside tasks.

Words are runs of anything but ASCII white space (space, tab to carriage
return). All functions take UTF-8 bytes, so no text is decoded.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np

SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: A long text is hashed in parts of about this many bytes, cut at white space.
PART = 1 << 20

_random = np.random.default_rng(20240229)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[~_IS_WORD] = 0
_PLACES = 4096
_POWER = np.ones(_PLACES, dtype=np.uint64)
np.multiply.accumulate(np.full(_PLACES - 1, 0x9E3779B97F4A7C15, dtype=np.uint64), out=_POWER[1:])
_STEP = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _part_hashes(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, dtype=np.uint8)
    inside = _IS_WORD[codes]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    codes = codes[starts[0] :]
    starts -= starts[0]
    lengths = np.diff(starts, append=len(codes))
    place = np.arange(len(codes)) - np.repeat(starts, lengths)
    weight = _POWER[place % _PLACES]
    if len(data) > _PLACES and lengths.max() > _PLACES:
        weight = weight * (2 * (place // _PLACES) + 1).astype(np.uint64)
    return mix(np.add.reduceat(_BYTE[codes] * weight, starts))


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash for each word, in order."""
    if len(data) <= PART:
        return _part_hashes(data)
    parts, at = [], 0
    while at < len(data):
        cut = SPACE.search(data, min(at + PART, len(data)))
        end = cut.start() if cut else len(data)
        parts.append(_part_hashes(data[at:end]))
        at = end + 1
    return np.concatenate(parts)


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words; one for the whole sequence if
    it is shorter, none if it is empty."""
    width = min(width, len(words))
    if not width:
        return words
    last = len(words) - width + 1
    total = words[:last] * _STEP[0]
    for k in range(1, width):
        total = total + words[k : last + k] * _STEP[k]
    return mix(total + np.uint64(width))


def shingles(data: bytes | None, width: int = 5) -> np.ndarray:
    """The sorted set of word runs of a text, letters A-Z in lower case."""
    return np.unique(windows(word_hashes((data or b"").lower()), width))


def digest(hashes: np.ndarray) -> bytes:
    """16 bytes that stand for a whole array."""
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()
