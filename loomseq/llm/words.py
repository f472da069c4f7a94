"""Hashes of words and word sequences, many at a time."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

WHITE = re.compile(rb"[\x20\x09-\x0d]")
#: Bytes that are hashed at a time; a longer word makes its slice longer.
SLICE = 1 << 20

U = np.uint64
_random = np.random.default_rng(20240229)
#: A number for each byte; A-Z count as a-z, white space as nothing.
BYTE = _random.integers(1, 1 << 63, 256, np.uint64)
BYTE[65:91] = BYTE[97:123]
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
BYTE[SPACE] = 0
BASE, NEXT_WORD = U(0x9E3779B97F4A7C15), U(0xD1B54A32D192ED03)


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with all bits depending on each other."""
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    return h ^ (h >> U(32))


@lru_cache(4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    up, down = np.full(n, BASE), np.full(n, U(pow(int(BASE), -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word, cut at ASCII white space, with A-Z lower-cased."""
    found, start = [], 0
    while start < len(text):
        cut = WHITE.search(text, start + SLICE) if len(text) > start + SLICE else None
        end = cut.start() if cut else len(text)
        data = np.frombuffer(text, np.uint8, end - start, start)
        up, down = _powers(1 << max(12, len(data).bit_length()))
        sums = np.zeros(len(data) + 1, U)
        np.cumsum(BYTE[data] * up[:len(data)], out=sums[1:])
        edge = np.flatnonzero(np.diff(SPACE[data], prepend=True, append=True))
        found.append(mixed((sums[edge[1::2]] - sums[edge[::2]]) * down[edge[::2]]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, U)


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """The ascending distinct hashes of all sequences of ``words`` words; a shorter text is one sequence."""
    h = word_hashes(text.encode()) if text else np.zeros(0, U)
    if not len(h):
        return h
    n = min(words, len(h))
    total = np.zeros(len(h) - n + 1, U)
    for k in range(n):
        total = total * NEXT_WORD + h[k:len(h) - n + 1 + k]
    return np.unique(mixed(total))
