"""Vectorised word splitting and hashing of whole texts, shared by the text operators."""

from __future__ import annotations

import numpy as np

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def separators(characters: bytes) -> np.ndarray:
    """A table over byte values that is true for bytes belonging to words."""
    table = np.ones(256, bool)
    table[list(characters)] = False
    return table


SPACED_WORDS = separators(WHITE_SPACE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_spans(data: np.ndarray, table: np.ndarray = SPACED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = table[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span that depends on its bytes only, not on its place."""
    global _powers, _inverses
    if len(_powers) < len(data) + 1:
        size = 1 << (len(data) + 1).bit_length()
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE)])
        _inverses = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE_INVERSE)])
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words, by its first word; none if there are fewer words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k : k + count]
    return mix(total)
