"""Vectorised word and shingle hashes, MinHash signatures and bitmaps of many texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def powers(base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers modulo 2**64; tables are kept in sizes that double."""
    return _powers(int(base), 1 << max(16, (count - 1).bit_length()))[:count]


@dataclass(frozen=True)
class Words:
    """Where the words of many texts lie in their joined UTF-8 bytes."""

    data: np.ndarray
    sums: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """Hash byte ranges, the words themselves by default."""
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        values = self.sums[ends] - self.sums[starts]
        return mix(values * powers(_BASE_INVERSE, len(self.data))[starts])


def find_words(texts: list[str | None], breaks: np.ndarray = _SPACES) -> Words:
    """Find each text's words, A-Z lower-cased; ``breaks`` tells for each byte if it parts words.

    ``offsets`` holds for each text where its words start, with the end as last entry. A
    null text has no words. A space stands before the first text and after each one.
    """
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    lengths = np.array([len(text) + 1 for text in encoded], dtype=np.int64)
    data = _LOWER[np.frombuffer(b" " + b" ".join(encoded) + b" ", dtype=np.uint8)]
    inside = ~breaks[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)), out=sums[1:])
    text_ends = np.cumsum(lengths)
    offsets = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    return Words(data, sums, starts, ends, offsets, text_ends - lengths + 1)


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)), out=sums[1:])
    values = sums[size:] - sums[:-size]
    return mix(values * powers(_BASE_INVERSE, len(data) + 1)[: len(values)])


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words parted by ASCII white space, and where each text's start."""
    words = find_words(texts)
    return words.hashes(), words.offsets


def sequence_hashes(
    items: np.ndarray, offsets: np.ndarray, length: int, whole_if_shorter: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``length`` items inside each text.

    A text with fewer items gives one hash of them all, or none without
    ``whole_if_shorter``; one without items gives none.
    """
    counts = np.diff(offsets)
    padded = np.concatenate([items, np.zeros(length, dtype=np.uint64)])
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(items)) - np.repeat(offsets[:-1], counts)
    left = counts[owner] - place
    keep = left >= length
    if whole_if_shorter:
        keep |= place == 0
    at = np.flatnonzero(keep)
    total = np.zeros(len(at), dtype=np.uint64)
    for step, factor in enumerate(mix(np.arange(1, length + 1, dtype=np.uint64) * _BASE) | np.uint64(1)):
        total += np.where(left[at] > step, padded[at + step], np.uint64(0)) * factor
    kept = np.bincount(owner[at], minlength=len(counts))
    return mix(total), np.concatenate([[0], np.cumsum(kept)])


def distinct_sets(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct hashes, sorted."""
    return [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def reduce_runs(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty) -> np.ndarray:
    """Reduce the values of each text; ``empty`` where a text has none."""
    result = np.full(len(offsets) - 1, empty, dtype=values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        result[filled] = ufunc.reduceat(values, offsets[:-1][filled])
    return result


def minhash_bands(hashes: np.ndarray, offsets: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per text and band, made of ``rows`` independent minima each."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64) * _BASE).astype(np.uint32)
    keys = np.zeros((len(offsets) - 1, bands), dtype=np.uint64)
    for band in range(bands):
        for row in range(band * rows, (band + 1) * rows):
            order = (short ^ seeds[2 * row]) * (seeds[2 * row + 1] | np.uint32(1))
            order ^= order >> np.uint32(15)
            order *= np.uint32(0x2C1B3C6D)
            least = reduce_runs(np.minimum, order, offsets, np.uint32(0xFFFFFFFF))
            keys[:, band] = mix(keys[:, band] * _BASE + least + np.uint64(band + 1))
    return keys


def bitmaps(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """One row of ``bits`` bits per set, packed into 64-bit words; each hash sets one bit."""
    grid = np.zeros((len(sets), bits), dtype=np.uint8)
    for row, own in enumerate(sets):
        grid[row, (own % np.uint64(bits)).astype(np.int64)] = 1
    return np.packbits(grid, axis=1).view(np.uint64)
