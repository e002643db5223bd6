"""Word spans and hashes of whole Arrow columns of texts, as numpy arrays over their UTF-8 bytes.

A hash is a polynomial in the span's bytes modulo 2**64 over random byte
values, so equal spans have equal hashes on every machine, and different ones
collide with a chance near 2**-64.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_random = np.random.default_rng(20_240_501)
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
WORD_STEP = np.uint64(0xD6E8FEB86659FD93)

#: Bytes that separate words: ASCII white space.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Lower-cases A-Z and turns all other ASCII that is neither letter nor digit into a space.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


@functools.lru_cache(2)
def _powers(base: int, size: int) -> np.ndarray:
    """base**0 ... base**(size - 1) modulo 2**64."""
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class TextBytes:
    """The bytes of a column of texts in a row; text ``i`` is ``data[begins[i]:begins[i + 1]]``. Nulls are empty."""

    def __init__(self, texts: pa.Array) -> None:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if not len(offsets):
            offsets = np.zeros(1, np.int64)
        data = texts.buffers()[2]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.begins = offsets - offsets[0]

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum over each text of one value per byte."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(sums[self.begins])

    def spans(self, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of each maximal run without separator bytes; runs end with their text."""
        inside = ~separator
        begin, end = inside.copy(), inside.copy()
        begin[1:] &= separator[:-1]
        end[:-1] &= separator[1:]
        edges = self.begins[(self.begins > 0) & (self.begins < len(inside))]
        begin[edges] = inside[edges]
        end[edges - 1] = inside[edges - 1]
        return np.flatnonzero(begin), np.flatnonzero(end) + 1

    def hashes(self, begin: np.ndarray, end: np.ndarray, data: np.ndarray | None = None) -> np.ndarray:
        """A hash of the bytes of each span."""
        data = self.data if data is None else data
        size = 1 << max(20, len(data).bit_length())
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * _powers(BASE, size)[: len(data)], out=sums[1:])
        return mixed((sums[end] - sums[begin]) * _powers(BASE_INVERSE, size)[begin])

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.begins, positions, side="right") - 1


def windows(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin of each run of ``size`` words of one text, and the run's hash."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * WORD_STEP + hashes[i : i + count]
    begin = np.flatnonzero(owner[:count] == owner[size - 1 : size - 1 + count]) if count else np.zeros(0, np.int64)
    return begin, mixed(total[begin])
