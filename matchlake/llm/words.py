"""Word hashes of many texts at once, computed over their UTF-8 bytes with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Words never reach from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(_SPACES)] = False
_SAME = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER = _SAME.copy()
_LOWER[ord("A") : ord("Z") + 1] += np.uint64(32)

_BASE = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1 << 19  # bytes of text hashed at once, so that the work arrays stay small


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a few texts: text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int  # position of the first of these texts in the batch
    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray  # the texts' bytes
    starts: np.ndarray  # where each word starts in ``data``
    ends: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts (NULL: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def split_words(texts: pa.Array, lower: bool) -> Iterator[Words]:
    """Hash the words of ``texts``, a few texts at a time; ``lower`` folds A-Z to a-z."""
    data, offsets = utf8(texts)
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = max(first + 1, min(last, len(offsets) - 1))
        yield _hashed(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], lower)
        first = last


def _hashed(first: int, data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    inside = _IS_WORD[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    after = before[1:].copy()
    before = before[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[:-1] = inside[1:]
    after[-1:] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    if len(starts):
        lengths = ends - starts
        powers = np.full(int(lengths.max()), _BASE)
        powers = np.multiply.accumulate(powers)
        # The place of each byte in its word picks the power it is multiplied by.
        place = np.ones(int(lengths.sum()), dtype=np.int64)
        place[0] = 0
        at = np.cumsum(lengths)[:-1]
        place[at] = 1 - lengths[:-1]
        values = (_LOWER if lower else _SAME)[data[inside]] * powers[np.cumsum(place)]
        hashes = mix(np.add.reduceat(values, np.concatenate(([0], at))))
    else:
        hashes = np.zeros(0, dtype=np.uint64)
    return Words(first, hashes, np.searchsorted(starts, offsets), data, starts, ends)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive hashes (none if there are fewer)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return hashes[:0]
    out = np.full(n, np.uint64(length))
    for i in range(length):
        out = out * _BASE + hashes[i : i + n]
        out ^= out >> np.uint64(29)
    return mix(out)
