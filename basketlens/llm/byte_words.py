"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in groups of about so many bytes; a longer text is a group of its own.
CHUNK_BYTES = 1 << 20

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finalizer of SplitMix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_CODE = mix(np.arange(1, 257, dtype=_U))
_FOLDED = _CODE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _CODE[ord("a") : ord("z") + 1]


class Chunk(NamedTuple):
    first: int  # row of the first text
    bounds: np.ndarray  # where each text starts in data, and the end
    data: np.ndarray  # bytes


class Words(NamedTuple):
    text: np.ndarray  # index of the text within the chunk
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray  # 64-bit hash


def chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[Chunk]:
    """Split a column of texts by size; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        yield Chunk(at, offsets[at : to + 1] - offsets[at], data[offsets[at] : offsets[to]])
        at = to


def stretches(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Where stretches of at most ``size`` bytes start and end; a longer text is one of its own."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + size, "right")))
        yield at, to
        at = to


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base and its inverse raised to 0 ... n."""
    if n <= CHUNK_BYTES + 8:
        if not _powers:
            _powers[0] = _raised(CHUNK_BYTES + 8)
        return _powers[0]
    return _raised(n)


def _raised(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        x = np.full(n + 1, base, _U)
        x[0] = 1
        out.append(np.multiply.accumulate(x))
    return out[0], out[1]


def prefix(chunk: Chunk, fold: bool) -> np.ndarray:
    """Running polynomial hash of the bytes; ``fold`` takes A-Z as a-z."""
    total = np.zeros(len(chunk.data) + 1, _U)
    np.cumsum((_FOLDED if fold else _CODE)[chunk.data] * powers(len(chunk.data))[0][: len(chunk.data)], out=total[1:])
    return total


def spans(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, start and end of every word."""
    inside = np.zeros(len(chunk.data) + 2, bool)
    inside[1:-1] = ~SPACE[chunk.data]
    edge = np.zeros(len(chunk.data) + 1, bool)
    edge[chunk.bounds] = True
    start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return np.searchsorted(chunk.bounds, start, "right") - 1, start, end


def words(chunk: Chunk, fold: bool = False) -> Words:
    text, start, end = spans(chunk)
    total = prefix(chunk, fold)
    return Words(text, start, end, mix((total[end] - total[start]) * powers(len(chunk.data))[1][start]))
