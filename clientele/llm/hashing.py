"""Words and word shingles of Arrow text columns as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 8 << 20
_SPAN = 1 << 20
_RATIO = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` and the offset at which each text begins; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded text size; a longer text comes alone."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
        first, held = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > CHUNK_BYTES:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += size
        if first < len(sizes):
            yield batch.slice(first)


def _grow(length: int) -> None:
    global _powers, _inverses
    if len(_powers) < length:
        inverse = pow(_RATIO, -1, 1 << 64)
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(length, _RATIO, np.uint64)], dtype=np.uint64)
        _inverses = np.cumprod(np.r_[np.uint64(1), np.full(length, inverse, np.uint64)], dtype=np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every word: its hash, its text's row, and its first and end byte.

    Words are runs of bytes other than ASCII white space and never cross texts.
    """
    space = _SPACES[data]
    edge = offsets[offsets < len(data)]
    before = np.r_[True, space[:-1]] if len(data) else space
    before[edge] = True
    after = np.r_[space[1:], True] if len(data) else space
    after[edge[edge > 0] - 1] = True
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + _SPAN, "right")))
        part = data[base:ends[last - 1]]
        _grow(len(part) + 1)
        sums = np.r_[np.uint64(0), np.cumsum(_CODES[_LOWER[part] if lower else part] * _powers[:len(part)], dtype=np.uint64)]
        s, e = starts[first:last] - base, ends[first:last] - base
        hashes[first:last] = mix((sums[e] - sums[s]) * _inverses[s])
        first = last
    return hashes, np.searchsorted(offsets, starts, "right") - 1, starts, ends


def shingles(hashes: np.ndarray, width: int = 5) -> np.ndarray:
    """Hashes of every ``width`` consecutive words; all words as one when there are fewer, none without words."""
    if len(hashes) == 0:
        return hashes
    width = min(width, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        total = (total ^ hashes[i:len(hashes) - width + 1 + i]) * np.uint64(_RATIO)
        total ^= total >> np.uint64(29)
    return mix(total)
