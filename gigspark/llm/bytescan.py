"""Vectorised helpers over the UTF-8 bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def packed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets where each begins and ends (null is
    an empty text)."""
    col = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(col.buffers()[1], np.int64)[col.offset:col.offset + len(col) + 1]
    if not len(col) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(col) + 1, np.int64)
    data = np.frombuffer(col.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def blocks(texts: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``max_bytes`` of text each, so that temporary arrays stay small
    whatever the batch holds. One longer text forms a range of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    first, held = 0, 0
    for i, n in enumerate(sizes):
        if i > first and held + n > max_bytes:
            yield first, i
            first, held = i, 0
        held += int(n)
    if len(sizes) > first:
        yield first, len(sizes)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from every position; length is at least 8."""
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), 0, (1,))
    words = mix(words.astype(np.uint64))
    out = words[:count].copy()
    for at in [*range(8, length - 7, 8), *([length - 8] if length % 8 else [])]:
        out *= _MULTIPLIER
        out += words[at:at + count]
    return mix(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    out, span = values, 1
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (a run of bytes above the space), and for each text the index
    of its first word, with the total at the end."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = data > 32
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts] = False  # a word ends where its text ends
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = inside[1:]
    after[cuts - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    # Sum of mixed (byte, place in word) pairs, taken as differences of one running sum.
    place = np.arange(len(data), dtype=np.uint64)
    firsts = np.zeros(len(data), np.uint64)
    firsts[starts[1:]] = (starts[1:] - starts[:-1]).astype(np.uint64)
    if len(starts):
        firsts[starts[0]] = np.uint64(starts[0])
    place -= np.cumsum(firsts)
    values = mix(place * np.uint64(257) + data + np.uint64(1))
    values[~inside] = 0
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    return mix(total[ends] - total[starts]), np.searchsorted(starts, offsets)
