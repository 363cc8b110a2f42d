"""Split whole columns of text into words and hash them, without a loop over words.

Texts arrive as Arrow string columns.  Their bytes are classified with a table
of 256 flags, words become an Arrow column over the kept bytes, and all
words of a batch are hashed together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 8_000_000
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
# Words of more bytes than this are hashed one by one.
_LONG_WORD = 64
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def _flags(*ranges: tuple[int, int]) -> np.ndarray:
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low : high + 1] = True
    return flags


# Everything but the space, and tab to carriage return.
NON_SPACE = ~_flags((0x20, 0x20), (0x09, 0x0D))
# Digits, ASCII letters and every character beyond ASCII.
ALPHANUMERIC = _flags((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, so memory follows bytes and not rows.

    A text longer than that gets a batch of its own.
    """
    for batch in batches:
        ends = text_buffers(batch.column(column))[1].astype(np.int64)
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(ends, ends[first] + most, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its texts in them; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if texts.type != pa.string():
        texts = texts.cast(pa.string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    held = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of several texts: ``first[i]:first[i + 1]`` are those of text i."""

    text: pa.Array
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def beginnings(self) -> np.ndarray:
        """The first eight bytes of each word as one number; what follows a shorter word is in it, too."""
        data, offsets = text_buffers(self.text)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        return np.ndarray(len(data) + 1, np.dtype("<u8"), padded, strides=(1,))[offsets[:-1]]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken over eight bytes at a time."""
        data, offsets = text_buffers(self.text)
        sizes = np.diff(offsets)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(data) + 1, np.dtype("<u8"), padded, strides=(1,))
        hashed = sizes.astype(np.uint64)
        for at in range(0, _LONG_WORD, 8):
            more = np.flatnonzero(sizes > at) if at else slice(None)
            if at and not len(more):
                break
            held = eights[offsets[:-1][more] + at] & _FIRST_BYTES[np.minimum(sizes[more] - at, 8)]
            hashed[more] = mix((hashed[more] ^ held) + np.uint64(_MULTIPLIER))
        for i in np.flatnonzero(sizes > _LONG_WORD):
            hashed[i] = xxhash.xxh3_64_intdigest(data[offsets[i] : offsets[i + 1]])
        return hashed


def split_words(texts: pa.Array, kept: np.ndarray = NON_SPACE, lower: bool = False) -> Words:
    """Words are the longest runs of bytes flagged in ``kept``; ``lower`` also lower-cases A-Z."""
    data, offsets = text_buffers(texts)
    inside = kept[data]
    if not inside.any():
        return Words(pa.array([], pa.string()), np.zeros(len(offsets), np.int64))
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    starts[filled] = inside[filled]
    filled = offsets[1:][np.diff(offsets) > 0] - 1
    ends[filled] = inside[filled]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    bounds = np.zeros(len(begin) + 1, np.int32)
    np.cumsum(end - begin, out=bounds[1:])
    held = data[inside]
    if lower:
        held = LOWER[held]
    text = pa.Array.from_buffers(pa.string(), len(begin), [None, pa.py_buffer(bounds), pa.py_buffer(held)])
    return Words(text, np.searchsorted(begin, offsets).astype(np.int64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(values: np.ndarray, size: int, multiplier: int = _MULTIPLIER) -> np.ndarray:
    """Hash of the ``size`` values from each position on; empty if there are fewer.

    The hash is a polynomial in ``multiplier``, so that of a window follows
    from those of its halves.
    """
    if len(values) < size:
        return np.zeros(0, np.uint64)
    if size == 1:
        return values.astype(np.uint64)
    half = size // 2
    part = window_hashes(values, half, multiplier)
    count = len(values) - 2 * half + 1
    whole = part[:count] * np.uint64(pow(multiplier, half, 1 << 64)) + part[half : half + count]
    if size % 2:
        whole = whole[: count - 1] * np.uint64(multiplier) + values[size - 1 :].astype(np.uint64)
    return whole


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Join the runs ``values[start : start + length]`` in the given order."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - ends + lengths, lengths)]


def segment_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i] : first[i + 1]]`` for each i; 0 for an empty range."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]
