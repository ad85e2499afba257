"""Whole texts of an Arrow batch as flat byte arrays, for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"

# Bytes of text worked on at once. A longer document still forms one block, alone.
BLOCK_BYTES = 1 << 19

# Masks that keep the first 0 to 8 bytes of a little-endian number.
KEEP_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def is_space_table() -> np.ndarray:
    """Boolean table over byte values: is this byte a word separator?"""
    table = np.zeros(256, dtype=bool)
    table[list(SPACES)] = True
    return table


def byte_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string (or binary) column into blocks of whole documents.

    Yields ``(first, stop, data, offsets)``: the rows ``first`` to ``stop`` of the column,
    their bytes end to end, and where each row starts and ends in them. A null counts as
    an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not pa.types.is_large_binary(texts.type):
        texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size \
        else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        stop = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        stop = min(max(stop, first + 1), len(texts))
        lo, hi = offsets[first], offsets[stop]
        yield first, stop, data[lo:hi], offsets[first:stop + 1] - lo
        first = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, space: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document (row of ``offsets``) of every word of a block, in order.

    A word is a longest run of bytes that are no separator, within one document.
    """
    return run_spans(~space[data], offsets)


def run_spans(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every longest run of marked bytes within one document."""
    inside = np.zeros(len(mask) + 2, dtype=np.int8)
    inside[1:-1] = mask
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    # A run over the border of two documents is two runs.
    borders = offsets[1:-1]
    borders = np.unique(borders[(borders > 0) & (borders < len(mask))])
    borders = borders[(inside[borders] == 1) & (inside[borders + 1] == 1)]
    if len(borders):
        starts = np.sort(np.concatenate([starts, borders]))
        ends = np.sort(np.concatenate([ends, borders]))
    docs = np.searchsorted(offsets, starts, side="right") - 1
    return starts, ends, docs


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z turned into a to z; all others stay."""
    return np.where((data >= ord("A")) & (data <= ord("Z")), data | 0x20, data)


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The little-endian 8-byte number that starts at each byte; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, the same wherever the span lies.

    The length is mixed in first, then eight bytes at a time; unequal spans meet only by
    chance (1 in 2**64).
    """
    numbers = eight_bytes(data)
    hashes = mix((ends - starts).astype(np.uint64))
    left = np.arange(len(starts))
    at = starts.copy()
    while len(left):
        size = np.minimum(ends[left] - at, 8)
        part = numbers[at] & KEEP_BYTES[size]
        hashes[left] = mix(hashes[left] ^ part)
        more = size == 8
        left, at = left[more], at[more] + 8
        if len(left):
            more = at < ends[left]
            left, at = left[more], at[more]
    return hashes


def mix(values: np.ndarray) -> np.ndarray:
    """Finalising step of a 64-bit hash (the published SplitMix64 constants)."""
    values = (values + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
