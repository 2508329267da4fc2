"""Words of Arrow text columns as NumPy arrays.

A word is a run of bytes other than space and the control characters tab to
carriage return.  Texts are handled a few megabytes at a time, so the memory of
a task does not depend on how many rows its partition holds; a single text
longer than that is handled alone and whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[ord("A"):ord("Z") + 1] += 32

# odd 64-bit multipliers with well spread bits
MIX_A = np.uint64(0x9E3779B97F4A7C15)
MIX_B = np.uint64(0xD6E8FEB86659FD93)
STEP = 0xA0761D6478BD642F
LONG_WORD_BYTES = 256


@dataclass
class Words:
    """Words of a chunk of texts: byte positions, and where each text's words begin."""

    data: np.ndarray    # bytes of all texts, one after the other
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray    # byte after each word
    first: np.ndarray   # index of each text's first word, and the total at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its texts; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 4 << 20,
                max_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most so many rows and bytes of text, or one text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
            end = min(max(end, at + 1), at + max_rows, batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Words of every text of a column; ``lower`` turns A-Z into a-z first."""
    data, offsets = text_bytes(column)
    if lower:
        data = TO_LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~IS_SPACE[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    bounds = offsets[offsets < len(data)]
    begins[bounds] = inside[bounds]
    ends = inside[:-1] & ~inside[1:]
    inner = bounds[bounds > 0]
    ends[inner - 1] = inside[inner - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * MIX_B
    return h ^ (h >> np.uint64(29))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, eight bytes at a time; long words one by one."""
    lengths = words.ends - words.starts
    padded = np.zeros(len(words.data) + 8, np.uint8)
    padded[:-8] = words.data
    eight = np.ndarray((len(words.data) + 1,), np.uint64, padded, strides=(1,))
    keep = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    out = mix((eight[words.starts] & keep[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * MIX_A)
    left = np.flatnonzero(lengths > 8)
    at = 8
    while len(left) and at < LONG_WORD_BYTES:
        size = lengths[left] - at
        out[left] = mix(out[left] * MIX_A + (eight[words.starts[left] + at] & keep[np.minimum(size, 8)]))
        left, at = left[size > 8], at + 8
    for i in left:
        digest = hashlib.blake2b(words.data[words.starts[i]:words.ends[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive values, by doubling the run length."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    size, runs = 1, hashes
    out, done = None, 0
    while True:
        if n & size:
            part = runs[done:done + len(hashes) - n + 1]
            out = part.copy() if out is None else out * np.uint64(pow(STEP, size, 1 << 64)) + part
            done += size
        if 2 * size > n:
            return mix(out)
        runs = runs[:-size] * np.uint64(pow(STEP, size, 1 << 64)) + runs[size:]
        size *= 2


def run_starts(words: Words, n: int) -> np.ndarray:
    """Indexes of the words that begin a run of ``n`` words within one text."""
    counts = np.maximum(words.counts - n + 1, 0)
    return np.repeat(words.first[:-1], counts) + ranges(counts)


def ranges(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one range after the other."""
    total = int(counts.sum())
    begin = np.cumsum(counts) - counts
    return np.arange(total) - np.repeat(begin, counts)
