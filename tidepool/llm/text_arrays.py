"""Words of many texts at once, as numpy arrays over an Arrow column's bytes.

Tasks that look at every word of a corpus work on these arrays instead of on
Python strings: the words of some thousand texts are found, hashed and joined
into n-grams by a handful of array operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SEGMENT = 1 << 21  # bytes hashed at a time, which bounds the temporary arrays
_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)
_lower = np.arange(256)
_lower[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_lower]
_powers: dict[str, np.ndarray] = {}


def _power(which: str, base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), kept between calls."""
    have = _powers.get(which)
    if have is None or len(have) < n:
        steps = np.full(max(n, _SEGMENT + 4096), base, np.uint64)
        steps[0] = 1
        have = _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end and the n + 1 offsets of its texts; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """starts, ends: byte offsets of each word; hashes: 64 bits each; first: n + 1 word offsets of the texts."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Index of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def _cuts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about a segment that end where no word goes on."""
    at, size = 0, len(data)
    while at < size:
        end = min(at + _SEGMENT, size)
        if end < size:
            text_end = int(offsets[np.searchsorted(offsets, end)])
            while end < text_end and not SPACES[data[end]]:
                gap = np.flatnonzero(SPACES[data[end:min(end + 4096, text_end)]])
                end = end + int(gap[0]) if len(gap) else min(end + 4096, text_end)
        yield at, end
        at = end


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words between the white space characters 9 to 13 and 32. lower: A-Z count as a-z in the hashes."""
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    starts, ends, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for a, b in _cuts(data, offsets):
        part = data[a:b]
        space = SPACES[part]
        before, after = np.ones(b - a, bool), np.ones(b - a, bool)
        before[1:] = space[:-1]
        after[:-1] = space[1:]
        edges = offsets[np.searchsorted(offsets, a, "right"):np.searchsorted(offsets, b)] - a
        before[edges] = True
        after[edges - 1] = True
        s, e = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(values[part] * _power("up", _BASE, b - a), out=sums[1:])
        hashes.append(mix((sums[e] - sums[s]) * _power("down", _INVERSE, b - a)[s]))
        starts.append(s + a)
        ends.append(e + a)
    starts = np.concatenate(starts)
    return Words(starts, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(starts, offsets))


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words inside one text, and the index of each run's first word."""
    size = len(words.hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text = words.text
    at = np.flatnonzero(text[n - 1:] == text[:size])
    run = words.hashes[:size].copy()
    for k in range(1, n):
        run *= _BASE
        run += words.hashes[k:size + k]
    return mix(run[at]), at


def text_chunks(batches: Iterable[pa.RecordBatch], column: str, limit: int = 12 << 20) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of at most about ``limit`` bytes of text; a longer text has its own table."""
    held, size = [], 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(lengths, dtype=np.int64), 0
        while at < batch.num_rows:
            done = int(total[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + limit - size, "right")))
            if to == at + 1 and held and size + int(lengths[at]) > limit:
                yield pa.Table.from_batches(held)
                held, size = [], 0
                continue
            held.append(batch.slice(at, to - at))
            size += int(total[to - 1]) - done
            at = to
    if held:
        yield pa.Table.from_batches(held)
