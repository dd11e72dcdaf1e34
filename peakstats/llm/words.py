"""Words of whole Arrow text columns as numpy arrays, without a Python object per word.

A word is a run of bytes other than ASCII white space (space, tab, line feed, vertical tab,
form feed, carriage return). UTF-8 never uses those bytes inside a longer character, so
working on bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# A random odd 64-bit value per byte; white space counts nothing.
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[_SPACE] = 0
_STEP, _WORD_STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_powers = np.full(1, _STEP, np.uint64)


def text_slices(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into (first row, rows) runs of about ``most_bytes``, so that the
    arrays derived from it stay small. A longer single text comes alone and whole; nulls
    become empty texts."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(column):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield first, pc.fill_null(column.slice(first, last - first).cast(pa.large_string()), "")
        first = last
    pa.default_memory_pool().release_unused()  # workers live on between tasks


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """Words of some texts: byte ranges in ``data``, and each text's range of words."""

    data: np.ndarray  # the texts' bytes
    texts: np.ndarray  # where each text starts in data, and the end of the last
    starts: np.ndarray  # where each word starts in data
    ends: np.ndarray
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]

    def owner(self) -> np.ndarray:
        """The text of each word, by its place in the column."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word; equal words have equal hashes wherever they stand."""
        global _powers
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        spans = np.diff(np.append(self.starts, len(self.data)))
        longest = int((self.ends - self.starts).max())
        if longest > len(_powers):
            _powers = np.cumprod(np.full(2 * longest, _STEP, np.uint64))
        place = np.arange(self.starts[0], len(self.data)) - np.repeat(self.starts, spans)
        values = _BYTE[self.data[self.starts[0]:]] * _powers[np.minimum(place, len(_powers) - 1)]
        return mix(np.add.reduceat(values, self.starts - self.starts[0]))


def words_of(column: pa.Array) -> Words:
    """The words of a text column without nulls (see ``text_slices``)."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    content = column.buffers()[2]
    data = np.frombuffer(content, np.uint8)[offsets[0]:offsets[-1]] if content else np.zeros(0, np.uint8)
    texts = offsets - offsets[0]
    inside = np.append(~_SPACE[data], False)
    edge = np.zeros(len(data) + 1, bool)
    edge[texts] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:]
    ends = inside[:-1] & (~inside[1:] | edge[1:])
    starts = np.flatnonzero(starts)
    return Words(data, texts, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, texts))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """For each place the hash of ``length`` consecutive word hashes, by doubling. Runs may
    cross from one text into the next; callers leave those out."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    total, done, run, size = None, 0, words, 1
    with np.errstate(over="ignore"):
        while True:
            if length & size:
                part = run[done:]
                total = part if total is None else _add(total, part, done)
                done += size
            if done == length:
                return mix(total[:len(words) - length + 1])
            run = _add(run, run[size:], size)
            size *= 2


def _add(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
    n = min(len(left), len(right))
    return left[:n] + right[:n] * np.uint64(pow(_WORD_STEP, shift, 1 << 64))


def span_hashes(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The hash of the word hashes from each ``first`` up to, but without, its ``last``. Runs of equal
    words have equal hashes wherever they stand."""
    steps = np.full(len(words) + 1, _WORD_STEP, np.uint64)
    back = np.full(len(words) + 1, pow(_WORD_STEP, -1, 1 << 64), np.uint64)
    steps[0] = back[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(steps)[:-1], dtype=np.uint64)])
    return mix((sums[last] - sums[first]) * np.cumprod(back)[first])
