"""Token ids of whole texts by way of their distinct units.

Texts repeat their words, so an encoder that treats each short unit of a text on its own needs
to see every distinct unit only once. Units are cut, numbered and put together again with Arrow
and numpy; the encoder gets lists of new units. A worker remembers the ids of the first units
it meets, up to a fixed number (frequent words come early); others are encoded again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from peakstats.llm.words import text_slices

_BYTES = np.arange(256)
_BLANK = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
# Bytes that certainly begin no white space: all but ASCII white space and separators, and the
# first bytes of wider white space.
_VISIBLE = ~(_BLANK | np.isin(_BYTES, [*range(0x1C, 0x20), 0xC2, 0xE1, 0xE2, 0xE3]))
_LETTER = np.isin(_BYTES | 0x20, range(ord("a"), ord("z") + 1)) & (_BYTES < 128)
# Punctuation, but for the apostrophe, which may belong to the letters after it.
_MARK = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_LETTER & ~np.isin(_BYTES, [*range(0x30, 0x3A), 0x27])
_KIND = (_BLANK + 2 * _LETTER + 4 * _MARK).astype(np.uint8)
# Lower case, and one kind of white space.
_FOLDED = np.where(_BLANK, 0x20, np.where(_LETTER, _BYTES | 0x20, _BYTES)).astype(np.uint8)


def units_of(column: pa.Array, fold: bool = False) -> tuple[pa.Array, np.ndarray]:
    """Cut each text before every white-space character that a visible one follows, and between
    ASCII letters and punctuation. Returns the units in order, and where each text's units
    start and end among them. ``fold``: ASCII letters in lower case, white space as spaces."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    content = column.buffers()[2]
    data = np.frombuffer(content, np.uint8)[offsets[0]:offsets[-1]] if content else np.zeros(0, np.uint8)
    if len(data) == 0:
        return pa.array([], pa.large_string()), np.zeros(len(column) + 1, np.int64)
    texts = offsets - offsets[0]
    cut = np.zeros(len(data) + 1, bool)
    kind = _KIND[data]
    cut[:-2] = (kind[:-1] == 1) & _VISIBLE[data[1:]]
    cut[1:-1] |= (kind[:-1] | kind[1:]) == 6
    cut[texts] = True
    cuts = np.flatnonzero(cut)
    data = _FOLDED[data] if fold else data
    units = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
    return units, np.searchsorted(cuts, texts)


def spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ranges (start, size) laid end to end, and where each range ends there."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(total), ends


class Vocabulary:
    """Ids of texts from an encoder of units, which returns the number of ids of each unit and
    all ids in order. At most ``most`` units are remembered."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], fold: bool = False,
                 most: int = 250_000):
        self.encode, self.fold, self.most = encode, fold, most
        self.largest_id = 2**32 - 1
        self.places: dict[str, int] = {}
        self.sizes, self.flat = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _places(self, distinct: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each distinct unit its place, then the sizes and ids of all places."""
        get = self.places.get
        places = np.fromiter((get(u, -1) for u in distinct), np.int64, len(distinct))
        new = np.flatnonzero(places < 0)
        if not len(new):
            return places, self.sizes, self.flat
        units = [distinct[i] for i in new.tolist()]
        sizes, flat = self.encode(units)
        known = len(self.places)
        places[new] = np.arange(known, known + len(new))
        all_sizes, all_flat = np.concatenate([self.sizes, sizes]), np.concatenate([self.flat, flat])
        if room := min(self.most - known, len(new)):
            self.places.update(zip(units[:room], range(known, known + room), strict=True))
            self.sizes = all_sizes[:known + room]
            self.flat = all_flat[:int(self.sizes.sum())]
        return places, all_sizes, all_flat

    def slices_to_ids(self, column: pa.Array, end_id: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Slices of a text column: first row, number of ids of each text (null: empty), and all
        ids in order. ``end_id`` is added to every text."""
        for first, texts in text_slices(column, 6 << 20):
            units, bounds = units_of(texts, self.fold)
            coded = units.dictionary_encode()
            places, sizes, flat = self._places(coded.dictionary.to_pylist())
            starts = np.cumsum(sizes) - sizes
            codes = coded.indices.to_numpy()
            ends, ids = [np.zeros(1, np.int64)], [np.zeros(0, np.uint32)]
            for low in range(0, len(codes), 200_000):
                own = places[codes[low:low + 200_000]]
                at, end = spread(starts[own], sizes[own])
                ids.append(flat[at])
                ends.append(end + ends[-1][-1])
            text_ends, all_ids = np.concatenate(ends)[bounds], np.concatenate(ids)
            counts = np.diff(text_ends)
            if end_id is not None:
                all_ids, counts = np.insert(all_ids, text_ends[1:], end_id), counts + 1
            yield first, counts, all_ids

    def texts_to_ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text (null: none), and all ids in order."""
        slices = list(self.slices_to_ids(column))
        return (np.concatenate([np.zeros(0, np.int64), *(s[1] for s in slices)]),
                np.concatenate([np.zeros(0, np.uint32), *(s[2] for s in slices)]))
