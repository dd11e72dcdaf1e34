"""Byte-level BPE by replaying merges over a whole vocabulary.

The distinct pieces of many texts are encoded together. An inverted index leads from each rank
(that of two neighbouring tokens joined) to the places where such a pair stands, in any piece.
Ranks are taken in order; a merge touches its two neighbours only, and enters their new pairs
into the index. The ids equal those of an encoder that merges piece by piece.

Null texts count as empty and have no ids. A text of any length is encoded whole.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from peakstats.llm.vocabulary import Vocabulary, spread

# The pattern that the rank files were made for: each match is encoded separately. White space
# is Unicode's own; the regex module would also count four control characters.
_SPACE = r"\p{White_Space}"
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 rf"|{_SPACE}+(?!\P{{White_Space}})|{_SPACE}+")


def read_ranks(path: str) -> bytes:
    """The content of a rank file (lines of a base64 token and its rank)."""
    with open(path, "rb") as file:
        return file.read()


class MergeReplay:
    """Encodes lists of units by replaying all merges over their distinct pieces at once."""

    def __init__(self, content: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, content.splitlines())}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.split = regex.compile(SPLIT_PATTERN).findall
        # Every pair of tokens that joins into a token, as one sorted key each.
        get, keys, joined = self.ranks.get, [], []
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                if (left := get(token[:i])) is not None and (right := get(token[i:])) is not None:
                    keys.append(left << 32 | right)
                    joined.append(rank)
        order = np.argsort(keys)
        self.keys, self.joined = np.array([*np.array(keys)[order], 2**62]), np.array([*np.array(joined)[order], -1])

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of pairs of tokens joined, -1 where the vocabulary lacks them."""
        key = left << 32 | right
        at = self.keys.searchsorted(key)
        return np.where(self.keys[at] == key, self.joined[at], -1)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each piece, and all ids in order. All places of a pair, in all
        pieces, are merged in one step."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        n = len(data)
        symbol = self.single[data]
        # Place n stands for "none": it never joins with anything.
        symbol = np.append(symbol, -1)
        follows, before = np.arange(1, n + 2), np.arange(-1, n)
        follows[bounds[1:] - 1], before[bounds[:-1]] = n, n
        pair = self._join(symbol, symbol[np.minimum(follows, n)])
        pair[bounds[1:] - 1] = pair[n] = -1
        places: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []
        unsure = []

        def enter(ranks: np.ndarray, at: np.ndarray) -> None:
            if len(ranks) == 1:
                groups = [(int(ranks[0]), at)]
            else:
                order = ranks.argsort(kind="stable")
                ranks, at = ranks[order], at[order]
                cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
                groups = [(int(ranks[i]), at[i:j]) for i, j in zip(cuts, cuts[1:])]
            for rank, own in groups:
                if rank in places:
                    places[rank].append(own)
                else:
                    places[rank] = [own]
                    heapq.heappush(queue, rank)

        if len(found := np.flatnonzero(pair >= 0)):
            enter(pair[found], found)
        while queue:
            rank = heapq.heappop(queue)
            lists = places.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[pair[at] == rank]  # elsewhere a neighbour has been merged meanwhile
            if not len(at):
                continue
            after = follows[at]
            if len(at) > 1 and (chained := at[1:] == after[:-1]).any():
                # Overlapping places, as in a row of equal letters: every second one, from the left.
                first = np.concatenate([[True], ~chained])
                place = np.arange(len(at))
                even = (place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0
                at, after = at[even], after[even]
            right, left = follows[after], before[at]
            symbol[at], symbol[after], pair[after] = rank, -1, -1
            follows[at], before[right] = right, at
            both = np.concatenate([left, at])
            new = self._join(symbol[both], symbol[np.concatenate([at, right])])
            new[both == n] = -1
            pair[both] = new
            if len(found := np.flatnonzero(new >= 0)):
                new, both = new[found], both[found]
                if new.min() <= rank:
                    unsure.append(both[new <= rank])
                enter(new, both)
        ids, kept = symbol[:n], np.concatenate([[0], np.cumsum(symbol[:n] >= 0)])
        counts, ids = np.diff(kept[bounds]), ids[ids >= 0].astype(np.uint32)
        # A piece short-cuts to its own token. Where a merge made a pair of an earlier rank, that
        # pair should have gone before the piece's other places: such pieces are done alone.
        alone = {i: [self.ranks[p]] for i, p in enumerate(pieces) if p in self.ranks and counts[i] > 1}
        for i in np.unique(bounds.searchsorted(np.concatenate(unsure), side="right") - 1).tolist() if unsure else ():
            alone.setdefault(i, self._merge_alone(pieces[i]))
        if alone:
            each = np.split(ids, np.cumsum(counts)[:-1])
            for i, own in alone.items():
                each[i], counts[i] = np.array(own, np.uint32), len(own)
            ids = np.concatenate(each)
        return counts, ids

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Ids of one piece, merging the leftmost pair of the lowest rank at a time."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        parts, get = [piece[i:i + 1] for i in range(len(piece))], self.ranks.get
        while len(parts) > 1:
            rank, at = min((get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each unit, and all ids in order."""
        split = [self.split(u) for u in units]
        numbers: dict[str, int] = {}
        order = [numbers.setdefault(p, len(numbers)) for pieces in split for p in pieces]
        if not order:
            return np.zeros(len(units), np.int64), np.zeros(0, np.uint32)
        sizes, flat = self.merge([p.encode() for p in numbers])
        order = np.array(order)
        at, ends = spread((np.cumsum(sizes) - sizes)[order], sizes[order])
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))])
        return np.diff(np.concatenate([[0], ends])[bounds]), flat[at]


@lru_cache(2)
def _vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(MergeReplay(content).encode)


@lru_cache(2)
def _token_bytes(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ranks = {int(r): base64.b64decode(t) for t, r in map(bytes.split, content.splitlines())}
    tokens = [ranks.get(i, b"") for i in range(max(ranks) + 1)]
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return np.cumsum(sizes) - sizes, sizes, np.frombuffer(b"".join(tokens), np.uint8)


def encode(text: Column, ranks: bytes) -> Column:
    """Ids (array of integers) of a text column, by the content of a rank file."""

    @F.arrow_udf("array<int>")
    def ids_of(column: pa.Array) -> pa.Array:
        counts, ids = _vocabulary(ranks).texts_to_ids(column)
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), ids.astype(np.int32))

    return ids_of(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes (binary) that a column of ids stands for; no ids or null: no bytes. Ids that
    the rank file lacks raise an error."""

    @F.arrow_udf("binary")
    def bytes_of(column: pa.Array) -> pa.Array:
        starts, sizes, flat = _token_bytes(ranks)
        out = []
        bounds = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
        values = column.flatten().to_numpy(zero_copy_only=False)
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            own = values[low:high]
            if len(own) and not sizes[own].all():
                raise ValueError("an id that the vocabulary lacks")
            out.append(flat[spread(starts[own], sizes[own])[0]].tobytes())
        return pa.array(out, pa.binary())

    return bytes_of(ids)
