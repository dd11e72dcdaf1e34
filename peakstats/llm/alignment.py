"""Which tokens of two tokenizers stand for the same text, counted over a corpus.

Both tokenizers encode every text; byte offsets at which a token of each ends cut the two id
sequences into groups, and the two tokens that end there are linked. Most groups are one token
against one with the same bytes. An array made once from the vocabularies (``identity``) knows those
pairs, so they are counted in a vector as long as the first vocabulary. Only the links of the other
groups are counted as pairs of ids.

Of two linked tokens one ends with the other's bytes. So the vocabularies, not the corpus, bound
the number of different pairs, and the table of counts fits into every task.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakstats.llm.storage import staged
from peakstats.llm.vocabulary import Vocabulary, spread, units_of
from peakstats.llm.words import text_slices


class Tokens:
    """The bytes of every token of a vocabulary, by id (none for tokens that no text has)."""

    def __init__(self, each: list[bytes]):
        self.each = each
        self.sizes = np.fromiter(map(len, each), np.int64, len(each))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(each), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        at, _ = spread(self.starts[ids], self.sizes[ids])
        return self.data[at]


def _level_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1
    characters for themselves, the others in order from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Both tokenizers of a worker: a byte-level BPE file of the tokenizers library, and a
    sentencepiece model. ``identity[a]`` is the second one's id with the bytes of ``a``, or -1."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallel part
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        first, second = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        first.encode_special_tokens = True
        level, bytes_of = _level_bytes(), [b""] * first.get_vocab_size()
        special = {t.content for t in first.get_added_tokens_decoder().values()}
        for token, one in first.get_vocab().items():
            if token not in special:
                bytes_of[one] = bytes(map(level.__getitem__, token))
        self.a = Tokens(bytes_of)
        size, is_byte = second.get_piece_size(), second.is_byte
        names = [second.id_to_piece(i) for i in range(size)]
        self.b = Tokens([b"" if second.is_control(i) or second.is_unknown(i) else bytes([int(t[3:5], 16)]) if is_byte(i)
                         else t.replace("▁", " ").encode() for i, t in enumerate(names)])
        # Of a byte's two possible tokens, the one that isn't for unknown characters comes first.
        ids = {t: i for i, t in sorted(enumerate(self.b.each), key=lambda p: not is_byte(p[0]))}
        self.identity = np.array([ids.get(t, -1) if t else -1 for t in self.a.each])
        # Two neighbouring bytes that no piece holds are never merged, so a text can be cut there,
        # but for the inside of a character.
        self.free = np.ones((256, 256), bool)
        for t in self.b.each:
            self.free[list(t[:-1]), list(t[1:])] = False
        if not (self.free[0x0A].all() and self.free[:, 0x0A].all()):
            self.free[:, np.arange(256) != 0x20] = False  # line feeds can't lead (see below)
        self.free[:, 0x80:0xC0] = False
        lead = len(second.encode("\n"))

        def encode_pieces(units: list[str]) -> list[list[int]]:
            # The model puts a space before each text; units without one, or with nothing else, get a line
            # feed to lead.
            own = [u[0] == " " and len(u) > 1 for u in units]
            each = second.encode([u[1:] if o else f"\n{u}" for u, o in zip(units, own, strict=True)], num_threads=1)
            return [ids if o else ids[lead:] for ids, o in zip(each, own, strict=True)]

        def encoder(encode: Callable[[list[str]], list[list[int]]]) -> Vocabulary:
            def of(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
                each = encode(units)
                return np.fromiter(map(len, each), np.int64, len(each)), np.fromiter(chain.from_iterable(each), np.uint32)
            return Vocabulary(of)

        self.first = encoder(lambda units: [e.ids for e in first.encode_batch_fast(units, add_special_tokens=False)])
        self.second = encoder(encode_pieces)

    def _pieces_units(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        texts, cut = offsets - offsets[0], np.zeros(len(data) + 1, bool)
        cut[1:-1] = self.free[data[:-1], data[1:]]
        cut[texts] = True
        cuts = np.flatnonzero(cut)
        return pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)), np.searchsorted(cuts, texts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers for a space and each text, and where each text's ids start (and
        the last ones end). Empty texts have none, nor have those that a tokenizer changes."""
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
        if not texts.nbytes or not pc.sum(pc.binary_length(texts)).as_py():
            return (np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)) * 2
        sides = []
        for known, (units, bounds) in ((self.first, units_of(texts)), (self.second, self._pieces_units(texts))):
            coded = units.dictionary_encode()
            places, sizes, flat = known._places(coded.dictionary.to_pylist())
            own = places[coded.indices.to_numpy()]
            at, ends = spread((np.cumsum(sizes) - sizes)[own], sizes[own])
            sides.append((flat[at], np.append(0, ends)[bounds]))
        (a, a_bounds), (b, b_bounds) = sides
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        if not all(np.array_equal(tokens.joined(ids), data) for tokens, ids in ((self.a, a), (self.b, b))):
            kept = np.array([self._faithful(self.a, a[a_bounds[i]:a_bounds[i + 1]], t) and self._faithful(self.b, b[b_bounds[i]:b_bounds[i + 1]], t)
                             for i, t in enumerate(texts.cast(pa.large_binary()).to_pylist())])
            a, a_bounds = _keep(a, a_bounds, kept)
            b, b_bounds = _keep(b, b_bounds, kept)
        return a, a_bounds, b, b_bounds

    @staticmethod
    def _faithful(tokens: Tokens, ids: np.ndarray, text: bytes) -> bool:
        return tokens.joined(ids).tobytes() == text


def _keep(ids: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(bounds)
    return ids[np.repeat(kept, sizes)], np.append(0, np.cumsum(sizes * kept))


@lru_cache(1)
def tokenizer_pair(byte_level: str, pieces: bytes) -> TokenizerPair:
    """The worker's tokenizers for the content of their files."""
    return TokenizerPair(byte_level, pieces)


class Groups:
    """Groups of the ids of some texts, laid end to end: the last token of each group on either
    side, how many tokens it has, and whether it is one token and its identity."""

    def __init__(self, pair: TokenizerPair, a: np.ndarray, b: np.ndarray):
        a_ends, b_ends = np.cumsum(pair.a.sizes[a]), np.cumsum(pair.b.sizes[b])
        size = int(a_ends[-1]) + 1 if len(a) else 1
        ends_a, ends_b = np.zeros(size, bool), np.zeros(size, bool)
        ends_a[a_ends], ends_b[b_ends] = True, True
        self.a_last, self.b_last = np.flatnonzero(ends_b[a_ends]), np.flatnonzero(ends_a[b_ends])
        self.a_sizes, self.b_sizes = np.diff(self.a_last, prepend=-1), np.diff(self.b_last, prepend=-1)
        self.a, self.b = a[self.a_last].astype(np.int64), b[self.b_last].astype(np.int64)
        self.regular = (self.a_sizes == 1) & (self.b_sizes == 1) & (pair.identity[self.a] == self.b)


def _binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    ids = ids.astype("<u4")
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(4 * bounds.astype(np.int64)), pa.py_buffer(ids)])


def _read(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    sizes = pc.binary_length(column).to_numpy() // 4
    return np.frombuffer(b"".join(column.to_pylist()), "<u4"), np.append(0, np.cumsum(sizes, dtype=np.int64))


def _runs(batch: pa.RecordBatch, most_ids: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch of staged ids into runs of rows with about ``most_ids`` ids."""
    ends = np.cumsum(pc.binary_length(batch.column("a")).to_numpy() // 4, dtype=np.int64)
    low = 0
    while low < len(ends):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + most_ids, side="right")))
        yield batch.slice(low, high - low)
        low = high


def encode_both(documents: DataFrame, byte_level: str, pieces: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the ids of both tokenizers (``a``, ``b``: little-endian unsigned 32-bit
    integers). Texts that are null, empty or changed by a tokenizer have none."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_level, pieces)
        for batch in batches:
            for first, texts in text_slices(batch.column("text"), 1 << 20):
                a, a_bounds, b, b_bounds = pair.encode(texts)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), _binary(a, a_bounds).cast(pa.binary()),
                                                  _binary(b, b_bounds).cast(pa.binary())], names=["doc_id", "a", "b"])

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, a binary, b binary")


def count_links(ids: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """``a``, ``b`` and how many links of the whole corpus hold the two. Each task counts before
    anything is shuffled: identities in a vector, other links as pairs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_level, pieces)
        vector, width = np.zeros(len(pair.identity), np.int64), len(pair.b.sizes)
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in (run for batch in batches for run in _runs(batch)):
            groups = Groups(pair, _read(batch.column("a"))[0], _read(batch.column("b"))[0])
            vector += np.bincount(groups.a[groups.regular], minlength=len(vector))
            new, times = np.unique((groups.a * width + groups.b)[~groups.regular], return_counts=True)
            keys, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, times]), len(keys)).astype(np.int64)
        same = np.flatnonzero(vector)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([same, keys // width])), pa.array(np.concatenate([pair.identity[same], keys % width])),
                                          pa.array(np.concatenate([vector[same], counts]))], names=["a", "b", "links"])

    return ids.select("a", "b").mapInArrow(count, "a long, b long, links long").groupBy("a", "b").agg(F.sum("links").alias("links"))


def align(documents: DataFrame, byte_level: str, pieces: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the ids of a byte-level BPE tokenizer (a, the file's content) and of a sentencepiece
    model (b, its bytes) for a space and each whole text.

    Returns one row per document: ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is the most frequent one in the corpus for its b token, ties
    included), ``count_sum`` (the pairs' corpus-wide counts, added up over the links) and ``groups``,
    such as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those that a tokenizer doesn't
    keep byte by byte, have no tokens. Repeated rows count as often as they stand there."""
    ids = staged(encode_both(documents, byte_level, pieces, doc_id, text), "both-ids", group_bytes=8 << 20)
    table = count_links(ids, byte_level, pieces).toArrow()  # bounded by the vocabularies
    a, b, links = (table.column(c).to_numpy() for c in ("a", "b", "links"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_level, pieces)
        width, known = len(pair.b.sizes), len(pair.a.sizes)
        order = np.argsort(a * width + b)
        keys, counts = (a * width + b)[order], links[order]
        same = pair.identity[a] == b
        vector, best = np.zeros(known, np.int64), np.zeros(width, np.int64)
        vector[a[same]] = links[same]
        np.maximum.at(best, b, links)
        names = pa.array([f"{i}{end}" for n, ends in ((known, ",|"), (width, ",;")) for i in range(n) for end in ends], pa.large_string())
        for batch in (run for batch in batches for run in _runs(batch)):
            (own_a, a_bounds), (own_b, b_bounds) = _read(batch.column("a")), _read(batch.column("b"))
            groups = Groups(pair, own_a, own_b)
            held = vector[groups.a]
            other = np.flatnonzero(~groups.regular)
            held[other] = counts[np.searchsorted(keys, groups.a[other] * width + groups.b[other])]
            bounds = np.searchsorted(groups.a_last, a_bounds)
            sums = [np.append(0, np.cumsum(v, dtype=np.int64))[bounds] for v in (held == best[groups.b], held)]
            # A group's a tokens stand before its b tokens, and after those of all earlier groups.
            listed = np.empty(len(own_a) + len(own_b), np.int64)
            codes_a, codes_b = 2 * own_a.astype(np.int64), 2 * (known + own_b.astype(np.int64))
            codes_a[groups.a_last] += 1
            codes_b[groups.b_last] += 1
            listed[np.arange(len(own_a)) + np.repeat(groups.b_last - groups.b_sizes + 1, groups.a_sizes)] = codes_a
            listed[np.arange(len(own_b)) + np.repeat(groups.a_last + 1, groups.b_sizes)] = codes_b
            texts = pa.LargeListArray.from_arrays(pa.array(a_bounds + b_bounds), names.take(pa.array(listed)))
            n_groups = pa.array(np.diff(bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(a_bounds)), pa.array(np.diff(b_bounds)), n_groups, n_groups, *[pa.array(np.diff(s)) for s in sums],
                 pc.utf8_rtrim(pc.binary_join(texts, pa.scalar("", pa.large_string())), ";").cast(pa.string())],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return ids.mapInArrow(link, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
