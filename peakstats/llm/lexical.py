"""Ranked word search: the best documents for each query, without scoring all of them.

``index`` cuts the documents into shards and keeps for every shard its posting lists, which name the
documents that hold a term. ``search`` gives every posting its impact (what it adds to a score) and
every list a sparse table, which finds the greatest impact between any two places at once. The
greatest impacts of a query's lists within an interval of documents add up to a bound of
all scores there. Intervals are taken best bound first: the document with the greatest impact is
scored and splits its interval in two. When no bound reaches the k-th best score, the rest is left.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case.
Scores are whole numbers (see ``search``), so they don't depend on the order of additions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakstats.llm.storage import staged
from peakstats.llm.words import text_slices, words_of
from peakstats.operators import top_per_group
from peakstats.session import new_work_path

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BYTES = np.arange(256)
_CAPITAL = np.isin(_BYTES, list(UPPER.encode()))
_IN_TERM = _CAPITAL | np.isin(_BYTES, list(LOWER.encode() + b"0123456789")) | (_BYTES >= 0x80)
_FOLDED = np.where(_IN_TERM, _BYTES | 0x20 * _CAPITAL, 0x20).astype(np.uint8)
SHARD_DOCUMENTS, SHARD_BYTES = 8192, 16 << 20
NO_ID = -2**63  # stands for a null id inside shards

# ``documents`` are the places of documents in their shard (32 bits), ``counts`` the term's
# occurrences there. One row per shard has no term: the ids (64 bits) and lengths of its documents.
INDEX = "shard long, term string, n_documents long, n_terms long, documents binary, counts binary"


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of a text column without nulls, and how many each text has."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = texts.buffers()[2]
    data = _FOLDED[np.frombuffer(content, np.uint8)[offsets[0]:offsets[-1]]] if content else np.zeros(0, np.uint8)
    words = words_of(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data)))
    ends = np.append(0, np.cumsum(words.ends - words.starts))
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data[data != 0x20])), np.diff(words.bounds)


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((values.itemsize * bounds).astype(np.int32)), pa.py_buffer(values)])


def _shard(shard: int, ids: list[pa.Array], terms: list[pa.Array], sizes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Index rows of one shard. Places follow ascending ids, so equal scores are found in order."""
    one, lengths = pc.fill_null(pa.concat_arrays(ids), NO_ID).to_numpy(), np.concatenate(sizes).astype(np.int64)
    order = np.argsort(one, kind="stable")
    place = np.empty(len(one), np.int64)
    place[order] = np.arange(len(one))
    names = ["shard", "term", "n_documents", "n_terms", "documents", "counts"]
    whole = np.array([0, len(one)])
    yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([None], pa.string()), pa.array([int(np.count_nonzero(lengths))]), pa.array([int(lengths.sum())]),
                                      _binary(one[order], whole), _binary(lengths[order], whole)], names=names)
    coded = pa.chunked_array(terms, pa.large_string()).combine_chunks()
    coded = (coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded).dictionary_encode()
    keys, counts = np.unique(coded.indices.to_numpy().astype(np.int64) * len(one) + np.repeat(place, lengths), return_counts=True)
    starts = np.searchsorted(keys, np.arange(len(coded.dictionary) + 1) * len(one))
    documents, counts = (keys % len(one)).astype("<u4"), counts.astype("<u4")
    totals = np.append(0, np.cumsum(counts, dtype=np.int64))[starts]
    for low in range(0, len(starts) - 1, 20_000):
        own = starts[low:low + 20_001]
        part = slice(own[0], own[-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(own) - 1, shard)), coded.dictionary[low:low + len(own) - 1].cast(pa.string()), pa.array(np.diff(own)),
             pa.array(np.diff(totals[low:low + 20_001])), _binary(documents[part], own - own[0]), _binary(counts[part], own - own[0])], names=names)


def index(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Posting lists of all documents (see ``INDEX``), stored in the shared folder. Null texts
    have no terms; rows with the same id or none are documents of their own."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, terms, sizes, held = TaskContext.get().partitionId() << 32, [], [], [], 0
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                if ids and (held + texts.nbytes > SHARD_BYTES or sum(map(len, ids)) + len(texts) > SHARD_DOCUMENTS):
                    yield from _shard(shard, ids, terms, sizes)
                    shard, ids, terms, sizes, held = shard + 1, [], [], [], 0
                found, each = _terms(texts)
                ids.append(batch.column("doc_id").slice(first, len(texts)))
                terms.append(found)
                sizes.append(each)
                held += texts.nbytes
        if ids:
            yield from _shard(shard, ids, terms, sizes)

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return staged(rows.mapInArrow(build, INDEX), "word-index")


class ShardLists:
    """Posting lists of one shard, one after the other, with their impacts and sparse tables."""

    def __init__(self, ids: np.ndarray, documents: list[np.ndarray], impacts: list[np.ndarray]):
        self.ids, self.size = ids, len(ids)
        lengths = np.fromiter(map(len, documents), np.int64, len(documents))
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        self.documents, self.impacts = np.concatenate(documents).astype(np.int64), np.append(np.concatenate(impacts), 0)
        self.keys = self.documents + np.repeat(np.arange(len(documents)) * self.size, lengths)
        # tops[j][i]: the first place of the greatest impact among i to i + 2^j - 1.
        self.tops = np.empty((max(1, int(lengths.max()).bit_length()), len(self.keys) + 1), np.int32)
        self.tops[0] = np.arange(len(self.keys) + 1)
        for j in range(1, len(self.tops)):
            before, step = self.tops[j - 1], 1 << (j - 1)
            self.tops[j] = before
            other = before[step:]
            self.tops[j, :-step] = np.where(self.impacts[other] > self.impacts[before[:-step]], other, before[:-step])

    def greatest(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The first place of the greatest impact from ``left`` to before ``right``; for empty
        ranges the place after all lists, whose impact is 0."""
        size = right - left
        level = np.frexp(np.maximum(size, 1).astype(np.float64))[1] - 1
        a, b = self.tops[level, left], self.tops[level, np.maximum(right - (1 << level), 0)]
        return np.where(size > 0, np.where(self.impacts[b] > self.impacts[a], b, a), len(self.keys))

    def best(self, lists: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best documents with a score of ``least`` or more for a
        query that holds each of ``lists`` so many ``times``; of equal scores the first ones."""
        base, times = (lists * self.size)[:, None], times[:, None]
        low, high = np.zeros(1, np.int64), np.full(1, self.size)
        left, right = self.starts[lists][:, None], self.ends[lists][:, None]
        top = self.greatest(left, right)
        found, scores, last, width = np.zeros(0, np.int64), np.zeros(0, np.int64), self.size, 1
        while True:
            parts = self.impacts[top] * times
            bounds = parts.sum(0)
            # An interval that can only equal the k-th score counts if it begins before that document.
            open_ = (bounds > least) | ((bounds == least) & (low < last))
            if not open_.any():
                return found, scores
            chosen = np.flatnonzero(open_)
            if len(chosen) > width:
                chosen = chosen[np.argpartition(-bounds[chosen], width)[:width]]
            width = min(2 * width, 256)
            # Score the document with the greatest impact of each chosen interval.
            lead = parts[:, chosen].argmax(0)
            split = self.documents[top[lead, chosen]]
            at = np.searchsorted(self.keys, base + split)
            hit = (at < right[:, chosen]) & (self.keys[np.minimum(at, len(self.keys) - 1)] == base + split)
            found = np.concatenate([found, split])
            scores = np.concatenate([scores, (np.where(hit, self.impacts[at], 0) * times).sum(0)])
            order = np.lexsort((found, -scores))[:k]
            order = order[scores[order] >= least]
            found, scores = found[order], scores[order]
            if len(found) == k:
                least, last = int(scores[-1]), int(found[-1])
            # What is left of it on either side.
            open_[chosen] = False
            new_left = np.concatenate([left[:, chosen], at + hit], 1)
            new_right = np.concatenate([at, right[:, chosen]], 1)
            low = np.concatenate([low[open_], low[chosen], split + 1])
            high = np.concatenate([high[open_], split, high[chosen]])
            left, right = np.concatenate([left[:, open_], new_left], 1), np.concatenate([right[:, open_], new_right], 1)
            top = np.concatenate([top[:, open_], self.greatest(new_left, new_right)], 1)


def _query_terms(queries: DataFrame, query_id: str, text: str) -> DataFrame:
    found = F.regexp_extract_all(F.translate(F.col(text), UPPER, LOWER), F.lit(TERM), F.lit(0))
    rows = queries.select(F.struct(F.col(query_id).alias("id"), F.monotonically_increasing_id().alias("row")).alias("query"), found.alias("terms"))
    return rows.select("query", F.explode("terms").alias("term"))


def search(indexed: DataFrame, queries: DataFrame, k: int = 10, query_id: str = "query_id", text: str = "text") -> DataFrame:
    """The ``k`` documents of an ``index`` with the highest scores above 0 for each query row:
    ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Ties go to the smaller id.

    With N documents that have a term, L terms in all, n in a document, df documents with a term and
    tf occurrences of it in the document (``div`` rounds down): a term has the weight
    w = floor(1000 ln((2N + 2) / (2df + 1))), a document m = 25 + 75nN div L, and each term of
    the query, repeats included, adds w * (10^9 tf div (1000 tf + 8m)). Queries without terms have
    no rows. Every shard is read once, whatever the number of queries; each task reads those in
    parts from the shared folder."""
    spark = indexed.sparkSession
    words = staged(_query_terms(queries, query_id, text), "query-terms")
    total, length = indexed.where("term is null").agg(F.sum("n_documents"), F.sum("n_terms")).first()
    wanted = words.select("term").distinct()
    held = indexed.where("term is not null").join(wanted, "term", "left_semi").groupBy("term").agg(F.sum("n_documents").alias("df"))
    weights = held.select("term", F.floor(1000 * F.log(F.lit(2.0 * (total or 0) + 2) / (2 * F.col("df") + 1))).cast("long").alias("w")).where("w > 0")
    asked = words.groupBy("query", "term").agg(F.count("*").alias("times")).join(weights, "term", "left_semi")
    folder = new_work_path(spark, "queries")
    asked.groupBy("query").agg(F.collect_list("term").alias("terms"), F.collect_list("times").alias("times")).select("query.row", "terms", "times").write.parquet(folder)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        known: dict[int, np.ndarray] = {}  # the best scores of each query in the shards before
        shard, names, weight, lists, own = None, [], [], [], None

        def answers() -> Iterator[pa.RecordBatch]:
            if not names:
                return
            ids, lengths = (np.frombuffer(v, "<i8") for v in own)
            m = 25 + 75 * lengths * total // length
            documents = [np.frombuffer(d, "<u4") for d, _ in lists]
            tf = [np.frombuffer(c, "<u4").astype(np.int64) for _, c in lists]
            impacts = [w * (1_000_000_000 * t // (1000 * t + 8 * m[d])) for w, t, d in zip(weight, tf, documents, strict=True)]
            here, place = ShardLists(ids, documents, impacts), {t: i for i, t in enumerate(names)}
            for part in ds.dataset(base, filesystem=files, format="parquet").to_batches(batch_size=1024):
                rows, doc_ids, scores = [], [], []
                for query in part.to_pylist():
                    pairs = [(place[t], n) for t, n in zip(query["terms"], query["times"], strict=True) if t in place]
                    if not pairs:
                        continue
                    before = known.get(query["row"], np.zeros(0, np.int64))
                    least = int(before[-1]) if len(before) == k else 1
                    found, score = here.best(*np.array(pairs).T, k, least)
                    known[query["row"]] = -np.sort(-np.concatenate([before, score]))[:k]
                    rows += [query["row"]] * len(found)
                    doc_ids.append(ids[found])
                    scores.append(score)
                if rows:
                    one = np.concatenate(doc_ids)
                    yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(one, mask=one == NO_ID), pa.array(np.concatenate(scores))], names=["row", "doc_id", "score"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    yield from answers()
                    shard, names, weight, lists = row["shard"], [], [], []
                if row["term"] is None:
                    own = row["documents"], row["counts"]
                else:
                    names.append(row["term"])
                    weight.append(row["w"])
                    lists.append((row["documents"], row["counts"]))
        yield from answers()

    columns = ["shard", "term", "w", "documents", "counts"]
    lists = indexed.join(weights, "term").select(*columns).union(indexed.where("term is null").withColumn("w", F.lit(0).cast("long")).select(*columns))
    found = lists.repartition("shard").sortWithinPartitions("shard", F.col("term").asc_nulls_first()).mapInArrow(ask, "row long, doc_id long, score long")
    best = top_per_group(found, ["row"], [F.col("score").desc(), F.col("doc_id").asc_nulls_first()], k, rank_col="rank")
    ids = words.select("query.row", F.col("query.id").alias("query_id")).distinct()
    return best.join(ids, "row").select("query_id", "rank", "doc_id", "score")
