"""Nearest neighbours by inner product, with a vantage-point tree per shard.

The largest inner product is the smallest Euclidean distance once every vector gets one more
component that brings it to the length of the longest (queries get 0 there). On that distance each
shard of vectors builds a vantage-point tree: a node splits its vectors at the median distance from
one of them. A query first goes down to the leaf where it belongs, which gives it a distance to
beat; then it enters only the nodes that the triangle inequality can't rule out. ``factor`` relaxes
that: at 1 the search is exact, below 1 it takes the distance to beat for shorter, and visits fewer
nodes. Only the distance between the given vectors shrinks, not the share of the added component:
one very long vector would make that so large that any cut in it hides near vectors.

Queries are cut into blocks and meet each shard once, as two packed rows under one key: neither
side is sent whole to a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakstats.llm.storage import staged

LEAF = 256
_PACKED = "part int, ids binary, vectors binary"
MOST_TASKS = 20_000  # that search pairs of shards and blocks


class VantageTree:
    """Tree over the rows of ``points``. ``order`` holds the rows leaf by leaf; a node is its
    range there, its vantage point and the median distance from it."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.points, self.order, self.nodes = points, np.arange(len(points)), []
        self._split(0, len(points), leaf)

    def _split(self, low: int, high: int, leaf: int) -> int:
        node = len(self.nodes)
        self.nodes.append(None)
        rows = self.order[low:high]
        if high - low <= leaf:
            self.nodes[node] = (low, high, -1, 0.0, 0.0, -1, -1)
            return node
        # The point farthest from the first one lies at the edge, where distances tell most.
        vantage = rows[_distances(self.points[rows[:1]], self.points[rows])[0].argmax()]
        distance = _distances(self.points[[vantage]], self.points[rows])[0]
        half = (high - low) // 2  # by number: many equal vectors split evenly too
        by_distance = np.argpartition(distance, half)
        self.order[low:high] = rows[by_distance]
        inner, outer = distance[by_distance[:half]].max(), distance[by_distance[half:]].min()
        self.nodes[node] = (low, high, vantage, inner, outer, self._split(low, low + half, leaf), self._split(low + half, high, leaf))
        return node

    def search(self, queries: np.ndarray, offer, limit) -> None:
        """Call ``offer(queries' places, rows)`` for leaves that may hold something nearer than
        ``limit()``, an array of each query's distance to beat."""
        everyone, visited = np.arange(len(queries)), {}

        def down(node: int, who: np.ndarray) -> None:
            low, high, vantage, inner, outer, near, far = self.nodes[node]
            if vantage < 0:
                visited[node] = who
                offer(who, self.order[low:high])
                return
            inside = _distances(queries[who], self.points[[vantage]])[:, 0] <= (inner + outer) / 2
            for child, own in ((near, who[inside]), (far, who[~inside])):
                if len(own):
                    down(child, own)

        def across(node: int, who: np.ndarray) -> None:
            low, high, vantage, inner, outer, near, far = self.nodes[node]
            if vantage < 0:
                who = np.setdiff1d(who, visited.get(node, ()), assume_unique=True)
                if len(who):
                    offer(who, self.order[low:high])
                return
            distance = _distances(queries[who], self.points[[vantage]])[:, 0]
            for child, least in ((near, distance - inner), (far, outer - distance)):
                own = who[least <= limit()[who]]
                if len(own):
                    across(child, own)

        down(0, everyone)
        across(0, everyone)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def _search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
    """Per query the ids and scores of its ``k`` best in this shard; missing ones have score -inf."""
    squares = (vectors * vectors).sum(1)
    longest = squares.max()
    points = np.column_stack([vectors, np.sqrt(longest - squares)])
    sought = np.column_stack([queries, np.zeros(len(queries))])
    lengths = (queries * queries).sum(1)
    best_ids, best = np.full((len(queries), k), np.iinfo(np.int64).max), np.full((len(queries), k), -np.inf)
    best_squares = np.zeros((len(queries), k))
    rounding = 1e-7 * np.sqrt(lengths + longest)  # of distances, which grows with the lengths

    def offer(who: np.ndarray, rows: np.ndarray) -> None:
        for low in range(0, len(who), 1024):
            own = who[low:low + 1024]
            # Component by component sums, so equal vectors get equal scores wherever they stand.
            scores = np.einsum("qd,rd->qr", queries[own], vectors[rows], optimize=False)
            scores[ids[rows] == query_ids[own, None]] = -np.inf
            all_scores = np.concatenate([best[own], scores], axis=1)
            all_ids = np.concatenate([best_ids[own], np.broadcast_to(ids[rows], scores.shape)], axis=1)
            all_squares = np.concatenate([best_squares[own], np.broadcast_to(squares[rows], scores.shape)], axis=1)
            first = np.lexsort([all_ids, -all_scores], axis=1)[:, :k]
            best_squares[own] = np.take_along_axis(all_squares, first, 1)
            best[own], best_ids[own] = np.take_along_axis(all_scores, first, 1), np.take_along_axis(all_ids, first, 1)

    def limit() -> np.ndarray:
        given = np.maximum(lengths + best_squares[:, -1] - 2 * best[:, -1], 0)
        return np.sqrt(longest - best_squares[:, -1] + factor ** 2 * given) + rounding

    VantageTree(points).search(sought, offer, limit)
    return best_ids, best


def _packed(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Rows (id, vector) in parts of about ``size``, each part as one row of raw numbers, and the
    number of parts."""
    parts = max(1, -(-rows.count() // size))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[pa.RecordBatch]] = {}
        for batch in batches:
            of = batch.column("part").to_numpy()
            for part in np.unique(of).tolist():
                found.setdefault(part, []).append(batch.filter(pa.array(of == part)))
        for part, own in found.items():
            table = pa.Table.from_batches(own)
            ids = table["id"].to_numpy().tobytes()
            vectors = pa.concat_arrays([c.flatten() for c in table["vector"].chunks]).to_numpy().tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([ids], pa.binary()), pa.array([vectors], pa.binary())],
                                             names=["part", "ids", "vectors"])

    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    return dealt.repartitionById(parts, F.col("part")).mapInArrow(pack, _PACKED), parts


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0, vec_id: str = "vec_id",
            vector: str = "embedding", shard_rows: int = 8192, block_rows: int = 8192) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each row of ``queries`` (a
    table of the same columns), other than the one with the query's id: ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``, computed in double precision from the given vectors. Equal scores
    are ranked by id. Null vectors, those of another dimension than most, zero vectors and those
    with null or non-finite components take no part, nor do rows with a null id; of rows that
    share an id, each counts."""
    def usable(rows: DataFrame) -> DataFrame:
        own = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return own.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    base = usable(vectors)
    widths = base.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    width = widths["d"] if widths else 0
    fits = F.size("vector") == width
    shards, n_shards = _packed(base.where(fits), shard_rows)
    blocks, n_blocks = _packed(usable(queries).where(fits), block_rows)

    def pairs(table: DataFrame, others: int, own: str, other: str, prefix: str) -> DataFrame:
        return table.select(F.col("part").alias(own), F.col("ids").alias(f"{prefix}_ids"), F.col("vectors").alias(f"{prefix}_vectors"),
                            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    met = (pairs(staged(shards, "shards"), n_blocks, "shard", "block", "base")
           .join(pairs(staged(blocks, "blocks"), n_shards, "block", "shard", "query"), ["shard", "block"]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            ids, query_ids = (np.frombuffer(pair[f"{x}_ids"], np.int64) for x in ("base", "query"))
            found, scores = _search_shard(ids, np.frombuffer(pair["base_vectors"]).reshape(len(ids), -1), query_ids,
                                          np.frombuffer(pair["query_vectors"]).reshape(len(query_ids), -1), k, factor)
            some = np.isfinite(scores)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, some.sum(1))), pa.array(found[some]), pa.array(scores[some])],
                                             names=["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = (met.repartition(min(n_shards * n_blocks, MOST_TASKS), "shard", "block")
            .mapInArrow(search, "query_id long, vec_id long, score double"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
