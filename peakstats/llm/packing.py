"""Packing of token runs into sequences of a fixed capacity.

How runs combine depends on their lengths alone, and there are at most ``capacity`` lengths. So
the plan is made on the count of each length, whatever the size of the corpus: starting with the
longest run, the gap that is left is filled exactly by one, two or three runs from an index of
length sums, as often as their counts allow; where no sum fits exactly, the best-fitting run goes
in and the search goes on with the smaller gap. Spark then numbers the runs of each length and
looks up each one's sequence and offset in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakstats.llm.tokens import vocabulary

RUNS_PER_GROUP = 4096  # runs that are numbered together


def token_pieces(documents: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                 capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The ids of every whole text and an end id, cut into pieces of at most ``capacity``:
    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). Null texts have the end id alone.
    ``tokenizer`` is the content of a tokenizer file."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(tokenizer)
        for batch in batches:
            for first, counts, ids in known.slices_to_ids(batch.column("text"), end_id):
                pieces = -(-counts // capacity)
                owner = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(counts[owner] - start, capacity)
                content = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(owner),
                    [None, pa.py_buffer(4 * np.concatenate([[0], np.cumsum(length)])), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(first + owner)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), content.cast(pa.binary())], names=["doc_id", "piece", "start", "length", "ids"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def _exact(gap: int, left: np.ndarray) -> list[int]:
    """One, two or three available lengths that sum up to ``gap``, the longest first; none: []."""
    if left[gap]:
        return [gap]
    some = left[:gap] > 0
    pairs = np.flatnonzero(some & some[::-1] if gap < 2 else np.concatenate([[False], some[1:] & some[:0:-1]]))
    for a in pairs[::-1][:2].tolist():
        if a != gap - a or left[a] > 1:
            return [a, gap - a]
    sums = np.convolve(some.astype(np.float32), some.astype(np.float32))[:gap + 1] > 0.5
    for a in np.flatnonzero(some & sums[gap:0:-1])[::-1].tolist():
        rest = gap - a
        for b in np.flatnonzero(some[1:rest] & some[rest - 1:0:-1])[::-1][:4].tolist():
            found = [a, b + 1, rest - b - 1]
            if all(left[x] >= n for x, n in Counter(found).items()):
                return found
    return []


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths, each with the number of sequences that are filled with it. Every
    counted run is used once. Each step uses up a length, so the plan has a few rows per length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        if not 0 < length <= capacity:
            raise ValueError(f"a run of {length} tokens doesn't fit a sequence of {capacity}")
        left[length] = count
    plan = []
    while len(lengths := np.flatnonzero(left)):
        chosen, gap, free = [int(lengths[-1])], capacity - int(lengths[-1]), left.copy()
        free[chosen[0]] -= 1
        while gap:
            more = _exact(gap, free)
            if not more:
                fitting = np.flatnonzero(free[:gap + 1])
                if not len(fitting):
                    break
                more = [int(fitting[-1])]
            for length in more:
                free[length] -= 1
            chosen += more
            gap -= sum(more)
        times = min(int(left[x]) // n for x, n in Counter(chosen).items())
        for length in chosen:
            left[length] -= times
        plan.append((chosen, times))
    return plan


def pack(runs: DataFrame, capacity: int = 2048, length: str = "length") -> DataFrame:
    """``runs`` with the columns ``sequence_id`` and ``offset`` added: where each run of tokens
    stands. Sequences hold at most ``capacity`` tokens, without gaps from offset 0. Every run must
    have a length from 1 to ``capacity``. ``runs`` is read several times, so it should be a stored
    table; its rows must not have the added names."""
    counts = {r[0]: r[1] for r in runs.groupBy(length).count().collect()}  # at most `capacity` rows
    slots, used, sequences = [], Counter(), 0
    for chosen, times in plan_sequences(counts, capacity):
        offset = 0
        for x in chosen:
            slots.append((x << 40 | used[x], sequences, offset))
            used[x] += times
            offset += x
        sequences += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 3)

    @F.arrow_udf("struct<sequence_id long, offset long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        key = lengths.cast(pa.int64()).to_numpy() << 40 | numbers.to_numpy()
        slot = table[np.searchsorted(table[:, 0], key, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(slot[:, 1] + key - slot[:, 0]), pa.array(slot[:, 2])], ["sequence_id", "offset"])

    # Number the runs of each length from 0, in groups, so that a frequent length is shared out.
    groups = max(1, sum(counts.values()) // RUNS_PER_GROUP)
    others = [F.col(c) for c in runs.columns]
    grouped = runs.withColumn("_group", F.pmod(F.xxhash64(*others), F.lit(groups)))
    before = Window.partitionBy(length).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (grouped.groupBy(length, "_group").agg(F.count("*").alias("_n"))
             .select(length, "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    order = Window.partitionBy(length, "_group").orderBy(*others)
    numbered = grouped.join(sizes, [length, "_group"]).withColumn("_number", F.col("_before") + F.row_number().over(order) - 1)
    return (numbered.withColumn("_at", place(F.col(length), F.col("_number")))
            .select(*runs.columns, F.col("_at.sequence_id").alias("sequence_id"), F.col("_at.offset").alias("offset")))
