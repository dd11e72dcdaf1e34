"""SimHash fingerprints of texts, and groups of texts with nearly equal fingerprints.

Fingerprints that differ in few bits are found without comparing all pairs:

1. The 64 bits are cut into bands. Two fingerprints within the distance agree on all bands but
   as many as the distance, so each fingerprint is filed under every such choice of bands. With
   distance 2 and 11 bands a file leaves 12 bits free: it can't hold more than 4,096 different
   fingerprints, however many documents there are.
2. Inside a file a pivot table holds the Hamming distance of each fingerprint to reference
   fingerprints. By the triangle inequality two fingerprints can't be nearer than the largest
   difference of their rows; pairs beyond the distance go, the others are verified bit by bit.
3. Each file returns a tree of its links rather than all pairs, and connected components join
   the trees.

Equal fingerprints are one node, so that copies cost nothing however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakstats.llm.storage import staged
from peakstats.llm.words import text_slices, words_of
from peakstats.operators.graph import connected_components

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Reference fingerprints of the pivot table.
PIVOTS = np.random.default_rng(64).integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _fingerprints(column: pa.Array, shingle: int, seed: int) -> np.ndarray:
    words = words_of(column)
    counts = np.diff(words.bounds)
    result = np.zeros(len(column), np.uint64)
    if not len(words.starts):
        return result
    # The words again, each followed by one space: a shingle is then one range of bytes.
    sizes = words.ends - words.starts + 1
    ends = np.cumsum(sizes)
    starts = ends - sizes
    data = np.full(int(ends[-1]), 32, np.uint8)
    inside = np.ones(len(data), bool)
    inside[ends - 1] = False
    data[inside] = _LOWER[words.data[np.repeat(words.starts - starts, sizes)[inside] + np.flatnonzero(inside)]]
    # A text of n words has n - shingle + 1 shingles; a shorter one is a single shingle.
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    first = np.repeat(words.bounds[:-1] - bounds[:-1], shingles) + np.arange(bounds[-1])
    last = np.minimum(first + shingle, np.repeat(words.bounds[1:], shingles)) - 1
    content, digest = data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(content[a:b], seed) for a, b in
                          zip(starts[first].tolist(), (ends[last] - 1).tolist(), strict=True)), np.uint64, len(first))
    some = np.flatnonzero(shingles)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.add.reduceat(bits, bounds[some], axis=0, dtype=np.int32)
    result[some] = np.packbits(2 * ones > shingles[some, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return result


def fingerprint(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """SimHash (64 bits as a long) of a text column. The words are those between ASCII white
    space, with A-Z in lower case; each run of ``shingle`` words, repeats included, is hashed by
    XXH64, and a bit is set if more than half the hashes have it. Texts with fewer words hash
    all of them as one run; null texts and those without words have fingerprint 0."""

    @F.arrow_udf("long")
    def of(column: pa.Array) -> pa.Array:
        parts = [_fingerprints(texts, shingle, seed).view(np.int64) for _, texts in text_slices(column)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))

    return of(text)


def _bands(distance: int, free_bits: int = 12) -> list[int]:
    """Masks of all bands but ``distance`` ones, that leave about ``free_bits`` free."""
    count = max(distance + 1, round(64 * distance / free_bits))
    edges = [64 * i // count for i in range(count + 1)]
    bands = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [2**64 - 1 - sum(left_out) for left_out in combinations(bands, distance)]


def _file_links(files: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Of files (rows) with equally many fingerprints: (from, to) links that connect whatever
    is within ``distance`` inside a file."""
    table = np.bitwise_count(files[:, :, None] ^ PIVOTS).astype(np.int8)
    n = files.shape[1]
    near = np.zeros((len(files), n, n), bool)
    for row in range(n):  # discard by the pivot table, then verify the survivors
        near[:, row] = np.abs(table - table[:, row, None]).max(axis=2) <= distance
    file, a, b = np.nonzero(near)
    near[file, a, b] = np.bitwise_count(files[file, a] ^ files[file, b]) <= distance
    label = np.broadcast_to(np.arange(n, dtype=np.int16), files.shape)
    while True:  # the smallest place that is reachable
        lower = np.where(near, label[:, None, :], np.int16(n)).min(axis=2)
        lower = np.take_along_axis(lower, lower, axis=1)
        if (lower == label).all():
            break
        label = lower
    file, place = np.nonzero(label != np.arange(n))
    return files[file, label[file, place]], files[file, place]


def fingerprint_links(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (src, dst) that connect the distinct values of a one-column table of fingerprints
    exactly as linking all pairs within ``distance`` bits would."""
    value = F.col(fingerprints.columns[0])
    if distance == 0:
        return fingerprints.select(value.alias("src"), value.alias("dst")).limit(0)
    masks = F.array(*[F.lit(m - 2**64 if m >= 2**63 else m) for m in _bands(distance)])
    # Fingerprints are small and their bands many: share them out before they multiply.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filed = (fingerprints.repartition(tasks).select(value.alias("value"), F.posexplode(masks).alias("band", "mask"))
             .groupBy("band", F.col("value").bitwiseAND(F.col("mask")).alias("key"))
             .agg(F.collect_list("value").alias("values")).where(F.size("values") > 1).select("values"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0)
            sizes = values.value_lengths().to_numpy()
            flat = values.flatten().to_numpy().view(np.uint64)
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes):
                own = starts[sizes == size]
                step = max(1, (1 << 21) // int(size) ** 2)
                for low in range(0, len(own), step):
                    src, dst = _file_links(flat[own[low:low + step, None] + np.arange(size)], distance)
                    yield pa.RecordBatch.from_arrays([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))],
                                                     names=["src", "dst"])

    return filed.mapInArrow(links, "src long, dst long").distinct()


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document: the smallest id
    that links of at most ``distance`` differing bits lead to, its own included. Rows with a null
    id keep their fingerprint and have no component of their own id; an empty table gives none."""
    prints = staged(documents.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fingerprint")),
                    "simhash")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = fingerprint_links(nodes.where(F.col("first_id").isNotNull()).select("fingerprint"), distance)
    named = (links.join(nodes.select(F.col("fingerprint").alias("src"), F.col("first_id").alias("a")), "src")
             .join(nodes.select(F.col("fingerprint").alias("dst"), F.col("first_id").alias("b")), "dst").select("a", "b"))
    joined = connected_components(named, src="a", dst="b").withColumnRenamed("node", "first_id")
    components = (nodes.join(joined, "first_id", "left")
                  .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
