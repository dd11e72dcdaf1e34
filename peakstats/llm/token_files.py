"""Files of raw token ids with constant-time access by document key.

A shard is a range of documents in ascending order of their key, in two files:

* ``<shard>.ids``: the ids of its documents one after the other, little-endian unsigned integers
  of 2 bytes if the vocabulary allows it, else 4, and nothing else;
* ``<shard>.index``: a numpy archive with the keys and where each document starts (those without a
  key come first), and a minimal perfect hash from key to document. The hash keeps bit arrays of which each key owns one bit; the
  count of bits before it is the key's slot. A stored fingerprint per slot tells keys that the
  shard doesn't have.

The table ``manifest`` beside them lists the shards. Files are written under a name of the task's
own and then renamed, so a repeated task leaves the same complete files.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakstats.llm.tokens import vocabulary
from peakstats.llm.words import mix

MANIFEST = "shard long, documents long, ids long, width int"


class KeyIndex:
    """Minimal perfect hash of 64-bit keys, with a row number and a fingerprint per slot."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, rows: np.ndarray, prints: np.ndarray):
        self.bits, self.sizes, self.rows, self.prints = bits, sizes, rows, prints
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        """Index of the rows of ``keys``; of equal keys, the first row."""
        distinct, first = np.unique(keys, return_index=True)
        left, bits, sizes = distinct.view(np.uint64), [np.zeros(0, np.uint8)], []
        while len(left):
            size = 8 * (len(left) // 4 + 1)  # two bits for each key that is left
            place = cls._place(left, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            bits.append(np.packbits(alone, bitorder="little"))
            sizes.append(size)
            left = left[~alone[place]]
        index = cls(np.concatenate(bits), np.array(sizes, np.int64), np.zeros(len(first), np.int64), np.zeros(len(first), np.uint32))
        slots = index._slots(distinct.view(np.uint64))
        index.rows[slots], index.prints[slots] = first, cls._print(distinct.view(np.uint64))
        return index

    @staticmethod
    def _print(keys: np.ndarray) -> np.ndarray:
        return (mix(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, start = np.full(len(keys), -1), 0
        for level, size in enumerate(self.sizes.tolist()):
            open_ = np.flatnonzero(slots < 0)
            place = self._place(keys[open_], level, size)
            byte, bit = start + (place >> 3), (place & 7).astype(np.uint8)
            owned = (self.bits[byte] >> bit) & 1 == 1
            below = np.bitwise_count(self.bits[byte] & ((np.uint8(1) << bit) - np.uint8(1)))
            slots[open_[owned]] = (self.before[byte] + below)[owned]
            start += size // 8
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, -1 for keys that the fingerprints don't know."""
        keys = np.asarray(keys, np.int64).view(np.uint64)
        slots = self._slots(keys)
        if not len(self.rows):
            return slots
        return np.where((slots >= 0) & (self.prints[slots] == self._print(keys)), self.rows[slots], -1)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text", documents_per_shard: int = 4096) -> None:
    """Encode every whole text, add ``end_id``, and write the files to ``folder``, a new folder on
    a file system that all executors reach. Keys are integers; rows with a null key come first, in
    order of a hash of their text, and can't be looked up. Null texts count as empty, and rows with
    the same key follow each other. ``tokenizer`` is the content of a tokenizer file."""
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    shards = max(1, -(-rows.count() // documents_per_shard))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, known = TaskContext.get().partitionId(), vocabulary(tokenizer)
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        width = 2 if known.largest_id < 1 << 16 and end_id < 1 << 16 else 4
        own, keys, counts = f"{base}/.{uuid.uuid4().hex}", [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        with files.open_output_stream(f"{own}.ids") as out:
            for batch in batches:
                keys.append(batch.column("doc_id").drop_null().to_numpy())
                for _, sizes, ids in known.slices_to_ids(batch.column("text"), end_id):
                    counts.append(sizes)
                    out.write(ids.astype(f"<u{width}").tobytes())
        key, starts = np.concatenate(keys), np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        index, packed = KeyIndex.build(key), io.BytesIO()
        np.savez(packed, keys=key, starts=starts, bits=index.bits, sizes=index.sizes, rows=index.rows, prints=index.prints)
        with files.open_output_stream(f"{own}.index") as out:
            out.write(packed.getvalue())
        for kind in ("ids", "index"):
            files.move(f"{own}.{kind}", f"{base}/{shard:08d}.{kind}")
        yield pa.RecordBatch.from_pylist([{"shard": shard, "documents": len(starts) - 1, "ids": int(starts[-1]), "width": width}],
                                         schema=pa.schema([("shard", pa.int64()), ("documents", pa.int64()), ("ids", pa.int64()), ("width", pa.int32())]))

    order = ["doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))]  # many null keys share out over shards
    ordered = rows.repartitionByRange(shards, *order).sortWithinPartitions(*order)
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def open_shard(folder: str, shard: int, width: int) -> tuple[np.ndarray, np.ndarray, KeyIndex, pa.NativeFile, np.dtype]:
    """Keys, starts, index and open id file of a shard."""
    files, base = fs.FileSystem.from_uri(folder)
    with files.open_input_stream(f"{base}/{shard:08d}.index") as packed:
        own = np.load(io.BytesIO(packed.read()))
    index = KeyIndex(own["bits"], own["sizes"], own["rows"], own["prints"])
    return own["keys"], own["starts"], index, files.open_input_file(f"{base}/{shard:08d}.ids"), np.dtype(f"<u{width}")


def read_document(folder: str, shard: int, width: int, key: int) -> np.ndarray | None:
    """The ids of one document by its key, without reading others; None if the shard lacks it."""
    keys, starts, index, content, kind = open_shard(folder, shard, width)
    with content:
        row = int(index.find(np.array([key]))[0])
        if row < 0:
            return None
        row += len(starts) - 1 - len(keys)
        return np.frombuffer(content.read_at(int(starts[row + 1] - starts[row]) * kind.itemsize, int(starts[row]) * kind.itemsize), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    shards = spark.read.parquet(f"{folder}/manifest").orderBy("shard").collect()  # one row per shard
    before = np.cumsum([0, *(s.ids for s in shards)]).tolist()
    listed = [(i, s.shard, s.width, b) for i, (s, b) in enumerate(zip(shards, before))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            keys, starts, index, content, kind = open_shard(folder, shard["shard"], shard["width"])
            rows = index.find(keys)
            if (rows < 0).any() or (keys[rows] != keys).any():
                raise ValueError(f"the index of shard {shard['shard']} doesn't fit its keys")
            # Rows with the same key follow the first one, which the index names.
            rows = rows + np.arange(len(keys)) - np.searchsorted(keys, keys)
            without = len(starts) - 1 - len(keys)
            rows = np.concatenate([np.arange(without), without + rows])
            ids_of = pa.concat_arrays([pa.nulls(without, pa.int64()), pa.array(keys)])
            with content:
                low = 0
                while low < len(rows):
                    high = max(low + 1, int(np.searchsorted(starts, starts[low] + (2 << 20), side="right")) - 1)
                    own = rows[low:high]
                    size = int(starts[own[-1] + 1] - starts[own[0]]) * kind.itemsize
                    ids = np.frombuffer(content.read_at(size, int(starts[own[0]]) * kind.itemsize), kind).astype("<u4")
                    bounds = np.append(starts[own], starts[own[-1] + 1])
                    texts = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer((4 * (bounds - bounds[0])).astype(np.int32)), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays([ids_of[low:high], pa.array(shard["before"] + bounds[:-1]), pa.array(np.diff(bounds)), texts],
                                                     names=["doc_id", "start", "n_tokens", "ids"])
                    low = high

    table = spark.createDataFrame(listed, "place int, shard long, width int, before long")
    return table.repartitionById(max(1, len(listed)), F.col("place")).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
