"""Keyed document output.

``DocumentLog`` is an idempotent upsert store on the shared file system: each micro-batch
writes its changed documents under its own batch id (a replayed batch overwrites its own
folder), and reading returns the newest document per key. ``ClientDocumentSink`` sends the
same upserts to an external document database through an injected client, in bulk, one
client per partition. ``write_documents`` exports a finished result as JSON documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BATCH_COL = "batch_id"


class DocumentLog:
    """Upserts of documents keyed by ``keys`` into ``path``, one folder per batch.

    Batches land in ``<path>/generation=<g>/batch_id=<n>``. ``compact`` writes the current
    documents as a snapshot (``<path>.snapshots/upto=<n>``) and then adds a row ``(upto,
    generation)`` to the marker table (``<path>.snapshots/latest``), whose earlier rows are never
    touched; later batches go to the next generation. A read lists only the snapshot and the current generation, so both the data
    read and the folders listed stay bounded however long a stream runs. Nothing is deleted:
    retention of old generations is left to the operator of the shared file system. A crash
    between the snapshot and the marker only means the next read is longer, never wrong, and
    replaying a batch rewrites documents that are already current."""

    def __init__(self, path: str, keys: Sequence[str], compact_every: int = 50):
        self.path, self.compact_every = path.rstrip("/"), compact_every
        self.keys = list(keys)
        self.snapshots = f"{self.path}.snapshots"

    def _marker(self, spark: SparkSession) -> tuple[int | None, int]:
        try:
            rows = spark.read.schema("upto long, generation long").parquet(f"{self.snapshots}/latest").collect()
        except AnalysisException:
            return None, 0
        if not rows:
            return None, 0
        row = max(rows, key=lambda r: r.upto)
        return row.upto, row.generation

    def upsert(self, docs: DataFrame, batch_id: int) -> None:
        """Record ``docs`` as the newest version of their keys. Rewriting the same batch id
        replaces that batch's folder, so a retried batch is neither lost nor doubled. Every
        ``compact_every`` batches (0: never) the log is compacted."""
        _, generation = self._marker(docs.sparkSession)
        docs.write.mode("overwrite").parquet(f"{self.path}/generation={generation}/{BATCH_COL}={int(batch_id)}")
        if self.compact_every and batch_id % self.compact_every == self.compact_every - 1:
            self.compact(docs.sparkSession, batch_id)

    def read(self, spark: SparkSession, schema: T.StructType | None = None, before: int | None = None) -> DataFrame:
        """Current documents: the newest version of every key. With ``before``, as they were before
        that batch, so that a batch can be repeated."""
        upto, generation = self._marker(spark)
        batch_schema = None
        if schema is not None:
            batch_schema = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
        parts = []
        try:
            reader = spark.read.schema(batch_schema) if batch_schema is not None else spark.read
            recent = reader.parquet(f"{self.path}/generation={generation}")
            recent = recent if upto is None else recent.filter(F.col(BATCH_COL) > upto)
            parts.append(recent if before is None else recent.filter(F.col(BATCH_COL) < before))
        except AnalysisException:
            if upto is None:
                raise
        if upto is not None:
            parts.append(spark.read.parquet(f"{self.snapshots}/upto={upto}"))
        versions = parts[0]
        for extra in parts[1:]:
            versions = versions.unionByName(extra)
        w = Window.partitionBy(*self.keys).orderBy(F.col(BATCH_COL).desc())
        newest = versions.withColumn("_v", F.row_number().over(w)).filter(F.col("_v") == 1)
        return newest.drop("_v", BATCH_COL)

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Snapshot the documents as of ``batch_id`` and start a new generation. Repeating it for a
        batch that has its snapshot changes nothing."""
        upto, generation = self._marker(spark)
        if upto is not None and upto >= batch_id:
            return
        current = self.read(spark).withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))
        current.write.mode("overwrite").parquet(f"{self.snapshots}/upto={int(batch_id)}")
        spark.range(1).select(F.lit(int(batch_id)).cast("long").alias("upto"),
                              F.lit(generation + 1).cast("long").alias("generation")) \
            .write.mode("append").parquet(f"{self.snapshots}/latest")

    def exists(self, spark: SparkSession) -> bool:
        try:
            self.read(spark).limit(0).collect()
            return True
        except AnalysisException:
            return False


def write_documents(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Export rows as JSON documents (one per line), keeping null fields such as a null
    location instead of dropping them."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


class ClientDocumentSink:
    """Bulk upserts into an external document database.

    ``make_client`` is called once per partition on the executors and must return an object
    with ``upsert_many(collection, key_fields, documents)``; wrap a database driver in such an
    adapter. Documents are sent in chunks of ``chunk_size``. Upserting by key makes a retried
    task harmless."""

    def __init__(self, make_client: Callable[[], object], collection: str, keys: Sequence[str],
                 chunk_size: int = 1000):
        self.make_client = make_client
        self.collection = collection
        self.keys = list(keys)
        self.chunk_size = chunk_size

    def write(self, docs: DataFrame) -> None:
        make_client, collection, keys, size = self.make_client, self.collection, self.keys, self.chunk_size

        def send(rows):
            client = make_client()
            chunk = []
            for row in rows:
                chunk.append(row.asDict(recursive=True))
                if len(chunk) >= size:
                    client.upsert_many(collection, keys, chunk)
                    chunk = []
            if chunk:
                client.upsert_many(collection, keys, chunk)
            close = getattr(client, "close", None)
            if close:
                close()

        docs.foreachPartition(send)
