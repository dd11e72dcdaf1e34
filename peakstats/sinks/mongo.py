"""A MongoDB adapter for ``ClientDocumentSink``.

``pymongo`` is imported only when a client is made on an executor, so the library works
without it; install it on the executors to use this adapter.
"""

from __future__ import annotations

from collections.abc import Sequence


class MongoUpserter:
    """``upsert_many`` through pymongo: one bulk write of ``ReplaceOne(upsert=True)`` per call,
    keyed by the given fields, unordered so one bad document does not stop the rest."""

    def __init__(self, uri: str, database: str):
        try:
            import pymongo
        except ImportError as err:
            raise RuntimeError("the MongoDB sink needs pymongo installed on the executors") from err
        self._pymongo = pymongo
        self._client = pymongo.MongoClient(uri)
        self._db = self._client[database]

    def upsert_many(self, collection: str, keys: Sequence[str], documents: list[dict]) -> None:
        ops = [self._pymongo.ReplaceOne({k: d.get(k) for k in keys}, d, upsert=True) for d in documents]
        if ops:
            self._db[collection].bulk_write(ops, ordered=False)

    def close(self) -> None:
        self._client.close()


def mongo_client_factory(uri: str, database: str):
    """A picklable factory for ``ClientDocumentSink(make_client=...)``."""
    return lambda: MongoUpserter(uri, database)
