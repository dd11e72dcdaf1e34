"""Build small report tables for tests, with every column of the declared schema."""

from __future__ import annotations

import datetime as dt
import os

from peakstats.sources import SCHEMAS


def utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def write_tables(spark, folder: str, **tables: list[dict]) -> str:
    """Write each named table as ``<folder>/<name>.parquet`` and return the folder."""
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
