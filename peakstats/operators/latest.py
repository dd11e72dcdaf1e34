"""Merging of repeated reports: the latest row per key, and exact-duplicate removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from peakstats.operators.ranking import top_per_group


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``newest_first`` (such as latest arrival, then the
    larger report id). All columns of the winning row are kept unchanged."""
    return top_per_group(df, keys, newest_first, k=1)


def distinct_rows(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Drop exact duplicate rows. When rows equal on ``key`` are known to be identical,
    deduplicating on ``key`` alone hashes fewer bytes for the same result."""
    return df.dropDuplicates(list(key)) if key else df.dropDuplicates()
