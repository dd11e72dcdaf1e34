"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from peakstats.session import new_work_path


def staged(rows: DataFrame, purpose: str, group_bytes: int = 128 << 20) -> DataFrame:
    """Write ``rows`` once to the shared folder and read them from there, so that later steps
    neither repeat the work before them nor depend on the executors that did it.

    A task holds about ``group_bytes`` while it writes, and reads at least as much: less is better for
    long rows that go through Python."""
    spark = rows.sparkSession
    path = new_work_path(spark, purpose)
    rows.write.option("parquet.block.size", group_bytes).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
