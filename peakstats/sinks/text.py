"""Key, tab, value text output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_key_value_lines(df: DataFrame, path: str, key: str = "key", value: str = "value") -> None:
    """Write ``key<TAB>value`` lines sorted by key; fails if ``path`` already exists.

    The sort is a range-partitioned global sort, so the part files read in name order give
    the lines in key order without funnelling them through one task."""
    lines = df.orderBy(F.col(key)).select(F.concat_ws("\t", F.col(key), F.col(value)).alias("value"))
    lines.write.mode("errorifexists").text(path)
