"""Top rows per group under a total order.

``row_number() <= k`` over a window partitioned by the group keys lets Spark plan a
``WindowGroupLimit`` on both sides of the shuffle: each map task keeps only its local top k
per group before exchanging rows, so a group holding a third of the table costs one
pre-limited row per task, not a third of the table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int = 1,
                  rank_col: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group of ``keys`` under ``order``.

    ``order`` must be a total order (end it with a label) so that ties resolve the same way
    on every run and partitioning. With ``rank_col`` the 1-based rank is kept as an int column.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)


def top_with_default(df: DataFrame, keys: Sequence[str], value: str, label: str,
                     label_default, value_default, tie_order: Sequence[Column] | None = None
                     ) -> DataFrame:
    """Per group, the label with the largest value strictly above 0; groups whose largest
    value is not positive get ``(label_default, value_default)``. Ties go to ``tie_order``
    (default: smallest label)."""
    order = [F.col(value).desc()] + list(tie_order or [F.col(label).asc()])
    top = top_per_group(df.select(*keys, value, label), keys, order)
    positive = F.col(value) > 0
    return top.select(
        *keys,
        F.when(positive, F.col(label)).otherwise(F.lit(label_default)).alias(label),
        F.when(positive, F.col(value)).otherwise(F.lit(value_default).cast(
            df.schema[value].dataType)).alias(value))
