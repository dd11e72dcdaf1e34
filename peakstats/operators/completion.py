"""Complete daily series from cumulative counts that have gaps and sometimes fall."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType


def never_falling(values: np.ndarray) -> np.ndarray:
    """The series that never falls and has the smallest sum of squared differences from ``values``.

    Where a value falls below the mean of the run before it, both runs become one with a common mean."""
    sums: list[float] = []
    sizes: list[int] = []
    for value in values.tolist():
        total, size = value, 1
        while sums and sums[-1] * size > total * sizes[-1]:
            total, size = total + sums.pop(), size + sizes.pop()
        sums.append(total)
        sizes.append(size)
    return np.repeat(np.array(sums) / np.array(sizes), sizes)


@F.pandas_udf(ArrayType(DoubleType()))
def _fitted(totals: pd.Series) -> pd.Series:
    return totals.map(never_falling)


def complete_daily_totals(df: DataFrame, keys: Sequence[str], day: str, total: str) -> DataFrame:
    """``(*keys, day, reported, total, new_cases)`` for every calendar day from an entity's first to its last.

    ``df`` has one row per entity and reported day, without null totals. On reported days the total is
    that of the closest series that never falls; between them it rises evenly. New cases are the rise
    since the day before, on the first day the total itself. An entity's series is one array, as long as
    its reported days; only the fit leaves the JVM."""
    reading = F.struct(F.col(day).alias("day"), F.col(total).cast("double").alias("total"))
    series = (df.groupBy(*keys).agg(F.sort_array(F.collect_list(reading)).alias("_read"))
              .withColumn("_fit", _fitted(F.col("_read.total"))))
    steps = F.transform("_read", lambda read, at: F.struct(
        F.get("_read", at - 1)["day"].alias("day_before"), read["day"].alias("last_day"),
        F.coalesce(F.get("_fit", at - 1), F.lit(0.0)).alias("before"), F.get("_fit", at).alias("after")))
    rises = series.select(*keys, F.explode(steps).alias("_step")).select(*keys, "_step.*")
    days = F.sequence(F.coalesce(F.date_add("day_before", 1), "last_day"), "last_day")
    left = F.datediff("last_day", day)
    rise = (F.col("after") - F.col("before")) / F.coalesce(F.datediff("last_day", "day_before"), F.lit(1))
    return (rises.withColumn(day, F.explode(days))
            .select(*keys, day, (left == 0).alias("reported"), F.round(F.col("after") - left * rise, 6).alias("total"),
                    F.round(rise, 6).alias("new_cases")))
