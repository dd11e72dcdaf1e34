"""Time-series operators over a long table of (entity, period, value).

Windows are partitioned by entity: a single entity's history is bounded by the number of
periods (days or months), so no task ever holds more than one entity's series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_delta(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                   first: str = "self", prev_col: str | None = None) -> DataFrame:
    """``value`` minus the value of the entity's previous row in ``order``.

    ``first`` decides the first row: ``"self"`` (its own value), ``"null"`` or ``"zero"``.
    Rows with a null ``value`` are expected to be filtered beforehand when they must not
    count as the previous row.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order))
    prev = F.lag(F.col(value)).over(w)
    delta = F.col(value) - prev
    if first == "self":
        delta = F.when(prev.isNull(), F.col(value)).otherwise(delta)
    elif first == "zero":
        delta = F.coalesce(delta, F.lit(0))
    result = df.withColumn(out, delta)
    if prev_col:
        result = result.withColumn(prev_col, prev)
    return result


def period_readings(df: DataFrame, keys: Sequence[str], period: Column, day: str, value: str,
                    out: str = "reading") -> DataFrame:
    """One reading per entity and period: ``value`` on the latest ``day`` of the period that
    has a non-null value, the larger value when that day has several."""
    rows = df.filter(F.col(value).isNotNull()).withColumn("_period", period)
    # Two hash aggregations: the largest value of each day, then the value of the latest day
    # (one row per day remains, so the second step needs no tie-break).
    per_day = rows.groupBy(*keys, "_period", day).agg(F.max(value).alias("_v"))
    return (per_day.groupBy(*keys, "_period")
            .agg(F.max_by(F.col("_v"), F.col(day)).alias(out), F.max(day).alias("_last_day")))


def adjacent_period_change(df: DataFrame, keys: Sequence[str], period_index: str, value: str,
                           out: str, missing: str = "none") -> DataFrame:
    """Change of ``value`` from the entity's immediately preceding period.

    ``period_index`` is a consecutive integer index (such as year*12 + month). With
    ``missing="none"`` a period whose predecessor is absent gets NULL. ``missing="zero"``
    reads an absent neighbour as 0 in both directions: every period with a value and
    every period right after one produces a row (the absolute-change semantics of the
    month-end death query use this with ``abs``).
    """
    if missing == "none":
        w = Window.partitionBy(*keys).orderBy(F.col(period_index))
        prev_idx = F.lag(F.col(period_index)).over(w)
        prev_val = F.lag(F.col(value)).over(w)
        return df.withColumn(
            out, F.when(prev_idx == F.col(period_index) - 1, F.col(value) - prev_val))
    if missing != "zero":
        raise ValueError("missing must be 'none' or 'zero'")
    # Each reading speaks for its own period and as the predecessor of the next one; one
    # grouping then meets both neighbours without a self-join.
    spread = df.select(
        *keys, F.explode(F.array(
            F.struct(F.col(period_index).alias("_p"), F.col(value).alias("_cur"),
                     F.lit(None).cast(df.schema[value].dataType).alias("_prev")),
            F.struct((F.col(period_index) + 1).alias("_p"),
                     F.lit(None).cast(df.schema[value].dataType).alias("_cur"),
                     F.col(value).alias("_prev")))).alias("_s"))
    paired = (spread.groupBy(*keys, F.col("_s._p").alias(period_index))
              .agg(F.max("_s._cur").alias("_cur"), F.max("_s._prev").alias("_prev")))
    return paired.withColumn(out, F.coalesce(F.col("_cur"), F.lit(0)) - F.coalesce(F.col("_prev"), F.lit(0))) \
                 .withColumnRenamed("_cur", value).drop("_prev")


def trailing_calendar_mean(df: DataFrame, keys: Sequence[str], day: str, value: str, out: str,
                           days: int = 7) -> DataFrame:
    """Sum of ``value`` over the calendar days ``day - (days-1) .. day`` of the same entity,
    divided by ``days``; days without a row contribute 0."""
    day_number = F.unix_date(F.col(day)).cast("long")
    w = Window.partitionBy(*keys).orderBy(day_number).rangeBetween(-(days - 1), 0)
    return df.withColumn(out, F.coalesce(F.sum(F.col(value)).over(w), F.lit(0)).cast("double") / days)


def global_order_delta(df: DataFrame, entity: str, period: str, value: str, out: str) -> DataFrame:
    """``value`` minus the value of the preceding row in the global order (entity, period),
    so an entity's first period is compared with the previous entity's last; the very first
    row gets 0.

    Within an entity this is a lag partitioned by entity. The cross-entity step needs only
    one row per entity (its last value); that boundary table, ordered once, gives each
    entity's predecessor value. No window ever runs over the whole table in one task.
    """
    w = Window.partitionBy(entity).orderBy(F.col(period))
    inner = df.withColumn("_prev", F.lag(F.col(value)).over(w))
    bounds = df.groupBy(entity).agg(F.max_by(F.col(value), F.col(period)).alias("_last_value"))
    prev_entity = (bounds
                   .withColumn("_entity_prev_last",
                               F.lag(F.col("_last_value")).over(Window.orderBy(F.col(entity))))
                   .select(entity, "_entity_prev_last"))
    joined = inner.join(prev_entity, entity, "left")
    prev = F.coalesce(F.col("_prev"), F.col("_entity_prev_last"))
    return (joined.withColumn(out, F.coalesce(F.col(value) - prev, F.lit(0).cast(df.schema[value].dataType)))
            .drop("_prev", "_entity_prev_last"))
