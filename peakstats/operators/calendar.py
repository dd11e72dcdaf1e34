"""Calendar gaps: the days inside a span on which an entity has no row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_days(df: DataFrame, keys: Sequence[str], day: str, span: str = "entity") -> DataFrame:
    """Rows ``(*keys, day)`` for every calendar day without a row of that entity.

    ``span="entity"``: from the entity's first to its last day. ``span="table"``: from the
    earliest to the latest day of the whole table, for every entity present. Each entity's
    calendar is generated from its own (bounded) span, then anti-joined with the days present;
    null keys are matched null-safely.
    """
    present = df.select(*keys, day).filter(F.col(day).isNotNull()).dropDuplicates()
    if span == "entity":
        spans = present.groupBy(*keys).agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    elif span == "table":
        # The table-wide span is two scalar subqueries evaluated once.
        lo = present.select(F.min(day)).scalar()
        hi = present.select(F.max(day)).scalar()
        spans = present.select(*keys).dropDuplicates().select(*keys, lo.alias("_lo"), hi.alias("_hi"))
    else:
        raise ValueError("span must be 'entity' or 'table'")
    calendar = spans.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(day))
    cond = [calendar[k].eqNullSafe(present[k]) for k in keys] + [calendar[day] == present[day]]
    return calendar.join(present, cond, "left_anti")
