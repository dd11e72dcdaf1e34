"""Property tests: the core operators equal plain-Python brute force on random inputs with
many ties, whatever the row order and partitioning."""

import datetime as dt
import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from peakstats.operators import (adjacent_period_change, global_order_delta, missing_days, previous_delta,
                                 top_per_group, trailing_calendar_mean)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["x", "y", "z", "w"]),
                                   st.integers(-3, 3)), min_size=1, max_size=40)


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 5), k=st.integers(1, 3))
def test_top_k_per_group(spark, rows, parts, k):
    df = spark.createDataFrame(rows, "g string, label string, v int").repartition(parts)
    got = sorted(tuple(r) for r in top_per_group(df, ["g"], [F.col("v").desc(), F.col("label").asc()],
                                                 k=k, rank_col="rank").collect())
    want = []
    for g, grp in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        ordered = sorted(grp, key=lambda r: (-r[2], r[1]))[:k]
        want += [(g, lab, v, i + 1) for i, (_, lab, v) in enumerate(ordered)]
    assert got == sorted(want)


series_strategy = st.dictionaries(st.tuples(st.sampled_from(["p", "q"]), st.integers(1, 8)),
                                  st.integers(0, 50), min_size=1, max_size=12)


@SETTINGS
@given(values=series_strategy, parts=st.integers(1, 4))
def test_adjacent_change_with_missing_as_zero(spark, values, parts):
    df = spark.createDataFrame([(p, m, v) for (p, m), v in values.items()], "p string, m int, v int").repartition(parts)
    got = {(r.p, r.m): r.d for r in adjacent_period_change(df, ["p"], "m", "v", "d", missing="zero").collect()}
    want = {}
    for (p, m), v in values.items():
        for cell in (m, m + 1):
            want[(p, cell)] = values.get((p, cell), 0) - values.get((p, cell - 1), 0)
    assert got == want


@SETTINGS
@given(values=series_strategy, parts=st.integers(1, 4))
def test_adjacent_change_requires_the_previous_period(spark, values, parts):
    df = spark.createDataFrame([(p, m, v) for (p, m), v in values.items()], "p string, m int, v int").repartition(parts)
    got = {(r.p, r.m): r.d for r in adjacent_period_change(df, ["p"], "m", "v", "d", missing="none").collect()}
    want = {(p, m): (v - values[(p, m - 1)] if (p, m - 1) in values else None) for (p, m), v in values.items()}
    assert got == want


@SETTINGS
@given(values=series_strategy, parts=st.integers(1, 4))
def test_global_order_delta(spark, values, parts):
    df = spark.createDataFrame([(p, m, v) for (p, m), v in values.items()], "p string, m int, v int").repartition(parts)
    got = {(r.p, r.m): r.d for r in global_order_delta(df, "p", "m", "v", "d").collect()}
    ordered = sorted(values.items())
    want = {key: (v - ordered[i - 1][1] if i else 0) for i, (key, v) in enumerate(ordered)}
    assert got == want


day_series = st.dictionaries(st.tuples(st.sampled_from(["p", "q"]), st.integers(0, 20)),
                             st.one_of(st.none(), st.integers(-5, 50)), min_size=1, max_size=15)
BASE = dt.date(2020, 3, 1)


@SETTINGS
@given(values=day_series, parts=st.integers(1, 3))
def test_previous_delta_and_trailing_mean(spark, values, parts):
    rows = [(p, BASE + dt.timedelta(days=d), v) for (p, d), v in values.items() if v is not None]
    if not rows:
        return
    df = spark.createDataFrame(rows, "p string, day date, v long").repartition(parts)
    got = {(r.p, r.day): (r.d, r.avg) for r in trailing_calendar_mean(
        previous_delta(df, ["p"], "day", "v", "d", first="self"), ["p"], "day", "v", "avg").collect()}
    want = {}
    for p in {r[0] for r in rows}:
        series = sorted((day, v) for q, day, v in rows if q == p)
        for i, (day, v) in enumerate(series):
            delta = v if i == 0 else v - series[i - 1][1]
            window = sum(w for d2, w in series if 0 <= (day - d2).days <= 6)
            want[(p, day)] = (delta, window / 7)
    assert got == want


@SETTINGS
@given(values=day_series)
def test_missing_days_inside_each_span(spark, values):
    rows = [(p, BASE + dt.timedelta(days=d)) for (p, d) in values]
    df = spark.createDataFrame(rows, "p string, day date")
    got = sorted((r.p, r.day) for r in missing_days(df, ["p"], "day").collect())
    want = []
    for p in {r[0] for r in rows}:
        days = {d for q, d in rows if q == p}
        lo, hi = min(days), max(days)
        want += [(p, lo + dt.timedelta(days=i)) for i in range((hi - lo).days + 1)
                 if lo + dt.timedelta(days=i) not in days]
    assert got == sorted(want)
