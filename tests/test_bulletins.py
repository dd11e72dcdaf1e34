"""Complete series, nearby provinces, the history of figures and the weekly bulletin."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from peakstats import jobs
from peakstats.operators import near_pairs
from peakstats.operators.completion import never_falling
from peakstats.plans import bulletins, combined, provinces
from tests.helpers import table, utc


def closest_by_definition(values):
    """Each place's largest mean up to it of the smallest means from there on."""
    n = len(values)
    return [max(min(float(np.mean(values[a:b + 1])) for b in range(i, n)) for a in range(i + 1)) for i in range(n)]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 60), min_size=1, max_size=14))
def test_never_falling_series_is_the_closest_one(values):
    got = never_falling(np.array(values, float))
    assert got == pytest.approx(closest_by_definition(values))
    if values == sorted(values):
        assert got.tolist() == values


def test_complete_series_by_hand(spark):
    from peakstats.operators import complete_daily_totals
    day = dt.date(2020, 3, 1)
    rows = [(None, day, 4), (None, day + dt.timedelta(3), 10), (None, day + dt.timedelta(4), 8), ("b", day, -2)]
    out = complete_daily_totals(spark.createDataFrame(rows, "place string, day date, total long"), ["place"], "day", "total")
    got = [(r.place, r.day.day, r.reported, r.total, r.new_cases) for r in out.orderBy("place", "day").collect()]
    assert got == [(None, 1, True, 4.0, 4.0), (None, 2, False, 5.666667, 1.666667), (None, 3, False, 7.333333, 1.666667),
                   (None, 4, True, 9.0, 1.666667), (None, 5, True, 9.0, 0.0), ("b", 1, True, -2.0, -2.0)]


def test_complete_series_of_all_feeds(spark, tables_dir):
    place = combined.PLACE
    reported = combined.unified_daily_cases(spark, tables_dir).groupBy(*place).agg(
        F.sum("total").alias("all"), F.count("*").alias("n"), (F.datediff(F.max("day"), F.min("day")) + 1).alias("days"))
    complete = combined.complete_daily_cases(spark, tables_dir).withColumn(
        "first", F.row_number().over(bulletins.Window.partitionBy(*place).orderBy("day")) == 1)
    sums = complete.groupBy(*place).agg(F.sum(F.when(F.col("reported"), F.col("total"))).alias("all"), F.count_if("reported").alias("n"),
                                        F.count("*").alias("days"))
    want = {tuple(r)[:4]: tuple(r)[4:] for r in reported.collect()}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in sums.collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], abs=1e-3) for k in want)
    assert complete.where(~F.col("first") & (F.col("new_cases") < 0)).isEmpty()


def kilometres(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def test_near_pairs_at_poles_and_date_line(spark):
    places = [(0.0, 179.9), (0.0, -179.9), (89.9, 0.0), (89.9, 180.0), (89.9, 90.0), (45.0, 9.0), (45.0, 9.0), (45.0, 10.2), (45.5, 9.9)]
    rows = [(i, *p) for i, p in enumerate(places)]
    got = {tuple(r) for r in near_pairs(spark.createDataFrame(rows, "i long, lat double, lon double"), "i", "lat", "lon", 100.0).collect()}
    assert got == {(i, j) for i, a in enumerate(places) for j, b in enumerate(places) if i != j and kilometres(a, b) <= 100}
    assert {(0, 1), (2, 3), (5, 6)} <= got


def test_cases_near_provinces_equal_brute_force(spark, tables_dir):
    rows = bulletins.province_nearby_cases(spark, tables_dir).collect()
    at = {}
    for r in provinces.province_latest(spark, tables_dir).orderBy("day").collect():
        if r.lat is not None and r.lon is not None:
            at[r.province_code] = (r.lat, r.lon)
    own = {}
    for r in combined.complete_daily_cases(spark, tables_dir).where("source = 'province'").collect():
        key = r.code, r.day - dt.timedelta(r.day.weekday())
        own[key] = own.get(key, 0) + r.new_cases
    near = {a: [b for b in at if b != a and kilometres(at[a], at[b]) <= 100] for a in at}
    want = {(p, w): (cases, len(near[p]), sum(own.get((b, w), 0) for b in near[p])) for (p, w), cases in own.items() if p in at}
    got = {(r.province_code, r.week_start): (r.own_cases, r.neighbours, r.nearby_cases) for r in rows}
    assert len(got) == len(rows) and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-4) for k in want)


def test_history_gives_what_was_known_at_any_moment(spark, small_dir):
    reports = spark.read.parquet(f"{small_dir}/province_reports.parquet")
    history = bulletins.report_history(spark, small_dir).where("source = 'province'").persist()
    for moment in ("2020-04-02T17:30:00", "2020-11-20T03:00:00"):
        then = F.lit(utc(moment))
        known = history.where((F.col("known_from") <= then) & (F.col("known_to").isNull() | (F.col("known_to") > then))).select("code", "day", "total")
        latest = provinces.latest_reports_of(reports.where(F.col("received_at") <= then)).select("province_code", "day", "total_cases")
        assert known.exceptAll(latest).isEmpty() and latest.exceptAll(known).isEmpty() and not latest.isEmpty()
    history.unpersist()


def test_history_in_parts_and_repeated_equals_one_load(spark, tmp_path):
    def report(number, arrived, cases):
        return {"report_id": number, "province_code": 1, "reported_at": utc("2020-03-01T17:00:00"), "received_at": utc(arrived), "total_cases": cases}

    rows = [report(1, "2020-03-01T18:00:00", 5), report(2, "2020-03-02T18:00:00", 5), report(4, "2020-03-03T18:00:00", None),
            report(3, "2020-03-03T18:00:00", 9), report(5, "2020-03-04T18:00:00", 5)]
    path = str(tmp_path / "history")
    for part in ([rows[0], rows[4]], [rows[2]], [rows[1], rows[3]], [rows[3]]):  # late parts, one of them twice
        jobs.merge_report_history(bulletins.readings_of(table(spark, "province_reports", part), "province"), path)
    got = [(r.known_from.day, r.known_to and r.known_to.day, r.total) for r in spark.read.parquet(path).orderBy("known_from").collect()]
    assert got == [(1, 3, 5), (3, 4, None), (4, None, 5)]


def test_only_changed_bulletins_are_issued_again(spark, small_dir, tmp_path):
    path = str(tmp_path / "bulletins")
    weeks = jobs.weekly_bulletins_job(spark, small_dir, path)
    assert len(weeks) == len([f for f in os.listdir(path) if f.startswith("week_start=")]) > 50
    assert jobs.weekly_bulletins_job(spark, small_dir, path) == []
    regions = spark.read.parquet(f"{small_dir}/region_reports.parquet")
    late = regions.orderBy(F.col("reported_at").desc(), "report_id").limit(1).withColumn("received_at", F.lit(utc("2022-01-01T00:00:00")))
    late = late.withColumn("report_id", F.col("report_id") + 10**9).withColumn("intensive_care", F.lit(987654).cast("long"))
    provinces_then = spark.read.parquet(f"{small_dir}/province_reports.parquet")
    after = bulletins.weekly_region_bulletin_of(regions.unionByName(late), provinces_then)
    first_day = late.first().reported_at.date()
    assert jobs.issue_bulletins(after, path) == [first_day - dt.timedelta(first_day.weekday())]
    stored = spark.read.schema(after.schema).parquet(path).select(*after.columns)
    assert stored.exceptAll(after).isEmpty() and after.exceptAll(stored).isEmpty()
