"""Connected components against union-find, and the Spark ML jobs: held-out sentiment
accuracy, a forecast that recovers a known trend, clusters and waves. Rows built here are
made up for the tests."""

import datetime as dt
import os
import re

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from peakstats.models import clusters, forecast, icu, sentiment, waves
from peakstats.operators.graph import connected_components
from peakstats.plans import networks
from peakstats.sources import read_table


def union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_of_a_long_path_and_isolated_nodes(spark):
    pairs = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)] + [("x", "y"), ("y", "x"), ("b", "a")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    nodes = spark.createDataFrame([("lonely",)], "node string")
    got = {r.node: r.component for r in connected_components(edges, nodes).collect()}
    want = union_find(pairs)
    want["lonely"] = "lonely"
    assert got == want


def test_components_of_a_path_whose_second_smallest_node_is_at_the_far_end(spark):
    path = [0, *range(399, 0, -1)]
    got = connected_components(spark.createDataFrame(list(zip(path, path[1:])), "src long, dst long")).collect()
    assert len(got) == 400 and {r.component for r in got} == {0}


def test_author_location_components_match_union_find(spark, data_root):
    folder = os.path.join(data_root, "odd")
    df = pq.read_table(os.path.join(folder, "tweets.parquet"), columns=["user_location", "user_name"]).to_pandas()
    pairs = []
    for loc, user in zip(df.user_location, df.user_name):
        loc = None if loc is None else re.sub(r"^\s+|\s+$", "", loc).lower()
        if loc and user is not None:
            pairs.append(("L" + loc, "U" + user))
    roots = union_find(pairs)
    members = {}
    for node, root in roots.items():
        members.setdefault(root, []).append(node)
    want = {}
    for nodes in members.values():
        locs = sorted(n[1:] for n in nodes if n[0] == "L")
        authors = sum(1 for n in nodes if n[0] == "U")
        for loc in locs:
            want[loc] = (locs[0], authors)
    got = {r.location: (r.group, r.authors) for r in networks.author_location_components(spark, folder).collect()}
    assert got == want


def test_sentiment_held_out_accuracy(spark, data_root, tmp_path):
    model, accuracy = sentiment.train_sentiment_model(spark, os.path.join(data_root, "sf0.01"), str(tmp_path / "model"))
    assert accuracy >= 0.8
    assert os.path.isdir(tmp_path / "model")
    reloaded = sentiment.tweet_sentiment_classifier(spark, os.path.join(data_root, "sf0.01"), str(tmp_path / "model"))
    direct = sentiment.score_posts(model, sentiment.read_table(spark, os.path.join(data_root, "sf0.01"), "tweets"))
    assert sorted(tuple(r) for r in reloaded.collect()) == sorted(tuple(r) for r in direct.collect())
    scored = sentiment.tweet_sentiment_classifier(spark, os.path.join(data_root, "sf0.001"))
    n_posts = pq.read_table(os.path.join(data_root, "sf0.001", "tweets.parquet"), columns=["tweet_id"]) \
        .to_pandas().tweet_id.nunique()
    rows = scored.collect()
    assert len(rows) == n_posts and {r.sentiment for r in rows} <= set(sentiment.LABELS)


def test_forecast_recovers_a_linear_trend(spark):
    start = dt.date(2020, 3, 1)
    rows = [("S", "C", 1, start + dt.timedelta(days=i), 100 + 3 * i) for i in range(40)]
    daily = spark.createDataFrame(rows, "state string, county string, fips long, report_date date, new_cases long")
    got = forecast.forecast_of(daily).orderBy("horizon").collect()
    assert [r.horizon for r in got] == list(range(1, 8))
    assert [r.forecast_date for r in got] == [start + dt.timedelta(days=39 + h) for h in range(1, 8)]
    assert all(abs(r.new_cases - (100 + 3 * (39 + r.horizon))) < 1e-6 for r in got)


def test_curve_clusters_cover_every_county(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = clusters.county_curve_clusters(spark, folder, k=3).collect()
    n = pq.read_table(os.path.join(folder, "county_reports.parquet")).to_pandas() \
        .dropna(subset=["cases"])[["state", "county", "fips"]].drop_duplicates(ignore_index=True)
    assert len(got) == len(n) and {r.cluster for r in got} <= {0, 1, 2}


def test_two_waves_are_found(spark):
    start = dt.date(2020, 3, 1)
    series = [int(100 * max(0.0, 1 - abs(i - 30) / 25)) + int(80 * max(0.0, 1 - abs(i - 120) / 25)) for i in range(160)]
    daily = spark.createDataFrame([(1, start + dt.timedelta(days=i), v) for i, v in enumerate(series)],
                                  "region_code long, day date, new_positive long")
    got = waves.waves_of(daily).orderBy("wave").collect()
    assert [r.wave for r in got] == [1, 2]
    assert got[0].start_day == start and got[1].end_day == start + dt.timedelta(days=159)
    assert abs((got[0].peak_day - start).days - 30) <= 4 and abs((got[1].peak_day - start).days - 120) <= 4
    assert sum(r.new_positive for r in got) == sum(series)


def test_forecast_backtest_beats_baselines_on_a_trend(spark):
    start = dt.date(2020, 3, 1)
    rows = [("S", "C", 1, start + dt.timedelta(days=i), 10 + 5 * i) for i in range(60)]
    daily = spark.createDataFrame(rows, "state string, county string, fips long, report_date date, new_cases long")
    rows = forecast.forecast_backtest(daily).collect()
    assert len(rows) == 4  # sixty days have reports before four of the dates
    for got in rows:
        assert got.rows == 7
        assert got.mae_trend < 1e-6 < got.mae_last_week_mean < got.mae_zero


def test_forecast_knows_the_days_of_the_week(spark):
    start = dt.date(2020, 3, 2)  # a Monday
    shares = [1.1, 1.1, 1.1, 1.1, 1.1, 1.1, 0.4]
    rows = [("S", f"C{k}", None, start + dt.timedelta(days=i), round(1000 * k * shares[i % 7])) for k in (1, 2) for i in range(70)]
    daily = spark.createDataFrame(rows, "state string, county string, fips long, report_date date, new_cases long")
    for r in forecast.forecast_of(daily).collect():
        assert abs(r.new_cases - 1000 * int(r.county[1]) * shares[r.forecast_date.weekday()]) < 1


def test_county_forecasts_beat_both_baselines(spark, data_root):
    total = forecast.county_forecast_backtest(spark, os.path.join(data_root, "sf0.1")).selectExpr(
        "sum(rows * mae_trend) as trend", "sum(rows * mae_last_week_mean) as week", "sum(rows * mae_zero) as zero", "count(*) as dates").first()
    assert total.dates == 20 and total.trend < 0.97 * total.week < total.zero


def test_intensive_care_forecasts_use_only_what_was_known(spark, data_root):
    reports = read_table(spark, os.path.join(data_root, "sf0.1"), "region_reports").persist()
    every = {(r.region_code, r.made_on): r for r in icu.icu_forecasts_of(reports).collect()}
    known = [r for r in every.values() if r.last_known is not None]
    assert sum(abs(r.predicted - r.actual) for r in known) < sum(abs(r.last_known - r.actual) for r in known)
    for made_on in sorted({m for _, m in every})[::12]:
        # what came later says something else entirely, and what was known says the same
        late = F.col("received_at") >= F.lit(made_on + dt.timedelta(days=1)).cast("timestamp")
        changed = reports.withColumn("intensive_care", F.when(late, F.lit(5000)).otherwise(F.col("intensive_care"))) \
            .withColumn("new_positive", F.when(late, F.lit(-7)).otherwise(F.col("new_positive")))
        again = [r for r in icu.icu_forecasts_of(changed).collect() if r.made_on == made_on]
        assert again and all((r.predicted, r.last_known) == (every[r.region_code, made_on].predicted, every[r.region_code, made_on].last_known) for r in again)
        newest = {}
        for r in reports.where(~late & (F.to_date("reported_at") <= F.lit(made_on))).collect():
            key = r.region_code, r.reported_at.date()
            own = r.received_at, r.report_id, r.intensive_care
            newest[key] = max(newest.get(key, own), own, key=lambda v: v[:2])
        for region in {k[0] for k in newest}:
            days = [(d, v[2]) for (one, d), v in newest.items() if one == region and v[2] is not None]
            if (region, made_on) in every:
                assert every[region, made_on].last_known == (max(days)[1] if days else None)
