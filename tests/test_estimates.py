"""Sketch-based and sampled queries against exact brute-force answers on the same tables."""

import math
import os
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from peakstats.plans import counties, tweets

POST_TIME = re.compile(r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$")


def _posts(folder):
    df = pq.read_table(os.path.join(folder, "tweets.parquet")).to_pandas()
    df["location"] = df.user_location.map(lambda s: None if s is None or not s.strip() else s.strip().lower())
    ok = df.posted_text.map(lambda s: bool(s and POST_TIME.match(s)))
    df["day"] = pd.to_datetime(df.posted_text.where(ok), format="%Y-%m-%d %H:%M:%S", errors="coerce").dt.date
    return df


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _within(est, exact, tight, loose):
    return abs(est - exact) <= max(tight[0], tight[1] * exact), abs(est - exact) <= max(loose[0], loose[1] * exact)


def test_distinct_authors_per_location_day(spark, folder):
    df = _posts(folder).dropna(subset=["location", "day"])
    exact = df.groupby(["location", "day"]).user_name.nunique()
    got = {(r.location, r.day): r.authors for r in tweets.approx_distinct_authors_per_location_day(spark, folder).collect()}
    assert set(got) == set(exact.index)
    checks = [_within(got[k], v, (1, 0.05), (2, 0.15)) for k, v in exact.items()]
    assert sum(t for t, _ in checks) >= 0.95 * len(checks) and all(lo for _, lo in checks)


def test_distinct_locations_per_day(spark, folder):
    df = _posts(folder).dropna(subset=["location", "day"])
    exact = df.groupby("day").location.nunique()
    got = {r.day: r.locations for r in tweets.approx_distinct_locations_per_day(spark, folder).collect()}
    assert set(got) == set(exact.index)
    assert all(_within(got[k], v, (1, 0.05), (2, 0.15))[1] for k, v in exact.items())


def _rank_ok(values, value, q, slack_share):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, int(slack_share * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


def test_follower_percentiles(spark, folder):
    df = _posts(folder)
    latest = df.sort_values(["ingested_at", "tweet_id"]).groupby("user_name").user_followers.last()
    members = df.dropna(subset=["location"])[["location", "user_name"]].drop_duplicates()
    members["f"] = members.user_name.map(latest)
    groups = members.groupby("location").f.apply(list)
    got = tweets.approx_follower_percentiles_by_location(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[r.location]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5, 0.01) and _rank_ok(vals, r.p99, 0.99, 0.01)


def test_county_quantiles(spark, folder):
    daily = counties.county_daily_new_cases(spark, folder).toPandas()
    daily["ym"] = pd.to_datetime(daily.report_date).dt.strftime("%Y-%m")
    groups = daily.groupby(["state", "ym"]).new_cases.apply(list)
    for r in counties.approx_county_new_case_quantiles(spark, folder).collect():
        vals = groups[(r.state, r.year_month)]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5, 0.01) and _rank_ok(vals, r.p90, 0.9, 0.01)


def test_heavy_hitters(spark, folder):
    df = _posts(folder).drop_duplicates("tweet_id")
    uses = [t for tags in df.hashtags.dropna() for t in {x.lower() for x in tags if x}]
    n = len(uses)
    exact = pd.Series(uses).value_counts()
    got = {r.tag: r.uses for r in tweets.approx_heavy_hitter_hashtags(spark, folder).collect()}
    assert {t for t, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[t] >= 0.005 * n and abs(c - exact[t]) <= 0.001 * n for t, c in got.items())


def test_sampled_estimate_for_large_locations(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    df = _posts(folder).dropna(subset=["location"]).drop_duplicates("tweet_id")
    exact = df.location.value_counts()
    got = {r.location: r.estimate for r in tweets.sampled_location_post_estimate(spark, folder).collect()}
    big = exact[exact >= 2000]
    assert len(big) >= 1
    assert all(abs(got[loc] - c) <= 0.15 * c for loc, c in big.items())
