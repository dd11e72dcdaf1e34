"""Hand-traced small inputs for the six core queries, covering the behaviours that are easy to
miss: values compete singly, ties, zero winners, absolute versus signed change, missing
months read as zero, float formatting, truncated last fields, unpadded post times, and the
global month order of the hospitalization increments. All rows are made up for the tests."""

import pytest

from peakstats.plans import counties, provinces, regions, tweets, world
from tests.helpers import utc, write_tables


def _province(i, ts, region, province, total):
    return {"report_id": i, "reported_at": utc(ts), "country": "X", "region_code": 1,
            "region_name": region, "province_code": i, "province_name": province,
            "total_cases": total, "received_at": utc(ts)}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_tables(
        spark, folder,
        province_reports=[
            _province(0, "2020-03-01T17:00:00", "North", "Alpha", 10),
            _province(1, "2020-03-01T17:00:00", "North", "Beta", 25),
            _province(2, "2020-03-01T17:00:00", "South", "Delta", 7),
            _province(3, "2020-03-01T17:00:00", "South", "Gamma", 7),
            _province(4, "2020-03-02T17:00:00", "North", "Alpha", 0),
            _province(5, "2020-03-01T18:00:00", "North", "Alpha", 20),
            _province(6, "2020-03-02T17:00:00", "North", "Omega", None),
        ],
        world_reports=[
            {"sno": n, "observation_date": d, "province_state": p, "country_region": c,
             "last_update": "x", "confirmed": 0.0, "deaths": v, "recovered": 0.0}
            for n, (d, p, c, v) in enumerate([
                ("01/31/2020", "Alpha", "Mainland China", 10.0), ("01/31/2020", "Beta", "Mainland China", 4.0),
                ("02/28/2020", "Alpha", "Mainland China", 999.0), ("02/29/2020", "Alpha", "Mainland China", 50.0),
                ("02/29/2020", "Beta", "Mainland China", 9.0), ("03/31/2020", "Alpha", "Mainland China", 30.0),
                ("03/31/2020", "Beta", "Mainland China", 12.5), ("03/31/2020", "Gamma", "Elsewhere", 999.0),
                ("12/31/2020", "Beta", "Mainland China", 15.9), ("01/31/2021", "Alpha", "Mainland China", 999.0),
                ("3/31/2020", "Delta", "Mainland China", None)])],
        region_reports=[
            {"report_id": n, "reported_at": utc(ts), "region_code": n, "region_name": r,
             "intensive_care": ic, "total_hospitalized": th, "received_at": utc(ts)}
            for n, (ts, r, ic, th) in enumerate([
                ("2020-03-01T17:00:00", "North", 1, 3), ("2020-03-01T17:00:00", "South", 25, 100),
                ("2020-03-02T17:00:00", "North", 0, 10), ("2020-03-02T17:00:00", "South", 5, 0),
                ("2020-03-03T17:00:00", "North", 1, 2), ("2020-03-03T17:00:00", "South", 2, 4),
                ("2020-03-04T17:00:00", "South", 1, 10000), ("2020-03-04T17:00:00", "East", None, 5)])],
        county_reports=[
            {"report_date": utc(d + "T00:00:00").date(), "county": c, "state": s, "fips": f,
             "cases": k, "deaths": v}
            for d, c, s, f, k, v in [
                ("2020-03-01", "Adams", "S1", 1, 100, 2.9), ("2020-03-02", "Adams", "S1", 1, 100, 2.9),
                ("2020-04-01", "Adams", "S1", 1, 1, 5.0), ("2020-03-01", "Baker", "S1", 2, 1, 3.0),
                ("2020-05-01", "Baker", "S2", 3, 9, 3.0), ("2020-03-01", "Clark", "S1", 4, 4, 0.0),
                ("2020-06-01", "Dale", "S1", 5, 8, None), ("2020-07-01", "Dale", "S1", 5, 1, 6.0),
                ("2020-01-15", "Essex", "S1", 6, 1, 2.0), ("2021-01-15", "Essex", "S1", 6, 1, 2.0),
                ("2020-02-15", "Essex", "S1", 6, 3, 3.0)]],
        tweets=[
            {"tweet_id": n, "user_name": f"u{n}", "user_location": loc, "posted_text": ts, "body": "b",
             "ingested_at": utc("2020-08-01T00:00:00"), "is_retweet": False, "user_verified": False,
             "user_created": utc("2019-01-01T00:00:00"), "user_followers": 1, "user_friends": 1,
             "user_favourites": 1}
            for n, (loc, ts) in enumerate([
                ("Rome, IT", "2020-07-25 10:00:00"), ("Rome, IT", "2020-07-25 11:00:00"),
                ("Rome, IT", "2020-07-26 09:00:00"), (None, "2020-07-26 09:00:00"),
                ("Oslo", "2020-07-27 09:00:00"), ("Oslo", "2020-07-28 09:00:00"), ("Oslo", "2020-07-28"),
                ("Lima", "2020-02-30 09:00:00"), ("Kyiv", "2020-7-5 1:2:3"), ("Bern", None),
                ("Bern", "2020-07-28T10:00:00"), ("Bern", "")])],
        state_reports=[
            {"day_code": d, "state": s, "hospitalized_cumulative": h}
            for d, s, h in [
                (20200330, "AA", "10"), (20200331, "AA", "20"), (20200430, "AA", "45"),
                (20200331, "BB", "500"), (20200430, "BB", "520"), (20200429, "BB", ""),
                (20200428, "BB", "510.0"), (20200331, "CC", "5"), (20200401, "CC", "n/a")]],
    )


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_top_province_compares_rows_singly(spark, tables):
    got = {(str(r.day), r.region_name): (r.province_name, r.total_cases)
           for r in provinces.top_province(spark, tables).collect()}
    assert got == {("2020-03-01", "North"): ("Beta", 25), ("2020-03-01", "South"): ("Delta", 7),
                   ("2020-03-02", "North"): ("Alpha", 0)}


def test_top_province_per_arrival_hour_forgets_earlier_hours(spark, tables):
    got = {(r.batch_start.hour, str(r.day), r.region_name): r.province_name
           for r in provinces.top_province_per_arrival_hour(spark, tables).collect()}
    assert got[(18, "2020-03-01", "North")] == "Alpha"
    assert got[(17, "2020-03-01", "North")] == "Beta"


def test_death_increase_as_coded(spark, tables):
    assert rows(world.top_death_increase(spark, tables)) == [
        (1, "Alpha", 10), (2, "Alpha", 40), (3, "Alpha", 20), (4, "Alpha", 30), (12, "Beta", 15)]


def test_death_increase_documented(spark, tables):
    assert rows(world.top_death_increase_documented(spark, tables)) == [
        (1, "Alpha", 10), (2, "Alpha", 40), (3, "Beta", 3)]


def test_icu_share_text_lines(spark, tables):
    got = [(r.key, r.value) for r in regions.icu_share_text_lines(spark, tables).collect()]
    assert got == [("2020-03-01", "North,0.33333334"), ("2020-03-02", ",0.0"),
                   ("2020-03-03", "North,0.5"), ("2020-03-04", "South,1.0E-4")]


def test_peak_month_as_coded(spark, tables):
    got = dict(rows(counties.peak_month(spark, tables)))
    assert got == {"Adams": 4, "Baker": 3, "Clark": 0, "Dale": 6, "Essex": 1}


def test_peak_month_documented_differences_cumulative_cases(spark, tables):
    got = {(r.state, r.county): (r.year_month, r.cases) for r in counties.peak_month_documented(spark, tables).collect()}
    assert got[("S1", "Adams")] == ("2020-03", 100)
    assert got[("S1", "Baker")] == ("2020-03", 1)
    assert got[("S2", "Baker")] == ("2020-05", 9)
    assert got[("S1", "Essex")] == ("2020-02", 2)


def test_peak_tweet_day(spark, tables):
    got = {r.user_location: str(r.day) for r in tweets.peak_tweet_day(spark, tables).collect()}
    assert got == {"Rome, IT": "2020-07-25", None: "2020-07-26", "Oslo": "2020-07-27", "Kyiv": "2020-07-05"}


def test_results_do_not_depend_on_partitioning(spark, tables):
    base = rows(provinces.top_province(spark, tables))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert rows(provinces.top_province(spark, tables)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
