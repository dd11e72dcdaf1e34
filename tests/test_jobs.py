"""Path-based jobs: raw CSV input, text and document outputs, partitioned tables and merges."""

import functools
import glob
import json
import os
import shutil

import pytest

from peakstats import jobs
from peakstats.plans import counties, regions, tweets, world


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


def _lines(folder):
    return "".join(open(p).read() for p in sorted(glob.glob(folder + "/part-*")))


def _docs(folder):
    return [json.loads(line) for p in sorted(glob.glob(folder + "/part-*")) for line in open(p)]


def test_death_increase_from_raw_csv_equals_table_result(spark, tables, tmp_path):
    raw = str(tmp_path / "world_csv")
    spark.read.parquet(f"{tables}/world_reports.parquet").write.option("header", True).csv(raw)
    with open(os.path.join(raw, "part-zz-malformed.csv"), "w") as f:
        f.write("sno,observation_date\nnot-a-number,01/31/2020,x,Mainland China,x,bad,bad,bad\n")
    jobs.top_death_increase_job(spark, raw, str(tmp_path / "q2"))
    got = sorted((d["month"], d["province"], d["increase"]) for d in _docs(str(tmp_path / "q2")))
    want = sorted(tuple(r) for r in world.top_death_increase(spark, tables).collect())
    assert got == want and len(got) > 0


def test_icu_share_and_peak_month_text_outputs(spark, tables, tmp_path):
    jobs.top_icu_share_job(spark, f"{tables}/region_reports.parquet", str(tmp_path / "q3"))
    want = "".join(f"{r.key}\t{r.value}\n" for r in regions.icu_share_text_lines(spark, tables).collect())
    assert _lines(str(tmp_path / "q3")) == want
    jobs.peak_month_job(spark, f"{tables}/county_reports.parquet", str(tmp_path / "q4"))
    want = "".join(f"{r.key}\t{r.value}\n" for r in counties.peak_month_text_lines(spark, tables).collect())
    assert _lines(str(tmp_path / "q4")) == want
    with pytest.raises(Exception):
        jobs.peak_month_job(spark, f"{tables}/county_reports.parquet", str(tmp_path / "q4"))


def test_peak_tweet_day_documents_keep_the_null_location(spark, tables, tmp_path):
    jobs.peak_tweet_day_job(spark, f"{tables}/tweets.parquet", str(tmp_path / "q5"), fmt="parquet")
    docs = _docs(str(tmp_path / "q5"))
    assert any(d["location"] is None for d in docs)
    assert len(docs) == tweets.peak_tweet_day(spark, tables).count()


def test_cleaning_jobs_partition_and_quarantine(spark, tables, tmp_path):
    jobs.clean_state_reports_job(spark, f"{tables}/state_reports.parquet", str(tmp_path / "s"), str(tmp_path / "sq"))
    parts = {os.path.basename(p) for p in glob.glob(str(tmp_path / "s" / "month=*"))}
    assert "month=2020-04" in parts
    jobs.clean_county_reports_job(spark, f"{tables}/county_reports.parquet", str(tmp_path / "c"))
    assert spark.read.parquet(str(tmp_path / "c")).count() == counties.clean_county_reports(spark, tables).count()


def _rows(spark, path, *columns):
    df = spark.read.parquet(path)
    return sorted((tuple(r) for r in df.select(*(columns or sorted(df.columns))).collect()), key=repr)


def test_profiles_from_repeated_and_overlapping_loads_equal_one_load(spark, tables, tmp_path):
    posts = spark.read.parquet(f"{tables}/tweets.parquet")
    for name, part in (("a", "tweet_id % 3 < 2"), ("b", "tweet_id % 3 > 0")):
        posts.where(part).write.parquet(str(tmp_path / name))
    out, whole = str(tmp_path / "profiles"), str(tmp_path / "whole")
    for name in ("a", "b", "a"):
        jobs.user_profiles_job(spark, str(tmp_path / name), out)
    jobs.user_profiles_job(spark, f"{tables}/tweets.parquet", whole)
    assert _rows(spark, out) == _rows(spark, whole)
    latest = tweets.user_profiles_latest(spark, tables)
    assert _rows(spark, out, *latest.columns) == sorted((tuple(r) for r in latest.collect()), key=repr)


def test_profiles_that_cannot_be_read_stop_the_job(spark, tables, tmp_path):
    out = tmp_path / "profiles"
    out.mkdir()
    (out / "part-0.parquet").write_bytes(b"not a parquet file, made for this test")
    with pytest.raises(Exception):
        jobs.user_profiles_job(spark, f"{tables}/tweets.parquet", str(out))
    assert (out / "part-0.parquet").read_bytes().startswith(b"not a parquet")


@pytest.mark.parametrize("table, job, split", [
    ("world_reports", jobs.clean_world_reports_job, "sno % 2 = 0"),
    ("county_reports", jobs.clean_county_reports_job, "day(report_date) % 2 = 0"),
    ("state_reports", jobs.clean_state_reports_job, "day_code % 2 = 0"),
    ("tweets", jobs.clean_tweets_job, "tweet_id % 2 = 0")])
def test_loads_in_parts_equal_one_load_and_repeats_change_nothing(spark, tables, tmp_path, table, job, split):
    rows = spark.read.parquet(f"{tables}/{table}.parquet")
    rows.where(split).write.parquet(str(tmp_path / "a"))
    rows.where(f"not coalesce({split}, false)").write.parquet(str(tmp_path / "b"))
    kept = table != "county_reports"

    def load(source, name):
        job(spark, source, str(tmp_path / name), *([str(tmp_path / f"{name}_bad")] if kept else []), fmt="parquet")

    load(f"{tables}/{table}.parquet", "whole")
    for part in ("a", "b", "a"):
        load(str(tmp_path / part), "parts")
    assert _rows(spark, str(tmp_path / "parts")) == _rows(spark, str(tmp_path / "whole"))
    if kept:
        bad = [sorted(map(str, _docs(str(tmp_path / f"{name}_bad")))) for name in ("whole", "parts")]
        assert bad[0] == bad[1] and len(bad[0]) == len(set(bad[0]))


def test_world_cleaning_quarantines_malformed_lines_with_their_text(spark, tmp_path):
    raw = tmp_path / "world.csv"
    # made-up rows: one good, one with an impossible date, one garbled line
    raw.write_text("SNo,ObservationDate,Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered\n"
                   "1,01/31/2020,Alpha,Mainland China,x,5,1,0\n"
                   '2,02/30/2020,"Alpha, X",Mainland China,x,6,1,0\n'
                   "three,01/31/2020,Beta,Mainland China,x,lots,1,0\n")
    out, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    jobs.clean_world_reports_job(spark, str(raw), out, bad)
    assert [(r.province_state, r.confirmed) for r in spark.read.parquet(out).collect()] == [("Alpha", 5.0)]
    quarantined = sorted((d["line"], d["reason"]) for d in _docs(bad))
    assert len(quarantined) == 2
    assert quarantined[0][0] == '2,02/30/2020,"Alpha, X",Mainland China,x,6,1,0' and "month/day/year" in quarantined[0][1]
    assert quarantined[1][0] == "three,01/31/2020,Beta,Mainland China,x,lots,1,0"


def test_clean_tweets_from_a_raw_csv_export(spark, tables, tmp_path):
    from pyspark.sql import functions as F
    raw = str(tmp_path / "posts_csv")
    posts = spark.read.parquet(f"{tables}/tweets.parquet")
    listed = F.when(F.col("hashtags").isNotNull(),
                    F.concat(F.lit("['"), F.array_join("hashtags", "', '"), F.lit("']")))
    posts.withColumn("hashtags", listed).write.option("header", True).option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(raw)
    out, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    jobs.clean_tweets_job(spark, raw, out, bad)
    got = spark.read.parquet(out)
    want = tweets.clean_tweets(spark, tables)
    assert got.count() == want.count()
    pick = lambda df: sorted((r.tweet_id, tuple(r.hashtags or ()), r.body) for r in df.select("tweet_id", "hashtags", "body").collect())
    assert pick(got) == pick(want)


def test_catalogue_and_run_job(spark, tables, tmp_path):
    from peakstats import catalog
    names = catalog.queries()
    assert {"top_province", "peak_month", "tweet_sentiment_classifier", "epidemic_wave_segmentation"} <= set(names)
    assert all(summary for _, summary in catalog.describe())
    jobs.run_query_job(spark, tables, str(tmp_path / "out"), "region_peak_icu_day", "json")
    assert len(_docs(str(tmp_path / "out"))) == regions.region_peak_icu_day(spark, tables).count()


def test_province_latest_overwrites_only_the_days_in_the_input(spark, tables, tmp_path):
    from pyspark.sql import functions as F
    out = str(tmp_path / "latest")
    jobs.province_latest_job(spark, f"{tables}/province_reports.parquet", out)
    full = spark.read.parquet(out)
    days = [r.day for r in full.select("day").distinct().orderBy("day").limit(2).collect()]
    total = full.count()
    second_day = full.filter(F.col("day") == F.lit(days[1])).count()
    # a reload of the first day with one province only: that day is replaced, the rest stays
    part = str(tmp_path / "one_day")
    one = spark.read.parquet(f"{tables}/province_reports.parquet")
    one.filter(F.to_date("reported_at") == F.lit(days[0])).orderBy("province_code").limit(1).write.parquet(part)
    jobs.province_latest_job(spark, part, out)
    again = spark.read.parquet(out)
    assert again.filter(F.col("day") == F.lit(days[0])).count() == 1
    assert again.filter(F.col("day") == F.lit(days[1])).count() == second_day
    jobs.province_latest_job(spark, f"{tables}/province_reports.parquet", out, merge=True)
    assert spark.read.parquet(out).count() == total


def test_loading_the_newest_county_day_rewrites_one_month(spark, tables, tmp_path):
    rows, out = spark.read.parquet(f"{tables}/county_reports.parquet"), tmp_path / "out"
    last = rows.selectExpr("max(report_date)").first()[0]
    rows.where(f"report_date < '{last}'").write.parquet(str(tmp_path / "before"))
    rows.where(f"report_date = '{last}'").write.parquet(str(tmp_path / "newest"))
    jobs.clean_county_reports_job(spark, str(tmp_path / "before"), str(out))
    files = {p.parent.name: p.name for p in out.glob("report_month=*/*.parquet")}
    jobs.clean_county_reports_job(spark, str(tmp_path / "newest"), str(out))
    changed = {m for m, name in {p.parent.name: p.name for p in out.glob("report_month=*/*.parquet")}.items() if files.get(m) != name}
    assert changed == {f"report_month={last:%Y-%m}"} and len(files) > 10
    want = counties.clean_county_reports(spark, tables)
    assert _rows(spark, str(out), *want.columns) == sorted((tuple(r) for r in want.collect()), key=repr)
