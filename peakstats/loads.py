"""Loading feeds day by day into their clean tables, with a record of every load.

The rows of a feed that arrived on the same day are one load. ``load_feed`` merges all loads that have
no record yet and records what each of them brought. Under ``folder`` it keeps, for each feed:

* ``clean/<feed>``: the clean table;
* ``keys/<feed>``: for every key of the clean table, the first load that held it;
* ``quarantine/<feed>``: rejected rows, each once, with the reason;
* ``loads``: one row per load, written last.

Every step gives the same result when it is repeated, and the record comes last. So a run that
died is simply repeated: it takes up the loads without a record and ends like an undisturbed one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakstats import jobs
from peakstats.functions import mdy_date, post_time, utc_day, year_month_text
from peakstats.functions.times import compact_date
from peakstats.plans import counties, provinces, regions, states, tweets, world
from peakstats.session import new_work_path
from peakstats.sinks.tables import append_new, merge_latest, read_existing, replace_partitions
from peakstats.sources import read_table

LOAD = "feed string, load_day date, rows long, rejected long, added long, replaced long"


def merge_region_reports(rows: DataFrame, output_path: str) -> None:
    """Merge region reports into the table of latest figures, partitioned by day. The whole latest
    reports are kept by month in ``<output>_rows``, since their receipt decides about later ones."""
    latest = regions.latest_region_reports_of(rows).withColumn("month", year_month_text("day"))
    source_path = f"{output_path.rstrip('/')}_rows"
    merge_latest(latest, source_path, ["region_code", "day"], [F.col("received_at").desc(), F.col("report_id").desc()], "month")
    months, days = latest.agg(F.collect_set("month"), F.collect_set("day")).first()
    stored = rows.sparkSession.read.schema(latest.schema).parquet(source_path).where(F.col("month").isin(months) & F.col("day").isin(days))
    replace_partitions(regions.region_latest_of(stored), output_path, ["day"])


@dataclass(frozen=True)
class Feed:
    """How a feed is cut into loads and cleaned. ``day`` is the day that a row reports on, null for
    rejected rows; with ``key`` it identifies a row of the clean table (``by_day=False``: without it)."""

    load_day: Callable[[], Column]
    day: Callable[[], Column]
    key: list[str]
    reason: str
    merge: Callable[[DataFrame, str], None]
    by_day: bool = True


def _received() -> Column:
    return utc_day("received_at")


def _reported() -> Column:
    return utc_day("reported_at")


def _world_day() -> Column:
    return mdy_date("observation_date")


def _state_day() -> Column:
    return compact_date("day_code")


FEEDS = {
    "province_reports": Feed(_received, _reported, ["province_code"], "no report time",
                             lambda rows, path: jobs.merge_province_reports(provinces.latest_reports_of(rows), path)),
    "region_reports": Feed(_received, _reported, ["region_code"], "no report time", merge_region_reports),
    "world_reports": Feed(_world_day, _world_day, world.PLACE, "observation_date is not a month/day/year date", jobs.merge_world_reports),
    "county_reports": Feed(lambda: F.col("report_date"), lambda: F.col("report_date"), counties.COUNTY, "no report date", jobs.merge_county_reports),
    "state_reports": Feed(_state_day, _state_day, ["state"], "day_code is not a yyyyMMdd date",
                          lambda rows, path: jobs.merge_state_reports(states.split_state_reports(rows)[0], path)),
    "tweets": Feed(lambda: utc_day("ingested_at"), lambda: utc_day(post_time("posted_text")), ["tweet_id"], "post time is not usable",
                   lambda rows, path: jobs.merge_tweets(tweets.split_tweets(rows)[0], path), by_day=False),
}


def load_feed(rows: DataFrame, name: str, folder: str, repeat: bool = False) -> None:
    """Merge the loads of feed ``name`` in ``rows`` that have no record in ``folder`` yet; with
    ``repeat`` also the others, which changes nothing unless they bring other rows. Loads have to come
    in the order of their days; those of one run may be any number. Rows without a load day are the
    last load."""
    spark, feed = rows.sparkSession, FEEDS[name]
    dated = rows.withColumn("_load", feed.load_day())
    record = read_existing(spark, f"{folder}/loads", LOAD)
    if record is not None and not repeat:
        done = record.where(F.col("feed") == name).select(F.col("load_day").alias("_done"))
        dated = dated.join(done, F.col("_load").eqNullSafe(F.col("_done")), "left_anti")
    if dated.isEmpty():
        return
    day = feed.day()
    good, bad = dated.where(day.isNotNull()), dated.where(day.isNull())
    fields = F.struct(*rows.columns)
    append_new(bad.select(F.to_json(fields, {"ignoreNullFields": "false"}).alias("line"), F.lit(feed.reason).alias("reason")), f"{folder}/quarantine/{name}", "json")
    named = [F.col(c) for c in feed.key] + ([day.alias("day")] if feed.by_day else [])
    keys = good.select(F.to_json(F.struct(*named), {"ignoreNullFields": "false"}).alias("key"), F.col("_load").alias("load_day"),
                       year_month_text(day).alias("month")).distinct().persist()  # else the feed is read again for each use
    if not keys.isEmpty():
        merge_latest(keys, f"{folder}/keys/{name}", ["key"], [F.col("load_day").asc_nulls_last()], "month")
        feed.merge(good.select(*rows.columns), f"{folder}/clean/{name}")
        first = spark.read.schema(keys.schema).parquet(f"{folder}/keys/{name}").select("key", "month", F.col("load_day").alias("first"))
        compared = keys.join(first, ["key", "month"])
    else:
        compared = keys.withColumn("first", F.col("load_day"))
    is_new = F.col("load_day").eqNullSafe(F.col("first"))
    counted = compared.groupBy(F.col("load_day").alias("_day")).agg(F.count_if(is_new).alias("added"), F.count_if(~is_new).alias("replaced"))
    loads = dated.groupBy(F.col("_load").alias("load_day")).agg(F.count("*").alias("rows"), F.count_if(day.isNull()).alias("rejected"))
    both = loads.join(counted, F.col("load_day").eqNullSafe(F.col("_day")), "left")
    news = both.select(F.lit(name).alias("feed"), "load_day", "rows", "rejected", F.coalesce("added", F.lit(0)).alias("added"),
                       F.coalesce("replaced", F.lit(0)).alias("replaced"))
    merge_latest(news, f"{folder}/loads", ["feed", "load_day"], [F.col("rows").desc()], "feed")
    keys.unpersist()


def load_record(spark: SparkSession, folder: str) -> DataFrame:
    """The record of all loads in ``folder`` (see ``load_all``)."""
    return spark.read.schema(LOAD).parquet(f"{folder}/loads").select("feed", "load_day", "rows", "rejected", "added", "replaced")


def load_all(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Load whatever the six feeds in ``tables_dir`` have that ``folder`` has no record of, and return
    the record of all loads: per ``feed`` and ``load_day`` its ``rows``, how many were ``rejected``, how
    many keys it ``added``, and how many it ``replaced`` that an earlier load had brought."""
    for name in FEEDS:
        load_feed(read_table(spark, tables_dir, name), name, folder)
    return load_record(spark, folder)


def daily_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all feeds day by day into new clean tables, and report what each load brought."""
    return load_all(spark, tables_dir, new_work_path(spark, "loads"))


DAILY_LOADS_SQL = f"""
WITH r AS (
  SELECT 'province_reports' AS feed, CAST(timezone('UTC', received_at) AS DATE) AS load_day, true AS good,
         [province_code::VARCHAR, CAST(timezone('UTC', reported_at) AS DATE)::VARCHAR] AS key FROM province_reports
  UNION ALL SELECT 'region_reports', CAST(timezone('UTC', received_at) AS DATE), true,
         [region_code::VARCHAR, CAST(timezone('UTC', reported_at) AS DATE)::VARCHAR] FROM region_reports
  UNION ALL SELECT 'world_reports', {world._DAY_SQL}, {world._DAY_SQL} IS NOT NULL,
         [province_state, country_region, {world._DAY_SQL}::VARCHAR] FROM world_reports
  UNION ALL SELECT 'county_reports', report_date, true, [state, county, fips::VARCHAR, report_date::VARCHAR] FROM county_reports
  UNION ALL SELECT 'state_reports', try_strptime(day_code::VARCHAR, '%Y%m%d')::DATE, try_strptime(day_code::VARCHAR, '%Y%m%d') IS NOT NULL,
         [state, day_code::VARCHAR] FROM state_reports
  UNION ALL SELECT 'tweets', CAST(timezone('UTC', ingested_at) AS DATE), {tweets._POSTED_AT_SQL} IS NOT NULL, [tweet_id::VARCHAR] FROM tweets),
f AS (SELECT feed, key, min(coalesce(load_day, DATE '9999-12-31')) AS first FROM r WHERE good GROUP BY ALL),
k AS (SELECT DISTINCT feed, load_day, key FROM r WHERE good),
c AS (SELECT k.feed, k.load_day, count(*) FILTER (WHERE coalesce(load_day, DATE '9999-12-31') = first) AS added,
             count(*) FILTER (WHERE coalesce(load_day, DATE '9999-12-31') > first) AS replaced
      FROM k JOIN f ON k.feed = f.feed AND k.key IS NOT DISTINCT FROM f.key GROUP BY ALL)
SELECT r.feed, r.load_day, count(*)::BIGINT AS rows, count(*) FILTER (WHERE NOT good)::BIGINT AS rejected,
       coalesce(any_value(added), 0)::BIGINT AS added, coalesce(any_value(replaced), 0)::BIGINT AS replaced
FROM r LEFT JOIN c ON c.feed = r.feed AND c.load_day IS NOT DISTINCT FROM r.load_day GROUP BY r.feed, r.load_day
"""
