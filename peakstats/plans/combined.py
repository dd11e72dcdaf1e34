"""Queries that bring several feeds together: one daily table of cases for the places of all
feeds, and attention (posts) next to the epidemic (cases) per country and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakstats.functions import year_month_text
from peakstats.operators import complete_daily_totals, previous_delta
from peakstats.plans import counties, provinces, regions, states, tweets, world
from peakstats.sources import read_table

PLACE = ["source", "area", "place", "code"]


def unified_daily_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily table of cumulative and new cases for the places of all five report feeds.

    Each feed's merged rows name a place by ``area``, ``place`` and ``code``, as far as the feed has
    them. New cases are the rise since the place's previous report, the total itself for its
    first, and may be negative after revisions."""
    none = F.lit(None)

    def feed(source: str, rows: DataFrame, day: str, total: str, area=none, place=none, code=none) -> DataFrame:
        return rows.where(F.col(total).isNotNull()).select(
            F.lit(source).alias("source"), area.cast("string").alias("area"), place.cast("string").alias("place"),
            code.cast("long").alias("code"), F.col(day).alias("day"), F.col(total).cast("double").alias("total"))

    feeds = [
        feed("province", provinces.province_latest(spark, tables_dir), "day", "total_cases", code=F.col("province_code")),
        feed("region", regions.region_latest(spark, tables_dir), "day", "total_positive", code=F.col("region_code")),
        feed("world", world.clean_world_reports(spark, tables_dir), "day", "confirmed", F.col("country_region"), F.col("province_state")),
        feed("county", counties.clean_county_reports(spark, tables_dir), "report_date", "cases", F.col("state"), F.col("county"), F.col("fips")),
        feed("state", states.clean_state_reports(spark, tables_dir), "day", "positive", F.col("state")),
    ]
    together = feeds[0]
    for other in feeds[1:]:
        together = together.unionByName(other)
    return previous_delta(together, PLACE, "day", "total", "new_cases", first="self")


UNIFIED_DAILY_CASES_SQL = f"""
WITH pl AS ({provinces.PROVINCE_LATEST_SQL}), rl AS ({regions.REGION_LATEST_SQL}), cw AS ({world.CLEAN_WORLD_REPORTS_SQL}),
cs AS ({states.CLEAN_STATE_REPORTS_SQL}), cc AS (SELECT DISTINCT state, county, fips, report_date, cases FROM county_reports),
u AS (
  SELECT 'province' AS source, NULL::VARCHAR AS area, NULL::VARCHAR AS place, province_code AS code, day, total_cases::DOUBLE AS total FROM pl
  UNION ALL SELECT 'region', NULL, NULL, region_code, day, total_positive FROM rl
  UNION ALL SELECT 'world', country_region, province_state, NULL, day, confirmed FROM cw
  UNION ALL SELECT 'county', state, county, fips, report_date, cases FROM cc
  UNION ALL SELECT 'state', state, NULL, NULL, day, positive FROM cs)
SELECT source, area, place, code, day, total,
       total - coalesce(lag(total) OVER (PARTITION BY source, area, place, code ORDER BY day), 0) AS new_cases
FROM u WHERE total IS NOT NULL
"""


def complete_daily_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A daily case series without gaps or falls for every place of all five report feeds.

    Revised totals are replaced by the closest series that never falls, and days without a report lie
    evenly between their neighbours, so rates and comparisons can build on it."""
    return complete_daily_totals(unified_daily_cases(spark, tables_dir), PLACE, "day", "total")


def country_posts_and_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and month, the posts that came from there next to its new confirmed cases.

    A post comes from a country if a comma-separated part of its author's location is the
    country's name, whatever its case. Posts are counted per part and month before countries
    are looked up, so a location that very many posts share costs a few rows."""
    posts = tweets.with_post_time(read_table(spark, tables_dir, "tweets"))
    located = tweets.distinct_posts(posts.where(F.col("user_location").isNotNull())
                                    .select("tweet_id", "user_location", year_month_text("day").alias("year_month")))
    parts = F.array_distinct(F.transform(F.split("user_location", ","), lambda part: F.lower(F.trim(part))))
    counts = (located.groupBy("user_location", "year_month").agg(F.count("*").alias("posts"))
              .select("year_month", "posts", F.explode(parts).alias("name"))
              .groupBy("name", "year_month").agg(F.sum("posts").alias("posts")))
    cases = world.monthly_confirmed_of(read_table(spark, tables_dir, "world_reports")).withColumn("name", F.lower(F.trim("country_region")))
    per_thousand = F.when(F.col("increase") > 0, 1000 * F.col("posts") / F.col("increase"))
    return (cases.join(counts, ["name", "year_month"], "left").withColumn("posts", F.coalesce("posts", F.lit(0)))
            .select("country_region", "year_month", "posts", F.col("increase").alias("new_confirmed"),
                    per_thousand.alias("posts_per_1000_cases")))


COUNTRY_POSTS_AND_CASES_SQL = f"""
WITH w AS (SELECT *, {world._DAY_SQL} AS day FROM world_reports WHERE confirmed IS NOT NULL),
pd AS (SELECT province_state, country_region, day, max(confirmed) AS confirmed FROM w WHERE day IS NOT NULL GROUP BY ALL),
pm AS (SELECT province_state, country_region, date_trunc('month', day) AS m, arg_max(confirmed, day) AS confirmed FROM pd GROUP BY ALL),
c AS (SELECT country_region, m, sum(confirmed) AS value FROM pm GROUP BY ALL),
p AS (SELECT DISTINCT tweet_id, date_trunc('month', posted_at) AS m, lower(trim(unnest(string_split(user_location, ',')))) AS name
      FROM (SELECT *, {tweets._POSTED_AT_SQL} AS posted_at FROM tweets) t WHERE posted_at IS NOT NULL),
n AS (SELECT name, m, count(*) AS posts FROM p GROUP BY ALL),
r AS (SELECT a.country_region, a.m, coalesce(n.posts, 0) AS posts, a.value - coalesce(b.value, 0) AS new_confirmed
      FROM c a LEFT JOIN c b ON a.country_region IS NOT DISTINCT FROM b.country_region AND b.m = a.m - INTERVAL 1 MONTH
      LEFT JOIN n ON n.name = lower(trim(a.country_region)) AND n.m = a.m)
SELECT country_region, strftime(m, '%Y-%m') AS year_month, posts, new_confirmed,
       CASE WHEN new_confirmed > 0 THEN 1000 * posts / new_confirmed END AS posts_per_1000_cases
FROM r
"""
