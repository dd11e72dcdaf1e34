"""Queries over daily region reports: intensive-care shares, peaks of new positives and
intensive care, merged latest reports, reporting gaps and week-over-week growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakstats.functions import float_text, guarded_ratio, utc_day, week_start
from peakstats.operators import latest_per_key, missing_days, top_per_group, top_with_default
from peakstats.sources import read_table


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "region_reports")


def latest_region_reports_of(reports: DataFrame) -> DataFrame:
    """One report per (region_code, day): latest received_at, then the larger report_id."""
    return latest_per_key(reports.withColumn("day", utc_day("reported_at")), ["region_code", "day"],
                          [F.col("received_at").desc(), F.col("report_id").desc()])


_LATEST_REGION_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(timezone('UTC', reported_at) AS DATE) AS day,
           row_number() OVER (PARTITION BY region_code, CAST(timezone('UTC', reported_at) AS DATE)
                              ORDER BY received_at DESC, report_id DESC) AS rn
    FROM region_reports) t WHERE rn = 1)
"""

# ---------------------------------------------------------------- intensive-care share per day

def top_icu_share_of(reports: DataFrame) -> DataFrame:
    """Per day, the region with the largest intensive-care share of hospitalized patients,
    as a 32-bit float fraction (0 for a zero denominator). Every report with both figures
    competes, corrections included. A day without a positive share gets region '' and 0.0."""
    rows = (reports.filter(F.col("intensive_care").isNotNull() & F.col("total_hospitalized").isNotNull())
            .select(utc_day("reported_at").alias("day"), "region_name",
                    guarded_ratio("intensive_care", "total_hospitalized", as_float32=True).alias("ratio")))
    return top_with_default(rows, ["day"], "ratio", "region_name", "", 0.0) \
        .select("day", "region_name", "ratio").orderBy("day")


def top_icu_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day, the region with the highest share of intensive-care patients among
    all hospitalized patients; rows ordered by day."""
    return top_icu_share_of(_reports(spark, tables_dir))


TOP_ICU_SHARE_SQL = """
WITH r AS (
  SELECT CAST(timezone('UTC', reported_at) AS DATE) AS day, region_name,
         CASE WHEN total_hospitalized = 0 THEN 0.0::FLOAT
              ELSE (intensive_care::DOUBLE / total_hospitalized::DOUBLE)::FLOAT END AS ratio
  FROM region_reports WHERE intensive_care IS NOT NULL AND total_hospitalized IS NOT NULL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY ratio DESC, region_name) AS rn
                       FROM r) t WHERE rn = 1)
SELECT day, CASE WHEN ratio > 0 THEN region_name ELSE '' END AS region_name,
       CASE WHEN ratio > 0 THEN ratio ELSE 0.0::FLOAT END AS ratio
FROM top ORDER BY day
"""


def icu_share_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily intensive-care leader rendered as text lines: key = day as yyyy-MM-dd,
    value = region, a comma and the share in Java float style; sorted by key."""
    return icu_share_text_lines_of(_reports(spark, tables_dir))


def icu_share_text_lines_of(reports: DataFrame) -> DataFrame:
    """``icu_share_text_lines`` over a DataFrame of region reports."""
    top = top_icu_share_of(reports)
    return top.select(F.date_format("day", "yyyy-MM-dd").alias("key"),
                      F.concat(F.col("region_name"), F.lit(","), float_text("ratio")).alias("value")
                      ).orderBy("key")

# ---------------------------------------------------------------- merged latest reports

def region_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch merge: the latest report per region and day, resolving late corrections."""
    return region_latest_of(_reports(spark, tables_dir))


def region_latest_of(reports: DataFrame) -> DataFrame:
    """``region_latest`` over a DataFrame of region reports."""
    return latest_region_reports_of(reports).select(
        "region_code", "day", "region_name", "intensive_care", "total_hospitalized",
        "new_positive", "total_positive", "deaths", "tests_performed")


REGION_LATEST_SQL = f"""
WITH {_LATEST_REGION_CTE}
SELECT region_code, day, region_name, intensive_care, total_hospitalized, new_positive,
       total_positive, deaths, tests_performed FROM latest
"""


def region_icu_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily intensive-care share per region from its latest report of the day: a double,
    0 for a zero denominator, NULL when either figure is missing."""
    latest = latest_region_reports_of(_reports(spark, tables_dir))
    return latest.select("region_code", "day", "region_name",
                         guarded_ratio("intensive_care", "total_hospitalized").alias("share"))


_SHARE_CTE = f"""
{_LATEST_REGION_CTE},
shares AS (SELECT region_code, day, region_name,
                  CASE WHEN total_hospitalized = 0 THEN 0.0
                       ELSE intensive_care::DOUBLE / total_hospitalized END AS share FROM latest)
"""

REGION_ICU_SHARE_DAILY_SQL = f"WITH {_SHARE_CTE} SELECT region_code, day, region_name, share FROM shares"


def region_peak_icu_share_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each region, the day with the highest intensive-care share (ties: earliest)."""
    shares = region_icu_share_daily(spark, tables_dir).filter(F.col("share").isNotNull())
    return top_per_group(shares, ["region_code"], [F.col("share").desc(), F.col("day").asc()]) \
        .select("region_code", "day", "share")


REGION_PEAK_ICU_SHARE_DAY_SQL = f"""
WITH {_SHARE_CTE}
SELECT region_code, day, share FROM (
  SELECT *, row_number() OVER (PARTITION BY region_code ORDER BY share DESC, day) AS rn
  FROM shares WHERE share IS NOT NULL) t WHERE rn = 1
"""

# ---------------------------------------------------------------- peaks of daily figures

def region_peak_new_positive_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each region, the day with the most newly reported positives (ties: earliest)."""
    latest = latest_region_reports_of(_reports(spark, tables_dir)).filter(F.col("new_positive").isNotNull())
    return top_per_group(latest, ["region_code"], [F.col("new_positive").desc(), F.col("day").asc()]) \
        .select("region_code", "region_name", "day", "new_positive")


REGION_PEAK_NEW_POSITIVE_DAY_SQL = f"""
WITH {_LATEST_REGION_CTE}
SELECT region_code, region_name, day, new_positive FROM (
  SELECT *, row_number() OVER (PARTITION BY region_code ORDER BY new_positive DESC, day) AS rn
  FROM latest WHERE new_positive IS NOT NULL) t WHERE rn = 1
"""


def daily_top_region_new_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day, the region with the most newly reported positives (ties: smallest code)."""
    latest = latest_region_reports_of(_reports(spark, tables_dir)).filter(F.col("new_positive").isNotNull())
    return top_per_group(latest, ["day"], [F.col("new_positive").desc(), F.col("region_code").asc()]) \
        .select("day", "region_code", "region_name", "new_positive")


DAILY_TOP_REGION_NEW_POSITIVE_SQL = f"""
WITH {_LATEST_REGION_CTE}
SELECT day, region_code, region_name, new_positive FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY new_positive DESC, region_code) AS rn
  FROM latest WHERE new_positive IS NOT NULL) t WHERE rn = 1
"""


def region_peak_icu_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each region, the day with the most patients in intensive care (ties: earliest)."""
    latest = latest_region_reports_of(_reports(spark, tables_dir)).filter(F.col("intensive_care").isNotNull())
    return top_per_group(latest, ["region_code"], [F.col("intensive_care").desc(), F.col("day").asc()]) \
        .select("region_code", "day", "intensive_care")


REGION_PEAK_ICU_DAY_SQL = f"""
WITH {_LATEST_REGION_CTE}
SELECT region_code, day, intensive_care FROM (
  SELECT *, row_number() OVER (PARTITION BY region_code ORDER BY intensive_care DESC, day) AS rn
  FROM latest WHERE intensive_care IS NOT NULL) t WHERE rn = 1
"""

# ---------------------------------------------------------------- gaps and weekly growth

def region_report_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days inside the table's overall span on which a region sent no report."""
    days = _reports(spark, tables_dir).select("region_code", utc_day("reported_at").alias("day"))
    return missing_days(days, ["region_code"], "day", span="table")


REGION_REPORT_GAPS_SQL = """
WITH d AS (SELECT DISTINCT region_code, CAST(timezone('UTC', reported_at) AS DATE) AS day FROM region_reports),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
cal AS (SELECT r.region_code, CAST(g.day AS DATE) AS day
        FROM (SELECT DISTINCT region_code FROM d) r, span,
             LATERAL (SELECT unnest(generate_series(span.lo::TIMESTAMP, span.hi::TIMESTAMP, INTERVAL 1 DAY)) AS day) g)
SELECT region_code, day FROM cal
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.region_code = cal.region_code AND d.day = cal.day)
"""


def region_week_over_week_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly new positives per region (weeks start on Monday) and the ratio to the
    previous week; NULL when that week has no rows or sums to 0."""
    latest = latest_region_reports_of(_reports(spark, tables_dir))
    weekly = (latest.groupBy("region_code", week_start("day").alias("week_start"))
              .agg(F.sum("new_positive").alias("week_cases")))
    prev_week = Window.partitionBy("region_code").orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    prev = F.max("week_cases").over(prev_week)
    return weekly.select("region_code", "week_start", "week_cases",
                         F.when(prev != 0, F.col("week_cases") / prev).alias("growth"))


REGION_WEEK_OVER_WEEK_GROWTH_SQL = f"""
WITH {_LATEST_REGION_CTE},
w AS (SELECT region_code, CAST(date_trunc('week', day) AS DATE) AS week_start,
             sum(new_positive)::BIGINT AS week_cases FROM latest GROUP BY 1, 2)
SELECT a.region_code, a.week_start, a.week_cases,
       CASE WHEN b.week_cases <> 0 THEN a.week_cases::DOUBLE / b.week_cases END AS growth
FROM w a LEFT JOIN w b ON a.region_code = b.region_code AND b.week_start = a.week_start - 7
"""


def region_peak_death_increase_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each region, the day with the largest one-day rise in cumulative deaths (latest
    report per region and day; the first day has no rise; ties: earliest day)."""
    latest = latest_region_reports_of(_reports(spark, tables_dir)).filter(F.col("deaths").isNotNull())
    w = Window.partitionBy("region_code").orderBy("day")
    rises = latest.select("region_code", "region_name", "day",
                          (F.col("deaths") - F.lag("deaths").over(w)).alias("rise")).filter(F.col("rise").isNotNull())
    return top_per_group(rises, ["region_code"], [F.col("rise").desc(), F.col("day").asc()]) \
        .select("region_code", "region_name", "day", "rise")


REGION_PEAK_DEATH_INCREASE_DAY_SQL = f"""
WITH {_LATEST_REGION_CTE},
r AS (SELECT region_code, region_name, day,
             deaths - lag(deaths) OVER (PARTITION BY region_code ORDER BY day) AS rise
      FROM latest WHERE deaths IS NOT NULL)
SELECT region_code, region_name, day, rise FROM (
  SELECT *, row_number() OVER (PARTITION BY region_code ORDER BY rise DESC, day) AS rn
  FROM r WHERE rise IS NOT NULL) t WHERE rn = 1
"""
