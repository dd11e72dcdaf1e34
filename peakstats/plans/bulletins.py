"""What is reported about regions and provinces over time: the weekly bulletin, the history of every
figure that was ever current, and the cases around each province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakstats.functions import utc_day, week_start
from peakstats.operators import complete_daily_totals, near_pairs, top_per_group
from peakstats.plans import provinces, regions
from peakstats.sources import read_table

# ---------------------------------------------------------------- weekly bulletin


def _weekly_rises(latest: DataFrame, key: str, counts: dict[str, str], *others) -> DataFrame:
    """Per entity and week, the rise of each cumulative count since its last value before the week."""
    def last_value(count: str):
        return F.max_by(count, F.when(F.col(count).isNotNull(), F.col("day"))).alias(count)

    weekly = latest.groupBy(key, week_start("day").alias("week_start")).agg(*map(last_value, counts), *others)
    earlier = Window.partitionBy(key).orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    rises = {out: F.col(count) - F.coalesce(F.last(count, ignorenulls=True).over(earlier), F.lit(0)) for count, out in counts.items()}
    return weekly.withColumns(rises)


def weekly_region_bulletin_of(region_reports: DataFrame, province_reports: DataFrame) -> DataFrame:
    """``weekly_region_bulletin`` over DataFrames of reports."""
    counts = {"total_positive": "new_cases", "deaths": "new_deaths", "tests_performed": "new_tests"}
    in_care = F.max_by("intensive_care", F.when(F.col("intensive_care").isNotNull(), F.col("day"))).alias("intensive_care")
    weeks = _weekly_rises(regions.region_latest_of(region_reports), "region_code", counts,
                          F.max_by("region_name", "day").alias("region_name"), F.count("*").alias("days"), in_care)
    rises = _weekly_rises(provinces.latest_reports_of(province_reports), "province_code", {"total_cases": "rise"},
                          F.max_by("region_code", "day").alias("region_code")).where(F.col("rise").isNotNull())
    hardest = top_per_group(rises, ["region_code", "week_start"], [F.col("rise").desc(), F.col("province_code").asc()])
    hardest = hardest.select("region_code", "week_start", F.col("province_code").alias("top_province"), F.col("rise").alias("top_province_cases"))
    positivity = F.when(F.col("new_tests") > 0, F.col("new_cases") / F.col("new_tests"))
    return weeks.join(hardest, ["region_code", "week_start"], "left").select(
        "region_code", "week_start", "region_name", "days", "new_cases", "new_deaths", "new_tests",
        positivity.alias("positivity"), "intensive_care", "top_province", "top_province_cases")


def weekly_region_bulletin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and week (from Monday), new cases, deaths and tests, the share of positive tests,
    patients in intensive care, and the province with the largest rise.

    Rises are measured from the last value known before the week, so missing days lose nothing. A
    province counts for the region that it reported under last in that week."""
    return weekly_region_bulletin_of(read_table(spark, tables_dir, "region_reports"), read_table(spark, tables_dir, "province_reports"))


_EARLIER_SQL = "ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
WEEKLY_REGION_BULLETIN_SQL = f"""
WITH rl AS ({regions.REGION_LATEST_SQL}), pl AS ({provinces.PROVINCE_LATEST_SQL}),
w AS (SELECT region_code, date_trunc('week', day)::DATE AS week_start, arg_max(region_name, day) AS region_name, count(*) AS days,
             arg_max(total_positive, day) FILTER (total_positive IS NOT NULL) AS c, arg_max(deaths, day) FILTER (deaths IS NOT NULL) AS d,
             arg_max(tests_performed, day) FILTER (tests_performed IS NOT NULL) AS t,
             arg_max(intensive_care, day) FILTER (intensive_care IS NOT NULL) AS intensive_care
      FROM rl GROUP BY 1, 2),
r AS (SELECT *, c - coalesce(last_value(c IGNORE NULLS) OVER (PARTITION BY region_code {_EARLIER_SQL}), 0) AS new_cases,
             d - coalesce(last_value(d IGNORE NULLS) OVER (PARTITION BY region_code {_EARLIER_SQL}), 0) AS new_deaths,
             t - coalesce(last_value(t IGNORE NULLS) OVER (PARTITION BY region_code {_EARLIER_SQL}), 0) AS new_tests FROM w),
pw AS (SELECT province_code, date_trunc('week', day)::DATE AS week_start, arg_max(region_code, day) AS region_code,
              arg_max(total_cases, day) FILTER (total_cases IS NOT NULL) AS c FROM pl GROUP BY 1, 2),
pr AS (SELECT *, c - coalesce(last_value(c IGNORE NULLS) OVER (PARTITION BY province_code {_EARLIER_SQL}), 0) AS rise FROM pw),
top AS (SELECT * FROM pr WHERE rise IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY region_code, week_start ORDER BY rise DESC, province_code) = 1)
SELECT r.region_code, r.week_start, r.region_name, r.days, new_cases, new_deaths, new_tests,
       CASE WHEN new_tests > 0 THEN new_cases / new_tests END AS positivity, intensive_care,
       top.province_code AS top_province, top.rise AS top_province_cases
FROM r LEFT JOIN top USING (region_code, week_start)
"""

# ---------------------------------------------------------------- history of the figures

REPORT = ["source", "code", "day"]


def readings_of(reports: DataFrame, source: str) -> DataFrame:
    """The figures of province or region reports by place, day and time of arrival."""
    region = source == "region"
    return reports.select(
        F.lit(source).alias("source"), F.col("region_code" if region else "province_code").alias("code"), utc_day("reported_at").alias("day"),
        "received_at", "report_id", F.col("total_positive" if region else "total_cases").alias("total"),
        (F.col("intensive_care") if region else F.lit(None)).cast("long").alias("intensive_care"))


def history_of(readings: DataFrame) -> DataFrame:
    """The unbroken periods in which a place's figures for a day were current, from ``readings_of``."""
    current = top_per_group(readings, [*REPORT, "received_at"], [F.col("report_id").desc()])
    figures = F.struct("total", "intensive_care")
    by_arrival = Window.partitionBy(*REPORT).orderBy("received_at")
    before = F.lag(figures).over(by_arrival)  # null only before the first report
    changed = current.withColumn("_same", before.isNotNull() & before.eqNullSafe(figures)).where(~F.col("_same"))
    return changed.select(*REPORT, F.col("received_at").alias("known_from"), F.lead("received_at").over(by_arrival).alias("known_to"),
                          "total", "intensive_care")


def report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every figure of province and region reports that was ever current, with the time it was valid.

    The rows with ``known_from`` at or before a moment, and ``known_to`` after it or null, are what was
    known at that moment. Resends that change no figure start no new period."""
    return history_of(readings_of(read_table(spark, tables_dir, "province_reports"), "province")
                      .unionByName(readings_of(read_table(spark, tables_dir, "region_reports"), "region")))


REPORT_HISTORY_SQL = """
WITH r AS (
  SELECT 'province' AS source, province_code AS code, reported_at, received_at, report_id, total_cases AS total, NULL::BIGINT AS intensive_care FROM province_reports
  UNION ALL SELECT 'region', region_code, reported_at, received_at, report_id, total_positive, intensive_care FROM region_reports),
c AS (SELECT *, CAST(timezone('UTC', reported_at) AS DATE) AS day FROM r
      QUALIFY row_number() OVER (PARTITION BY source, code, day, received_at ORDER BY report_id DESC) = 1),
p AS (SELECT *, row_number() OVER w AS n, lag(total) OVER w AS t, lag(intensive_care) OVER w AS i FROM c
      WINDOW w AS (PARTITION BY source, code, day ORDER BY received_at))
SELECT source, code, day, received_at AS known_from, lead(received_at) OVER (PARTITION BY source, code, day ORDER BY received_at) AS known_to,
       total, intensive_care
FROM p WHERE n = 1 OR t IS DISTINCT FROM total OR i IS DISTINCT FROM intensive_care
"""

# ---------------------------------------------------------------- cases around a province


def province_nearby_cases(spark: SparkSession, tables_dir: str, radius_km: float = 100.0) -> DataFrame:
    """Per province and week (from Monday), its new cases and those of all provinces at most ``radius_km``
    away, in any region. A province lies where its latest report with a position puts it; those
    without one are left out."""
    latest = provinces.province_latest(spark, tables_dir)
    placed = (latest.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).groupBy("province_code")
              .agg(F.max_by(F.struct("lat", "lon"), "day").alias("at")).select("province_code", "at.*"))
    pairs = near_pairs(placed, "province_code", "lat", "lon", radius_km)
    daily = complete_daily_totals(latest.where(F.col("total_cases").isNotNull()), ["province_code"], "day", "total_cases")
    weekly = daily.groupBy("province_code", week_start("day").alias("week_start")).agg(F.round(F.sum("new_cases"), 6).alias("own_cases"))
    around = (pairs.join(weekly.withColumnRenamed("province_code", "neighbour"), "neighbour")
              .groupBy("province_code", "week_start").agg(F.round(F.sum("own_cases"), 6).alias("nearby_cases")))
    counts = placed.join(pairs, "province_code", "left").groupBy("province_code").agg(F.count("neighbour").alias("neighbours"))
    return (weekly.join(counts, "province_code").join(around, ["province_code", "week_start"], "left")
            .select("province_code", "week_start", "own_cases", "neighbours", F.coalesce("nearby_cases", F.lit(0.0)).alias("nearby_cases")))
