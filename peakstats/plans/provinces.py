"""Queries over daily province reports: leading province per day and region, merged latest
reports, daily rises, growth factors, arrival quality and spike detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakstats.functions import utc_day, utc_hour_start
from peakstats.operators import latest_per_key, previous_delta, top_per_group
from peakstats.sources import read_table


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "province_reports")


# ---------------------------------------------------------------- leading province per day

def top_province_of(reports: DataFrame, batch_col: str | None = None) -> DataFrame:
    """Per (day, region_name) the report with the largest total_cases; every report competes
    on its own (values are never summed), ties go to the smallest province_name. With
    ``batch_col`` the competition runs separately within each batch."""
    keys = ([batch_col] if batch_col else []) + ["day", "region_name"]
    rows = (reports.filter(F.col("total_cases").isNotNull())
            .select(*([batch_col] if batch_col else []), utc_day("reported_at").alias("day"),
                    "region_name", "province_name", "total_cases"))
    return top_per_group(rows, keys, [F.col("total_cases").desc(), F.col("province_name").asc()])


def top_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day and region, the province with the highest cumulative positive cases
    over all reports received (resends and corrections compete like any report)."""
    return top_province_of(_reports(spark, tables_dir))


TOP_PROVINCE_SQL = """
SELECT day, region_name, province_name, total_cases FROM (
  SELECT CAST(timezone('UTC', reported_at) AS DATE) AS day, region_name, province_name, total_cases,
         row_number() OVER (PARTITION BY CAST(timezone('UTC', reported_at) AS DATE), region_name
                            ORDER BY total_cases DESC, province_name ASC) AS rn
  FROM province_reports WHERE total_cases IS NOT NULL) t
WHERE rn = 1
"""


def top_province_per_arrival_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading province per day and region computed separately within each hour of
    arrival (``batch_start`` = received_at truncated to the UTC hour), forgetting earlier
    hours: the answer a micro-batch job gives when each batch forgets the previous ones."""
    reports = _reports(spark, tables_dir).withColumn("batch_start", utc_hour_start("received_at"))
    return top_province_of(reports, "batch_start").select(
        "batch_start", "day", "region_name", "province_name", "total_cases")


TOP_PROVINCE_PER_ARRIVAL_HOUR_SQL = """
SELECT batch_start, day, region_name, province_name, total_cases FROM (
  SELECT date_trunc('hour', timezone('UTC', received_at)) AS batch_start,
         CAST(timezone('UTC', reported_at) AS DATE) AS day, region_name, province_name, total_cases,
         row_number() OVER (PARTITION BY date_trunc('hour', timezone('UTC', received_at)),
                                         CAST(timezone('UTC', reported_at) AS DATE), region_name
                            ORDER BY total_cases DESC, province_name ASC) AS rn
  FROM province_reports WHERE total_cases IS NOT NULL) t
WHERE rn = 1
"""


def revised_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days and regions whose leading province, as known at the end of the day (UTC), was later
    overturned or corrected by late reports, or that had none by then. Both leaders come from one
    partially aggregated pass: a day's region costs one row per task."""
    day = utc_day("reported_at")
    leader = F.struct((-F.col("total_cases")).alias("neg_total"), "province_name")
    both = (_reports(spark, tables_dir).filter(F.col("total_cases").isNotNull())
            .groupBy(day.alias("day"), "region_name")
            .agg(F.min(leader).alias("final"), F.min(F.when(utc_day("received_at") <= day, leader)).alias("published")))
    return both.filter(~F.col("final").eqNullSafe(F.col("published"))).select(
        "day", "region_name", F.col("published.province_name").alias("published_province"), (-F.col("published.neg_total")).alias("published_cases"),
        F.col("final.province_name").alias("final_province"), (-F.col("final.neg_total")).alias("final_cases"))


REVISED_LEADERS_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', reported_at) AS DATE) AS day, CAST(timezone('UTC', received_at) AS DATE) AS arrived,
                  region_name, province_name, total_cases FROM province_reports WHERE total_cases IS NOT NULL),
f AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY day, region_name ORDER BY total_cases DESC, province_name) = 1),
p AS (SELECT * FROM r WHERE arrived <= day
      QUALIFY row_number() OVER (PARTITION BY day, region_name ORDER BY total_cases DESC, province_name) = 1)
SELECT f.day, f.region_name, p.province_name AS published_province, p.total_cases AS published_cases,
       f.province_name AS final_province, f.total_cases AS final_cases
FROM f LEFT JOIN p ON p.day = f.day AND p.region_name IS NOT DISTINCT FROM f.region_name
WHERE p.day IS NULL OR p.province_name IS DISTINCT FROM f.province_name OR p.total_cases <> f.total_cases
"""

# ---------------------------------------------------------------- merged latest reports

PROVINCE_COLUMNS = ["province_code", "day", "report_id", "reported_at", "country", "region_code",
                    "region_name", "province_name", "province_abbr", "lat", "lon",
                    "total_cases", "note", "received_at"]


def latest_reports_of(reports: DataFrame) -> DataFrame:
    """One report per (province_code, day): latest received_at, then the larger report_id.
    A null total_cases in the winner stays null."""
    with_day = reports.withColumn("day", utc_day("reported_at"))
    return latest_per_key(with_day, ["province_code", "day"],
                          [F.col("received_at").desc(), F.col("report_id").desc()]
                          ).select(*PROVINCE_COLUMNS)


def province_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch merge: the latest report per province and day, resolving resends and late
    corrections."""
    return latest_reports_of(_reports(spark, tables_dir))


_LATEST_PROVINCE_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(timezone('UTC', reported_at) AS DATE) AS day,
           row_number() OVER (PARTITION BY province_code, CAST(timezone('UTC', reported_at) AS DATE)
                              ORDER BY received_at DESC, report_id DESC) AS rn
    FROM province_reports) t WHERE rn = 1)
"""

PROVINCE_LATEST_SQL = f"""
WITH {_LATEST_PROVINCE_CTE}
SELECT province_code, day, report_id, reported_at, country, region_code, region_name, province_name,
       province_abbr, lat, lon, total_cases, note, received_at FROM latest
"""

# ---------------------------------------------------------------- daily rises

def daily_rises_of(reports: DataFrame) -> DataFrame:
    """Per province and day (latest report, null totals skipped): rise = total_cases minus
    that of the nearest earlier remaining day; the first day has no rise (NULL)."""
    latest = latest_reports_of(reports).filter(F.col("total_cases").isNotNull())
    return previous_delta(latest.select("province_code", "province_name", "day", "total_cases"),
                          ["province_code"], "day", "total_cases", "rise", first="null")


def province_peak_daily_increase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each province, the day with the largest one-day rise in cumulative positives
    (ties: earliest day), with the province name of that day's report."""
    rises = daily_rises_of(_reports(spark, tables_dir)).filter(F.col("rise").isNotNull())
    top = top_per_group(rises, ["province_code"], [F.col("rise").desc(), F.col("day").asc()])
    return top.select("province_code", "province_name", "day", "rise")


_RISES_CTE = f"""
{_LATEST_PROVINCE_CTE},
rises AS (
  SELECT province_code, province_name, day, total_cases,
         total_cases - lag(total_cases) OVER (PARTITION BY province_code ORDER BY day) AS rise
  FROM latest WHERE total_cases IS NOT NULL)
"""

PROVINCE_PEAK_DAILY_INCREASE_SQL = f"""
WITH {_RISES_CTE}
SELECT province_code, province_name, day, rise FROM (
  SELECT *, row_number() OVER (PARTITION BY province_code ORDER BY rise DESC, day ASC) AS rn
  FROM rises WHERE rise IS NOT NULL) t WHERE rn = 1
"""


def province_spike_flags(spark: SparkSession, tables_dir: str, threshold: float = 5.0) -> DataFrame:
    """Province days whose rise is extreme for that province: |rise - median| greater than
    ``threshold`` times the median absolute deviation (robust z-score), with
    score = (rise - median) / MAD. Provinces with MAD 0 are never flagged."""
    rises = daily_rises_of(_reports(spark, tables_dir)).filter(F.col("rise").isNotNull())
    per_province = Window.partitionBy("province_code")
    with_med = rises.withColumn("_med", F.median("rise").over(per_province))
    with_mad = with_med.withColumn("_mad", F.median(F.abs(F.col("rise") - F.col("_med"))).over(per_province))
    dev = F.col("rise") - F.col("_med")
    return (with_mad.filter((F.col("_mad") > 0) & (F.abs(dev) > threshold * F.col("_mad")))
            .select("province_code", "day", "rise", (dev / F.col("_mad")).alias("score")))


PROVINCE_SPIKE_FLAGS_SQL = f"""
WITH {_RISES_CTE},
r AS (SELECT province_code, day, rise FROM rises WHERE rise IS NOT NULL),
m AS (SELECT province_code, median(rise) AS med FROM r GROUP BY province_code),
d AS (SELECT r.province_code, median(abs(r.rise - m.med)) AS mad FROM r JOIN m USING (province_code)
      GROUP BY r.province_code)
SELECT r.province_code, r.day, r.rise, (r.rise - m.med) / d.mad AS score
FROM r JOIN m USING (province_code) JOIN d USING (province_code)
WHERE d.mad > 0 AND abs(r.rise - m.med) > 5 * d.mad
"""

# ---------------------------------------------------------------- growth factor

def province_growth_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day growth factor of cumulative cases per province and day:
    total(day) / total(day - 7), NULL when either is null or missing or the earlier is 0."""
    latest = latest_reports_of(_reports(spark, tables_dir)).select("province_code", "day", "total_cases")
    week_ago = Window.partitionBy("province_code").orderBy(F.unix_date("day")).rangeBetween(-7, -7)
    earlier = F.max("total_cases").over(week_ago)
    return latest.select(
        "province_code", "day", "total_cases",
        F.when(earlier != 0, F.col("total_cases") / earlier).alias("growth"))


PROVINCE_GROWTH_7D_SQL = f"""
WITH {_LATEST_PROVINCE_CTE}
SELECT a.province_code, a.day, a.total_cases,
       CASE WHEN b.total_cases <> 0 THEN a.total_cases::DOUBLE / b.total_cases END AS growth
FROM latest a LEFT JOIN latest b ON a.province_code = b.province_code AND b.day = a.day - 7
"""

# ---------------------------------------------------------------- arrival quality

def province_late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report day: reports received, late ones (more than 24 hours after the report
    time), resends (rows minus distinct report ids) and corrected province-days (more than
    one distinct report id)."""
    rows = _reports(spark, tables_dir).select(
        utc_day("reported_at").alias("day"), "province_code", "report_id",
        ((F.unix_micros("received_at") - F.unix_micros("reported_at")) > 86_400_000_000)
        .cast("long").alias("late"))
    per_id = rows.groupBy("day", "province_code", "report_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("late").alias("late"))
    per_day = per_id.groupBy("day").agg(
        F.sum("n").alias("reports"), F.sum("late").alias("late"),
        (F.sum("n") - F.count_distinct("report_id")).alias("resent"))
    corrected = (per_id.groupBy("day", "province_code").agg(F.count(F.lit(1)).alias("ids"))
                 .groupBy("day").agg(F.count_if(F.col("ids") > 1).alias("corrected")))
    return per_day.join(corrected, "day").select("day", "reports", "late", "resent", "corrected")


PROVINCE_LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', reported_at) AS DATE) AS day, province_code, report_id,
                  received_at > reported_at + INTERVAL 24 HOUR AS late FROM province_reports),
pairs AS (SELECT day, province_code, count(DISTINCT report_id) AS ids FROM r GROUP BY day, province_code)
SELECT day, count(*)::BIGINT AS reports, count(*) FILTER (WHERE late)::BIGINT AS late,
       (count(*) - count(DISTINCT report_id))::BIGINT AS resent,
       (SELECT count(*) FROM pairs p WHERE p.day = r.day AND p.ids > 1)::BIGINT AS corrected
FROM r GROUP BY day
"""

# ---------------------------------------------------------------- reconciliation with regions

def province_region_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and day, the region's reported cumulative positives against the sum over
    its provinces (latest report of each entity and day); lists the pairs that differ or
    where one side is missing, with difference = region_total - provinces_sum."""
    provinces = latest_reports_of(_reports(spark, tables_dir))
    sums = (provinces.groupBy("region_code", "day")
            .agg(F.sum("total_cases").alias("provinces_sum"))
            .withColumn("_has_provinces", F.lit(True)))
    regions = read_table(spark, tables_dir, "region_reports").withColumn("day", utc_day("reported_at"))
    region_latest = latest_per_key(regions, ["region_code", "day"],
                                   [F.col("received_at").desc(), F.col("report_id").desc()])
    totals = region_latest.select("region_code", "day", F.col("total_positive").alias("region_total"),
                                  F.lit(True).alias("_has_region"))
    joined = totals.join(sums, ["region_code", "day"], "full_outer")
    differs = (F.col("_has_region").isNull() | F.col("_has_provinces").isNull()
               | ~F.col("region_total").eqNullSafe(F.col("provinces_sum")))
    return joined.filter(differs).select(
        "region_code", "day", "region_total", "provinces_sum",
        (F.col("region_total") - F.col("provinces_sum")).alias("difference"))


PROVINCE_REGION_RECONCILIATION_SQL = f"""
WITH {_LATEST_PROVINCE_CTE},
sums AS (SELECT region_code, day, sum(total_cases)::BIGINT AS provinces_sum FROM latest GROUP BY region_code, day),
rl AS (SELECT * FROM (
    SELECT region_code, CAST(timezone('UTC', reported_at) AS DATE) AS day, total_positive,
           row_number() OVER (PARTITION BY region_code, CAST(timezone('UTC', reported_at) AS DATE)
                              ORDER BY received_at DESC, report_id DESC) AS rn
    FROM region_reports) t WHERE rn = 1)
SELECT coalesce(rl.region_code, sums.region_code) AS region_code, coalesce(rl.day, sums.day) AS day,
       rl.total_positive AS region_total, sums.provinces_sum,
       rl.total_positive - sums.provinces_sum AS difference
FROM rl FULL OUTER JOIN sums ON rl.region_code = sums.region_code AND rl.day = sums.day
WHERE rl.region_code IS NULL OR sums.region_code IS NULL
   OR rl.total_positive IS DISTINCT FROM sums.provinces_sum
"""


def region_top_province_monthly_rise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and calendar month, the province whose cumulative positives rose most from
    the previous month's last report to this month's last report (latest report per province
    and day, null totals skipped; a province's first month counts from 0; ties: smallest
    province name)."""
    latest = latest_reports_of(_reports(spark, tables_dir)).filter(F.col("total_cases").isNotNull())
    month_end = (latest.groupBy("region_code", "province_code", F.date_format("day", "yyyy-MM").alias("year_month"))
                 .agg(F.max_by(F.struct("total_cases", "province_name"), F.col("day")).alias("_v")))
    rows = month_end.select("region_code", "province_code", "year_month",
                            F.col("_v.total_cases").alias("total_cases"), F.col("_v.province_name").alias("province_name"))
    rises = previous_delta(rows, ["region_code", "province_code"], "year_month", "total_cases", "rise", first="self")
    top = top_per_group(rises, ["region_code", "year_month"], [F.col("rise").desc(), F.col("province_name").asc()])
    return top.select("region_code", "year_month", "province_code", "province_name", "rise")


REGION_TOP_PROVINCE_MONTHLY_RISE_SQL = f"""
WITH {_LATEST_PROVINCE_CTE},
me AS (SELECT region_code, province_code, strftime(day, '%Y-%m') AS year_month,
              arg_max(total_cases, day) AS total_cases, arg_max(province_name, day) AS province_name
       FROM latest WHERE total_cases IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, total_cases - coalesce(lag(total_cases) OVER (PARTITION BY region_code, province_code
                                                             ORDER BY year_month), 0) AS rise FROM me)
SELECT region_code, year_month, province_code, province_name, rise FROM (
  SELECT *, row_number() OVER (PARTITION BY region_code, year_month ORDER BY rise DESC, province_name) AS rn
  FROM r) t WHERE rn = 1
"""
