"""Queries over daily cumulative county reports: daily new cases, monthly peaks, the
busiest counties per month, rolling averages, revisions, rollups and quantiles.

A county is identified by (state, county, fips) with null fips equal to null fips; names
alone are not unique. Exact duplicate rows are removed before differencing, keyed on the
four columns that determine a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakstats.functions import last_field_value, year_month_text
from peakstats.operators import (distinct_rows, previous_delta, top_per_group, top_with_default,
                                 trailing_calendar_mean)
from peakstats.sources import read_table

COUNTY = ["state", "county", "fips"]
_ROW_KEY = ["county", "fips", "report_date", "state"]


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "county_reports")


def daily_new_cases_of(reports: DataFrame) -> DataFrame:
    """Daily new cases per county: cases minus the county's previous non-null report, or
    the cases themselves for its first report; negative values (revisions) are kept."""
    rows = distinct_rows(reports, _ROW_KEY).filter(F.col("cases").isNotNull())
    return previous_delta(rows.select(*COUNTY, "report_date", "cases"), COUNTY, "report_date",
                          "cases", "new_cases", first="self")


def county_daily_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily new cases per county derived from cumulative counts."""
    return daily_new_cases_of(_reports(spark, tables_dir)).select(*COUNTY, "report_date", "new_cases")


_NEW_CASES_CTE = """
dedup AS (SELECT DISTINCT state, county, fips, report_date, cases FROM county_reports WHERE cases IS NOT NULL),
daily AS (SELECT state, county, fips, report_date, cases,
                 cases - coalesce(lag(cases) OVER (PARTITION BY state, county, fips ORDER BY report_date), 0)
                   AS new_cases FROM dedup)
"""

COUNTY_DAILY_NEW_CASES_SQL = f"WITH {_NEW_CASES_CTE} SELECT state, county, fips, report_date, new_cases FROM daily"


def county_rolling_7day_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing average of daily new cases per county and reported day (calendar
    days without a report count as 0)."""
    daily = county_daily_new_cases(spark, tables_dir)
    return trailing_calendar_mean(daily, COUNTY, "report_date", "new_cases", "avg7", days=7)


COUNTY_ROLLING_7DAY_NEW_CASES_SQL = f"""
WITH {_NEW_CASES_CTE}
SELECT a.state, a.county, a.fips, a.report_date, a.new_cases,
       (SELECT sum(b.new_cases) FROM daily b WHERE b.state = a.state AND b.county = a.county
          AND b.fips IS NOT DISTINCT FROM a.fips AND b.report_date BETWEEN a.report_date - 6 AND a.report_date
       ) / 7.0 AS avg7
FROM daily a
"""


def county_peak_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each county, the seven days with the most new cases per 100,000 inhabitants, ranked within
    its state (``day`` is the last of the seven; ties: the earliest). Days without a report add
    nothing; counties without a known population are left out."""
    week = Window.partitionBy(*COUNTY).orderBy(F.unix_date("report_date")).rangeBetween(-6, 0)
    weeks = county_daily_new_cases(spark, tables_dir).filter(F.col("fips").isNotNull()).select(
        *COUNTY, F.col("report_date").alias("day"), F.sum("new_cases").over(week).alias("week_cases"))
    top = top_per_group(weeks, COUNTY, [F.col("week_cases").desc(), F.col("day").asc()])
    people = read_table(spark, tables_dir, "county_populations").filter(F.col("population") > 0).select("fips", "population")
    rated = top.join(people, "fips").withColumn("incidence", F.col("week_cases") * 100_000 / F.col("population"))
    rank = F.rank().over(Window.partitionBy("state").orderBy(F.col("incidence").desc())).cast("long")
    return rated.select(*COUNTY, "day", "week_cases", "population", "incidence", rank.alias("state_rank"))


COUNTY_PEAK_INCIDENCE_SQL = f"""
WITH {_NEW_CASES_CTE},
w AS (SELECT a.state, a.county, a.fips, a.report_date AS day, sum(b.new_cases)::BIGINT AS week_cases
      FROM daily a JOIN daily b ON b.state IS NOT DISTINCT FROM a.state AND b.county IS NOT DISTINCT FROM a.county
           AND b.fips = a.fips AND b.report_date BETWEEN a.report_date - 6 AND a.report_date GROUP BY ALL),
t AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY state, county, fips ORDER BY week_cases DESC, day) = 1),
i AS (SELECT t.*, p.population, t.week_cases * 100000 / p.population AS incidence
      FROM t JOIN county_populations p ON p.fips = t.fips WHERE p.population > 0)
SELECT *, rank() OVER (PARTITION BY state ORDER BY incidence DESC) AS state_rank FROM i
"""


def clean_county_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated county reports with daily new cases and deaths: each minus the value of
    the county's nearest earlier report with a non-null value (the value itself when there
    is none); NULL when the value itself is null."""
    return clean_county_reports_of(_reports(spark, tables_dir))


def clean_county_reports_of(reports: DataFrame) -> DataFrame:
    """``clean_county_reports`` over a DataFrame of county reports."""
    rows = distinct_rows(reports, _ROW_KEY)
    w = Window.partitionBy(*COUNTY).orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1)

    def new(value: str):
        prev = F.last(value, ignorenulls=True).over(w)
        return F.when(F.col(value).isNotNull(), F.col(value) - F.coalesce(prev, F.lit(0)))

    return rows.select(*COUNTY, "report_date", "cases", "deaths",
                       new("cases").alias("new_cases"), new("deaths").alias("new_deaths"))


def last_known_by_month(reports: DataFrame) -> DataFrame:
    """Per county and month (``yyyy-MM``), the last known cases and deaths of that month; null where a
    month has none."""
    def last(value: str):
        return F.max_by(value, F.when(F.col(value).isNotNull(), F.col("report_date"))).alias(value)

    return reports.groupBy(*COUNTY, year_month_text("report_date").alias("report_month")).agg(last("cases"), last("deaths"))


def carried_into(months: DataFrame, month: str) -> DataFrame:
    """What each county had last reported before ``month``, as reports of the day before it begins, from
    the rows of ``last_known_by_month``. Differences within the month can start from them."""
    def last(value: str):
        return F.max_by(value, F.when(F.col(value).isNotNull(), F.col("report_month"))).alias(value)

    before = months.where(F.col("report_month") < month).groupBy(*COUNTY).agg(last("cases"), last("deaths"))
    return before.withColumn("report_date", F.date_sub(F.to_date(F.lit(f"{month}-01")), 1))


CLEAN_COUNTY_REPORTS_SQL = """
WITH dedup AS (SELECT DISTINCT state, county, fips, report_date, cases, deaths FROM county_reports),
p AS (SELECT *, last(cases IGNORE NULLS) OVER w AS pc, last(deaths IGNORE NULLS) OVER w AS pdth
      FROM dedup WINDOW w AS (PARTITION BY state, county, fips ORDER BY report_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT state, county, fips, report_date, cases, deaths,
       CASE WHEN cases IS NOT NULL THEN cases - coalesce(pc, 0) END AS new_cases,
       CASE WHEN deaths IS NOT NULL THEN deaths - coalesce(pdth, 0) END AS new_deaths
FROM p
"""


def county_cumulative_decrease_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County reports whose cumulative cases fall below the previous report, with the drop."""
    rows = distinct_rows(_reports(spark, tables_dir), _ROW_KEY).filter(F.col("cases").isNotNull())
    with_prev = previous_delta(rows.select(*COUNTY, "report_date", "cases"), COUNTY, "report_date",
                               "cases", "_delta", first="null", prev_col="prev_cases")
    return (with_prev.filter(F.col("cases") < F.col("prev_cases"))
            .select(*COUNTY, "report_date", "cases", "prev_cases",
                    (F.col("prev_cases") - F.col("cases")).alias("drop")))


COUNTY_CUMULATIVE_DECREASE_AUDIT_SQL = """
WITH dedup AS (SELECT DISTINCT state, county, fips, report_date, cases FROM county_reports WHERE cases IS NOT NULL),
p AS (SELECT *, lag(cases) OVER (PARTITION BY state, county, fips ORDER BY report_date) AS prev_cases FROM dedup)
SELECT state, county, fips, report_date, cases, prev_cases, prev_cases - cases AS "drop"
FROM p WHERE cases < prev_cases
"""

# ---------------------------------------------------------------- name-keyed monthly sums

def month_truncated_sums_of(reports: DataFrame) -> DataFrame:
    """Per county name (exact text) and month of year (years merge), the sum over all rows,
    repeats included, of the rightmost non-null of fips, cases, deaths truncated toward zero."""
    value = last_field_value("fips", "cases", "deaths")
    rows = reports.select("county", F.month("report_date").alias("month"), value.alias("value")) \
        .filter(F.col("value").isNotNull())
    return rows.groupBy("county", "month").agg(F.sum("value").alias("total"))


def county_month_truncated_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sums of each row's last-field value per county name and month of year."""
    return month_truncated_sums_of(_reports(spark, tables_dir))


_TRUNC_SUMS_CTE = """
s AS (SELECT county, month(report_date)::INT AS month,
             sum(trunc(coalesce(deaths, cases, fips)))::BIGINT AS total
      FROM county_reports WHERE coalesce(deaths, cases, fips) IS NOT NULL GROUP BY 1, 2)
"""

COUNTY_MONTH_TRUNCATED_SUMS_SQL = f"WITH {_TRUNC_SUMS_CTE} SELECT county, month, total FROM s"


def peak_month(spark: SparkSession, tables_dir: str, semantics: str = "as_coded") -> DataFrame:
    """Per county name, the month of year with the largest positive summed last-field value
    (ties: earliest month); 0 when no month has a positive sum.

    ``semantics="as_documented"`` answers the question as asked instead: per county
    (state, name, fips), the calendar month with the most new cases (see
    ``peak_month_documented``)."""
    if semantics == "as_documented":
        return peak_month_documented(spark, tables_dir)
    if semantics != "as_coded":
        raise ValueError("semantics must be 'as_coded' or 'as_documented'")
    return peak_month_of(_reports(spark, tables_dir))


def peak_month_of(reports: DataFrame) -> DataFrame:
    """``peak_month`` over a DataFrame of county reports."""
    sums = month_truncated_sums_of(reports)
    return top_with_default(sums, ["county"], "total", "month", 0, 0,
                            tie_order=[F.col("month").asc()]).select("county", "month")


PEAK_MONTH_SQL = f"""
WITH {_TRUNC_SUMS_CTE}
SELECT county, CASE WHEN total > 0 THEN month ELSE 0 END AS month FROM (
  SELECT *, row_number() OVER (PARTITION BY county ORDER BY total DESC, month) AS rn FROM s) t WHERE rn = 1
"""


def peak_month_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-county peak month as text lines: key = county, value = month (0-12), sorted by key."""
    return peak_month_text_lines_of(_reports(spark, tables_dir))


def peak_month_text_lines_of(reports: DataFrame) -> DataFrame:
    """``peak_month_text_lines`` over a DataFrame of county reports."""
    return peak_month_of(reports).select(
        F.col("county").alias("key"), F.col("month").cast("string").alias("value")).orderBy("key")


PEAK_MONTH_TEXT_LINES_SQL = f"""
WITH {_TRUNC_SUMS_CTE}
SELECT county AS key, CAST(CASE WHEN total > 0 THEN month ELSE 0 END AS VARCHAR) AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY county ORDER BY total DESC, month) AS rn FROM s) t
WHERE rn = 1 ORDER BY key
"""

# ---------------------------------------------------------------- monthly new cases per county

def monthly_new_cases_of(reports: DataFrame) -> DataFrame:
    """Sum of daily new cases per county and calendar month ('yyyy-MM')."""
    daily = daily_new_cases_of(reports)
    return (daily.groupBy(*COUNTY, year_month_text("report_date").alias("year_month"))
            .agg(F.sum("new_cases").alias("new_cases")))


_MONTHLY_CTE = f"""
{_NEW_CASES_CTE},
monthly AS (SELECT state, county, fips, strftime(report_date, '%Y-%m') AS year_month,
                   sum(new_cases)::BIGINT AS new_cases FROM daily GROUP BY 1, 2, 3, 4)
"""


def peak_month_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each county, the calendar month with the most new cases (ties: earliest)."""
    monthly = monthly_new_cases_of(_reports(spark, tables_dir))
    top = top_per_group(monthly, COUNTY, [F.col("new_cases").desc(), F.col("year_month").asc()])
    return top.select(*COUNTY, "year_month", F.col("new_cases").alias("cases"))


PEAK_MONTH_DOCUMENTED_SQL = f"""
WITH {_MONTHLY_CTE}
SELECT state, county, fips, year_month, new_cases AS cases FROM (
  SELECT *, row_number() OVER (PARTITION BY state, county, fips ORDER BY new_cases DESC, year_month) AS rn
  FROM monthly) t WHERE rn = 1
"""


def county_top_per_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each state and calendar month, the county with the most new cases (ties:
    smallest county name, then smallest fips with null last)."""
    monthly = monthly_new_cases_of(_reports(spark, tables_dir))
    top = top_per_group(monthly, ["state", "year_month"],
                        [F.col("new_cases").desc(), F.col("county").asc(), F.col("fips").asc_nulls_last()])
    return top.select("state", "year_month", "county", "fips", "new_cases")


COUNTY_TOP_PER_STATE_MONTH_SQL = f"""
WITH {_MONTHLY_CTE}
SELECT state, year_month, county, fips, new_cases FROM (
  SELECT *, row_number() OVER (PARTITION BY state, year_month
                               ORDER BY new_cases DESC, county, fips ASC NULLS LAST) AS rn
  FROM monthly) t WHERE rn = 1
"""


def top10_counties_per_month(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` counties with the most new cases in each calendar month, with their rank
    (ties: state, county, fips ascending, null fips last)."""
    monthly = monthly_new_cases_of(_reports(spark, tables_dir))
    top = top_per_group(monthly, ["year_month"],
                        [F.col("new_cases").desc(), F.col("state").asc(), F.col("county").asc(),
                         F.col("fips").asc_nulls_last()], k=k, rank_col="rank")
    return top.select("year_month", "rank", "state", "county", "fips", "new_cases")


TOP10_COUNTIES_PER_MONTH_SQL = f"""
WITH {_MONTHLY_CTE}
SELECT year_month, rank, state, county, fips, new_cases FROM (
  SELECT *, row_number() OVER (PARTITION BY year_month
                               ORDER BY new_cases DESC, state, county, fips ASC NULLS LAST)::INT AS rank
  FROM monthly) t WHERE rank <= 10
"""


def county_state_monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly new cases at three levels in one result: per county, per state and overall
    (grouping sets over one pass of the data)."""
    daily = daily_new_cases_of(_reports(spark, tables_dir)) \
        .withColumn("year_month", year_month_text("report_date"))
    rolled = (daily.groupingSets([["year_month", "state", "county", "fips"],
                                  ["year_month", "state"], ["year_month"]],
                                 "year_month", "state", "county", "fips")
              .agg(F.sum("new_cases").alias("new_cases"), F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, F.lit("county"))
             .when(F.col("_gid") == 3, F.lit("state")).otherwise(F.lit("total")))
    return rolled.select("year_month", level.alias("level"), "state", "county", "fips", "new_cases")


COUNTY_STATE_MONTHLY_ROLLUP_SQL = f"""
WITH {_NEW_CASES_CTE},
m AS (SELECT *, strftime(report_date, '%Y-%m') AS year_month FROM daily)
SELECT year_month, 'county' AS level, state, county, fips, sum(new_cases)::BIGINT AS new_cases
FROM m GROUP BY year_month, state, county, fips
UNION ALL
SELECT year_month, 'state', state, NULL, NULL, sum(new_cases)::BIGINT FROM m GROUP BY year_month, state
UNION ALL
SELECT year_month, 'total', NULL, NULL, NULL, sum(new_cases)::BIGINT FROM m GROUP BY year_month
"""


def approx_county_new_case_quantiles(spark: SparkSession, tables_dir: str,
                                     accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of county daily new cases per state and
    calendar month, with the exact count. Uses the mergeable quantile sketch behind
    ``percentile_approx`` (rank error about n / accuracy), so no group is ever sorted whole."""
    daily = county_daily_new_cases(spark, tables_dir)
    q = F.percentile_approx("new_cases", [0.5, 0.9], accuracy)
    return (daily.groupBy("state", year_month_text("report_date").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("state", "year_month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def state_peak_month_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each state, the calendar month with the most new cases summed over its counties
    (cumulative counts differenced per county first; ties: earliest month)."""
    monthly = monthly_new_cases_of(_reports(spark, tables_dir))
    per_state = monthly.groupBy("state", "year_month").agg(F.sum("new_cases").alias("new_cases"))
    return top_per_group(per_state, ["state"], [F.col("new_cases").desc(), F.col("year_month").asc()]) \
        .select("state", "year_month", "new_cases")


STATE_PEAK_MONTH_NEW_CASES_SQL = f"""
WITH {_MONTHLY_CTE},
s AS (SELECT state, year_month, sum(new_cases)::BIGINT AS new_cases FROM monthly GROUP BY 1, 2)
SELECT state, year_month, new_cases FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY new_cases DESC, year_month) AS rn FROM s) t
WHERE rn = 1
"""
