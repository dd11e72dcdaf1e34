"""Queries over worldwide daily cumulative reports: month-end deaths and their monthly
change per province, the province with the largest monthly death increase, typed and merged
reports, case fatality, the country with the largest monthly confirmed increase, missing
report days and conflicting duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakstats.functions import mdy_date, month_end, year_month_text
from peakstats.operators import adjacent_period_change, missing_days, top_per_group
from peakstats.sources import read_table

PLACE = ["province_state", "country_region"]


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "world_reports")


# DuckDB form of the month/day/year parse used by the equivalent SQL below.
_DAY_SQL = """CASE WHEN regexp_full_match(observation_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  THEN try_cast(format('{:04d}-{:02d}-{:02d}', split_part(observation_date, '/', 3)::INT,
                       split_part(observation_date, '/', 1)::INT, split_part(observation_date, '/', 2)::INT) AS DATE)
  END"""

# ---------------------------------------------------------------- month-end deaths per province

def month_end_deaths_of(reports: DataFrame, year: int, country: str) -> DataFrame:
    """Per province of ``country`` (null province read as '') and month of ``year``: the
    largest cumulative deaths reported on the last calendar day of the month, and how many
    rows were merged."""
    rows = (reports.filter((F.col("country_region") == country) & F.col("deaths").isNotNull())
            .withColumn("day", mdy_date("observation_date"))
            .filter(F.col("day").isNotNull() & (F.year("day") == year) & month_end("day")))
    return (rows.groupBy(F.coalesce(F.col("province_state"), F.lit("")).alias("province_state"),
                         F.month("day").alias("month"))
            .agg(F.max("deaths").alias("deaths"), F.count(F.lit(1)).alias("readings")))


def world_month_end_deaths(spark: SparkSession, tables_dir: str, year: int = 2020,
                           country: str = "Mainland China") -> DataFrame:
    """Cumulative deaths on the last calendar day of each month, per province, for one
    country and year."""
    return month_end_deaths_of(_reports(spark, tables_dir), year, country)


_MONTH_END_CTE = f"""
w AS (SELECT *, {_DAY_SQL} AS day FROM world_reports),
me AS (SELECT coalesce(province_state, '') AS province_state, month(day)::INT AS month,
              max(deaths) AS deaths, count(*)::BIGINT AS readings
       FROM w WHERE country_region = 'Mainland China' AND deaths IS NOT NULL AND day IS NOT NULL
            AND year(day) = 2020 AND day = last_day(day)
       GROUP BY 1, 2)
"""

WORLD_MONTH_END_DEATHS_SQL = f"WITH {_MONTH_END_CTE} SELECT province_state, month, deaths, readings FROM me"


def monthly_death_change_of(month_end: DataFrame) -> DataFrame:
    """Per province and month 1..12 where this or the previous month has a month-end value:
    the absolute change, a missing value read as 0 (so a fall counts as a rise, and a month
    without data right after a reading gets that reading)."""
    paired = adjacent_period_change(month_end.select("province_state", "month", "deaths"),
                                    ["province_state"], "month", "deaths", "_delta", missing="zero")
    return paired.filter(F.col("month") <= 12).select(
        "province_state", F.col("month").cast("int").alias("month"), F.abs("_delta").alias("change"))


def world_monthly_death_change(spark: SparkSession, tables_dir: str, year: int = 2020,
                               country: str = "Mainland China") -> DataFrame:
    """Per province and month, the absolute change of month-end cumulative deaths from the
    previous month, with missing months read as zero."""
    return monthly_death_change_of(world_month_end_deaths(spark, tables_dir, year, country))


_CHANGE_CTE = f"""
{_MONTH_END_CTE},
cells AS (SELECT province_state, month FROM me UNION SELECT province_state, month + 1 FROM me WHERE month < 12),
ch AS (SELECT c.province_state, c.month,
              abs(coalesce(cur.deaths, 0) - coalesce(prev.deaths, 0)) AS change
       FROM cells c LEFT JOIN me cur ON cur.province_state = c.province_state AND cur.month = c.month
                    LEFT JOIN me prev ON prev.province_state = c.province_state AND prev.month = c.month - 1)
"""

WORLD_MONTHLY_DEATH_CHANGE_SQL = f"WITH {_CHANGE_CTE} SELECT province_state, month, change FROM ch"


def top_death_increase(spark: SparkSession, tables_dir: str, year: int = 2020,
                       country: str = "Mainland China", semantics: str = "as_coded") -> DataFrame:
    """Per month of ``year``, the province of ``country`` whose month-end cumulative deaths
    changed most from the previous month end (absolute change, missing months as zero,
    ties to the smallest province name), truncated to an integer.

    ``semantics="as_documented"`` answers the question as asked instead: the largest signed
    rise, with both month ends required (see ``top_death_increase_documented``)."""
    if semantics == "as_documented":
        return top_death_increase_documented(spark, tables_dir, year, country)
    _check_semantics(semantics)
    return top_death_increase_of(_reports(spark, tables_dir), year, country)


def _check_semantics(semantics: str) -> None:
    if semantics not in ("as_coded", "as_documented"):
        raise ValueError("semantics must be 'as_coded' or 'as_documented'")


def top_death_increase_of(reports: DataFrame, year: int = 2020, country: str = "Mainland China") -> DataFrame:
    """``top_death_increase`` over a DataFrame of worldwide reports."""
    change = monthly_death_change_of(month_end_deaths_of(reports, year, country))
    top = top_per_group(change, ["month"], [F.col("change").desc(), F.col("province_state").asc()])
    return top.select("month", "province_state", F.col("change").cast("int").alias("increase"))


TOP_DEATH_INCREASE_SQL = f"""
WITH {_CHANGE_CTE}
SELECT month, province_state, trunc(change)::INT AS increase FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY change DESC, province_state) AS rn FROM ch) t
WHERE rn = 1
"""


def signed_monthly_increase_of(month_end: DataFrame, keys: list[str]) -> DataFrame:
    """Signed change of month-end deaths from the previous month when both exist; January
    is measured from zero. Months without a predecessor get no row."""
    w = Window.partitionBy(*keys).orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_deaths = F.lag("deaths").over(w)
    increase = (F.when(F.col("month") == 1, F.col("deaths"))
                .when(prev_month == F.col("month") - 1, F.col("deaths") - prev_deaths))
    return month_end.withColumn("increase", increase).filter(F.col("increase").isNotNull())


def top_death_increase_documented(spark: SparkSession, tables_dir: str, year: int = 2020,
                                  country: str = "Mainland China") -> DataFrame:
    """Per month of ``year``, the province of ``country`` with the largest signed rise of
    month-end cumulative deaths over the previous month end (both must exist; January
    from zero), truncated toward zero."""
    return top_death_increase_documented_of(_reports(spark, tables_dir), year, country)


def top_death_increase_documented_of(reports: DataFrame, year: int = 2020,
                                     country: str = "Mainland China") -> DataFrame:
    """``top_death_increase_documented`` over a DataFrame of worldwide reports."""
    increases = signed_monthly_increase_of(month_end_deaths_of(reports, year, country), ["province_state"])
    top = top_per_group(increases, ["month"], [F.col("increase").desc(), F.col("province_state").asc()])
    return top.select("month", "province_state", F.col("increase").cast("int").alias("increase"))


TOP_DEATH_INCREASE_DOCUMENTED_SQL = f"""
WITH {_MONTH_END_CTE},
inc AS (SELECT cur.province_state, cur.month,
               CASE WHEN cur.month = 1 THEN cur.deaths ELSE cur.deaths - prev.deaths END AS increase
        FROM me cur LEFT JOIN me prev ON prev.province_state = cur.province_state AND prev.month = cur.month - 1
        WHERE cur.month = 1 OR prev.deaths IS NOT NULL)
SELECT month, province_state, trunc(increase)::INT AS increase FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY increase DESC, province_state) AS rn FROM inc) t
WHERE rn = 1
"""


def top_province_death_increase_all_countries(spark: SparkSession, tables_dir: str,
                                              year: int = 2020) -> DataFrame:
    """The monthly death-increase question for every country reported by province: per
    country and month, the province with the largest signed rise of month-end deaths."""
    rows = (_reports(spark, tables_dir)
            .filter(F.col("deaths").isNotNull() & F.col("province_state").isNotNull())
            .withColumn("day", mdy_date("observation_date"))
            .filter(F.col("day").isNotNull() & (F.year("day") == year) & month_end("day")))
    month_end_values = (rows.groupBy("country_region", "province_state", F.month("day").alias("month"))
                        .agg(F.max("deaths").alias("deaths")))
    increases = signed_monthly_increase_of(month_end_values, ["country_region", "province_state"])
    top = top_per_group(increases, ["country_region", "month"],
                        [F.col("increase").desc(), F.col("province_state").asc()])
    return top.select("country_region", F.col("month").cast("int").alias("month"),
                      "province_state", "increase")


TOP_PROVINCE_DEATH_INCREASE_ALL_COUNTRIES_SQL = f"""
WITH w AS (SELECT *, {_DAY_SQL} AS day FROM world_reports),
me AS (SELECT country_region, province_state, month(day)::INT AS month, max(deaths) AS deaths
       FROM w WHERE deaths IS NOT NULL AND province_state IS NOT NULL AND day IS NOT NULL
            AND year(day) = 2020 AND day = last_day(day) GROUP BY 1, 2, 3),
inc AS (SELECT cur.country_region, cur.province_state, cur.month,
               CASE WHEN cur.month = 1 THEN cur.deaths ELSE cur.deaths - prev.deaths END AS increase
        FROM me cur LEFT JOIN me prev ON prev.country_region = cur.country_region
             AND prev.province_state = cur.province_state AND prev.month = cur.month - 1
        WHERE cur.month = 1 OR prev.deaths IS NOT NULL)
SELECT country_region, month, province_state, increase FROM (
  SELECT *, row_number() OVER (PARTITION BY country_region, month ORDER BY increase DESC, province_state) AS rn
  FROM inc) t WHERE rn = 1
"""

# ---------------------------------------------------------------- typed, merged reports

def split_world_reports(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type the reports: (merged place-days, quarantined rows).

    The day is read from observation_date as month/day/year; rows where it is not a real
    date are quarantined with a reason. Repeated place-days merge into one row holding the
    largest non-null confirmed, deaths and recovered and the number of source rows."""
    typed = reports.withColumn("day", mdy_date("observation_date"))
    quarantine = (typed.filter(F.col("day").isNull()).drop("day")
                  .withColumn("reason", F.lit("observation_date is not a month/day/year date")))
    merged = (typed.filter(F.col("day").isNotNull())
              .groupBy(*PLACE, "day")
              .agg(F.max("confirmed").alias("confirmed"), F.max("deaths").alias("deaths"),
                   F.max("recovered").alias("recovered"), F.count(F.lit(1)).alias("rows")))
    return merged, quarantine


def clean_world_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed worldwide reports, one row per place and day (see ``split_world_reports``)."""
    return split_world_reports(_reports(spark, tables_dir))[0]


CLEAN_WORLD_REPORTS_SQL = f"""
WITH w AS (SELECT *, {_DAY_SQL} AS day FROM world_reports)
SELECT province_state, country_region, day, max(confirmed) AS confirmed, max(deaths) AS deaths,
       max(recovered) AS recovered, count(*)::BIGINT AS rows
FROM w WHERE day IS NOT NULL GROUP BY province_state, country_region, day
"""

# ---------------------------------------------------------------- country month-end figures

def _place_month_values(reports: DataFrame, measures: list[str]) -> DataFrame:
    """Per place and calendar month: the measures of the place's latest reporting day in
    that month, each the largest value of that day."""
    merged = split_world_reports(reports)[0]
    ym = year_month_text("day")
    picked = F.max_by(F.struct(*[F.col(m) for m in measures]), F.col("day"))
    return (merged.groupBy(*PLACE, ym.alias("year_month"))
            .agg(picked.alias("_v"))
            .select(*PLACE, "year_month", *[F.col(f"_v.{m}").alias(m) for m in measures]))


def country_case_fatality_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end case fatality ratio per country: summed cumulative deaths over summed
    cumulative confirmed cases of its places; NULL when confirmed is 0."""
    places = _place_month_values(_reports(spark, tables_dir), ["confirmed", "deaths"])
    per_country = (places.groupBy("country_region", "year_month")
                   .agg(F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths")))
    return per_country.withColumn(
        "cfr", F.when(F.col("confirmed") != 0, F.col("deaths") / F.col("confirmed")))


_PLACE_MONTH_CTE = f"""
w AS (SELECT *, {_DAY_SQL} AS day FROM world_reports),
pd AS (SELECT province_state, country_region, day, max(confirmed) AS confirmed, max(deaths) AS deaths
       FROM w WHERE day IS NOT NULL GROUP BY 1, 2, 3),
pm AS (SELECT * EXCLUDE (rn) FROM (
         SELECT *, strftime(day, '%Y-%m') AS year_month,
                row_number() OVER (PARTITION BY province_state, country_region, strftime(day, '%Y-%m')
                                   ORDER BY day DESC) AS rn FROM pd) t WHERE rn = 1)
"""

COUNTRY_CASE_FATALITY_BY_MONTH_SQL = f"""
WITH {_PLACE_MONTH_CTE}
SELECT country_region, year_month, sum(confirmed) AS confirmed, sum(deaths) AS deaths,
       CASE WHEN sum(confirmed) <> 0 THEN sum(deaths) / sum(confirmed) END AS cfr
FROM pm GROUP BY country_region, year_month
"""


def monthly_confirmed_of(reports: DataFrame) -> DataFrame:
    """Per country and calendar month with a confirmed figure: ``value``, the sum over its places of
    each place's latest one in the month, and ``increase``, that sum minus the previous calendar
    month's (0 when there is none)."""
    places = _place_month_values(reports.filter(F.col("confirmed").isNotNull()), ["confirmed"])
    country = places.groupBy("country_region", "year_month").agg(F.sum("confirmed").alias("value"))
    month = F.to_date("year_month", "yyyy-MM")
    w = Window.partitionBy("country_region").orderBy("year_month")
    prev = F.when(F.add_months(F.lag(month).over(w), 1) == month, F.lag("value").over(w)).otherwise(F.lit(0.0))
    return country.withColumn("increase", F.col("value") - prev)


def country_top_monthly_confirmed_increase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month after the first, the country whose confirmed cases grew most:
    the sum over its places of each place's latest value in the month, minus the same sum
    for the previous calendar month (0 when there is none). Ties: smallest country name."""
    country = monthly_confirmed_of(_reports(spark, tables_dir))
    increases = country.filter(F.col("year_month") > country.select(F.min("year_month")).scalar())
    top = top_per_group(increases, ["year_month"], [F.col("increase").desc(), F.col("country_region").asc()])
    return top.select("year_month", "country_region", "increase")


COUNTRY_TOP_MONTHLY_CONFIRMED_INCREASE_SQL = f"""
WITH {_PLACE_MONTH_CTE},
c AS (SELECT country_region, year_month, sum(confirmed) AS value FROM pm WHERE confirmed IS NOT NULL
      GROUP BY 1, 2),
inc AS (SELECT a.country_region, a.year_month, a.value - coalesce(b.value, 0) AS increase
        FROM c a LEFT JOIN c b ON a.country_region = b.country_region
             AND strptime(b.year_month, '%Y-%m') = strptime(a.year_month, '%Y-%m') - INTERVAL 1 MONTH
        WHERE a.year_month > (SELECT min(year_month) FROM c))
SELECT year_month, country_region, increase FROM (
  SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY increase DESC, country_region) AS rn FROM inc) t
WHERE rn = 1
"""

# ---------------------------------------------------------------- report quality

def world_missing_report_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each place, the calendar days inside its first-to-last reporting span with no row."""
    days = _reports(spark, tables_dir).select(*PLACE, mdy_date("observation_date").alias("day"))
    return missing_days(days, PLACE, "day", span="entity")


WORLD_MISSING_REPORT_DAYS_SQL = f"""
WITH d AS (SELECT DISTINCT province_state, country_region, {_DAY_SQL} AS day FROM world_reports),
dd AS (SELECT * FROM d WHERE day IS NOT NULL),
spans AS (SELECT province_state, country_region, min(day) AS lo, max(day) AS hi FROM dd GROUP BY 1, 2),
cal AS (SELECT s.province_state, s.country_region, CAST(g.day AS DATE) AS day FROM spans s,
        LATERAL (SELECT unnest(generate_series(s.lo::TIMESTAMP, s.hi::TIMESTAMP, INTERVAL 1 DAY)) AS day) g)
SELECT province_state, country_region, day FROM cal
WHERE NOT EXISTS (SELECT 1 FROM dd WHERE dd.province_state IS NOT DISTINCT FROM cal.province_state
                  AND dd.country_region = cal.country_region AND dd.day = cal.day)
"""


def world_conflicting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place-days reported more than once, with how many distinct death and confirmed
    values they carry and their smallest and largest row numbers."""
    rows = _reports(spark, tables_dir).withColumn("day", mdy_date("observation_date")) \
        .filter(F.col("day").isNotNull())
    return (rows.groupBy(*PLACE, "day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("deaths").alias("death_values"),
                 F.count_distinct("confirmed").alias("confirmed_values"),
                 F.min("sno").alias("min_sno"), F.max("sno").alias("max_sno"))
            .filter(F.col("rows") >= 2))


WORLD_CONFLICTING_DUPLICATES_SQL = f"""
WITH w AS (SELECT *, {_DAY_SQL} AS day FROM world_reports)
SELECT province_state, country_region, day, count(*)::BIGINT AS rows,
       count(DISTINCT deaths)::BIGINT AS death_values, count(DISTINCT confirmed)::BIGINT AS confirmed_values,
       min(sno) AS min_sno, max(sno) AS max_sno
FROM w WHERE day IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""
