"""County new-case forecasts for the seven days after each county's last report.

Each county gets a line through its whole history of daily new cases, by least squares with weights
that fade with age (half of it every ``half_life`` days; days without a report count as 0). Fewer cases
are reported on some days of the week, so the line is fitted to new cases divided by their weekday's
share, and multiplied by it again. The fit needs only per-county sums, so it is one partially
aggregated groupBy. Forecasts are clipped at 0 because new cases cannot be negative in expectation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakstats.plans.counties import COUNTY, county_daily_new_cases


def weekday_shares(daily: DataFrame, own: Sequence[str] = ()) -> DataFrame:
    """For each day of the week (``weekday``), all new cases on it relative to the mean of the seven
    days around it, over the whole history (per ``own``, if given)."""
    totals = daily.groupBy(*own, "report_date").agg(F.sum("new_cases").alias("cases"))  # one row per day
    around = Window.partitionBy(*own, F.lit(0)).orderBy(F.unix_date("report_date")).rangeBetween(-3, 3)
    whole = totals.withColumn("mean", F.when(F.count("*").over(around) == 7, F.avg("cases").over(around)))
    share = F.sum(F.when(F.col("mean").isNotNull(), F.col("cases"))) / F.nullif(F.sum("mean"), F.lit(0.0))
    return whole.groupBy(*own, F.weekday("report_date").alias("weekday")).agg(F.least(F.greatest(F.coalesce(share, F.lit(1.0)), F.lit(0.1)), F.lit(10.0)).alias("share"))


def forecast_of(daily: DataFrame, horizon: int = 7, half_life: float = 5.0, own: Sequence[str] = ()) -> DataFrame:
    """``(state, county, fips, forecast_date, horizon, new_cases)`` for h = 1..horizon days
    after each county's last report date. With ``own``, further columns that come first, each of
    their values has forecasts of its own."""
    keys, q = [*own, *COUNTY], 0.5 ** (1 / half_life)
    shares = weekday_shares(daily, own)
    known = daily.withColumn("weekday", F.weekday("report_date")).join(shares, [*own, "weekday"])
    county = Window.partitionBy(*keys)
    aged = known.select(*keys, (F.col("new_cases") / F.col("share")).alias("y"), F.max("report_date").over(county).alias("last"),
                        F.min("report_date").over(county).alias("first"), "report_date").withColumn("age", F.datediff("last", "report_date"))
    weight = F.pow(F.lit(q), F.col("age"))
    sums = aged.groupBy(*keys).agg(F.sum(weight * F.col("y")).alias("sy"), F.sum(weight * F.col("age") * F.col("y")).alias("say"),
                                   F.max("last").alias("last"), (F.max(F.datediff("last", "first")) + 1).cast("double").alias("n"))
    # Sums of q^a, a q^a and a^2 q^a over all ages a = 0 .. n - 1.
    n, rest = F.col("n"), F.pow(F.lit(q), F.col("n"))
    s0 = (1 - rest) / (1 - q)
    s1 = (q - n * rest + (n - 1) * rest * q) / (1 - q) ** 2
    s2 = (q * (1 + q) - rest * (n * n - (2 * n * n - 2 * n - 1) * q + (n - 1) * (n - 1) * q * q)) / (1 - q) ** 3
    slope = F.when(n > 1, (s0 * F.col("say") - s1 * F.col("sy")) / (s0 * s2 - s1 * s1)).otherwise(F.lit(0.0))
    lines = sums.withColumn("slope", slope).withColumn("level", (F.col("sy") - F.col("slope") * s1) / s0)
    steps = (lines.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn("forecast_date", F.date_add("last", F.col("horizon")))
             .withColumn("weekday", F.weekday("forecast_date")).join(shares, [*own, "weekday"], "left"))
    value = (F.col("level") - F.col("slope") * F.col("horizon")) * F.coalesce("share", F.lit(1.0))
    return steps.select(*keys, "forecast_date", F.col("horizon").cast("int").alias("horizon"), F.greatest(value, F.lit(0.0)).alias("new_cases"))


def county_case_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each county's daily new cases for the seven days after its last report."""
    return forecast_of(county_daily_new_cases(spark, tables_dir))


def forecast_backtest(daily: DataFrame, cutoffs: int = 20, days_apart: int = 14) -> DataFrame:
    """How far the forecasts would have been off: for each of ``cutoffs`` dates (``made_on``), the seven
    days from then on are predicted from the days before. One row per date that has earlier reports:
    ``(made_on, rows, mae_trend, mae_last_week_mean, mae_zero)``, mean absolute errors of the forecast
    and of two baselines, the mean of the last seven days and 0."""
    last = daily.agg(F.max("report_date")).first()[0]
    made_on = F.transform(F.sequence(F.lit(0), F.lit(cutoffs - 1)), lambda i: F.date_sub(F.lit(last).cast("date"), i * days_apart + 6))
    later = F.filter(made_on, lambda d: F.date_add(d, 7) > F.col("report_date"))
    seen = daily.select(F.explode(later).alias("made_on"), *COUNTY, "report_date", "new_cases")
    before, after = seen.where("report_date < made_on"), seen.where("report_date >= made_on")
    keys = ["made_on", *COUNTY]
    week = before.where(F.datediff("made_on", "report_date") <= 7).groupBy(*keys).agg((F.sum("new_cases") / 7.0).alias("week"))
    trend = forecast_of(before, own=["made_on"]).select(*keys, F.col("forecast_date").alias("report_date"), F.col("new_cases").alias("trend"))

    def joined(left: DataFrame, right: DataFrame, on: list[str], value: str) -> DataFrame:
        same = [left[k].eqNullSafe(right[k]) for k in on]
        return left.join(right, same, "left").select(*[left[c] for c in left.columns], F.coalesce(right[value], F.lit(0.0)).alias(value))

    known = before.select("made_on").distinct()
    scored = joined(joined(after.join(known, "made_on", "left_semi"), trend, [*keys, "report_date"], "trend"), week, keys, "week")
    error = lambda predicted: F.avg(F.abs(F.col("new_cases") - predicted))
    return scored.groupBy("made_on").agg(F.count("*").alias("rows"), error(F.col("trend")).alias("mae_trend"),
                                         error(F.col("week")).alias("mae_last_week_mean"), error(F.lit(0)).alias("mae_zero"))


def county_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the seven-day county forecast would have done on twenty dates: mean absolute error next
    to last-week-mean and zero baselines, one row per date."""
    return forecast_backtest(county_daily_new_cases(spark, tables_dir))
