"""Weekly forecasts of intensive-care patients per region, made from what was known on the day.

Reports arrive late and are corrected, so a forecast may only see those received until the Monday
it is made on. ``known_on`` makes that table for all Mondays in one pass over the reports.

New cases rise and fall before the number of patients does. So the forecast is the last known number,
changed in proportion to the week's rise in new cases. The proportion is learned from the past: on
every Monday, earlier rises are compared with the change in patients over the fortnight that followed
them, as known by then, over all regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakstats.functions import utc_day
from peakstats.functions.times import week_start
from peakstats.operators import latest_per_key, top_per_group
from peakstats.plans.regions import latest_region_reports_of
from peakstats.sources import read_table

AHEAD, WARM_UP = 14, 180


def known_on(reports: DataFrame, mondays: DataFrame) -> DataFrame:
    """``made_on``, ``region_code``, ``day``, ``intensive_care`` and ``new_positive``: for each of the ``mondays``
    (``made_on``), the latest report of every region and day up to then, among those received by
    the end of that Monday (UTC).

    Of the reports that become known in the same week only the latest can matter. What is left is held
    from its week until the next one replaces it, so the reports are ranked once, not per Monday."""
    received = F.date_add(week_start(F.date_sub(utc_day("received_at"), 1)), 7)  # the Monday that first knows of it
    rows = reports.select("region_code", utc_day("reported_at").alias("day"), "intensive_care", "new_positive", "received_at", "report_id", received.alias("since"))
    newest = latest_per_key(rows, ["region_code", "day", "since"], [F.col("received_at").desc(), F.col("report_id").desc()])
    until = F.lead("since").over(Window.partitionBy("region_code", "day").orderBy("since"))
    spans = newest.select("region_code", "day", "intensive_care", "new_positive", "since", until.alias("until"))
    held = (F.col("made_on") >= F.col("since")) & (F.col("made_on") >= F.col("day")) & (F.col("until").isNull() | (F.col("made_on") < F.col("until")))
    return spans.join(mondays, held).select("made_on", "region_code", "day", "intensive_care", "new_positive")


def forecasts_of(known: DataFrame) -> DataFrame:
    """``made_on``, ``region_code``, ``last_known`` and ``predicted`` from the rows of ``known_on``."""
    values = known.withColumn("number", F.unix_date("day").cast("long"))
    own = Window.partitionBy("made_on", "region_code").orderBy("number")
    mean = lambda column, first, last: F.avg(column).over(own.rangeBetween(first, last))
    # Means of three days, so that one odd report doesn't make a change.
    followed = mean("intensive_care", AHEAD - 2, AHEAD) - mean("intensive_care", -2, 0)
    rise = mean("new_positive", -6, 0) - mean("new_positive", -13, -7)
    steps = values.select("made_on", "region_code", "day", "intensive_care", rise.alias("rise"), followed.alias("followed"))
    # Least squares through the origin. A following fortnight counts only if it had ended by then.
    ended = F.datediff("made_on", "day") >= AHEAD
    learned = steps.where(ended & F.col("rise").isNotNull() & F.col("followed").isNotNull()).groupBy("made_on").agg(
        (F.sum(F.col("rise") * F.col("followed")) / F.nullif(F.sum(F.col("rise") * F.col("rise")), F.lit(0.0))).alias("per_case"))
    seen = steps.where(F.col("intensive_care").isNotNull())
    last = top_per_group(seen, ["made_on", "region_code"], [F.col("day").desc()]).join(learned, "made_on", "left")
    change = F.coalesce(F.col("rise") * F.col("per_case"), F.lit(0.0))
    return last.select("made_on", "region_code", F.col("intensive_care").alias("last_known"),
                       F.greatest(F.round(F.col("intensive_care") + change), F.lit(0.0)).alias("predicted"))


def icu_forecasts_of(reports: DataFrame) -> DataFrame:
    """``region_icu_forecast`` over a DataFrame of region reports."""
    span = reports.agg(F.min(utc_day("reported_at")).alias("a"), F.max(utc_day("reported_at")).alias("b"))
    first, last = F.date_add("a", WARM_UP), F.date_sub("b", AHEAD)
    monday = F.date_add(week_start(F.date_sub(first, 1)), 7)
    mondays = span.where(monday <= last).select(F.explode(F.sequence(monday, last, F.expr("interval 7 days"))).alias("made_on"))
    actual = latest_region_reports_of(reports).where(F.col("intensive_care").isNotNull()).select(
        "region_code", F.col("day").alias("target_day"), F.date_sub("day", AHEAD).alias("made_on"), F.col("intensive_care").alias("actual"))
    wanted = actual.join(F.broadcast(mondays), "made_on")  # one row per week
    made = forecasts_of(known_on(reports, F.broadcast(mondays)))
    return wanted.join(made, ["region_code", "made_on"], "left").select(
        "region_code", "made_on", "target_day", F.coalesce("predicted", F.lit(0.0)).alias("predicted"), "actual", "last_known")


def region_icu_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each region's intensive-care patients two weeks ahead on every Monday, next to the
    last number known then (``last_known``) and what came (``actual``). Regions without any known
    number are predicted to have none."""
    return icu_forecasts_of(read_table(spark, tables_dir, "region_reports"))
