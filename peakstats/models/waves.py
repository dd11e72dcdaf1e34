"""Epidemic waves per region from the daily new-positive series.

The series (latest report per region and day, missing days as 0) is smoothed with a 7-day
trailing mean in Spark. Splitting it into waves is a sequential scan with hysteresis: a
wave ends once the smoothed value has fallen below ``drop`` times the wave's peak and then
climbs back above ``rise`` times the trough since, provided its peak reached ``min_share``
of the region's highest smoothed value (smaller bumps stay inside the current wave). That scan runs per region in
``applyInPandas``; a region's series holds one row per day, so each group is small and
bounded by the time span, however many reports arrive.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakstats.plans.regions import latest_region_reports_of
from peakstats.sources import read_table

# The per-region scan is shipped to the Python workers by value, so they need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WAVE_SCHEMA = ("region_code long, wave int, start_day date, peak_day date, end_day date, "
               "peak_smoothed double, new_positive long")


def _split_waves(pdf: pd.DataFrame, drop: float, rise: float, floor: float,
                 min_share: float) -> pd.DataFrame:
    pdf = pdf.sort_values("day").reset_index(drop=True)
    s, days, raw = pdf["smoothed"].to_numpy(), pdf["day"].tolist(), pdf["new_positive"].to_numpy()
    least_peak = min_share * (s.max() if len(s) else 0.0)
    waves, start, peak, trough, falling = [], 0, 0, None, False
    for i in range(len(s)):
        if not falling:
            if s[i] > s[peak]:
                peak = i
            elif s[i] < drop * s[peak]:
                falling, trough = True, i
        else:
            if s[i] < s[trough]:
                trough = i
            elif s[i] > rise * s[trough] + floor:
                if s[peak] >= least_peak:
                    waves.append((start, peak, trough))
                    start, peak = trough + 1, i
                elif s[i] > s[peak]:
                    peak = i
                falling = False
    waves.append((start, peak, len(s) - 1))
    region = pdf["region_code"].iloc[0]
    rows = [(region, n + 1, days[a], days[p], days[b], float(s[p]), int(raw[a:b + 1].sum()))
            for n, (a, p, b) in enumerate(waves) if a <= b]
    return pd.DataFrame(rows, columns=["region_code", "wave", "start_day", "peak_day", "end_day",
                                       "peak_smoothed", "new_positive"])


def waves_of(daily: DataFrame, drop: float = 0.5, rise: float = 1.5, floor: float = 1.0,
             min_share: float = 0.2) -> DataFrame:
    """Waves of a ``(region_code, day, new_positive)`` series."""
    spans = daily.groupBy("region_code").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = spans.select("region_code", F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = (calendar.join(daily, ["region_code", "day"], "left")
              .withColumn("new_positive", F.coalesce(F.col("new_positive"), F.lit(0)).cast("long")))
    w = Window.partitionBy("region_code").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    smoothed = filled.withColumn("smoothed", F.avg("new_positive").over(w))
    return smoothed.groupBy("region_code").applyInPandas(
        lambda pdf: _split_waves(pdf, drop, rise, floor, min_share), schema=WAVE_SCHEMA)


def epidemic_wave_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waves of each region's daily new positives: wave number, start, peak and end days,
    the smoothed peak value and the new positives inside the wave."""
    latest = latest_region_reports_of(read_table(spark, tables_dir, "region_reports"))
    daily = latest.select("region_code", "day", F.greatest(F.col("new_positive"), F.lit(0)).alias("new_positive"))
    return waves_of(daily)
