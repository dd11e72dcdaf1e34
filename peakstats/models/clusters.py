"""Clusters of counties by the shape of their monthly new-case curves.

A county's curve is its new cases per calendar month divided by its total (so large and
small counties with the same timing look alike; a county without positive total has a flat
zero curve). Curves are clustered with k-means in Spark ML; the month columns come from a
pivot whose width is the number of months in the data.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakstats.plans.counties import COUNTY, monthly_new_cases_of
from peakstats.sources import read_table


def curve_clusters_of(monthly: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    total = F.sum("new_cases").over(Window.partitionBy(*COUNTY))
    shaped = monthly.withColumn("share", F.when(total > 0, F.col("new_cases") / total).otherwise(F.lit(0.0)))
    wide = shaped.groupBy(*COUNTY).pivot("year_month").agg(F.first("share")).na.fill(0.0)
    months = sorted(c for c in wide.columns if c not in COUNTY)
    vectors = VectorAssembler(inputCols=months, outputCol="features").transform(wide)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select(*COUNTY, F.col("cluster").cast("int").alias("cluster"))


def county_curve_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """A cluster number (0..k-1) for every county, from the shape of its monthly curve."""
    return curve_clusters_of(monthly_new_cases_of(read_table(spark, tables_dir, "county_reports")), k=k)
