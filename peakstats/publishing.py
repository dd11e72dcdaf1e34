"""The answers to the six peak questions, published together as documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peakstats.functions import float_text
from peakstats.plans import counties, provinces, regions, states, tweets, world
from peakstats.session import new_work_path
from peakstats.sinks.publication import publish, read_publication

ANSWERS = {
    "q1_top_province": provinces.top_province,
    "q2_top_death_increase": world.top_death_increase,
    "q3_top_icu_share": regions.top_icu_share,
    "q4_peak_month": counties.peak_month,
    "q5_peak_tweet_day": tweets.peak_tweet_day,
    "q6_max_hospital_increase": states.max_hospital_increase,
}
DOCUMENT = "answer string, fields array<string>"


def answer_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per row of every answer: its ``answer`` and the values as text in ``fields``. Days
    are written yyyy-MM-dd, whole numbers in plain digits and shares like those of the text
    output; null values stay null."""
    def text(field: T.StructField):
        value = F.col(field.name)
        if isinstance(field.dataType, T.FloatType):
            return float_text(value)
        whole = isinstance(field.dataType, (T.DoubleType, T.DecimalType))
        return (value.cast("decimal(38,0)") if whole else value).cast("string")

    documents = None
    for name, answer in ANSWERS.items():
        rows = answer(spark, tables_dir)
        rows = rows.select(F.lit(name).alias("answer"), F.array(*[text(f) for f in rows.schema]).alias("fields"))
        documents = rows if documents is None else documents.union(rows)
    return documents


def publish_answers(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Publish all six answers in ``folder``, or none of them if anything fails: readers then still
    see the publication before. Returns what is published."""
    publish(answer_documents(spark, tables_dir), folder)
    return read_publication(spark, folder, DOCUMENT)


def published_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the answers to all six peak questions together, and read the documents back."""
    return publish_answers(spark, tables_dir, new_work_path(spark, "published"))
