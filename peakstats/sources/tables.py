"""Declared schemas of the input tables and a parquet reader that applies them.

Schemas are never inferred: a declared schema keeps column types stable across files and
lets the parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from peakstats.functions.values import tag_list

_L, _S, _D, _TS = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Daily cumulative positives per province, with resends and late corrections.
    "province_reports": _schema(
        ("report_id", _L), ("reported_at", _TS), ("country", _S), ("region_code", _L),
        ("region_name", _S), ("province_code", _L), ("province_name", _S), ("province_abbr", _S),
        ("lat", _D), ("lon", _D), ("total_cases", _L), ("note", _S), ("received_at", _TS)),
    # Daily hospital and case figures per region.
    "region_reports": _schema(
        ("report_id", _L), ("reported_at", _TS), ("country", _S), ("region_code", _L),
        ("region_name", _S), ("lat", _D), ("lon", _D), ("hospitalized_with_symptoms", _L),
        ("intensive_care", _L), ("total_hospitalized", _L), ("home_isolation", _L),
        ("current_positive", _L), ("new_positive", _L), ("recovered", _L), ("deaths", _L),
        ("total_positive", _L), ("tests_performed", _L), ("note", _S), ("received_at", _TS)),
    # Worldwide daily cumulative counts per province or country; dates kept as text.
    "world_reports": _schema(
        ("sno", _L), ("observation_date", _S), ("province_state", _S), ("country_region", _S),
        ("last_update", _S), ("confirmed", _D), ("deaths", _D), ("recovered", _D)),
    # Daily cumulative cases and deaths per county.
    "county_reports": _schema(
        ("report_date", T.DateType()), ("county", _S), ("state", _S), ("fips", _L),
        ("cases", _L), ("deaths", _D)),
    # Inhabitants per county.
    "county_populations": _schema(("fips", _L), ("county", _S), ("state", _S), ("population", _L)),
    # Daily cumulative figures per state; hospitalized_cumulative is raw text.
    "state_reports": _schema(
        ("day_code", T.IntegerType()), ("state", _S), ("positive", _L), ("negative", _L),
        ("pending", _L), ("hospitalized_currently", _L), ("in_icu_currently", _L),
        ("in_icu_cumulative", _L), ("on_ventilator_currently", _L),
        ("hospitalized_cumulative", _S), ("death", _L), ("data_quality_grade", _S)),
    # Posts with the author's profile repeated on every row.
    "tweets": _schema(
        ("tweet_id", _L), ("user_name", _S), ("user_location", _S), ("user_description", _S),
        ("user_created", _TS), ("user_followers", _L), ("user_friends", _L),
        ("user_favourites", _L), ("user_verified", T.BooleanType()), ("posted_text", _S),
        ("body", _S), ("hashtags", T.ArrayType(_S)), ("source", _S),
        ("is_retweet", T.BooleanType()), ("ingested_at", _TS)),
    # Human sentiment labels for some posts.
    "tweet_labels": _schema(("tweet_id", _L), ("sentiment", _S), ("labeled_at", _TS)),
}


def text_schema(name: str) -> T.StructType:
    """The schema of a table as read from delimited text: array columns arrive as text."""
    return T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType,
                                       True) for f in SCHEMAS[name].fields])


def typed_from_text(rows: DataFrame, name: str) -> DataFrame:
    """Rows read with ``text_schema(name)`` in the declared schema: list-text columns (such as
    hashtags written ``['COVID19', 'masks']``) become arrays."""
    out = rows
    for field in SCHEMAS[name].fields:
        if isinstance(field.dataType, T.ArrayType):
            out = out.withColumn(field.name, tag_list(field.name))
    return out


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one report table stored as ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
