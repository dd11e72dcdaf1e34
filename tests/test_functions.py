"""Column functions: parsing rules for post times, dates and integer literals."""

import datetime as dt

from pyspark.sql import functions as F

from peakstats.functions import (compact_date, float_text, hospitalized_status, integer_literal,
                                 mdy_date, normalized_location, normalized_tags, post_time, utc_day)


def one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first().r


def test_post_time_accepts_unpadded_and_rejects_malformed(spark):
    assert one(spark, post_time, "2020-7-5 1:2:3") == dt.datetime(2020, 7, 5, 1, 2, 3)
    for bad in ["2020-02-30 09:00:00", "2020-07-28", "2020-07-28T10:00:00", "2020-07-28  10:00:00",
                " 2020-07-28 10:00:00", "2020-07-28 24:00:00", "", None]:
        assert one(spark, post_time, bad) is None, bad


def test_post_time_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2020-07-05 23:30:00",)], "v string")
        micros = df.select(F.unix_micros(post_time("v")).alias("m"), utc_day(post_time("v")).alias("d")).first()
        assert micros.m == int(dt.datetime(2020, 7, 5, 23, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        assert micros.d == dt.date(2020, 7, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_dates(spark):
    assert one(spark, mdy_date, "3/1/2020") == dt.date(2020, 3, 1)
    assert one(spark, mdy_date, "2/30/2020") is None
    assert one(spark, compact_date, 20200229, "int") == dt.date(2020, 2, 29)
    assert one(spark, compact_date, 20200230, "int") is None


def test_integer_literals_and_status(spark):
    assert one(spark, integer_literal, "+5") == 5
    assert one(spark, integer_literal, "-7") == -7
    for bad in ["12.0", "1_000", "n/a", "", " 5", None]:
        assert one(spark, integer_literal, bad) is None, bad
    assert [one(spark, hospitalized_status, v) for v in [None, "", "12", "120.0", "n/a"]] == \
        ["missing", "missing", "valid", "rejected", "rejected"]


def test_float_text_is_java_style(spark):
    assert [one(spark, float_text, v, "double") for v in [1 / 3, 0.0, 0.5, 1e-4, 1e7, 123.25]] == \
        ["0.33333334", "0.0", "0.5", "1.0E-4", "1.0E7", "123.25"]


def test_normalization(spark):
    assert one(spark, normalized_location, "  EveryWhere ") == "everywhere"
    assert one(spark, normalized_location, "   ") is None
    got = spark.createDataFrame([(["Covid19", "covid19", None, "", "Masks"],)], "t array<string>") \
        .select(normalized_tags("t").alias("r")).first().r
    assert sorted(got) == ["covid19", "masks"]


def test_percent_value(spark):
    from peakstats.functions import percent_value
    assert [one(spark, percent_value, v) for v in ["12.5%", "3", "x%", None]] == [12.5, 3.0, None, None]


def test_tag_list_reads_list_text(spark):
    from peakstats.functions import tag_list
    got = [one(spark, tag_list, v) for v in ["['COVID19', 'masks']", "COVID19, masks", "[]", "", None]]
    assert got == [["COVID19", "masks"], ["COVID19", "masks"], None, None, None]
