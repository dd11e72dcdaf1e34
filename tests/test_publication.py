"""Publications appear whole or not at all. The documents are made up."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from peakstats import publishing
from peakstats.sinks.publication import publish, read_publication

SCHEMA = "place string, cases long"


def test_a_failed_publication_leaves_the_earlier_one_and_no_documents(spark, tmp_path):
    folder = str(tmp_path / "out")
    read = lambda: sorted(((r.place, r.cases) for r in read_publication(spark, folder, SCHEMA).collect()), key=str)
    assert read() == []
    first = spark.createDataFrame([("A", 1), (None, 2), ("é\n\"", None)], SCHEMA)
    publish(first.repartition(3), folder)
    want = sorted([("A", 1), (None, 2), ("é\n\"", None)], key=str)
    assert read() == want
    stored = set(Path(folder).rglob("*.json"))
    # the last of four tasks fails after the others have written their documents
    many = spark.range(0, 400, 1, 4).select(F.col("id").cast("string").alias("place"), F.when(F.col("id") == 399, F.raise_error(F.lit("stopped by the test")).cast("long"))
                                            .otherwise(F.col("id")).alias("cases"))
    with pytest.raises(Exception, match="stopped by the test"):
        publish(many, folder)
    assert read() == want
    assert set(Path(folder).rglob("*.json")) == stored
    publish(spark.createDataFrame([("B", 5)], SCHEMA), folder)
    publish(spark.createDataFrame([("B", 5)], SCHEMA), folder)
    assert read() == [("B", 5)]


def test_published_answers_hold_every_row_of_all_six(spark, small_dir):
    got = publishing.published_answers(spark, small_dir).collect()
    for name, answer in publishing.ANSWERS.items():
        rows = [r.fields for r in got if r.answer == name]
        want = answer(spark, small_dir).collect()
        assert len(rows) == len(want) > 0
        if name != "q3_top_icu_share":
            assert sorted(rows, key=str) == sorted(([None if v is None else str(v) for v in r] for r in want), key=str)
    lines = {r.key: r.value for r in publishing.regions.icu_share_text_lines(spark, small_dir).collect()}
    assert {f[0]: f"{f[1]},{f[2]}" for f in (r.fields for r in got if r.answer == "q3_top_icu_share")} == lines
