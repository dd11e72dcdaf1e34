"""Daily loads: the record of loads, the clean tables behind it, and runs that die in between."""

import os

import pytest

from peakstats import loads
from peakstats.plans import  regions
from peakstats.sources import SCHEMAS, read_table


@pytest.fixture(scope="module")
def small(spark, data_root, tmp_path_factory):
    """A few weeks of every feed, with its odd rows."""
    source, folder = os.path.join(data_root, "odd"), str(tmp_path_factory.mktemp("small"))
    for name, feed in loads.FEEDS.items():
        rows = read_table(spark, source, name).withColumn("_l", feed.load_day())
        rows.where("_l is null or _l between '2020-06-25' and '2020-07-08'").drop("_l").write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def quarantined(spark, folder, name):
    return sorted(r.line for r in spark.read.schema("line string").json(f"{folder}/quarantine/{name}").collect())


def test_feeds_cover_declared_tables():
    assert set(loads.FEEDS) <= set(SCHEMAS)
