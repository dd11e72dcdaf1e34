"""Physical plans of the core queries: filters and column pruning reach the parquet scan,
top-1 per group is limited on both sides of the shuffle, and no Python evaluation runs in
the relational queries."""

import contextlib
import io

import pytest

from peakstats.plans import provinces, regions, world


def plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_top_province_prunes_pushes_and_limits(spark, small_dir):
    df = provinces.top_province(spark, small_dir)
    scan = plan(df)
    assert scan.count("WindowGroupLimit") >= 2 and "Partial" in scan and "Final" in scan
    assert "PushedFilters: [IsNotNull(total_cases)]" in scan
    assert "ReadSchema: struct<reported_at:timestamp,region_name:string,province_name:string,total_cases:bigint>" in scan


def test_country_filter_reaches_the_scan(spark, small_dir):
    assert "EqualTo(country_region,Mainland China)" in plan(world.top_death_increase(spark, small_dir))


# Only global aggregates of partial results (table-wide bounds and totals) and the
# one-row-per-state order of the hospitalization increments may use a single partition.
SINGLE_PARTITION_ALLOWED = {"max_hospital_increase", "region_report_gaps", "country_top_monthly_confirmed_increase",
                            "approx_heavy_hitter_hashtags"}
