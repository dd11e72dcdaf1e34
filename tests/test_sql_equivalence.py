"""Every query that carries equivalent SQL (a ``*_SQL`` constant beside it) must return the same
rows as DuckDB running that SQL over the same parquet tables (the smallest scale and a copy
full of odd rows)."""

import importlib

import pytest

from tests.oracle import assert_matches

MODULES = ["provinces", "regions", "world", "counties", "states", "tweets", "combined", "bulletins"]


def _pairs():
    for name in MODULES:
        module = importlib.import_module(f"peakstats.plans.{name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[:-4].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, getattr(module, attr), id=f"{name}.{fn.__name__}")


PAIRS = list(_pairs())


def test_queries_carry_equivalent_sql():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_equivalent_sql(spark, tables_dir, fn, sql):
    assert_matches(fn(spark, tables_dir), sql, tables_dir)
