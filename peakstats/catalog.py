"""Catalogue of the ready-made queries: every public function of the plan and model modules
that takes ``(spark, tables_dir)`` and returns a DataFrame, by function name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

QUERY_MODULES = ["peakstats.plans.provinces", "peakstats.plans.regions", "peakstats.plans.world",
                 "peakstats.plans.counties", "peakstats.plans.states", "peakstats.plans.tweets",
                 "peakstats.plans.networks", "peakstats.plans.combined",
                 "peakstats.plans.bulletins", "peakstats.models.sentiment", "peakstats.models.forecast",
                 "peakstats.models.icu",
                 "peakstats.models.clusters", "peakstats.models.waves",
                 "peakstats.loads", "peakstats.publishing"]


def queries() -> dict[str, Callable]:
    found = {}
    for module_name in QUERY_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module_name:
                continue
            parameters = list(inspect.signature(fn).parameters.values())
            ready = all(p.default is not p.empty for p in parameters[2:])
            if [p.name for p in parameters[:2]] == ["spark", "tables_dir"] and ready and not name.startswith("train_"):
                found[name] = fn
    return found


def _summary(fn: Callable) -> str:
    paragraph = " ".join((fn.__doc__ or "").strip().split("\n\n")[0].split())
    cut = paragraph.find(". ")
    return paragraph if cut < 0 else paragraph[:cut + 1]


def describe() -> list[tuple[str, str]]:
    """(name, first sentence of the docstring) for every query."""
    return [(name, _summary(fn)) for name, fn in sorted(queries().items())]
