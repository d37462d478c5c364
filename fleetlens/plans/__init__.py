"""End-to-end jobs.  Each public job takes ``(spark, root)``, reads the tables of
the telemetry folder ``root`` and returns its result DataFrame; the DataFrame
operators it is built from live next to it."""

from __future__ import annotations

import importlib
from collections.abc import Callable

JOB_MODULES = ["sessions", "statements", "nodes", "catalog", "history", "dumps", "panels",
               "incidents", "telemetry", "registry", "lookback", "chains", "trends"]


def catalog_jobs() -> dict[str, Callable]:
    """Name -> job function for every job of the listed modules (used by the
    command line and the tests)."""
    jobs: dict[str, Callable] = {}
    for mod_name in JOB_MODULES:
        mod = importlib.import_module(f"fleetlens.plans.{mod_name}")
        for name in getattr(mod, "JOBS", ()):
            jobs[name] = getattr(mod, name)
    return jobs
