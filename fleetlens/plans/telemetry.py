"""One lasting store for what all collectors send, filled run by run.

A run takes the snapshots and probes that the store doesn't hold yet, turns them into samples
and commits them together.  So runs may follow each other in any division of the input, and a
repeated run finds nothing to do.  A snapshot is collected once, so a run must see it whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import utc_day
from fleetlens.plans.collectors import (
    activity_dumps, query_load_series, session_count_series, session_exports, session_reports,
    statement_dumps, statement_exports,
)
from fleetlens.plans.nodes import distinct_polls, node_documents, recovery_series
from fleetlens.plans.sessions import SCOPE, distinct_sessions
from fleetlens.plans.statements import distinct_statements
from fleetlens.session import job_dir
from fleetlens.sources.store import Store
from fleetlens.sources.tables import read_table

SAMPLES = ("collector string, host string, series string, ts timestamp, day date, value double, "
           "text string")


def open_store(spark: SparkSession, path: str) -> Store:
    return Store(spark, path, SAMPLES)


def _samples(rows: DataFrame, collector: str, ts: str = "snapshot_ts", series=None,
             value: str | None = None, text: str | None = None) -> DataFrame:
    when = F.timestamp_seconds("clock") if ts == "clock" else F.col(ts)
    return rows.select(
        F.lit(collector).alias("collector"), "host", (F.lit("") if series is None else series).alias("series"), when.alias("ts"),
        utc_day("clock").alias("day"),
        (F.col(value) if value else F.lit(None)).cast("double").alias("value"),
        (F.col(text) if text else F.lit(None)).cast("string").alias("text"))


def collect_samples(sessions: DataFrame, locks: DataFrame, statements: DataFrame,
                    polls: DataFrame) -> DataFrame:
    """Every collector's samples in one layout: numbers in ``value``, JSON in ``text``."""
    load = query_load_series(sessions).filter("value is not null")
    parts = [
        _samples(session_reports(sessions, locks), "session_reports", series=F.col("key"), text="value"),
        _samples(activity_dumps(sessions), "activity_dump", text="value"),
        _samples(session_exports(sessions), "session_export", text="value"),
        _samples(load, "query_load", series=F.concat("id", F.lit("."), "metric"), value="value"),
        _samples(session_count_series(sessions), "session_count", value="value"),
        _samples(statement_dumps(statements), "statement_dump", text="value"),
        _samples(statement_exports(statements), "statement_export", text="value"),
        _samples(node_documents(polls), "node_document", "clock", text="document"),
        _samples(recovery_series(polls), "replica_status", "clock", value="value")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def not_collected(rows: DataFrame, held: DataFrame, collector: str, ts: str = "snapshot_ts") -> DataFrame:
    """Rows of the snapshots for which ``collector``, which sends a sample for each, has sent none."""
    when = F.unix_seconds("ts") if ts == "clock" else F.col("ts")
    done = held.filter(F.col("collector") == collector).select("host", when.alias(ts))
    return rows.join(done, ["host", ts], "left_anti")


def run_collectors(store: Store, sessions: DataFrame, locks: DataFrame, statements: DataFrame,
                   polls: DataFrame) -> bool:
    """Append the samples of all snapshots that are new to ``store``; False if none are."""
    held = store.read()
    sessions = distinct_sessions(not_collected(sessions, held, "session_export"))
    locks = locks.join(sessions.select(*SCOPE).distinct(), SCOPE, "left_semi")
    statements = distinct_statements(not_collected(statements, held, "statement_dump"))
    polls = distinct_polls(not_collected(polls, held, "node_document", "clock"))
    return store.append(collect_samples(sessions, locks, statements, polls))


def read_samples(store: Store, collector: str, start: int | None = None,
                 end: int | None = None) -> DataFrame:
    """One collector's samples from ``start`` to ``end`` (epoch seconds, both included).  Only the
    UTC days in that range are read."""
    days = [None if clock is None else store.spark.range(1).select(utc_day(F.lit(clock))).first()[0]
            for clock in (start, end)]
    rows = store.read(*days).filter(F.col("collector") == collector)
    if start is not None:
        rows = rows.filter(F.col("ts") >= F.timestamp_seconds(F.lit(start)))
    return rows if end is None else rows.filter(F.col("ts") <= F.timestamp_seconds(F.lit(end)))


# ---------------------------------------------------------------- jobs

def telemetry_store(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """All collectors' samples in one history store; ``path`` names the store of earlier runs."""
    store = open_store(spark, path or job_dir(spark, "telemetry"))
    run_collectors(store, *[read_table(spark, root, name) for name in (
        "activity_snapshots", "lock_snapshots", "statement_snapshots", "node_polls")])
    return store.read()


JOBS = ["telemetry_store"]
