"""Reports over cumulative statement statistics.

Per-snapshot reports rank within (host, snapshot_ts); the share of total time is
a window sum over the same partitioning, so ranking and share cost one shuffle.
Deltas follow each statement through its snapshots with a time-chunked previous
row, so a statement present in every snapshot of a busy host is still spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import (
    UTILITY_TEXTS, epoch_seconds, round_half_away, round_twice_half_away, seconds_between, utc_day,
)
from fleetlens.operators.ranking import rank_within
from fleetlens.operators.sequence import CHUNK, in_chunks, ts_day_chunk, with_previous
from fleetlens.sources.tables import read_table

SCOPE = ["host", "snapshot_ts"]
STATEMENT_KEY = ["host", "userid", "dbid", "queryid"]
TOP_K = 50


def distinct_statements(raw: DataFrame) -> DataFrame:
    return raw.repartition(*SCOPE).dropDuplicates([*SCOPE, "userid", "dbid", "queryid"])


def load_statements(spark: SparkSession, root: str, where: F.Column | None = None) -> DataFrame:
    """Distinct statement readings; ``where`` is applied before de-duplication,
    which is safe because copies are identical rows."""
    raw = read_table(spark, root, "statement_snapshots")
    if where is not None:
        raw = raw.filter(where)
    return distinct_statements(raw)


def not_utility_text() -> F.Column:
    return ~F.lower("query").isin(*UTILITY_TEXTS)


def _share(total: F.Column, scope_total: F.Column) -> F.Column:
    return F.when(scope_total != 0, total * 100.0 / scope_total)


def _rows_per_call() -> F.Column:
    return F.when(F.col("calls") != 0, F.expr("rows div calls"))


def _top_by_total(statements: DataFrame, k: int) -> DataFrame:
    rows = statements.withColumn(
        "_scope_total", F.sum("total_exec_time").over(Window.partitionBy(*SCOPE)))
    return rank_within(rows, SCOPE, [F.col("total_exec_time").desc(), F.col("queryid"),
                                     F.col("userid"), F.col("dbid")], k=k)


def rank_top_statements(statements: DataFrame, k: int = TOP_K) -> DataFrame:
    top = _top_by_total(statements, k)
    return top.select(
        *SCOPE, "rank", "userid", "dbid", "queryid", "query", "calls",
        F.bround("min_exec_time", 0).alias("min_ms"),
        F.bround("mean_exec_time", 0).alias("avg_ms"),
        F.bround("max_exec_time", 0).alias("max_ms"),
        _rows_per_call().alias("rows_per_call"),
        F.bround("total_exec_time", 0).alias("total_ms"),
        _share(F.col("total_exec_time"), F.col("_scope_total")).alias("cpu_pct"))


def rank_top_statements_rounded(statements: DataFrame, k: int = TOP_K) -> DataFrame:
    top = _top_by_total(statements, k)
    return top.select(
        *SCOPE, "rank", "query", "calls",
        round_twice_half_away("min_exec_time").alias("min_calls"),
        round_twice_half_away("mean_exec_time").alias("avg_calls"),
        round_twice_half_away("max_exec_time").alias("max_calls"),
        _rows_per_call().alias("rows_ret"),
        round_twice_half_away("total_exec_time").alias("total_time"),
        round_twice_half_away(_share(F.col("total_exec_time"), F.col("_scope_total")))
        .alias("percentage_cpu"))


def rank_slowest_statements(statements: DataFrame, k: int = TOP_K) -> DataFrame:
    rows = (statements.filter(not_utility_text())
            .select(*SCOPE, "query", "total_exec_time", "calls", "mean_exec_time").distinct()
            .withColumn("_scope_total",
                        F.sum("total_exec_time").over(Window.partitionBy(*SCOPE))))
    top = rank_within(rows, SCOPE, [F.col("mean_exec_time").desc(), F.col("query"),
                                    F.col("total_exec_time"), F.col("calls")], k=k)
    return top.select(
        *SCOPE, "rank",
        round_half_away(_share(F.col("total_exec_time"), F.col("_scope_total")), 2)
        .cast("double").alias("percent"),
        F.bround("total_exec_time", 0).alias("total"), "calls",
        round_half_away("mean_exec_time", 2).cast("double").alias("mean"),
        F.lower("query").alias("query"))


def statement_changes(statements: DataFrame) -> DataFrame:
    """Calls, rows and time added between consecutive snapshots of each statement;
    a drop in calls marks a statistics reset and gives no row.  Repeated copies of a
    reading count once."""
    once = in_chunks(statements, STATEMENT_KEY, ts_day_chunk("snapshot_ts")) \
        .dropDuplicates([*STATEMENT_KEY, "snapshot_ts", CHUNK])
    rows = with_previous(once, STATEMENT_KEY, ["snapshot_ts"],
                         ["calls", "rows", "total_exec_time"], CHUNK)
    p = F.col("prev")
    return (rows.filter(p.isNotNull() & (F.col("calls") >= p["calls"]))
            .select(*STATEMENT_KEY, "snapshot_ts",
                    p["snapshot_ts"].alias("prev_snapshot_ts"), "query",
                    seconds_between(F.col("snapshot_ts"), p["snapshot_ts"]).alias("interval_s"),
                    (F.col("calls") - p["calls"]).alias("calls"),
                    (F.col("rows") - p["rows"]).alias("rows"),
                    (F.col("total_exec_time") - p["total_exec_time"]).alias("total_exec_time")))


HIDDEN_TEXT = "<insufficient privilege>"


def rank_fleet_statements(deltas: DataFrame, k: int = TOP_K) -> DataFrame:
    per_day = (deltas.filter(F.col("query") != HIDDEN_TEXT)
               .groupBy(utc_day(epoch_seconds("snapshot_ts")).alias("day"), "query")
               .agg(F.sum("calls").alias("calls"),
                    F.sum("total_exec_time").alias("total_exec_time"),
                    F.countDistinct("host").alias("hosts")))
    top = rank_within(per_day, ["day"], [F.col("total_exec_time").desc(), F.col("query")], k=k)
    return top.select("day", "rank", "query", "calls", "total_exec_time", "hosts")


# A statement regresses when its time per call in an interval is this many times
# that of its previous interval, over at least this many calls.
REGRESSION_FACTOR = 2.0
REGRESSION_MIN_CALLS = 10


def find_regressions(deltas: DataFrame, factor: float = REGRESSION_FACTOR,
                     min_calls: int = REGRESSION_MIN_CALLS) -> DataFrame:
    """Intervals in which a statement's mean time per call rose by ``factor`` or
    more against its previous interval, both with at least ``min_calls`` calls."""
    rows = with_previous(
        deltas.withColumn("mean_ms", F.col("total_exec_time") / F.nullif(F.col("calls"), F.lit(0))),
        STATEMENT_KEY, ["snapshot_ts"], ["mean_ms", "calls"], ts_day_chunk("snapshot_ts"))
    prev = F.col("prev.mean_ms")
    return (rows.filter((F.col("calls") >= min_calls) & (F.col("prev.calls") >= min_calls) & (prev > 0)
                        & (F.col("mean_ms") >= prev * factor))
            .select(*STATEMENT_KEY, "snapshot_ts", "query", prev.alias("prev_mean_ms"),
                    "mean_ms", (F.col("mean_ms") / prev).alias("ratio"), "calls"))


# ---------------------------------------------------------------- jobs

def top_statements(spark: SparkSession, root: str) -> DataFrame:
    """Per statement snapshot, the 50 statements with most total time, with shares."""
    return rank_top_statements(load_statements(spark, root))


def top_statements_rounded(spark: SparkSession, root: str) -> DataFrame:
    """The same top 50 with every measure rounded twice to an integer."""
    return rank_top_statements_rounded(load_statements(spark, root))


def slowest_statements(spark: SparkSession, root: str) -> DataFrame:
    """Per statement snapshot, the 50 highest mean times, utility statements removed."""
    return rank_slowest_statements(load_statements(spark, root, not_utility_text()))


def statement_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Activity added between consecutive snapshots of every statement."""
    return statement_changes(read_table(spark, root, "statement_snapshots"))


def fleet_top_statements(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the 50 statement texts with most execution time across the fleet."""
    return rank_fleet_statements(statement_deltas(spark, root))


def statement_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Statements whose time per call at least doubled from one interval to the next."""
    return find_regressions(statement_deltas(spark, root))


JOBS = ["top_statements", "top_statements_rounded", "slowest_statements", "statement_deltas",
        "fleet_top_statements", "statement_regressions"]
