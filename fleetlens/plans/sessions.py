"""Reports over session snapshots: one scope is one (host, snapshot_ts).

Sessions are de-duplicated by (host, snapshot_ts, pid) after hash-partitioning by
scope, so every per-scope report that follows reuses that partitioning and the
whole job shuffles the snapshot table once.  A scope is one captured view of one
server, so its size is bounded by the server's connection limit however busy the
host is overall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import (
    COLLECTED_VERBS, UTILITY_PREFIXES, epoch_seconds, postgres_timestamp_text, seconds_between,
    starts_with_any, utc_day, utc_hour,
)
from fleetlens.operators.ranking import rank_within
from fleetlens.sources.tables import read_table

SCOPE = ["host", "snapshot_ts"]
SESSION_COLUMNS = [
    "host", "snapshot_ts", "datid", "datname", "pid", "leader_pid", "usesysid", "usename",
    "application_name", "client_addr", "client_hostname", "client_port", "backend_start",
    "xact_start", "query_start", "state_change", "wait_event_type", "wait_event", "state",
    "backend_xid", "backend_xmin", "query", "backend_type",
]


def distinct_sessions(raw: DataFrame) -> DataFrame:
    """One row per backend and snapshot; repeated copies count once."""
    return raw.repartition(*SCOPE).dropDuplicates(["host", "snapshot_ts", "pid"])


def load_sessions(spark: SparkSession, root: str, where: F.Column | None = None) -> DataFrame:
    """Distinct sessions of the folder, optionally only rows matching ``where``.

    Copies of a reading are identical rows, so filtering before de-duplication
    gives the same rows; it lets the predicate reach the Parquet scan and keeps
    filtered-out rows out of the shuffle.
    """
    raw = read_table(spark, root, "activity_snapshots")
    if where is not None:
        raw = raw.filter(where)
    return distinct_sessions(raw)


def is_not_idle() -> F.Column:
    return F.col("state").isNotNull() & (F.col("state") != "idle")


def not_idle(sessions: DataFrame) -> DataFrame:
    """Sessions whose state is known and not exactly 'idle'."""
    return sessions.filter(is_not_idle())


def runtime(col: str = "query_start") -> F.Column:
    return seconds_between("snapshot_ts", col)


# ---------------------------------------------------------------- operators

def find_active_sessions(sessions: DataFrame) -> DataFrame:
    return not_idle(sessions).select(*SESSION_COLUMNS)


def build_wait_report(sessions: DataFrame) -> DataFrame:
    rows = not_idle(sessions).withColumn("runtime_s", runtime())
    ranked = rank_within(rows, SCOPE, [F.col("runtime_s").desc_nulls_first(), F.col("pid")])
    return ranked.select("host", "snapshot_ts", "pid", "rank", "runtime_s", "datname",
                         "usename", "wait_event", "wait_event_type", "query")


def count_connections(sessions: DataFrame) -> DataFrame:
    groups = sessions.groupBy(*SCOPE, "datname", "usename", "state").agg(
        F.count(F.lit(1)).alias("count"))
    ranked = rank_within(groups, SCOPE, [
        F.col("count").desc(), F.col("datname").asc_nulls_first(),
        F.col("usename").asc_nulls_first(), F.col("state").asc_nulls_first()])
    return ranked.select(*SCOPE, "datname", "usename", "state", "count", "rank")


def count_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(*SCOPE).agg(F.count("state").alias("sessions"))


def is_utility_statement(query: F.Column) -> F.Column:
    return starts_with_any(query, UTILITY_PREFIXES)


def counted_statement() -> F.Column:
    """Statement text that counts as load: known, not empty, not a utility command."""
    query = F.col("query")
    return query.isNotNull() & (query != "") & ~is_utility_statement(query)


def measure_query_load(sessions: DataFrame) -> DataFrame:
    rows = sessions.filter(counted_statement())
    micros = F.unix_micros("snapshot_ts") - F.unix_micros("query_start")
    out = rows.groupBy(*SCOPE, "query", "datname", "application_name", "state").agg(
        (F.sum(micros) / F.lit(1_000_000.0)).alias("duration_s"),
        F.count(F.lit(1)).alias("count"))
    return out.select(*SCOPE, F.md5("query").alias("id"), "query", "datname",
                      "application_name", "state", "duration_s", "count")


def find_running_statements(sessions: DataFrame) -> DataFrame:
    return (sessions.filter(starts_with_any("query", COLLECTED_VERBS))
            .select(*SCOPE, "pid", "datname", runtime().alias("duration_s"), "query",
                    "query_start"))


EXPORT_TIME_COLUMNS = ("backend_start", "xact_start", "query_start", "state_change")


def export_sessions(sessions: DataFrame) -> DataFrame:
    numbered = rank_within(sessions, SCOPE, [F.col("pid")], name="id")
    cols = []
    for c in SESSION_COLUMNS:
        if c in EXPORT_TIME_COLUMNS:
            cols.append(postgres_timestamp_text(c).alias(c))
        else:
            cols.append(F.col(c))
        if c == "snapshot_ts":
            cols.append(F.col("id"))
    return numbered.select(*cols)


# Session-age limits of the agent's stock health checks, in seconds.
TRANSACTION_AGE_LIMIT = 18000
QUERY_AGE_LIMIT = 18000


def find_long_transactions(sessions: DataFrame, xact_limit: float = TRANSACTION_AGE_LIMIT,
                           query_limit: float = QUERY_AGE_LIMIT) -> DataFrame:
    rows = sessions.filter(F.col("state").isNotNull()).select(
        "*", runtime("xact_start").alias("xact_age_s"),
        F.when(F.col("state") == "active", runtime()).alias("query_age_s"))
    return (rows.filter((F.col("xact_age_s") > xact_limit) | (F.col("query_age_s") > query_limit))
            .select(*SCOPE, "pid", "usename", "datname", "state", "xact_age_s",
                    "query_age_s", "query"))


# Connection limit of the example fleet and the alert threshold in percent.
MAX_CONNECTIONS = 110
CONNECTION_THRESHOLD_PCT = 90


def measure_connection_saturation(sessions: DataFrame, max_connections: int = MAX_CONNECTIONS,
                                  threshold_pct: float = CONNECTION_THRESHOLD_PCT) -> DataFrame:
    out = sessions.groupBy(*SCOPE).agg(
        F.count(F.when(F.col("backend_type") == "client backend", 1)).alias("connections"))
    used = F.col("connections") * 100.0 / F.lit(max_connections)
    return out.select(*SCOPE, "connections", used.alias("used_pct"),
                      (used > threshold_pct).alias("breach"))


def runtime_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 of active-session runtime per host and hour.

    ``percentile_approx`` keeps a mergeable sketch per task, so a busy host's
    hour is combined from partial sketches rather than gathered in one task; the
    rank error is at most ``1 / accuracy`` of the group size.
    """
    rows = sessions.filter((F.col("state") == "active") & F.col("query_start").isNotNull())
    q = F.percentile_approx(runtime(), [0.5, 0.95, 0.99], accuracy)
    out = rows.groupBy("host", utc_hour("snapshot_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("host", "hour", "n", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def summarise_wait_events(sessions: DataFrame) -> DataFrame:
    """Per host, hour, wait event type and wait event: waiting sessions summed over
    snapshots, snapshots with such waits, and the most in one snapshot.

    Counted per snapshot first, then per hour, so a busy host's hour is combined
    from partial counts."""
    waiting = sessions.filter(F.col("state").isNotNull() & F.col("wait_event").isNotNull())
    per_snapshot = waiting.groupBy(*SCOPE, "wait_event_type", "wait_event").agg(
        F.count(F.lit(1)).alias("n"))
    out = per_snapshot.groupBy("host", utc_hour("snapshot_ts").alias("hour"),
                               "wait_event_type", "wait_event").agg(
        F.sum("n").alias("sessions"), F.count(F.lit(1)).alias("snapshots"),
        F.max("n").alias("max_in_snapshot"))
    return out.select("host", "hour", "wait_event_type", "wait_event", "sessions", "snapshots",
                      "max_in_snapshot")


def statement_shape(query: F.Column) -> F.Column:
    """``query`` without comments and literals, in lower case, so that statements that only
    differ in their values are equal.

    Comments and quoted literals are told apart in one pass from left to right, which leaves
    a comment's opening signs and one apostrophe for each stretch of a literal.  No pattern
    repeats a group, so lists and literals of any length are safe."""
    q = F.regexp_replace(query, r"(?s)(')[^']*+(?:'|\z)|(/\*).*?(?:\*/|\z)|(--)[^\n]*+", "$1$2$3")
    q = F.regexp_replace(q, r"/\*|--", " ")
    q = F.regexp_replace(q, r"'+", "?")
    q = F.regexp_replace(q, r"\$[0-9]+|(?<![\p{L}0-9_])[0-9][\p{L}0-9_.]*+", "?")
    q = F.regexp_replace(q, r"\?\s*+,\s*+(?=\?)", "")
    return F.lower(F.trim(F.regexp_replace(q, r"\s+", " ")))


def measure_shapes(sessions: DataFrame) -> DataFrame:
    """Per host, UTC day and statement shape: active backends, how many waited, and the
    number of different texts.  Shapes are worked out once for each text of a day."""
    texts = sessions.groupBy("host", utc_day(epoch_seconds("snapshot_ts")).alias("day"), "query").agg(
        F.count(F.lit(1)).alias("samples"), F.count("wait_event").alias("waiting"),
        F.count(F.when(F.col("wait_event_type") == "Lock", 1)).alias("lock_waiting"))
    return (texts.withColumn("shape", statement_shape(F.col("query"))).filter("shape != ''")
            .groupBy("host", "day", "shape").agg(
                F.sum("samples").alias("samples"), F.sum("waiting").alias("waiting"),
                F.sum("lock_waiting").alias("lock_waiting"), F.count(F.lit(1)).alias("texts")))


# ---------------------------------------------------------------- jobs

def active_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Full rows of sessions whose state is known and not idle, per snapshot."""
    return find_active_sessions(load_sessions(spark, root, is_not_idle()))


def wait_report(spark: SparkSession, root: str) -> DataFrame:
    """Non-idle sessions of every snapshot with runtime and wait event, longest first."""
    return build_wait_report(load_sessions(spark, root, is_not_idle()))


def connection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Connections per database, user and state in every snapshot, ranked by size."""
    return count_connections(load_sessions(spark, root))


def session_count(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with a known state in every snapshot."""
    return count_sessions(load_sessions(spark, root))


def query_load(spark: SparkSession, root: str) -> DataFrame:
    """Session count and summed age per exact statement text, database, application
    and state in every snapshot, utility statements left out."""
    return measure_query_load(load_sessions(spark, root, counted_statement()))


def running_statements(spark: SparkSession, root: str) -> DataFrame:
    """Sessions running data or schema statements of six kinds, in any state."""
    return find_running_statements(
        load_sessions(spark, root, starts_with_any("query", COLLECTED_VERBS)))


def session_export(spark: SparkSession, root: str) -> DataFrame:
    """Every session row cast as the full export defines, numbered by pid."""
    return export_sessions(load_sessions(spark, root))


def long_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions whose transaction or active query is older than five hours."""
    return find_long_transactions(load_sessions(spark, root, F.col("state").isNotNull()))


def connection_saturation(spark: SparkSession, root: str) -> DataFrame:
    """Client connections per snapshot as a share of the connection limit."""
    return measure_connection_saturation(load_sessions(spark, root))


def wait_event_summary(spark: SparkSession, root: str) -> DataFrame:
    """What sessions wait on, per host and hour, for fleet-wide wait trends."""
    return summarise_wait_events(load_sessions(
        spark, root, F.col("state").isNotNull() & F.col("wait_event").isNotNull()))


def active_runtime_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate runtime quantiles of active sessions per host and hour."""
    return runtime_quantiles(load_sessions(
        spark, root, (F.col("state") == "active") & F.col("query_start").isNotNull()))


def workload_by_statement_shape(spark: SparkSession, root: str) -> DataFrame:
    """Which kinds of statements keep each host busy per day, and how often they wait."""
    return measure_shapes(load_sessions(spark, root, (F.col("state") == "active") & F.col("query").isNotNull()))


JOBS = ["workload_by_statement_shape", "active_sessions", "wait_report", "connection_counts", "session_count", "query_load",
        "running_statements", "session_export", "long_transactions", "connection_saturation",
        "active_runtime_quantiles", "wait_event_summary"]
