"""Looking back at incidents: what was wrong, who led, what changed, and what ran."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import seconds_between
from fleetlens.operators.documents import is_json_kind
from fleetlens.operators.sequence import day_chunk, with_last_non_null, with_next, with_previous
from fleetlens.plans.alerts import default_now, evaluate_rules
from fleetlens.plans.catalog import ACTIVITY_DUMP
from fleetlens.plans.dumps import unpack_activity
from fleetlens.plans.history import find_breaches, limits_frame
from fleetlens.plans.locks import follow_edges, granted_edges
from fleetlens.plans.nodes import load_polls
from fleetlens.plans.panels import dump_samples
from fleetlens.plans.sessions import SCOPE, distinct_sessions, is_not_idle, load_sessions
from fleetlens.sources.tables import read_table

LOOKBACK = 600
# States of a session that holds a transaction open without running anything.
IDLE_IN_TRANSACTION = ("idle in transaction", "idle in transaction (aborted)")
# Seconds without a probe after which a leader no longer counts as one.
LEADER_SILENCE = 600


def idle_holders(idle: DataFrame, edges: DataFrame) -> DataFrame:
    """Sessions idle in a transaction, with how many sessions they block directly and
    through others.  ``edges`` pairs blocked_pid with blocking_pid per snapshot."""
    edges = edges.select(*SCOPE, F.col("blocking_pid").alias("node"), F.col("blocked_pid").alias("next")).checkpoint()
    blocked = follow_edges(edges, idle.select(*SCOPE, F.col("pid").alias("node")))
    counts = (blocked.filter("node != start").groupBy(*SCOPE, F.col("start").alias("pid"))
              .agg(F.count(F.when(F.col("depth") == 1, 1)).alias("direct"), F.count(F.lit(1)).alias("total")))
    return idle.join(counts, [*SCOPE, "pid"], "left").select(
        *SCOPE, "pid", "usename", "datname", "application_name", "state",
        seconds_between("snapshot_ts", "state_change").alias("idle_s"),
        seconds_between("snapshot_ts", "xact_start").alias("xact_age_s"), "query",
        F.coalesce("direct", F.lit(0)).cast("bigint").alias("blocked_direct"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("blocked_total"))


def list_executions(samples: DataFrame) -> DataFrame:
    """One row per statement execution seen in activity dumps.  Repeated dumps change nothing."""
    rows = unpack_activity(samples).filter("query_start is not null and query != ''")
    return rows.groupBy("host", "datname", "query", "query_start").agg(
        F.min("clock").alias("first_seen"), F.max("clock").alias("last_seen"),
        F.countDistinct("clock").alias("dumps"), F.max("duration").alias("duration_s"))


def leader_terms(polls: DataFrame, now: F.Column) -> DataFrame:
    """Who led each database cluster from when to when.

    A leading probe that does not continue its host's term starts a new one.  What ended
    the term before is known from the leading probe just before it, so each term's end is
    read off the start of the next."""
    seen = polls.filter("error is null and patroni.scope is not null").select(
        F.col("patroni.scope").alias("scope"), "host", "clock",
        F.coalesce((F.col("role") == "master") & (F.col("state") == "running"), F.lit(False)).alias("leads"))
    seen = with_next(seen, ["scope", "host"], ["clock"], ["leads"], day_chunk("clock"))
    following, lapse = F.col("next.clock"), F.col("clock") + LEADER_SILENCE
    stops = (F.when(following.isNull(), F.when(now >= lapse, lapse))
             .when(following > lapse, lapse).when(~F.col("next.leads"), following))
    leading = seen.filter("leads").select("scope", "host", "clock", stops.alias("stops")).checkpoint()

    rows = with_previous(leading, ["scope"], ["clock", "host"], ["stops"], day_chunk("clock"))
    other = F.col("prev.host") != F.col("host")
    starts = rows.filter(F.col("prev").isNull() | other | F.col("prev.stops").isNotNull()).select(
        "scope", F.col("host").alias("leader"), F.col("clock").alias("start"),
        F.col("prev.host").alias("previous_leader"), F.coalesce(other, F.lit(False)).alias("failover"),
        F.least("prev.stops", F.when(other, F.col("clock"))).alias("previous_end")).checkpoint()
    last = leading.groupBy("scope").agg(F.max(F.struct("clock", "host", "stops")).alias("last"))
    terms = with_next(starts, ["scope"], ["start", "leader"], ["previous_end"], day_chunk("start")).join(last, "scope")
    return terms.select(
        "scope", "leader", "start",
        F.when(F.col("next").isNull(), F.col("last.stops")).otherwise(F.col("next.previous_end")).alias("end"),
        "previous_leader", (F.col("start") - F.col("previous_end")).alias("leaderless_s"), "failover")


def limit_problems(history: DataFrame, items: DataFrame, hosts: DataFrame, limits: DataFrame) -> DataFrame:
    """Problem intervals of gauges past their limit, with the worst value reached.

    Samples that share the last sound one before them are one problem and the sample that
    ends it, so a single grouping gives all of its columns."""
    # The limits table is a fixed list of a dozen rows, so broadcasting it is safe.
    keyed = items.select("itemid", "hostid", F.col("key_").alias("key")).join(F.broadcast(limits), "key")
    samples = history.join(keyed.select("itemid", "limit", "direction"), "itemid").groupBy(
        "itemid", "clock", "limit", "direction").agg(F.max(F.struct("ns", "value"))["value"].alias("value"))
    above = F.col("direction") == "above"
    past = F.when(above, F.col("value") > F.col("limit")).otherwise(F.col("value") < F.col("limit"))
    samples = samples.select("itemid", "clock", F.when(past, F.when(above, F.col("value")).otherwise(-F.col("value")))
                             .alias("badness"), F.when(~past, F.col("clock")).alias("sound"))
    runs = with_last_non_null(samples, ["itemid"], ["clock"], ["sound"], day_chunk("clock"))
    problems = runs.groupBy("itemid", F.col("prev_sound.value").alias("after")).agg(
        F.min(F.when(F.col("sound").isNull(), F.col("clock"))).alias("start"), F.min("sound").alias("end"),
        F.max("badness").alias("badness"), F.count("badness").alias("samples")).filter("samples > 0")
    return (problems.join(keyed, "itemid")
            .join(hosts.select("hostid", F.col("name").alias("host")), "hostid", "left")
            .select("host", "key", "itemid", "start", "end", "direction", "limit",
                    F.when(above, F.col("badness")).otherwise(-F.col("badness")).alias("worst"), "samples"))


def _whole(number: str) -> int | float:
    value = float(number)
    return int(value) if value.is_integer() and abs(value) < 2 ** 53 else value


def settings(document: str) -> dict[str, str]:
    """Every value of a JSON object by its path, as JSON text that is equal for equal values.
    Only objects with something inside are entered; arrays count whole."""
    out, todo = {}, [("", json.loads(document, parse_float=_whole))]
    while todo:
        prefix, tree = todo.pop()
        for key, value in tree.items():
            if isinstance(value, dict) and value:
                todo.append((f"{prefix}{key}/", value))
            else:
                out[prefix + key] = json.dumps(value, sort_keys=True, ensure_ascii=False)
    return out


def setting_changes(polls: DataFrame) -> DataFrame:
    """Settings that differ between a host's configuration and its previous one.

    Changes are found on digests; only the few texts around a change are fetched.  Trees of
    any depth are beyond the built-in functions, so these are compared in Python."""
    good = polls.filter(F.col("error").isNull() & F.col("config").isNotNull())
    marks = good.filter(is_json_kind("config", "object")).select(
        "host", "clock", F.sha1("config").alias("digest")).distinct()
    changes = with_previous(marks, ["host"], ["clock"], ["digest"], day_chunk("clock")).filter(
        "prev.digest != digest").select("host", "clock", F.col("prev.clock").alias("before")).checkpoint()
    texts = good.select("host", "clock", "config")
    pairs = (changes.join(texts.withColumnRenamed("config", "new"), ["host", "clock"])
             .dropDuplicates(["host", "clock"])
             .join(texts.select("host", F.col("clock").alias("before"), F.col("config").alias("old")), ["host", "before"])
             .dropDuplicates(["host", "clock"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, clock, old, new in zip(*(column.to_pylist() for column in batch.columns)):
                old, new = settings(old), settings(new)
                rows += [(host, clock, path, old.get(path), new.get(path))
                         for path in sorted(old.keys() | new.keys()) if old.get(path) != new.get(path)]
            types = [pa.string(), pa.int64(), *[pa.string()] * 3]
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["host", "clock", "path", "old_value", "new_value"])

    return pairs.select("host", "clock", "old", "new").mapInArrow(
        compare, "host string, clock long, path string, old_value string, new_value string")


def gather_evidence(problems: DataFrame, raw_sessions: DataFrame, breaches: DataFrame,
                    lookback: int = LOOKBACK) -> DataFrame:
    """What the host's sessions and gauges looked like in the ``lookback`` seconds up to
    each problem's start.

    A look-back touches two slots of its own length, so rows meet problems by host and slot
    instead of through a range join.  Rows in no look-back leave before anything is grouped."""
    def slot(clock: F.Column) -> F.Column:
        return F.floor(clock / lookback)

    at = F.col("start")
    windows = problems.select("host", "start").distinct().select(
        "host", "start", F.explode(F.array(slot(at) - 1, slot(at))).alias("slot")).checkpoint()
    wanted = windows.select("host", "slot").distinct()

    micros = F.unix_micros("snapshot_ts")
    near = raw_sessions.withColumn("slot", slot(micros / F.lit(1_000_000))).join(wanted, ["host", "slot"], "left_semi")
    age = F.when((F.col("state") == "active") & F.col("query_start").isNotNull(), F.struct(
        (F.unix_micros("query_start") - micros).alias("since"), F.col("query").isNull().alias("unknown"), "query"))
    snapshots = distinct_sessions(near).groupBy(*SCOPE, "slot").agg(
        F.count(F.when(is_not_idle(), 1)).alias("active"),
        F.count(F.when(F.col("wait_event_type") == "Lock", 1)).alias("waiting"), F.min(age).alias("oldest"))
    inside = (micros > (at - lookback) * 1_000_000) & (micros <= at * 1_000_000)
    load = snapshots.join(windows, ["host", "slot"]).filter(inside).groupBy("host", "start").agg(
        F.count(F.lit(1)).alias("snapshots"), F.max("active").alias("peak_active"),
        F.max("waiting").alias("peak_lock_waiting"), F.min("oldest").alias("oldest"))

    past = breaches.select("host", "key", "clock", slot(F.col("clock")).alias("slot")).join(windows, ["host", "slot"])
    keys = past.filter((F.col("clock") > at - lookback) & (F.col("clock") <= at)).groupBy("host", "start").agg(
        F.sort_array(F.collect_set("key")).alias("breached"))
    return problems.join(load, ["host", "start"], "left").join(keys, ["host", "start"], "left").select(
        "host", "rule", "start", "end", "priority", F.coalesce("snapshots", F.lit(0)).cast("bigint").alias("snapshots"),
        "peak_active", "peak_lock_waiting", (-F.col("oldest.since") / F.lit(1_000_000.0)).alias("longest_query_s"),
        F.col("oldest.query").alias("longest_query"),
        F.coalesce("breached", F.array().cast("array<string>")).alias("breached"))


# ---------------------------------------------------------------- jobs

def idle_in_transaction_sessions(spark: SparkSession, root: str, limit: float = 60) -> DataFrame:
    """Sessions idle inside a transaction for more than ``limit`` seconds, and whom they block."""
    idle = load_sessions(spark, root, F.col("state").isin(*IDLE_IN_TRANSACTION)
                         & (seconds_between("snapshot_ts", "state_change") > limit))
    return idle_holders(idle, granted_edges(read_table(spark, root, "lock_snapshots"), load_sessions(spark, root)))


def statement_executions(spark: SparkSession, root: str, start: int | None = None, end: int | None = None,
                         host: str | None = None) -> DataFrame:
    """Every statement execution in the activity dumps from ``start`` to ``end`` (epoch
    seconds, both included; all retained history by default)."""
    samples = dump_samples(spark, root, ACTIVITY_DUMP, host)
    if start is not None:
        samples = samples.filter(F.col("clock") >= start)
    if end is not None:
        samples = samples.filter(F.col("clock") <= end)
    return list_executions(samples)


def failover_history(spark: SparkSession, root: str) -> DataFrame:
    """Which node led each database cluster when, and how long there was no leader."""
    return leader_terms(load_polls(spark, root), default_now(read_table(spark, root, "node_polls")))


def threshold_alerting(spark: SparkSession, root: str) -> DataFrame:
    """Problem intervals of the database and disk gauges."""
    return limit_problems(read_table(spark, root, "history"), read_table(spark, root, "item_catalog"),
                          read_table(spark, root, "hosts"), limits_frame(spark))


def config_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Each changed setting of the cluster configuration, with its old and new value."""
    return setting_changes(read_table(spark, root, "node_polls"))


def incident_report(spark: SparkSession, root: str) -> DataFrame:
    """The state of sessions and gauges in the ten minutes before every alert that is not
    suppressed."""
    problems = evaluate_rules(load_polls(spark, root)).filter("not suppressed").checkpoint()
    breaches = find_breaches(read_table(spark, root, "history"), read_table(spark, root, "item_catalog"),
                             read_table(spark, root, "hosts"), limits_frame(spark))
    return gather_evidence(problems, read_table(spark, root, "activity_snapshots"), breaches)


JOBS = ["idle_in_transaction_sessions", "statement_executions", "failover_history", "threshold_alerting",
        "config_change_log", "incident_report"]
