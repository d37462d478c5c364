"""Cluster-manager probes: node health numbers, labels, changes and windows.

Probe results are keyed by (host, clock).  Order-dependent steps partition by
host and UTC day and carry the boundary row between days, so a host polled every
second for a year is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import clean_error_text, map_code_labels
from fleetlens.operators.sequence import (
    CHUNK, day_chunk, in_chunks, with_halo, with_last_non_null, with_previous,
)
from fleetlens.session import job_dir
from fleetlens.sources.samples import append_by_day
from fleetlens.sources.tables import read_table

POLL_KEY = ["host", "clock"]
# Display labels of the coded service and monitoring states.
STATE_LABELS = {1: "Up", 0: "Down"}
# Heartbeat after which an unchanged scope or version sample is stored again.
HEARTBEAT_SECONDS = 300


def distinct_polls(raw: DataFrame) -> DataFrame:
    return raw.dropDuplicates(POLL_KEY)


def load_polls(spark: SparkSession, root: str) -> DataFrame:
    return distinct_polls(read_table(spark, root, "node_polls"))


def _visible_members() -> F.Column:
    return F.when(F.col("members").isNull(), F.lit(0)).otherwise(F.size("members"))


def _reachable_members() -> F.Column:
    return F.when(F.col("members").isNull(), F.lit(0)).otherwise(
        F.size(F.filter("members", lambda m: F.coalesce(m["reachable"], F.lit(False)))))


def node_health(polls: DataFrame, keep=()) -> DataFrame:
    """Health numbers per probe.  A failed probe (error set) has only monitoring
    state 0 and its cleaned error; a good one has monitoring state 1.  Columns
    named in ``keep`` are passed through."""
    good = F.col("error").isNull()
    visible = _visible_members()
    return polls.select(
        "host", "clock",
        F.when(good, F.when(F.col("state") == "running", 1).otherwise(0)).cast("int")
        .alias("state"),
        F.when(good, F.col("role")).alias("role"),
        F.when(good, F.col("cluster_unlocked").cast("int")).alias("cluster_unlocked"),
        F.when(good, F.col("patroni.scope")).alias("scope"),
        F.when(good, F.col("patroni.version")).alias("version"),
        F.when(good, visible).cast("int").alias("visible_members"),
        F.when(good, visible - _reachable_members()).cast("int").alias("failed_members"),
        F.when(good, 1).otherwise(0).cast("int").alias("monitoring_state"),
        F.when(good, F.lit("")).otherwise(clean_error_text("error")).alias("monitoring_error"),
        *keep)


def label_states(health: DataFrame) -> DataFrame:
    return health.select(
        "host", "clock", "state", map_code_labels("state", STATE_LABELS).alias("state_label"),
        "monitoring_state",
        map_code_labels("monitoring_state", STATE_LABELS).alias("monitoring_label"))


def change_series(polls: DataFrame) -> DataFrame:
    """Long (host, key, clock, value) series of visible member count and config text
    from good probes."""
    good = polls.filter(F.col("error").isNull())
    members = good.select("host", F.lit("visible_members").alias("key"), "clock",
                          _visible_members().cast("string").alias("value"))
    config = good.filter(F.col("config").isNotNull()).select(
        "host", F.lit("config").alias("key"), "clock", F.col("config").alias("value"))
    return members.unionByName(config)


def detect_changes(series: DataFrame, keys=("host", "key")) -> DataFrame:
    """Samples whose value differs from the previous sample of their series."""
    rows = with_previous(series, list(keys), ["clock"], ["value"], day_chunk("clock"))
    return (rows.filter(F.col("prev").isNotNull() & (F.col("value") != F.col("prev.value")))
            .select(*keys, "clock", F.col("prev.value").alias("prev_value"), "value"))


def trailing_windows(health: DataFrame, short: int = 300, long: int = 960) -> DataFrame:
    """Per probe: max state and monitoring state over (t - short, t] and min failed
    members over (t - long, t], NULLs ignored."""
    rows = with_halo(health, "clock", 86400, long)
    base = Window.partitionBy("host", CHUNK).orderBy("clock")
    out = rows.select(
        "host", "clock", "_fl_context",
        F.max("state").over(base.rangeBetween(-(short - 1), 0)).alias("max_state_5m"),
        F.max("monitoring_state").over(base.rangeBetween(-(short - 1), 0))
        .alias("max_monitoring_5m"),
        F.min("failed_members").over(base.rangeBetween(-(long - 1), 0)).alias("min_failed_16m"))
    return out.filter(~F.col("_fl_context")).drop("_fl_context")


def taken_entries(entries: DataFrame, run_key: list[str], heartbeat: int) -> DataFrame:
    """The (run, chunk, idx) at which each run's chain enters its chunks.

    ``entries`` has for each possible entry its clock ``enter`` and the clock ``exit`` of the last
    sample kept in that chunk.  The chain goes on at the first entry ``heartbeat`` seconds later."""
    node = F.struct("_chunk", "idx")
    empty = F.lit(None).cast(entries.select(node).schema[0].dataType)
    # Looking ahead in time is looking back along negated clocks.
    places = entries.select(*run_key, (-F.col("enter")).alias("_t"), F.lit(0).alias("_asks"),
                            (-F.col("idx")).alias("_nth"), node.alias("_to"), empty.alias("_from"))
    asks = entries.select(*run_key, (-F.col("exit") - heartbeat).alias("_t"), F.lit(1).alias("_asks"),
                          (F.col("_chunk") * 2 ** 31 + F.col("idx")).alias("_nth"), empty.alias("_to"), node.alias("_from"))
    found = with_last_non_null(places.unionByName(asks), run_key, ["_t", "_asks", "_nth"], ["_to"], day_chunk("_t"))
    links = found.filter(F.col("_from").isNotNull() & F.col("prev__to").isNotNull()).select(
        *run_key, "_from", F.col("prev__to.value").alias("_to")).checkpoint()

    taken = entries.groupBy(*run_key).agg(F.min(node).alias("_at"), F.count_distinct("_chunk").alias("_chunks")).checkpoint()
    longest = taken.agg(F.max("_chunks")).first()[0] or 1
    taken, reach = taken.select(*run_key, "_at"), 1
    while reach < longest:
        ahead = taken.withColumnRenamed("_at", "_from").join(links, [*run_key, "_from"])
        taken = taken.unionByName(ahead.select(*run_key, F.col("_to").alias("_at"))).checkpoint()
        reach *= 2
        if reach < longest:
            onward = links.select(*run_key, F.col("_from").alias("_to"), F.col("_to").alias("_end"))
            links = links.join(onward, [*run_key, "_to"]).select(*run_key, "_from", F.col("_end").alias("_to")).checkpoint()
    return taken.select(*run_key, "_at.*")


def heartbeat_keep(series: DataFrame, heartbeat: int = HEARTBEAT_SECONDS,
                   keys=("host", "key"), order=("clock",), chunk_seconds: int = 86400) -> DataFrame:
    """Keep a sample when its value differs from the last kept one or ``heartbeat``
    seconds (of ``clock``) have passed since the last kept one.

    A change of value always keeps the sample, so runs of equal values are
    independent and each run's first sample is kept.  Inside a run the rule is a
    greedy chain, which is split by time chunk without changing its result:

    1. per (run, chunk), for every sample the chain could enter the chunk at (those
       in its first ``heartbeat`` seconds and the first one after), the clock at
       which the chain would leave the chunk;
    2. each of these entries leads to one entry of a later chunk, and following such
       links in steps that double in length marks the entries that the chain takes;
    3. per (run, chunk), the kept samples are expanded from that entry.

    No step holds more than one chunk of one series' samples.
    """
    keys, order = list(keys), list(order)
    h = F.lit(heartbeat)
    rows = in_chunks(series.select(*keys, *order, "value"), keys, day_chunk("clock"))
    rows = with_previous(rows, keys, order, ["value"], CHUNK)
    starts = F.col("prev").isNull() | (F.col("prev.value") != F.col("value"))
    rows = rows.withColumn("_run_start", F.when(starts, F.struct(*order))).drop("prev")
    runs = with_last_non_null(rows, keys, order, ["_run_start"], CHUNK)
    runs = runs.withColumn("_run", F.coalesce("_run_start", F.col("prev__run_start.value")))
    run_key = [*keys, "_run"]

    chunks = runs.groupBy(*run_key, F.floor(F.col("clock") / chunk_seconds).alias("_chunk")).agg(
        F.first("value").alias("value"),
        F.array_sort(F.collect_list(F.struct(*order))).alias("pts"))
    pts = F.col("pts")
    n = F.size(pts)
    first_clock = pts[0]["clock"]

    def chain_exit(i):
        rest = F.slice(pts, i + 2, n)
        return F.aggregate(rest, pts[i]["clock"],
                           lambda last, p: F.when(p["clock"] - last >= h, p["clock"])
                           .otherwise(last))

    entries = F.filter(F.sequence(F.lit(0), n - 1), lambda i: (
        (pts[i]["clock"] < first_clock + h)
        | ((i > 0) & (F.get(pts, i - 1)["clock"] < first_clock + h))))
    chunks = chunks.withColumn("_table", F.transform(entries, lambda i: F.struct(
        i.alias("idx"), pts[i]["clock"].alias("enter"), chain_exit(i).alias("exit")))).checkpoint()

    entries = chunks.select(*run_key, "_chunk", F.inline("_table"))
    picks = taken_entries(entries, run_key, heartbeat)
    chosen = chunks.drop("_table").join(picks, [*run_key, "_chunk"])
    i = F.col("idx")
    kept = F.aggregate(
        F.slice(pts, i + 2, n),
        F.struct(F.array(pts[i]).alias("kept"), pts[i]["clock"].alias("last")),
        lambda acc, p: F.when(p["clock"] - acc["last"] >= h,
                              F.struct(F.array_append(acc["kept"], p).alias("kept"),
                                       p["clock"].alias("last")))
        .otherwise(acc))["kept"]
    return chosen.select(*keys, F.explode(kept).alias("_p"), "value") \
        .select(*keys, *[F.col(f"_p.{c}").alias(c) for c in order], "value")


def scope_version_series(polls: DataFrame) -> DataFrame:
    scope = polls.filter(F.col("patroni.scope").isNotNull()).select(
        "host", F.lit("scope").alias("key"), "clock", F.col("patroni.scope").alias("value"))
    version = polls.filter(F.col("patroni.version").isNotNull()).select(
        "host", F.lit("version").alias("key"), "clock", F.col("patroni.version").alias("value"))
    return scope.unionByName(version)


def recovery_series(polls: DataFrame) -> DataFrame:
    return polls.filter(F.col("in_recovery").isNotNull()).select(
        "host", "clock", F.col("in_recovery").cast("int").alias("value"))


def node_documents(polls: DataFrame) -> DataFrame:
    """The node health JSON document per probe, as the host collector writes it."""
    good = F.col("error").isNull()
    visible = _visible_members()
    good_doc = F.to_json(F.struct(
        F.when(F.col("state") == "running", 1).otherwise(0).alias("state"),
        F.col("role").alias("role"),
        F.col("cluster_unlocked").alias("cluster_unlocked"),
        F.col("patroni").alias("patroni"),
        visible.alias("visible_cluster_members"),
        (visible - _reachable_members()).alias("db_port_check_failed_cluster_members"),
        F.lit("").alias("patroni_monitoring_error"),
        F.lit(1).alias("patroni_monitoring_state")), {"ignoreNullFields": "false"})
    failed_doc = F.to_json(F.struct(
        F.lit(0).alias("patroni_monitoring_state"),
        clean_error_text("error").alias("patroni_monitoring_error")))
    return polls.select("host", "clock", F.when(good, good_doc).otherwise(failed_doc)
                        .alias("document"))


def _stored_by_day(samples: DataFrame, job: str) -> DataFrame:
    path = job_dir(samples.sparkSession, job)
    append_by_day(samples, path)
    return samples.sparkSession.read.schema(samples.schema).parquet(path).select(*samples.columns)


# ---------------------------------------------------------------- jobs

def cluster_health(spark: SparkSession, root: str) -> DataFrame:
    """Node health as numbers for every distinct probe."""
    return node_health(load_polls(spark, root))


def state_labels(spark: SparkSession, root: str) -> DataFrame:
    """Health rows with Up/Down labels for the coded states."""
    return label_states(cluster_health(spark, root))


def value_changes(spark: SparkSession, root: str) -> DataFrame:
    """Probes where the visible member count or the configuration text changed."""
    return detect_changes(change_series(load_polls(spark, root)))


def trailing_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 5-minute maxima of the states and 16-minute minimum of failed members."""
    return trailing_windows(cluster_health(spark, root))


def discard_unchanged(spark: SparkSession, root: str) -> DataFrame:
    """Scope and version samples kept by the change-or-heartbeat rule."""
    return heartbeat_keep(scope_version_series(load_polls(spark, root))) \
        .select("host", "key", "clock", "value")


def replica_status_collection(spark: SparkSession, root: str) -> DataFrame:
    """Whether each node is in recovery, as a 0/1 series per host, stored by day."""
    return _stored_by_day(recovery_series(load_polls(spark, root)), "replica_status")


def node_document_collection(spark: SparkSession, root: str) -> DataFrame:
    """The node health document of every probe, stored by day."""
    return _stored_by_day(node_documents(load_polls(spark, root)), "node_documents")


JOBS = ["cluster_health", "state_labels", "value_changes", "trailing_aggregate",
        "discard_unchanged", "replica_status_collection", "node_document_collection"]
