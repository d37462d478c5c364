"""The streaming jobs.  Each ``start_*`` function takes streaming DataFrames of
landed rows (plus static catalog tables where needed), starts the query with its
checkpoint, and returns the running ``StreamingQuery`` objects; ``read_*``
functions read the resulting tables."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from fleetlens.functions.columns import bool_to_decimal
from fleetlens.plans.alerts import FAILED_MEMBER_WINDOW, RULES, STATE_WINDOW, ancestors
from fleetlens.plans.alerts import NO_DATA_SECONDS as ALERT_SILENCE
from fleetlens.plans.catalog import NODE_DOCUMENT, named_items
from fleetlens.plans.collectors import Collector, Snapshots, collect_metrics, session_reports
from fleetlens.plans.disks import COUNTERS, RATE_COLUMNS, counter_fields, is_monitored_device
from fleetlens.plans.dumps import HEARTBEAT_KEYS, fan_out_node_documents
from fleetlens.plans.history import (
    COUNTER_TYPE, LATEST_COLUMNS, LATEST_TABLE, split_landed_samples, upsert_latest,
)
from fleetlens.plans.nodes import HEARTBEAT_SECONDS, node_health
from fleetlens.plans.sessions import SCOPE
from fleetlens.sources.store import Store
from fleetlens.streaming.runtime import (
    EVENT_TS, LATENESS_SECONDS, batch_folder_sink, load_state, read_appended, read_upserted,
    save_state, with_event_time,
)

NO_DATA_SECONDS = 600


def _start(df: DataFrame, out: str, checkpoint: str, trigger: dict, transform=None,
           mode: str = "append"):
    return (df.writeStream.outputMode(mode).foreachBatch(batch_folder_sink(out, transform))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def _is_tick(value) -> bool:
    """Tick rows have a NULL series key."""
    return value is None or (isinstance(value, float) and pd.isna(value))


def _ready_split(rows, state, clock_index=0):
    """Split buffered rows into those the watermark has passed and the rest."""
    wm = state.getCurrentWatermarkMs()
    ready = [r for r in rows if r[clock_index] * 1000 <= wm]
    rest = [r for r in rows if r[clock_index] * 1000 > wm]
    return ready, rest, wm


# ------------------------------------------------------------ counter rates

RATE_SCHEMA = "itemid bigint, clock bigint, ns int, rate double"


def _counter_rate_state(multiplier: float):
    def step(key, frames, state):
        itemid = key[0]
        if _is_tick(itemid):
            return
        st = load_state(state, {"base": None, "buf": []})
        buf = {tuple(r) for r in st["buf"]}
        for pdf in frames:
            buf.update(zip(pdf["clock"].astype(int).tolist(), pdf["ns"].astype(int).tolist(),
                           pdf["value"].astype(float).tolist()))
        ready, rest, _ = _ready_split(sorted(buf), state)
        base = tuple(st["base"]) if st["base"] else None
        out = []
        for r in ready:
            if base is not None and r <= base:
                continue
            if base is not None:
                dv = r[2] - base[2]
                dt = float(r[0] - base[0]) + (r[1] - base[1]) / 1e9
                if dv >= 0 and dt > 0:
                    out.append((itemid, r[0], r[1], multiplier * dv / dt))
            base = r
        save_state(state, {"base": list(base) if base else None, "buf": [list(r) for r in rest]})
        if rest:
            state.setTimeoutTimestamp(rest[0][0] * 1000)
        yield pd.DataFrame(out, columns=["itemid", "clock", "ns", "rate"])
    return step


def start_counter_rate_stream(samples: DataFrame, items: DataFrame, out: str, checkpoint: str,
                              trigger: dict, multiplier: float = 1.0):
    """Per-second rates of counter items from arriving samples, in clock order."""
    counters = items.filter(F.col("value_type") == COUNTER_TYPE).select(
        "itemid", F.lit(True).alias("_counter"))
    rows = with_event_time(samples).join(counters, "itemid", "left") \
        .filter(F.col("_counter") | F.col("itemid").isNull())
    rates = rows.groupBy("itemid").applyInPandasWithState(
        _counter_rate_state(multiplier), RATE_SCHEMA, "s string", "append",
        GroupStateTimeout.EventTimeTimeout)
    return [_start(rates, out, checkpoint, trigger)]


def read_counter_rates(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, out, RATE_SCHEMA)


# ------------------------------------------------------------ disk rates

DISK_RATE_SCHEMA = ("host string, device string, clock bigint, read_ops_s double, "
                    "read_merged_s double, read_bytes_s double, read_ms_s double, "
                    "write_ops_s double, write_merged_s double, write_bytes_s double, "
                    "write_ms_s double, in_flight bigint, io_ms_s double, weighted_io_ms_s double")


def _disk_rate_state(key, frames, state):
    host, device = key
    if _is_tick(host):
        return
    st = load_state(state, {"last": {}, "done": None, "buf": []})
    buf = {r[0]: r for r in map(tuple, st["buf"])}
    for pdf in frames:
        for r in pdf[["clock", *COUNTERS]].itertuples(index=False, name=None):
            buf[int(r[0])] = tuple(None if pd.isna(v) else int(v) for v in r)
    ready, rest, _ = _ready_split(sorted(buf.values()), state)
    last, done = st["last"], st["done"]
    idx = {c: i + 1 for i, c in enumerate(COUNTERS)}
    out = []
    for r in ready:
        clock = r[0]
        if done is not None and clock <= done:
            continue
        done = clock
        if all(v is None for v in r[1:]):
            continue
        row = {"host": host, "device": device, "clock": clock, "in_flight": r[idx["in_flight"]]}
        for c, name, mult in RATE_COLUMNS:
            v = r[idx[c]]
            rate = None
            if v is not None:
                prev = last.get(c)
                if prev is not None and v - prev[1] >= 0 and clock - prev[0] > 0:
                    rate = (v - prev[1]) * float(mult) / (clock - prev[0])
                last[c] = [clock, v]
            row[name] = rate
        out.append(row)
    save_state(state, {"last": last, "done": done, "buf": [list(r) for r in rest]})
    if rest:
        state.setTimeoutTimestamp(rest[0][0] * 1000)
    cols = [c.split()[0] for c in DISK_RATE_SCHEMA.split(",")]
    frame = pd.DataFrame(out, columns=cols)
    if not frame.empty:
        frame["in_flight"] = frame["in_flight"].astype("Int64")
    yield frame


def start_disk_rate_stream(raw: DataFrame, out: str, checkpoint: str, trigger: dict):
    """Per-second device rates from arriving raw counter lines, in clock order."""
    rows = with_event_time(raw).filter(F.col("host").isNull() | is_monitored_device())
    parsed = rows.select("host", "device", "clock", EVENT_TS, *counter_fields())
    rates = parsed.groupBy("host", "device").applyInPandasWithState(
        _disk_rate_state, DISK_RATE_SCHEMA, "s string", "append",
        GroupStateTimeout.EventTimeTimeout)
    return [_start(rates, out, checkpoint, trigger)]


def read_disk_rates(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, out, DISK_RATE_SCHEMA)


# ------------------------------------------------------------ latest values

def start_latest_value_stream(samples: DataFrame, out: str, checkpoint: str, trigger: dict):
    """Upsert of the latest and previous sample per item as samples arrive.  Merging a micro-batch
    twice changes nothing, and only its items' part of the table is written again."""
    table = Store(samples.sparkSession, out, LATEST_TABLE, "bucket")

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            upsert_latest(table, batch)
        finally:
            batch.unpersist()

    return [samples.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start()]


def read_latest_values(spark: SparkSession, out: str) -> DataFrame:
    return Store(spark, out, LATEST_TABLE, "bucket").read().select(*LATEST_COLUMNS)


# ------------------------------------------------------------ silences

SILENCE_SCHEMA = "host string, start bigint, end bigint"
SILENCE_OUT = SILENCE_SCHEMA + ", _deleted boolean, _seq bigint"


def _silence_state(seconds: int):
    def step(key, frames, state):
        host = key[0]
        if _is_tick(host):
            return
        st = load_state(state, {"last": None, "open": None, "buf": []})
        buf = set(st["buf"])
        for pdf in frames:
            buf.update(pdf["clock"].astype(int).tolist())
        wm = state.getCurrentWatermarkMs()
        ready = sorted(c for c in buf if c * 1000 <= wm)
        rest = sorted(c for c in buf if c * 1000 > wm)
        last, open_start = st["last"], st["open"]
        out = []
        for c in ready:
            if last is not None and c <= last:
                continue
            if last is not None and c - last > seconds:
                out.append((host, last + seconds, c))
            last, open_start = c, None
        if last is not None and open_start is None and wm >= (last + seconds) * 1000:
            open_start = last + seconds
            out.append((host, open_start, None))
        save_state(state, {"last": last, "open": open_start, "buf": rest})
        wake = [c * 1000 for c in rest]
        if last is not None and open_start is None:
            wake.append((last + seconds) * 1000 - 1)
        if wake:
            state.setTimeoutTimestamp(min(wake))
        frame = pd.DataFrame(out, columns=["host", "start", "end"]).astype({"end": "Int64"})
        frame["_deleted"] = False
        frame["_seq"] = range(len(frame))
        yield frame
    return step


def start_no_data_stream(polls: DataFrame, out: str, checkpoint: str, trigger: dict,
                         seconds: int = NO_DATA_SECONDS):
    """Ten-minute silences per host, reported open while the host is silent and
    closed when it reports again (upserted by host and start)."""
    rows = with_event_time(polls).select("host", "clock", EVENT_TS)
    intervals = rows.groupBy("host").applyInPandasWithState(
        _silence_state(seconds), SILENCE_OUT, "s string", "append",
        GroupStateTimeout.EventTimeTimeout)
    return [_start(intervals, out, checkpoint, trigger)]


def read_silences(spark: SparkSession, out: str) -> DataFrame:
    return read_upserted(spark, out, SILENCE_SCHEMA, ["host", "start"])


# ------------------------------------------------------------ history ingest

INGEST_SCHEMA = "itemid bigint, clock bigint, value double, ns int, day date"


def start_history_ingest_stream(samples: DataFrame, items: DataFrame, store: str,
                                quarantine: str, checkpoint: str, trigger: dict):
    """Append valid landed samples to the day-partitioned store and the rest to
    the quarantine; both file sinks commit exactly once through their logs."""
    landed = samples.filter(F.col("itemid").isNotNull())
    valid, invalid = split_landed_samples(landed, items)
    q1 = (valid.writeStream.format("parquet").partitionBy("day").option("path", store)
          .option("checkpointLocation", f"{checkpoint}/store").trigger(**trigger).start())
    q2 = (invalid.writeStream.format("parquet").partitionBy("day").option("path", quarantine)
          .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**trigger).start())
    return [q1, q2]


def read_ingested(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.format("parquet").load(store).select("itemid", "clock", "value", "ns", "day")


# ------------------------------------------------------------ node series

NODE_SERIES_SCHEMA = "host string, key string, clock bigint, ns int, value string"


def _node_series_state(heartbeat: int):
    def step(key, frames, state):
        host, series = key
        if _is_tick(host):
            return
        st = load_state(state, {"kept": None, "done": None, "buf": []})
        buf = {tuple(r) for r in st["buf"]}
        for pdf in frames:
            buf.update(zip(pdf["clock"].astype(int).tolist(), pdf["ns"].astype(int).tolist(),
                           pdf["value"].tolist()))
        ready, rest, _ = _ready_split(sorted(buf, key=lambda r: (r[0], r[1], str(r[2]))), state)
        kept, done = st["kept"], st["done"]
        out = []
        for clock, ns, value in ready:
            if done is not None and (clock, ns) < tuple(done):
                continue
            done = [clock, ns]
            if series in HEARTBEAT_KEYS:
                if kept is None or value != kept[1] or clock - kept[0] >= heartbeat:
                    kept = [clock, value]
                    out.append((host, series, clock, ns, value))
            else:
                out.append((host, series, clock, ns, value))
        save_state(state, {"kept": kept, "done": done, "buf": [list(r) for r in rest]})
        if rest:
            state.setTimeoutTimestamp(rest[0][0] * 1000)
        yield pd.DataFrame(out, columns=["host", "key", "clock", "ns", "value"])
    return step


def start_node_metric_stream(history_text: DataFrame, items: DataFrame, hosts: DataFrame,
                             out: str, checkpoint: str, trigger: dict,
                             heartbeat: int = HEARTBEAT_SECONDS):
    """Dependent node series from arriving node documents, heartbeat kept in state."""
    docs = named_items(items, hosts, NODE_DOCUMENT).select("itemid", "host")
    joined = history_text.join(docs, "itemid", "left").filter(
        F.col("host").isNotNull() | F.col("itemid").isNull())
    metrics = fan_out_node_documents(joined.filter(F.col("itemid").isNotNull())) \
        .withColumn("value", F.when(F.col("key") == "patroni.cluster_unlocked",
                                    bool_to_decimal("value")).otherwise(F.col("value")))
    metrics = metrics.filter(
        ~((F.col("key") == "patroni.cluster_unlocked") | F.col("key").isin(*HEARTBEAT_KEYS))
        | F.col("value").isNotNull())
    ticks = joined.filter(F.col("itemid").isNull()).select(
        F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("key"),
        "clock", "ns", F.lit(None).cast("string").alias("value"))
    timed = with_event_time(metrics.select("host", "key", "clock", "ns", "value")
                            .unionByName(ticks))
    series = timed.groupBy("host", "key").applyInPandasWithState(
        _node_series_state(heartbeat), NODE_SERIES_SCHEMA, "s string", "append",
        GroupStateTimeout.EventTimeTimeout)
    return [_start(series, out, checkpoint, trigger)]


def read_node_series(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, out, NODE_SERIES_SCHEMA)


# ------------------------------------------------------------ session reports

REPORT_SCHEMA = "host string, snapshot_ts timestamp, key string, clock bigint, value string"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_snapshot_stream(tables: dict[str, DataFrame], report: Callable[[Snapshots], DataFrame], out: str,
                          checkpoint: str, trigger: dict, lateness: int = LATENESS_SECONDS):
    """Run ``report`` once over each snapshot, when the watermark shows it complete.

    ``tables`` holds the arriving sessions, locks and statements, under these names.  Rows that
    arrive after their snapshot was reported are dropped.
    """
    kinds = {name: rows.select(F.struct(*rows.columns)).schema[0].dataType for name, rows in tables.items()}
    arriving = None
    for name, rows in tables.items():
        part = rows.select(*SCOPE, *[
            (F.struct(*rows.columns) if other == name else F.lit(None).cast(kind)).alias(other)
            for other, kind in kinds.items()])
        arriving = part if arriving is None else arriving.unionByName(part)
    complete = arriving.withWatermark("snapshot_ts", f"{lateness} seconds").groupBy(*SCOPE).agg(
        *[F.collect_list(name).alias(name) for name in tables])

    def write(batch: DataFrame, batch_id: int) -> None:
        done = batch.filter(F.col("host").isNotNull()).persist()
        # Reports read the rows of a snapshot several times; unpack them once.  Each task holds whole
        # snapshots, and keeping the batch's own scope columns lets later steps use that unshuffled.
        rows = {name: done.select(*SCOPE, F.explode(name).alias("r")).select(
            *[c if c in SCOPE else f"r.{c}" for c in part.columns]) for name, part in tables.items()}
        rows = {name: part.dropDuplicates([*SCOPE, "pid"] if name == "sessions" else None).persist()
                for name, part in rows.items()}
        try:
            if not done.isEmpty():
                report(Snapshots(**rows)).write.mode("overwrite").parquet(f"{out}/batch={batch_id:012d}")
        finally:
            for part in (*rows.values(), done):
                part.unpersist()

    # A backlog can hold days of snapshots that aren't complete yet, so their rows are kept on disk.
    # A stream takes the setting when it starts; a checkpoint keeps the store it began with.
    conf = complete.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, STATE_ON_DISK)
    try:
        return [complete.writeStream.outputMode("append").foreachBatch(write)
                .option("checkpointLocation", checkpoint).trigger(**trigger).start()]
    finally:
        conf.set(STATE_STORE, before)


def start_session_reports_stream(sessions: DataFrame, locks: DataFrame, out: str,
                                 checkpoint: str, trigger: dict,
                                 lateness: int = LATENESS_SECONDS):
    """The four packed reports of each complete snapshot."""
    return start_snapshot_stream({"sessions": sessions, "locks": locks},
                                 lambda s: session_reports(s.sessions, s.locks), out, checkpoint, trigger, lateness)


def start_collector_stream(tables: dict[str, DataFrame], collectors: list[Collector], out: str,
                           checkpoint: str, trigger: dict, lateness: int = LATENESS_SECONDS):
    """User reports of each complete snapshot, packed as ``collect_metrics`` packs them."""
    return start_snapshot_stream(tables, lambda s: collect_metrics(s, collectors), out, checkpoint, trigger, lateness)


def read_session_reports(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, out, REPORT_SCHEMA)


# ------------------------------------------------------------ alerting

PROBLEM_SCHEMA = ("host string, rule string, start bigint, end bigint, priority string, "
                  "team string, suppressed boolean")
PROBLEM_OUT = PROBLEM_SCHEMA + ", _deleted boolean, _seq bigint"


def _alert_state(rules, no_data: int, short: int, long: int):
    meta = {r.name: r for r in rules}
    above = {r.name: ancestors(r.name, rules) for r in rules}
    # A rule is judged after all that can suppress it.
    ordered = sorted(meta, key=lambda name: len(above[name]))

    def step(key, frames, state):
        host = key[0]
        if _is_tick(host):
            return
        st = load_state(state, {"last": None, "recent": [], "prev_visible": None,
                                "prev_config": None, "open": {},
                                "silence_open": None, "buf": []})
        buf = {r[0]: r for r in map(tuple, st["buf"])}
        for pdf in frames:
            cols = pdf[["clock", "state", "visible_members", "failed_members",
                        "monitoring_state", "config"]]
            for r in cols.itertuples(index=False, name=None):
                buf[int(r[0])] = (int(r[0]), *[None if pd.isna(v) else
                                               (v if isinstance(v, str) else int(v))
                                               for v in r[1:]])
        wm = state.getCurrentWatermarkMs()
        ready = [buf[c] for c in sorted(buf) if c * 1000 <= wm]
        rest = [buf[c] for c in sorted(buf) if c * 1000 > wm]
        out = []

        def emit(rule, start, end, suppressed):
            if rule in meta:
                r = meta[rule]
                out.append((host, rule, start, end, r.priority, r.team, suppressed))

        def suppressed(rule):
            return any(other in opened for other in above.get(rule, ()))

        last, recent, opened = st["last"], st["recent"], st["open"]
        for clock, h_state, visible, failed, mon, config in ready:
            if last is not None and clock <= last:
                continue
            if last is not None and clock - last > no_data:
                emit("no_node_data", last + no_data, clock, suppressed("no_node_data"))
            recent = [r for r in recent if r[0] > clock - long] + [[clock, h_state, failed, mon]]
            evals = {}
            window = [r for r in recent if r[0] > clock - short]
            evals["monitoring_broken"] = max(r[3] for r in window) == 0
            if h_state is not None:
                evals["agent_down"] = max(r[1] for r in window if r[1] is not None) == 0
            if failed is not None:
                evals["member_db_unreachable"] = min(r[2] for r in recent
                                                     if r[2] is not None) > 0
            if visible is not None:
                evals["members_changed"] = (st["prev_visible"] is not None
                                            and visible != st["prev_visible"])
                st["prev_visible"] = visible
            if config is not None:
                evals["config_changed"] = (st["prev_config"] is not None
                                           and config != st["prev_config"])
                st["prev_config"] = config
            for rule in [r for r in ordered if r in evals]:
                flag = evals[rule]
                if flag and rule not in opened:
                    sup = suppressed(rule)
                    opened[rule] = [clock, sup]
                    emit(rule, clock, None, sup)
                elif not flag and rule in opened:
                    start, sup = opened.pop(rule)
                    emit(rule, start, clock, sup)
            last = clock
            st["silence_open"] = None
        if last is not None and st["silence_open"] is None and wm >= (last + no_data) * 1000:
            st["silence_open"] = last + no_data
            emit("no_node_data", last + no_data, None, suppressed("no_node_data"))
        st.update(last=last, recent=recent, open=opened, buf=[list(r) for r in rest])
        save_state(state, st)
        wake = [r[0] * 1000 for r in rest]
        if last is not None and st["silence_open"] is None:
            wake.append((last + no_data) * 1000 - 1)
        if wake:
            state.setTimeoutTimestamp(min(wake))
        frame = pd.DataFrame(out, columns=["host", "rule", "start", "end", "priority", "team",
                                           "suppressed"]).astype({"end": "Int64"})
        frame["_deleted"] = False
        frame["_seq"] = range(len(frame))
        yield frame
    return step


def start_alert_stream(polls: DataFrame, out: str, checkpoint: str, trigger: dict, rules=RULES):
    """The cluster rules of a rule set evaluated per host as probe results arrive; problems
    are upserted by host, rule and start, and suppressed as the rules depend on each other."""
    health = node_health(polls, keep=("config",))
    rows = with_event_time(health).select(
        "host", "clock", "state", "visible_members", "failed_members", "monitoring_state",
        "config", EVENT_TS)
    problems = rows.groupBy("host").applyInPandasWithState(
        _alert_state(rules, ALERT_SILENCE, STATE_WINDOW, FAILED_MEMBER_WINDOW), PROBLEM_OUT,
        "s string", "append", GroupStateTimeout.EventTimeTimeout)
    return [_start(problems, out, checkpoint, trigger)]


def read_problems(spark: SparkSession, out: str) -> DataFrame:
    return read_upserted(spark, out, PROBLEM_SCHEMA, ["host", "rule", "start"])
