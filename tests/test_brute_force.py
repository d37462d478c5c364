"""Jobs without exact SQL checked against straightforward Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest
from support import data_root
from pyspark.sql import functions as F

from fleetlens.operators.sequence import with_last_non_null, with_previous
from fleetlens.plans import history, nodes, panels, sessions
from fleetlens.sources.tables import read_table

SCALES = ["sf0.001", "odd"]


def test_chunked_previous_equals_plain_lag(spark):
    rng = random.Random(7)
    rows = []
    for key in range(4):
        clocks = sorted(rng.sample(range(0, 5000), 60))
        rows += [(key, c, rng.choice([None, rng.randint(0, 9)])) for c in clocks]
    df = spark.createDataFrame(rows, "k int, clock long, v int")
    chunk = F.floor(F.col("clock") / 250)
    prev = {(r.k, r.clock): (r.prev.clock if r.prev else None)
            for r in with_previous(df, ["k"], ["clock"], ["v"], chunk).collect()}
    last = {(r.k, r.clock): (r.prev_v.value if r.prev_v else None)
            for r in with_last_non_null(df, ["k"], ["clock"], ["v"], chunk).collect()}
    by_key = {}
    for k, c, v in rows:
        by_key.setdefault(k, []).append((c, v))
    for k, series in by_key.items():
        seen = None
        for i, (c, v) in enumerate(series):
            assert prev[(k, c)] == (series[i - 1][0] if i else None)
            assert last[(k, c)] == seen
            if v is not None:
                seen = v


@pytest.mark.parametrize("scale", SCALES)
def test_discard_unchanged_matches_python(spark, scale):
    root = f"{data_root()}/{scale}"
    polls = {(r.host, r.clock): r for r in read_table(spark, root, "node_polls").collect()}
    want = set()
    for key in ("scope", "version"):
        series = {}
        for (host, clock), r in polls.items():
            v = getattr(r.patroni, key) if r.patroni is not None else None
            if v is not None:
                series.setdefault(host, []).append((clock, v))
        for host, samples in series.items():
            kept = None
            for clock, v in sorted(samples):
                if kept is None or v != kept[1] or clock - kept[0] >= 300:
                    kept = (clock, v)
                    want.add((host, key, clock, v))
    got = {tuple(r) for r in nodes.discard_unchanged(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_runtime_quantiles_within_rank_error(spark, scale):
    root = f"{data_root()}/{scale}"
    groups = {}
    for r in sessions.load_sessions(spark, root).collect():
        if r.state == "active" and r.query_start is not None:
            hour = r.snapshot_ts.replace(minute=0, second=0, microsecond=0)
            rt = (r.snapshot_ts - r.query_start).total_seconds()
            groups.setdefault((r.host, hour), []).append(rt)
    got = {(r.host, r.hour): r for r in sessions.active_runtime_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            exact = math.ceil(q * n)
            lo = values[max(0, math.floor(exact - 0.01 * n) - 1)]
            hi = values[min(n - 1, math.ceil(exact + 0.01 * n) - 1)]
            assert lo - 1e-6 <= v <= hi + 1e-6


@pytest.mark.parametrize("scale", SCALES)
def test_history_ingest_keeps_every_row_once(spark, scale):
    root = f"{data_root()}/{scale}"
    raw = read_table(spark, root, "history")
    valid, quarantine = history.split_landed_samples(raw, read_table(spark, root, "item_catalog"))
    both = valid.drop("day").unionByName(quarantine.drop("day", "reason"))
    assert both.exceptAll(raw).count() == 0 and raw.exceptAll(both).count() == 0
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"unknown item", "not numeric item", "not finite"}


@pytest.mark.parametrize("scale", SCALES)
def test_latest_values_merge_in_any_batches(spark, scale):
    root = f"{data_root()}/{scale}"
    raw = read_table(spark, root, "history")
    whole = history.merge_latest(None, raw)
    table = None
    for part in (2, 0, 1, 2):
        batch = raw.filter(F.abs(F.hash("itemid", "clock", "ns")) % 3 == part)
        table = history.merge_latest(table, batch).checkpoint()
    cols = history.LATEST_COLUMNS
    assert table.select(*cols).exceptAll(whole.select(*cols)).count() == 0
    assert whole.select(*cols).exceptAll(table.select(*cols)).count() == 0


def _newest(rows, now=None):
    rows = list(rows)
    if not rows:
        return None
    top = now if now is not None else max(r[0] for r in rows)
    inside = [r for r in rows if top - 600 < r[0] <= top]
    return (max(inside), top) if inside else None


def _named_samples(spark, root, name):
    items = {r.itemid: r.hostid for r in read_table(spark, root, "item_catalog").collect()
             if r.name == name}
    hosts = {r.hostid: r.name for r in read_table(spark, root, "hosts").collect()}
    per_host = {}
    for r in read_table(spark, root, "history_text").collect():
        if r.itemid in items and items[r.itemid] in hosts:
            per_host.setdefault(hosts[items[r.itemid]], []).append((r.clock, r.ns, r.value))
    return per_host


VERBS = ("select", "with", "update", "delete", "insert", "drop", "create")


def _ts(text):
    try:
        t = dt.datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return t if t.tzinfo else None


@pytest.mark.parametrize("scale", SCALES)
def test_activity_panel_matches_python(spark, scale):
    root = f"{data_root()}/{scale}"
    want = {}
    for host, rows in _named_samples(spark, root, "PostgreSQL: pg_stat_activity dump").items():
        picked = _newest(rows)
        if picked is None:
            continue
        (clock, ns, value), now = picked
        try:
            doc = json.loads(value)
        except ValueError:
            continue
        if not isinstance(doc, list):
            continue
        kept = []
        for e in doc:
            if not isinstance(e, dict):
                continue
            q = (e.get("query") or "").lower()
            db = (e.get("datname") or "").lower()
            start = _ts(e.get("query_start"))
            if q and q.startswith(VERBS) and start is not None and db:
                kept.append((now - start.timestamp(), q))
        kept.sort(key=lambda x: (-x[0], x[1]))
        want[host] = kept[:50]
    got = {}
    for r in panels.activity_panel(spark, root).collect():
        got.setdefault(r.host, []).append((r.rank, r.duration, r.query))
    assert set(got) == {h for h, v in want.items() if v}
    for host, rows in got.items():
        rows.sort()
        assert [q for _, _, q in rows] == [q for _, q in want[host]]
        assert all(math.isclose(d, w, abs_tol=1e-6)
                   for (_, d, _), (w, _) in zip(rows, want[host]))


@pytest.mark.parametrize("scale", SCALES)
def test_statements_panels_match_python(spark, scale):
    root = f"{data_root()}/{scale}"
    want_a, want_b = {}, {}
    needed_b = ["calls", "min_calls", "avg_calls", "max_calls", "rows_ret", "total_time",
                "percentage_cpu"]
    for host, rows in _named_samples(spark, root, "PostgreSQL: pg_stat_statements dump").items():
        picked = _newest(rows)
        if picked is None:
            continue
        try:
            doc = json.loads(picked[0][2])
        except ValueError:
            continue
        if not isinstance(doc, list):
            continue
        a, b = [], []
        for e in doc:
            if not isinstance(e, dict):
                continue
            q = (e.get("query") or "").lower()
            if not (q and q.startswith(VERBS)):
                continue
            if all(e.get(k) is not None for k in ("calls", "_avg", "_rows", "_time", "_cpu")):
                a.append((-float(e["_cpu"]), q))
            if all(e.get(k) is not None for k in needed_b):
                b.append((-int(math.floor(float(e["calls"]) + 0.5)), q))
        want_a[host] = sorted(a)[:50]
        want_b[host] = sorted(b)[:50]
    got_a = {}
    for r in panels.statements_panel(spark, root).collect():
        got_a.setdefault(r.host, []).append((r.rank, -r.cpu, r.query))
    got_b = {}
    for r in panels.statements_panel_by_calls(spark, root).collect():
        got_b.setdefault(r.host, []).append((r.rank, -r.calls, r.query))
    for got, want in ((got_a, want_a), (got_b, want_b)):
        assert set(got) == {h for h, v in want.items() if v}
        for host, rows in got.items():
            assert [(c, q) for _, c, q in sorted(rows)] == want[host]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_heartbeat_split_by_small_chunks_matches_fold(spark, seed):
    rng = random.Random(seed)
    rows = []
    for host in ("a", "b"):
        clock = 0
        value = "v0"
        for _ in range(150):
            clock += rng.choice([0, 1, 30, 60, 60, 120, 290, 300, 310, 700])
            if rng.random() < 0.08:
                value = rng.choice(["v0", "v1", "v2"])
            rows.append((host, "scope", clock, rng.randint(0, 3), value))
    rows = list(dict.fromkeys(rows))
    df = spark.createDataFrame(rows, "host string, key string, clock long, ns int, value string")
    got = {tuple(r) for r in nodes.heartbeat_keep(
        df, 300, order=("clock", "ns"), chunk_seconds=250).collect()}
    want = set()
    for host in ("a", "b"):
        kept = None
        for _, _, clock, ns, value in sorted(r for r in rows if r[0] == host):
            if kept is None or value != kept[1] or clock - kept[0] >= 300:
                kept = (clock, value)
                want.add((host, "scope", clock, ns, value))
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_duration_panel_by_tag_matches_python(spark, scale):
    root = f"{data_root()}/{scale}"
    hosts = {r.hostid: r.name for r in read_table(spark, root, "hosts").collect()}
    tagged = {r.itemid for r in read_table(spark, root, "item_tag").collect()
              if r.tag == "Application" and r.value == "Postgres Stat Activity"}
    items = {r.itemid: (hosts[r.hostid], r.name)
             for r in read_table(spark, root, "item_catalog").collect()
             if r.itemid in tagged and r.hostid in hosts}
    texts, nums = {}, {}
    for table, target in (("history_text", texts), ("history", nums)):
        for r in read_table(spark, root, table).collect():
            if r.itemid in items:
                target.setdefault(items[r.itemid], []).append((r.clock, r.ns, r.value))
    now = {}
    for (host, _), rows in list(texts.items()) + list(nums.items()):
        now[host] = max(now.get(host, rows[0][0]), max(c for c, _, _ in rows))
    want = {}
    for host in now:
        def latest(series):
            out = []
            for (h, _), rows in series.items():
                inside = [r for r in rows if h == host and now[host] - 600 < r[0] <= now[host]]
                if inside:
                    out.append(max(inside)[2])
            return out
        t, d = latest(texts), latest(nums)
        pairs = {}
        for q in t:
            for v in d:
                pairs[(q, v)] = pairs.get((q, v), 0) + 1
        ranked = sorted(pairs.items(), key=lambda x: (-x[0][1], x[0][0]))[:50]
        if ranked:
            want[host] = [(q, v, c) for (q, v), c in ranked]
    got = {}
    for r in panels.duration_panel_by_tag(spark, root).collect():
        got.setdefault(r.host, []).append((r.rank, r.query, r.duration, r.cnt))
    assert set(got) == set(want)
    for host, rows in got.items():
        assert [(q, v, c) for _, q, v, c in sorted(rows)] == want[host]


@pytest.mark.parametrize("scale", SCALES)
def test_replication_lag_trend_matches_python(spark, scale):
    root = f"{data_root()}/{scale}"
    hosts = {r.hostid: r.name for r in read_table(spark, root, "hosts").collect()}
    items = {r.itemid: hosts[r.hostid] for r in read_table(spark, root, "item_catalog").collect()
             if r.key_ == "pg.replication.lag_sec" and r.hostid in hosts}
    groups = {}
    for itemid, clock, ns, value in {(r.itemid, r.clock, r.ns, r.value)
                                     for r in read_table(spark, root, "history").collect()}:
        if itemid in items:
            groups.setdefault((items[itemid], clock - clock % 3600), []).append(value)
    got = {(r.host, r.hour): r for r in history.replication_lag_trend(spark, root).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n, row = len(values), got[key]
        assert (row.n, row.max_lag, row.samples_over_limit) == \
            (n, values[-1], sum(v > 300 for v in values))
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            exact = math.ceil(q * n)
            lo = values[max(0, math.floor(exact - 0.01 * n) - 1)]
            hi = values[min(n - 1, math.ceil(exact + 0.01 * n) - 1)]
            assert lo <= v <= hi


@pytest.mark.parametrize("scale", SCALES)
def test_cache_hit_trend_matches_python(spark, scale):
    root = f"{data_root()}/{scale}"
    hosts = {r.hostid: r.name for r in read_table(spark, root, "hosts").collect()}
    items = {r.itemid: hosts[r.hostid] for r in read_table(spark, root, "item_catalog").collect()
             if r.key_ == "pg.cache.hit_pct" and r.hostid in hosts}
    groups = {}
    for itemid, clock, ns, value in {(r.itemid, r.clock, r.ns, r.value)
                                     for r in read_table(spark, root, "history").collect()}:
        if itemid in items:
            day = dt.datetime.fromtimestamp(clock - clock % 86400, dt.timezone.utc).date()
            groups.setdefault((items[itemid], day), []).append(value)
    got = {(r.host, r.day): r for r in history.cache_hit_trend(spark, root).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n, row = len(values), got[key]
        assert (row.n, row.samples_below_limit) == (n, sum(v < 80 for v in values))
        exact = math.ceil(0.5 * n)
        assert values[max(0, math.floor(exact - 0.01 * n) - 1)] <= row.p50 <= \
            values[min(n - 1, math.ceil(exact + 0.01 * n) - 1)]
