"""Packed reports unpack to the reports they were packed from, and JSON unpacking
agrees with a plain Python reading of the stored samples."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from support import data_root

from fleetlens.plans import dumps, sessions
from fleetlens.sources.tables import read_table

SCALES = ["sf0.001", "odd"]


def _iso(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return v


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _rows_by_scope(df, sort):
    out = {}
    for r in df.collect():
        d = r.asDict()
        key = (d.pop("host"), d.pop("snapshot_ts"))
        out.setdefault(key, []).append({k: _iso(v) for k, v in d.items()})
    return {k: sorted(v, key=lambda x: tuple(x[s] for s in sort)) for k, v in out.items()}


def _assert_packed(packed_rows, expected, scopes):
    assert len(packed_rows) == len(scopes)
    for key, value in packed_rows.items():
        got = json.loads(value)
        want = expected.get(key, [])
        assert len(got) == len(want), key
        for g, w in zip(got, want):
            assert set(g) == set(w)
            assert all(_same(g[k], w[k]) for k in w), (g, w)


def _python_samples(spark, root, name):
    items = {r.itemid: r.hostid for r in read_table(spark, root, "item_catalog").collect()
             if r.name == name}
    hosts = {r.hostid: r.name for r in read_table(spark, root, "hosts").collect()}
    rows = {(r.itemid, r.clock, r.ns, r.value)
            for r in read_table(spark, root, "history_text").collect()
            if r.itemid in items and items[r.itemid] in hosts}
    return [(hosts[items[i]], i, c, n, v) for i, c, n, v in rows]


def _loads(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


@pytest.mark.parametrize("scale", SCALES)
def test_unpack_activity_matches_python(spark, scale):
    root = f"{data_root()}/{scale}"
    want = set()
    for host, itemid, clock, ns, value in _python_samples(spark, root, "PostgreSQL: pg_stat_activity dump"):
        doc = _loads(value)
        if not isinstance(doc, list):
            continue
        for pos, e in enumerate(doc):
            if isinstance(e, dict):
                want.add((host, itemid, clock, ns, pos, e.get("datname"), e.get("query")))
    got = {(r.host, r.itemid, r.clock, r.ns, r.pos, r.datname, r.query)
           for r in dumps.unpack_activity_dumps(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_unpack_statements_matches_python(spark, scale):
    root = f"{data_root()}/{scale}"
    want = set()
    for host, itemid, clock, ns, value in _python_samples(spark, root, "PostgreSQL: pg_stat_statements dump"):
        doc = _loads(value)
        if not isinstance(doc, list):
            continue
        for pos, e in enumerate(doc):
            if isinstance(e, dict):
                a = any(k in e for k in dumps.LAYOUT_A)
                names = dumps.LAYOUT_A if a else dumps.LAYOUT_B
                total = e.get(names[4])
                want.add((host, itemid, clock, ns, pos, "a" if a else "b", e.get("query"),
                          None if total is None else float(total)))
    got = {(r.host, r.itemid, r.clock, r.ns, r.pos, r.layout, r.query, r.total)
           for r in dumps.unpack_statement_dumps(spark, root).collect()}
    assert got == want


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


@pytest.mark.parametrize("scale", SCALES)
def test_extract_metrics_matches_python(spark, scale):
    root = f"{data_root()}/{scale}"
    want = set()
    for host, itemid, clock, ns, value in _python_samples(spark, root, "Patroni node's collected data"):
        doc = _loads(value)
        if not isinstance(doc, dict):
            continue
        for path, key in dumps.NODE_METRIC_PATHS:
            node, ok = doc, True
            for part in path.split("."):
                if isinstance(node, dict) and part in node:
                    node = node[part]
                else:
                    ok = False
                    break
            if ok:
                want.add((host, itemid, clock, ns, key, _text(node)))
    got = {tuple(r) for r in dumps.extract_metrics(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_parse_failures_match_python(spark, scale):
    root = f"{data_root()}/{scale}"
    want = {}
    for name, kind in dumps.JSON_ITEMS.items():
        for host, itemid, clock, ns, value in _python_samples(spark, root, name):
            day = dt.datetime.fromtimestamp(clock, dt.timezone.utc).date()
            doc = _loads(value)
            ok = isinstance(doc, list) if kind == "array" else isinstance(doc, dict)
            s, f = want.get((host, name, day), (0, 0))
            want[(host, name, day)] = (s + 1, f + (0 if ok else 1))
    got = {(r.host, r.item_name, r.day): (r.samples, r.failures)
           for r in dumps.dump_parse_failures(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_node_documents_match_health(spark, scale):
    from fleetlens.plans import nodes
    root = f"{data_root()}/{scale}"
    health = {(r.host, r.clock): r for r in nodes.cluster_health(spark, root).collect()}
    polls = {(r.host, r.clock): r for r in nodes.load_polls(spark, root).collect()}
    docs = nodes.node_document_collection(spark, root).collect()
    assert len(docs) == len(health)
    for d in docs:
        doc = json.loads(d.document)
        h, p = health[(d.host, d.clock)], polls[(d.host, d.clock)]
        if p.error is None:
            assert doc["state"] == h.state and doc["role"] == h.role
            assert doc["cluster_unlocked"] == p.cluster_unlocked
            assert doc["visible_cluster_members"] == h.visible_members
            assert doc["db_port_check_failed_cluster_members"] == h.failed_members
            assert (doc["patroni_monitoring_state"], doc["patroni_monitoring_error"]) == (1, "")
            want = None if p.patroni is None else {"scope": p.patroni.scope,
                                                   "version": p.patroni.version}
            assert doc["patroni"] == want
        else:
            assert doc == {"patroni_monitoring_state": 0,
                           "patroni_monitoring_error": h.monitoring_error}
