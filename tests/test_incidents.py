"""Incident jobs against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import incidents
from fleetlens.plans.history import threshold_breaches
from fleetlens.plans.nodes import load_polls
from fleetlens.plans.sessions import load_sessions, statement_shape
from fleetlens.schemas import NODE_POLLS


def polls_frame(spark, rows):
    """(host, clock, role, state, scope, config, error) as probe rows."""
    return spark.createDataFrame(
        [(h, c, state, role, None, None, (scope, "3") if scope else None, None, config, error)
         for h, c, role, state, scope, config, error in rows], NODE_POLLS)


def terms_by_hand(rows, now):
    """Walk through one cluster's probes with a clock that also stops at silences."""
    out, leader, seen = [], None, None
    for clock, host, leads in sorted(rows):
        if leader is not None and clock > seen + 600:
            out[-1][2], leader = seen + 600, None
        if leads and host != leader:
            if leader is not None:
                out[-1][2] = clock
            out.append([host, clock, None])
            leader = host
        elif host == leader and not leads:
            out[-1][2], leader = clock, None
        if host == leader:
            seen = clock
    if leader is not None and now >= seen + 600:
        out[-1][2] = seen + 600
    return {(h, s, e, p[0] if p else None, s - p[2] if p else None, bool(p) and p[0] != h)
            for p, (h, s, e) in zip([None, *out], out)}


@pytest.mark.parametrize("seed", range(4))
def test_leader_terms(spark, seed):
    pick = random.Random(seed)
    rows = [(h, 86000 + pick.randrange(60) * 60, pick.random() < 0.5) for h in "abc" for _ in range(25)]
    rows = list({(h, c): (h, c, leads) for h, c, leads in rows}.values())
    polls = polls_frame(spark, [(h, c, "master" if leads else "replica", "running", "main", None, None)
                                for h, c, leads in rows] + [("d", 86000, "master", "running", None, None, None)])
    now = max(c for _, c, _ in rows) + pick.choice([0, 700])
    got = {tuple(r)[1:] for r in incidents.leader_terms(polls, F.lit(now)).collect()}
    assert got == terms_by_hand([(c, h, leads) for h, c, leads in rows], now)


def test_setting_changes(spark):
    configs = ['{"a":{"b":1},"e":{}}', "not json", '{"a": {"b": 2, "c": null}, "e": {}}',
               '{"e":{},"a":{"c":null,"b":2.0}}', '{"a":{"b":true,"c":[1,{"y":2,"x":1}]}}', "{}"]
    rows = [("h", 60 * i, None, None, None, config, None) for i, config in enumerate(configs)]
    rows += [rows[2], ("h", 130, None, None, None, '{"z":1}', "timed out"), ("i", 0, None, None, None, "{}", None)]
    got = [(r.clock, r.path, r.old_value and json.loads(r.old_value), r.new_value and json.loads(r.new_value),
            r.old_value is None, r.new_value is None)
           for r in incidents.setting_changes(polls_frame(spark, rows)).orderBy("clock", "path").collect()]
    listed = [1, {"x": 1, "y": 2}]
    assert got == [
        (120, "a/b", 1, 2, False, False), (120, "a/c", None, None, True, False),
        (240, "a/b", 2, True, False, False), (240, "a/c", None, listed, False, False),
        (240, "e", {}, None, False, True),
        (300, "a/b", True, None, False, True), (300, "a/c", listed, None, False, True)]


def test_statement_shapes(spark):
    cases = {
        "SELECT *\nFROM t1 WHERE a = 'it''s -- no' -- yes\n AND b=$12": "select * from t1 where a = ? and b=?",
        "select 1, 2 ,3,'x' from a_1 where x in (1.5e3,'',0x1F)": "select ? from a_1 where x in (?)",
        "x/* 'a' */y 'open": "x y ?", "x /* open 'a'": "x", "-- only": "", "'a' 'b'": "? ?",
        "é1 1é $1.5": "é1 ? ?.?", "in (" + ",".join("1" * 50_000) + ")": "in (?)",
        "'" + "a''" * 50_000 + "'": "?", None: None}
    frame = spark.createDataFrame([(q,) for q in cases], "query string")
    got = {r.query: r.shape for r in frame.withColumn("shape", statement_shape(F.col("query"))).collect()}
    assert got == cases
