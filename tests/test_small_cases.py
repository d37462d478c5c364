"""Hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.columns import (
    bool_to_decimal, clean_error_text, map_code_labels, parse_period_seconds,
    postgres_timestamp_text, round_twice_half_away,
)
from fleetlens.operators.intervals import problem_intervals, silences
from fleetlens.plans.history import per_second_rates
from fleetlens.plans.nodes import heartbeat_keep, trailing_windows
from fleetlens.schemas import ACTIVITY_SNAPSHOTS, LOCK_SNAPSHOTS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 11, 2, 12, 0, tzinfo=UTC)


def test_round_twice_half_away(spark):
    df = spark.createDataFrame([(2.495,), (0.125,), (-2.5,), (1.004,)], "x double")
    got = [r[0] for r in df.select(round_twice_half_away("x")).collect()]
    assert got == [3, 0, -3, 1]


def test_timestamp_text(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 11, 2, 1, 2, 3, 450000, tzinfo=UTC),),
         (dt.datetime(2026, 11, 2, 1, 2, 3, tzinfo=UTC),), (None,)], "t timestamp")
    got = [r[0] for r in df.select(postgres_timestamp_text("t")).collect()]
    assert got == ["2026-11-02 01:02:03.45+00", "2026-11-02 01:02:03+00", None]


def test_bool_words_and_labels(spark):
    df = spark.createDataFrame([("TRUE",), ("off",), ("2",), ("0.0",), ("maybe",), (None,)],
                               "v string")
    assert [r[0] for r in df.select(bool_to_decimal("v")).collect()] == \
        ["1", "0", "1", "0", None, None]
    codes = spark.createDataFrame([(1,), (0,), (7,), (None,)], "c int")
    assert [r[0] for r in codes.select(map_code_labels("c", {1: "Up", 0: "Down"})).collect()] \
        == ["Up", "Down", "7", None]


def test_clean_error_and_periods(spark):
    # Made-up probe error text for the test.
    text = "can't connect\nto 'db'" + "x" * 300
    df = spark.createDataFrame([(text,)], "e string")
    out = df.select(clean_error_text("e")).first()[0]
    assert out == ("cant connectto db" + "x" * 300)[:255]
    periods = spark.createDataFrame([("30s",), ("7d",), ("90",), ("2w",), ("1y",), ("",)], "h string")
    assert [r[0] for r in periods.select(parse_period_seconds("h")).collect()] == \
        [30, 604800, 90, 1209600, None, None]


def test_counter_rate_example(spark):
    rows = [(1, 0, 0, 100.0), (1, 120, 0, 340.0), (1, 240, 0, 10.0), (1, 360, 0, 130.0),
            (1, 360, 0, 130.0)]
    df = spark.createDataFrame(rows, "itemid long, clock long, ns int, value double").distinct()
    got = sorted((r.clock, r.rate) for r in per_second_rates(df, 512).collect())
    assert got == [(120, 1024.0), (360, 512.0)]


def test_heartbeat_keeps_against_last_kept(spark):
    rows = [("h", "scope", c, "a") for c in (0, 200, 400, 600, 800)] + \
        [("h", "scope", 850, "b"), ("h", "scope", 900, "a")]
    df = spark.createDataFrame(rows, "host string, key string, clock long, value string")
    got = sorted((r.clock, r.value) for r in heartbeat_keep(df).collect())
    assert got == [(0, "a"), (400, "a"), (800, "a"), (850, "b"), (900, "a")]


def test_silences_example(spark):
    df = spark.createDataFrame([("h", 0), ("h", 60), ("h", 1000), ("h", 60)], "host string, clock long")
    got = sorted((r.start, r.end) for r in silences(df, ["host"], 600, F.lit(2000)).collect())
    assert got == [(660, 1000), (1600, None)]


def test_trailing_example_and_problems(spark):
    rows = [("h", 0, 1, 1, 0)] + [("h", t, 0, 1, 0) for t in range(60, 301, 60)]
    health = spark.createDataFrame(
        rows, "host string, clock long, state int, monitoring_state int, failed_members int")
    got = {r.clock: r.max_state_5m for r in trailing_windows(health).collect()}
    assert got == {0: 1, 60: 1, 120: 1, 180: 1, 240: 1, 300: 0}
    ev = spark.createDataFrame([("h", 0, False), ("h", 10, True), ("h", 20, True),
                                ("h", 30, False), ("h", 40, True)],
                               "host string, clock long, flag boolean")
    got = sorted((r.start, r.end) for r in problem_intervals(ev, ["host"]).collect())
    assert got == [(10, 30), (40, None)]


def _sessions(spark, pids):
    rows = []
    for pid in pids:
        row = {f.name: None for f in ACTIVITY_SNAPSHOTS.fields}
        row.update(host="h", snapshot_ts=T0, pid=pid, usename=f"u{pid}", query=f"q{pid}",
                   backend_type="client backend", state="active")
        rows.append(row)
    return spark.createDataFrame(rows, ACTIVITY_SNAPSHOTS)


def _locks(spark, rows):
    out = []
    for pid, granted, relation in rows:
        row = {f.name: None for f in LOCK_SNAPSHOTS.fields}
        row.update(host="h", snapshot_ts=T0, locktype="relation", database=5, relation=relation,
                   pid=pid, mode="ExclusiveLock", granted=granted)
        out.append(row)
    return spark.createDataFrame(out, LOCK_SNAPSHOTS)


def test_preprocess_chain(spark):
    from fleetlens.operators.steps import (
        boolean_to_decimal, change_per_second, discard_unchanged_within, json_path, preprocess,
    )
    # Made-up node documents for the test.
    docs = [("h", 0, 0, '{"a": {"b": true}, "n": 100}'), ("h", 60, 0, '{"a": {"b": "off"}, "n": 160}'),
            ("h", 120, 0, '{"a": {}, "n": 100}'), ("h", 180, 0, 'not json')]
    df = spark.createDataFrame(docs, "host string, clock long, ns int, value string")
    flags = preprocess(df, [json_path("a.b"), boolean_to_decimal()])
    assert sorted((r.clock, r.value) for r in flags.collect()) == [(0, "1"), (60, "0")]
    rates = preprocess(df, [json_path("n"), change_per_second(["host"], 2.0)])
    assert sorted((r.clock, r.value) for r in rates.collect()) == [(60, 2.0)]
    kept = preprocess(df, [json_path("n"), discard_unchanged_within(["host"], 300)])
    assert sorted((r.clock, r.value) for r in kept.collect()) == [(0, "100"), (60, "160"), (120, "100")]


def test_pairing_by_item_number(spark):
    from fleetlens.plans.panels import pair_by_item_number, pair_texts_with_durations
    texts = spark.createDataFrame([("h", "q 00", "select 1"), ("h", "q 01", "select 2"),
                                   ("h", "q 02", "select 1")], "host string, item_name string, value string")
    durs = spark.createDataFrame([("h", "d 00", 5.0), ("h", "d 01", 7.0), ("h", "d 03", 9.0)],
                                 "host string, item_name string, value double")
    keyed = sorted((r.rank, r.query, r.duration, r.cnt) for r in pair_by_item_number(texts, durs).collect())
    assert keyed == [(1, "select 2", 7.0, 1), (2, "select 1", 5.0, 1)]
    cross = sorted((r.rank, r.query, r.duration, r.cnt)
                   for r in pair_texts_with_durations(texts, durs).collect())
    assert cross[:3] == [(1, "select 1", 9.0, 2), (2, "select 2", 9.0, 1), (3, "select 1", 7.0, 2)]
