"""Jobs that go on where an earlier run stopped: several runs must leave what one run leaves."""

from __future__ import annotations

import random
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import chains, dumps, history, lookback, panels, telemetry, trends
from fleetlens.plans.catalog import ACTIVITY_DUMP, STATEMENT_DUMP
from fleetlens.session import job_dir
from fleetlens.sources.store import Store
from fleetlens.sources.tables import read_table

HOUR = 3600


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def store(spark):
    return Store(spark, job_dir(spark, "test_store"), "name string, n long, day date")


def numbers(spark, *rows):
    return spark.createDataFrame(rows, "name string, n long, day string").withColumn("day", F.col("day").cast("date"))


def test_readers_see_whole_runs(spark, store):
    assert store.read().count() == 0 and store.position() is None
    assert store.append(numbers(spark, ("a", 1, "2026-11-02"), ("b", 2, "2026-11-03"), ("c", 3, None)), "first", 7)
    assert not store.append(numbers(spark, ("a", 1, "2026-11-02")), "first")
    assert not store.append(numbers(spark), "nothing")
    # A run that failed before its log entry leaves files that nobody reads.
    numbers(spark, ("x", 0, "2026-11-02")).write.partitionBy("day").parquet(f"{store.path}/rows/run={uuid.uuid4().hex}")
    assert store.append(numbers(spark, ("d", 4, "2026-11-03")))
    assert {r.name for r in store.read().collect()} == {"a", "b", "c", "d"}
    assert store.position() == 7


def test_only_touched_partitions_are_rewritten(spark, store):
    store.append(numbers(spark, ("a", 1, "2026-11-02"), ("b", 2, "2026-11-03")))
    before = store.folders()
    store.rewrite(numbers(spark, ("c", 3, "2026-11-03")), ["2026-11-03", "2026-11-04"])
    assert {(r.name, r.n) for r in store.read().collect()} == {("a", 1), ("c", 3)}
    assert store.folders()["2026-11-02"] == before["2026-11-02"]
    store.rewrite(numbers(spark), ["2026-11-02"])
    assert [r.name for r in store.read().collect()] == ["c"]


def test_a_range_reads_its_days_only(spark, store):
    store.append(numbers(spark, *[(str(d), d, f"2026-11-{d:02}") for d in range(1, 10)]))
    part = store.read("2026-11-03", "2026-11-05")
    assert {r.n for r in part.collect()} == {3, 4, 5}
    assert len(part.inputFiles()) == 3
    assert "PartitionFilters: [isnotnull(day" in part._jdf.queryExecution().toString()


def test_collectors_continue_a_store(spark, sf0001):
    tables = [read_table(spark, sf0001, name) for name in (
        "activity_snapshots", "lock_snapshots", "statement_snapshots", "node_polls")]
    whole = telemetry.telemetry_store(spark, sf0001)
    middle = tables[0].agg(F.timestamp_seconds(F.avg(F.unix_seconds("snapshot_ts")).cast("long"))).first()[0]
    store = telemetry.open_store(spark, job_dir(spark, "test_telemetry"))
    early = [t.filter((F.col("snapshot_ts") if "snapshot_ts" in t.columns else F.timestamp_seconds("clock")) < middle)
             for t in tables]
    assert telemetry.run_collectors(store, *early)
    assert 0 < store.read().count() < whole.count()
    assert telemetry.run_collectors(store, *tables)
    assert not telemetry.run_collectors(store, *tables)
    assert rows_of(store.read()) == rows_of(whole)
    assert whole.select("collector").distinct().count() == 9
    clocks = sorted(r[0] for r in tables[3].select("clock").distinct().collect())
    some = telemetry.read_samples(store, "node_document", clocks[2], clocks[-3])
    assert {r[0] for r in some.select(F.unix_seconds("ts")).collect()} == set(clocks[2:-2])


def follow_by_hour(readings: list[tuple]) -> Counter:
    """Hourly discovery in plain Python."""
    log, known = Counter(), {}
    for hour in range(HOUR, max(c for _, _, c in readings) + HOUR, HOUR):
        now = [r for r in readings if hour - HOUR < r[2] <= hour]
        for host in {r[0] for r in now}:
            seen = {}
            for _, device, clock in (r for r in now if r[0] == host and r[1] != "loop0"):
                seen[device] = max(clock, seen.get(device, 0))
            for device, clock in seen.items():
                state = known.get((host, device))
                if state is None or state[1]:
                    log[host, device, hour, "returned" if state else "added", clock] += 1
                known[host, device] = (clock, False)
            for (other, device), (last, lost) in list(known.items()):
                if other == host and device not in seen:
                    if not lost:
                        log[host, device, hour, "lost", last] += 1
                        known[host, device] = (last, True)
                    elif hour - last > 14 * 86400:
                        log[host, device, hour, "removed", last] += 1
                        del known[host, device]
    return log


def test_latest_values_merge_into_their_table(spark, sf0001):
    samples = read_table(spark, sf0001, "history")
    table = Store(spark, job_dir(spark, "test_latest"), history.LATEST_TABLE, "bucket")
    newest = samples.filter("clock % 3 = 0")
    for batch in (newest, samples.filter("clock % 3 != 0"), newest):
        history.upsert_latest(table, batch)
    assert rows_of(table.read().select(history.LATEST_COLUMNS)) == rows_of(history.latest_value_upsert(spark, sf0001))
    one = samples.limit(1)
    before = table.folders()
    history.upsert_latest(table, one)
    assert sum(before[b] != f for b, f in table.folders().items()) == 1


def test_replay_shows_what_panels_show(spark, sf001):
    got = lookback.dashboard_replay(spark, sf001).persist()
    times = [r[0] for r in got.select("clock").distinct().orderBy("clock").collect()]
    for now in times[:: max(1, len(times) // 3)]:
        for name, item, build, value in (
                ("activity", ACTIVITY_DUMP, panels.build_activity_panel, "duration"),
                ("statements", STATEMENT_DUMP, panels.build_statements_panel, "cpu"),
                ("calls", STATEMENT_DUMP, panels.build_statements_panel_by_calls, "calls")):
            panel = build(panels.newest_dump(panels.dump_samples(spark, sf001, item), now))
            assert rows_of(got.filter((F.col("clock") == now) & (F.col("panel") == name)).select("host", "rank", "query", "value")) \
                == rows_of(panel.select("host", "rank", "query", F.col(value).cast("double")))
    some = lookback.dashboard_replay(spark, sf001, times[1], times[2], refresh=600)
    assert rows_of(some) == rows_of(got.filter(F.col("clock").between(times[1], (times[2] + 599))))


def test_other_chains(spark):
    rows = [("h", "k[1]", "k", clock, 0, value) for clock, value in [(0, "1"), (10, "3"), (20, None), (30, "2"), (40, "nan"), (50, "7")]]
    samples = spark.createDataFrame(rows, "host string, key string, item string, clock long, ns int, value string")
    out = chains.apply_chains(samples, [chains.Chain("k", (("times", 10.0),)), chains.Chain("unused", (), True)])
    assert {(r.clock, r.value) for r in out.collect()} == {(0, 10.0), (10, 30.0), (30, 20.0), (50, 70.0)}


def trends_of(df) -> dict:
    mean = lambda x: None if x is None else pytest.approx(x, rel=1e-9, nan_ok=True)
    return {(r.itemid, r.clock): (r.num, r.value_min, mean(r.value_avg), r.value_max) for r in df.collect()}


def test_late_samples_correct_their_hour(spark):
    """Samples in any division, repeated and late, with missing values and clocks."""
    rng = random.Random(5)
    rows = [(rng.randrange(4), rng.choice([None, *range(0, 4 * 86400, 977)]), 0, rng.choice([None, 0.5, 2.0, -7.25]))
            for _ in range(600)]
    landed = lambda part: spark.createDataFrame(part, "itemid long, clock long, ns int, value double")
    samples, kept = trends.open_stores(spark, job_dir(spark, "test_trends"))
    for n, part in enumerate((rows[:300], rows[200:450], rows[400:])):
        assert trends.add_samples(samples, landed(part), f"run {n}")
        assert n == 1 or trends.update_trends(samples, kept) == (1 if n == 0 else 2)  # one update was left out
    assert not trends.add_samples(samples, landed(rows)) and trends.update_trends(samples, kept) == 0
    assert trends_of(trends.read_trends(kept)) == trends_of(history.hourly_rollup(landed(rows)))
    assert trends_of(trends.read_trends(kept, 86400)) == trends_of(history.hourly_rollup(landed(rows), 86400))

    before = kept.folders()
    trends.add_samples(samples, landed([(1, 86400, 5, 99.0)]))
    trends.update_trends(samples, kept)
    assert [day for day, parts in kept.folders().items() if parts != before.get(day)] == ["1970-01-02"]


def test_trend_store_equals_trends(spark, sf0001):
    assert trends_of(trends.trend_store(spark, sf0001)) == trends_of(history.hourly_trends(spark, sf0001))
