"""Values that look right but are not, and data that a job must not lose."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.functions.columns import full_timestamp, round_half_away
from fleetlens.operators.documents import parsed
from fleetlens.plans import  statements


def test_only_whole_json_values_parse(spark):
    texts = ["[1]", ' {"a": 1} ', "[1] x", '{"a":1}}', "[1", "", "1,2", "[1],[2", None, '"x"']
    rows = spark.createDataFrame([(t,) for t in texts], "value string")
    assert [r[0] for r in rows.select(parsed("value").isNotNull()).collect()] == [
        True, True, False, False, False, False, False, False, False, True]


def test_times_need_date_time_and_offset(spark):
    texts = ["2026-11-02T10:30:00+00:00", "2026-11-02 10:30:00.5Z", "2026", "2026-11-02", "10:30", "2026-11-02T10:30:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "value string")
    assert [r[0] for r in rows.select(full_timestamp(F.col("value")).isNotNull()).collect()] == [True] * 2 + [False] * 4


def test_rounding_reads_the_whole_number(spark):
    rows = spark.createDataFrame([(2.4949999999999997,), (2.495,), (-0.5,)], "x double")
    assert [float(r[0]) for r in rows.select(round_half_away("x", 2)).collect()] == [2.49, 2.5, -0.5]
    assert [float(r[0]) for r in rows.select(round_half_away("x")).collect()] == [2.0, 2.0, -1.0]


def test_quiet_interval_is_no_regression(spark):
    day = dt.datetime(2026, 11, 2)
    rows = [("a", 1, 1, 1, day + dt.timedelta(hours=h), "q", calls, total, 0)
            for h, calls, total in ((1, 100, 100.0), (2, 1, 1.0), (3, 100, 900.0), (4, 100, 2000.0))]
    deltas = spark.createDataFrame(rows, "host string, userid long, dbid long, queryid long, snapshot_ts timestamp, "
                                         "query string, calls long, total_exec_time double, rows long")
    assert [r.snapshot_ts.hour for r in statements.find_regressions(deltas).collect()] == [4]
