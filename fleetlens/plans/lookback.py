"""What the dashboards showed at each refresh of a past time range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans.catalog import ACTIVITY_DUMP, STATEMENT_DUMP
from fleetlens.plans.panels import (
    LOOKBACK, build_activity_panel, build_statements_panel, build_statements_panel_by_calls,
    dump_samples, newest_dump,
)
from fleetlens.sources.tables import read_table


def dumps_at_refreshes(samples: DataFrame, start, end, refresh: int, lookback: int = LOOKBACK) -> DataFrame:
    """The newest dump that each refresh from ``start`` up to one interval past ``end`` could see.

    A dump serves the few refreshes of the ten minutes after it.  Host and refresh together stand
    in the column ``host``, so that panels, which answer each host, answer each refresh as well."""
    first = F.ceil(F.col("clock") / refresh)
    last = F.ceil((F.col("clock") + lookback) / refresh) - 1
    refreshes = F.transform(F.when(last >= first, F.sequence(first, last)), lambda k: k * refresh)
    near = samples.filter((F.col("clock") > start - lookback) & (F.col("clock") < end + refresh))
    seen = near.select("host", "clock", "ns", "value", F.explode(refreshes).alias("refresh")).filter(
        (F.col("refresh") >= start) & (F.col("refresh") < end + refresh))
    newest = newest_dump(seen.withColumn("host", F.struct("host", "refresh")))
    return newest.withColumn("now", F.col("host.refresh"))


def replay_panels(activity: DataFrame, statements: DataFrame, start, end, refresh: int = 600) -> DataFrame:
    """Rows of the three dump panels at every refresh, from the samples of both kinds of dump."""
    dump = dumps_at_refreshes(statements, start, end, refresh)
    panels = [("activity", build_activity_panel(dumps_at_refreshes(activity, start, end, refresh)), "duration"),
              ("statements", build_statements_panel(dump), "cpu"),
              ("calls", build_statements_panel_by_calls(dump), "calls")]
    out = None
    for name, rows, value in panels:
        rows = rows.select("host.host", F.lit(name).alias("panel"), F.col("host.refresh").alias("clock"), "rank",
                           "query", F.col(value).cast("double").alias("value"))
        out = rows if out is None else out.unionByName(rows)
    return out


# ---------------------------------------------------------------- jobs

def dashboard_replay(spark: SparkSession, root: str, start: int | None = None, end: int | None = None,
                     refresh: int = 600, host: str | None = None) -> DataFrame:
    """What the activity and statement panels of every host showed at each refresh between
    ``start`` and ``end`` (by default all of the text history)."""
    if start is None or end is None:
        bounds = read_table(spark, root, "history_text").agg(F.min("clock"), F.max("clock")).first()
        start, end = [given if given is not None else found or 0 for given, found in zip((start, end), bounds)]
    return replay_panels(dump_samples(spark, root, ACTIVITY_DUMP, host),
                         dump_samples(spark, root, STATEMENT_DUMP, host), start, end, refresh)


JOBS = ["dashboard_replay"]
