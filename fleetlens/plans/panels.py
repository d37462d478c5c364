"""Dashboard panels over stored samples.

A panel reads each host's newest dump of the last ten minutes.  The newest sample
per host is found with an aggregate (max of (clock, ns, value)), so only that one
dump per host is parsed.  ``now`` defaults per host to the largest clock among
its samples of the panel's items, and every host is answered separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import (
    PANEL_VERBS, epoch_seconds, full_timestamp, round_half_away, starts_with_any,
)
from fleetlens.operators.documents import explode_elements, field
from fleetlens.operators.ranking import rank_within
from fleetlens.plans.catalog import (
    ACTIVITY_DUMP, APPLICATION_TAG, STAT_ACTIVITY_APP, STATEMENT_DUMP, application_items,
    named_items, tagged_items,
)
from fleetlens.plans.sessions import counted_statement, distinct_sessions
from fleetlens.sources.tables import read_table

LOOKBACK = 600
TOP_K = 50


def in_window(now: Column, lookback: int = LOOKBACK) -> Column:
    return (F.col("clock") > now - lookback) & (F.col("clock") <= now)


def newest_dump(samples: DataFrame, now: int | None = None, lookback: int = LOOKBACK) -> DataFrame:
    """Per host, the newest sample (largest clock, then ns) inside the window.

    Without ``now`` the window ends at the host's newest sample, which then is the answer."""
    rows = samples if now is None else samples.filter(in_window(F.lit(now), lookback))
    newest = rows.groupBy("host").agg(F.max(F.struct("clock", "ns", "value")).alias("s"))
    end = F.col("s.clock") if now is None else F.lit(now).cast("bigint")
    return newest.select("host", "s.clock", "s.ns", "s.value", end.alias("now"))


def dump_samples(spark: SparkSession, root: str, name: str, host: str | None = None) -> DataFrame:
    """Text samples of the items called ``name``, repeated ones included."""
    items = named_items(read_table(spark, root, "item_catalog"),
                        read_table(spark, root, "hosts"), name)
    if host is not None:
        items = items.filter(F.col("host") == host)
    return read_table(spark, root, "history_text").join(items.select("itemid", "host"), "itemid")


def activity_rows(dump: DataFrame) -> DataFrame:
    """Qualifying statements of the dump: data or schema verbs, a parsable start
    time and a non-empty database."""
    rows = explode_elements(dump).filter(F.col("fields").isNotNull())
    e = F.col("element")
    rows = rows.select(
        "host", "clock", "now",
        F.lower(field(e, "query", "string")).alias("query"),
        F.lower(field(e, "datname", "string")).alias("datname"),
        full_timestamp(field(e, "query_start", "string")).alias("query_start"))
    rows = rows.filter((F.col("query") != "") & starts_with_any("query", PANEL_VERBS)
                       & F.col("query_start").isNotNull()
                       & F.col("datname").isNotNull() & (F.col("datname") != ""))
    duration = (F.col("now") * F.lit(1_000_000) - F.unix_micros("query_start")) / F.lit(1e6)
    return rows.withColumn("duration", duration)


def build_activity_panel(dump: DataFrame, database: str = "", k: int | None = TOP_K) -> DataFrame:
    rows = activity_rows(dump).filter(F.col("datname").rlike(database))
    ranked = rank_within(rows, ["host"], [F.col("duration").desc(), F.col("query")], k=k)
    return ranked.select("host", "rank", "query", "duration")


def build_activity_panel_timed(dump: DataFrame) -> DataFrame:
    ranked = rank_within(activity_rows(dump), ["host"],
                         [F.col("duration").desc(), F.col("query")])
    return ranked.select("host", F.col("clock").alias("tm"), "rank", "query", "duration")


def _statement_elements(dump: DataFrame, needed) -> DataFrame:
    rows = explode_elements(dump).filter(F.col("fields").isNotNull())
    e = F.col("element")
    rows = rows.select("host", F.lower(field(e, "query", "string")).alias("query"),
                       *[field(e, n, "double").alias(n) for n in needed])
    cond = (F.col("query") != "") & starts_with_any("query", PANEL_VERBS)
    for n in needed:
        cond = cond & F.col(n).isNotNull()
    return rows.filter(cond)


def build_statements_panel(dump: DataFrame, k: int = TOP_K) -> DataFrame:
    rows = _statement_elements(dump, ["calls", "_avg", "_rows", "_time", "_cpu"]).select(
        "host", "query", "calls", F.col("_avg").alias("average"),
        F.col("_rows").alias("rows_returned"), F.col("_time").alias("total"),
        F.col("_cpu").alias("cpu"))
    ranked = rank_within(rows, ["host"], [F.col("cpu").desc(), F.col("query")], k=k)
    return ranked.select("host", "rank", "query", "calls", "average", "rows_returned", "total",
                         "cpu")


def build_statements_panel_by_calls(dump: DataFrame, k: int = TOP_K) -> DataFrame:
    names = ["calls", "min_calls", "avg_calls", "max_calls", "rows_ret", "total_time",
             "percentage_cpu"]
    rows = _statement_elements(dump, names)

    def whole(c):
        return round_half_away(c, 0).cast("bigint")

    rows = rows.select("host", "query", whole("calls").alias("calls"),
                       whole("min_calls").alias("minimum"), whole("max_calls").alias("maximum"),
                       whole("avg_calls").alias("average"), whole("rows_ret").alias("rows_returned"),
                       whole("total_time").alias("total"), whole("percentage_cpu").alias("cpu"))
    ranked = rank_within(rows, ["host"], [F.col("calls").desc(), F.col("query")], k=k)
    return ranked.select("host", "rank", "query", "calls", "minimum", "maximum", "average",
                         "rows_returned", "total", "cpu")


def item_number(name: str = "item_name") -> Column:
    """The trailing number of a numbered item name ('... query 07' -> '07')."""
    return F.regexp_extract(F.col(name), r"([0-9]+)$", 1)


def pair_by_item_number(texts: DataFrame, durations: DataFrame, k: int = TOP_K) -> DataFrame:
    """Pair each latest text with the latest duration of the item carrying the
    same number on the same host ('query 07' with 'duration 07')."""
    t = texts.select("host", item_number().alias("_n"), F.col("value").alias("query"))
    d = durations.select("host", item_number().alias("_n"), F.col("value").alias("duration"))
    pairs = (t.filter(F.col("_n") != "").join(d, ["host", "_n"], "inner")
             .groupBy("host", "query", "duration").agg(F.count(F.lit(1)).alias("cnt")))
    ranked = rank_within(pairs, ["host"], [F.col("duration").desc(), F.col("query")], k=k)
    return ranked.select("host", "rank", "query", "duration", "cnt")


def pair_texts_with_durations(texts: DataFrame, durations: DataFrame, k: int = TOP_K) -> DataFrame:
    """Pair every latest text with every latest duration of a host, grouped by
    (query, duration): ``cnt`` is the product of how often each occurs.

    Only the ``k`` largest distinct durations and the ``k`` first distinct texts
    can reach the top ``k`` when ranking by duration, then text, so at most k*k
    combinations per host are formed instead of all pairs.
    """
    t = texts.groupBy("host", F.col("value").alias("query")).agg(F.count(F.lit(1)).alias("nt"))
    d = durations.groupBy("host", F.col("value").alias("duration")).agg(
        F.count(F.lit(1)).alias("nd"))
    t = rank_within(t, ["host"], [F.col("query")], name="_tr", k=k)
    d = rank_within(d, ["host"], [F.col("duration").desc()], name="_dr", k=k)
    pairs = d.join(t, "host", "inner").withColumn("cnt", F.col("nt") * F.col("nd"))
    ranked = rank_within(pairs, ["host"], [F.col("duration").desc(), F.col("query")], k=k)
    return ranked.select("host", "rank", "query", "duration", "cnt")


def latest_in_window(samples: DataFrame, group, now_per_host: DataFrame,
                     lookback: int = LOOKBACK) -> DataFrame:
    rows = samples.join(now_per_host, "host", "inner").filter(in_window(F.col("now"), lookback))
    latest = rows.groupBy("host", *group).agg(F.max(F.struct("clock", "ns", "value")).alias("s"))
    return latest.select("host", *group, F.col("s.value").alias("value"))


def _now_per_host(texts: DataFrame, numbers: DataFrame, now: int | None) -> DataFrame:
    hosts = texts.select("host").unionByName(numbers.select("host")).distinct()
    if now is not None:
        return hosts.withColumn("now", F.lit(now).cast("bigint"))
    both = texts.select("host", "clock").unionByName(numbers.select("host", "clock"))
    return both.groupBy("host").agg(F.max("clock").alias("now"))


def build_duration_panel(items: DataFrame, history: DataFrame, history_text: DataFrame,
                         group, now: int | None = None, how: str = "cross") -> DataFrame:
    """Latest texts and durations of the selected items, paired without a key
    (``how='cross'``, as the dashboards do) or by item number (``how='item'``)."""
    sel = items.select("itemid", "host", "item_name")
    texts = history_text.join(sel, "itemid", "inner")
    numbers = history.join(sel, "itemid", "inner")
    now_df = _now_per_host(texts, numbers, now)
    group = list(dict.fromkeys([*group, "item_name"]))
    latest_texts = latest_in_window(texts, group, now_df)
    latest_numbers = latest_in_window(numbers, group, now_df)
    if how == "item":
        return pair_by_item_number(latest_texts, latest_numbers)
    return pair_texts_with_durations(latest_texts, latest_numbers)


def rank_statement_durations(raw_sessions: DataFrame, now: int | None = None, k: int = TOP_K,
                             lookback: int = LOOKBACK) -> DataFrame:
    """Per host, the ``k`` statements with the longest summed duration in their newest
    snapshot of the look-back, each text with its own duration and count.

    Without ``now`` the look-back ends at the host's newest snapshot with a counted
    statement.  Snapshots outside it leave before copies are removed."""
    rows = raw_sessions.filter(counted_statement()).withColumn("clock", epoch_seconds("snapshot_ts"))
    if now is None:
        ends = rows.groupBy("host").agg(F.max("clock").alias("now"))
        rows = rows.join(ends, "host").filter(in_window(F.col("now"), lookback))
    else:
        rows = rows.filter(in_window(F.lit(now), lookback))
    micros = F.unix_micros("snapshot_ts") - F.unix_micros("query_start")
    loads = distinct_sessions(rows).groupBy("host", "snapshot_ts", "query").agg(
        (F.sum(micros) / F.lit(1_000_000.0)).alias("duration"), F.count(F.lit(1)).alias("cnt"))
    newest = (loads.filter("duration is not null").groupBy("host", "query")
              .agg(F.max(F.struct("snapshot_ts", "duration", "cnt")).alias("s"))
              .select("host", F.md5("query").alias("id"), "query", "s.duration", "s.cnt"))
    return rank_within(newest, ["host"], [F.col("duration").desc(), F.col("id")], k=k).select(
        "host", "rank", "id", "query", "duration", "cnt")


# ---------------------------------------------------------------- jobs

def activity_panel(spark: SparkSession, root: str, host: str | None = None, database: str = "",
                   k: int = TOP_K, now: int | None = None) -> DataFrame:
    """Longest-running data and schema statements of a host's newest activity dump."""
    return build_activity_panel(newest_dump(dump_samples(spark, root, ACTIVITY_DUMP, host), now),
                                database, k)


def activity_panel_timed(spark: SparkSession, root: str, host: str | None = None,
                         now: int | None = None) -> DataFrame:
    """Every qualifying statement of the newest activity dump, with the dump time."""
    return build_activity_panel_timed(
        newest_dump(dump_samples(spark, root, ACTIVITY_DUMP, host), now))


def statements_panel(spark: SparkSession, root: str, host: str | None = None, k: int = TOP_K,
                     now: int | None = None) -> DataFrame:
    """Statements of the newest statement dump, top by share of execution time."""
    return build_statements_panel(
        newest_dump(dump_samples(spark, root, STATEMENT_DUMP, host), now), k)


def statements_panel_by_calls(spark: SparkSession, root: str, host: str | None = None,
                              k: int = TOP_K, now: int | None = None) -> DataFrame:
    """Statements of the newest dump in the second layout, top by calls."""
    return build_statements_panel_by_calls(
        newest_dump(dump_samples(spark, root, STATEMENT_DUMP, host), now), k)


def _host_filter(items: DataFrame, host: str | None) -> DataFrame:
    return items if host is None else items.filter(F.col("host") == host)


def duration_panel_by_application(spark: SparkSession, root: str, host: str | None = None,
                                  now: int | None = None, how: str = "cross") -> DataFrame:
    """Latest texts and durations of the stat-activity application items, paired."""
    apps = read_table(spark, root, "applications")
    items = application_items(read_table(spark, root, "item_catalog"),
                              read_table(spark, root, "hosts"), apps,
                              read_table(spark, root, "items_applications"), STAT_ACTIVITY_APP)
    # The application must belong to the item's own host.
    same_host = (read_table(spark, root, "items_applications")
                 .join(apps.filter(F.col("name") == STAT_ACTIVITY_APP)
                       .select("applicationid", F.col("hostid").alias("app_host")),
                       "applicationid").select("itemid", "app_host"))
    items = items.join(same_host, "itemid").filter(F.col("hostid") == F.col("app_host")) \
        .select("itemid", "host", "item_name").distinct()
    return build_duration_panel(_host_filter(items, host), read_table(spark, root, "history"),
                                read_table(spark, root, "history_text"), ["itemid"], now, how)


def duration_panel_by_tag(spark: SparkSession, root: str, host: str | None = None,
                          now: int | None = None, how: str = "cross") -> DataFrame:
    """Latest texts and durations per item name of the tagged items, paired."""
    items = tagged_items(read_table(spark, root, "item_catalog"), read_table(spark, root, "hosts"),
                         read_table(spark, root, "item_tag"), APPLICATION_TAG, STAT_ACTIVITY_APP)
    return build_duration_panel(_host_filter(items, host), read_table(spark, root, "history"),
                                read_table(spark, root, "history_text"), ["item_name"], now, how)


def duration_panel_by_fingerprint(spark: SparkSession, root: str, host: str | None = None,
                                  now: int | None = None, k: int = TOP_K) -> DataFrame:
    """Each host's recent statements with their own latest summed duration, longest first."""
    sessions = read_table(spark, root, "activity_snapshots")
    if host is not None:
        sessions = sessions.filter(F.col("host") == host)
    return rank_statement_durations(sessions, now, k)


JOBS = ["duration_panel_by_fingerprint", "activity_panel", "activity_panel_timed", "statements_panel", "statements_panel_by_calls",
        "duration_panel_by_application", "duration_panel_by_tag"]
