"""Numeric history: latest values, hourly trends, counter rates, limits, ingest
and retention.

Per-series results are built with aggregates (``max`` of a (clock, ns, value)
struct) or with windows whose row limit Spark applies before the shuffle, so a
series with a very large share of samples is reduced inside each task first.
Counter rates follow each series through a time-chunked previous sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import parse_period_seconds, utc_day
from fleetlens.operators.sequence import CHUNK, day_chunk, in_chunks, with_previous
from fleetlens.plans.catalog import items_with_hosts
from fleetlens.session import job_dir
from fleetlens.sources.store import Store
from fleetlens.sources.tables import read_table

SAMPLE = ["itemid", "clock", "ns", "value"]
NUMERIC_TYPES = (0, 3)
COUNTER_TYPE = 3


def distinct_samples(history: DataFrame) -> DataFrame:
    return history.select(*SAMPLE).dropDuplicates()


def newest_per_series(history: DataFrame, items: DataFrame, hosts: DataFrame) -> DataFrame:
    latest = history.groupBy("itemid").agg(
        F.max(F.struct("clock", "ns", "value")).alias("s"))
    names = items.select("itemid", "hostid", F.col("name").alias("item_name")).join(
        hosts.select("hostid", F.col("name").alias("host")), "hostid", "left")
    return latest.join(names, "itemid", "left").select(
        "itemid", "host", "item_name", "s.clock", "s.ns", "s.value")


def newest_per_item_name(history: DataFrame, items: DataFrame, hosts: DataFrame) -> DataFrame:
    named = items_with_hosts(items, hosts).select("itemid", "host", "item_name")
    rows = history.select(*SAMPLE).join(named, "itemid", "inner")
    latest = rows.groupBy("host", "item_name").agg(
        F.max(F.struct("clock", "ns", "value", (-F.col("itemid")).alias("neg_item")))
        .alias("s"))
    return latest.select("host", "item_name", (-F.col("s.neg_item")).alias("itemid"),
                         "s.clock", "s.ns", "s.value")


def hourly_rollup(history: DataFrame, bucket: int = 3600) -> DataFrame:
    rows = distinct_samples(history)
    return rows.groupBy("itemid", (F.col("clock") - F.col("clock") % bucket).alias("clock")).agg(
        F.count(F.lit(1)).alias("num"), F.min("value").alias("value_min"),
        F.avg("value").alias("value_avg"), F.max("value").alias("value_max"))


def per_second_rates(samples: DataFrame, multiplier: float = 1.0) -> DataFrame:
    """Rates of cumulative counters: value delta over time delta against the
    previous sample; the first sample, decreases and zero time steps give none.
    Repeated copies of a sample count once."""
    once = in_chunks(samples.select(*SAMPLE), ["itemid"], day_chunk("clock")).dropDuplicates()
    rows = with_previous(once, ["itemid"], ["clock", "ns", "value"], [], CHUNK)
    p = F.col("prev")
    dt = (F.col("clock") - p["clock"]).cast("double") + (F.col("ns") - p["ns"]) / F.lit(1e9)
    dv = F.col("value") - p["value"]
    return (rows.filter(p.isNotNull() & (dv >= 0) & (dt > 0))
            .select("itemid", "clock", "ns", (F.lit(multiplier) * dv / dt).alias("rate")))


# Health limits by item key: (key, limit, direction), from the agent's checks.
THRESHOLDS = [
    ("pg.conn.used_pct", 90.0, "above"),
    ("pg.cache.hit_pct", 80.0, "below"),
    ("pg.replication.lag_sec", 300.0, "above"),
    ("pg.xact.oldest_age_sec", 18000.0, "above"),
    ("pg.query.longest_sec", 18000.0, "above"),
    ("pg.xid.age", 18000000.0, "above"),
    ("pg.prepared.oldest_sec", 60.0, "above"),
    ("pg.archive.pending_files", 2.0, "above"),
    ("pg.checkpoint.wal_per_hour", 12.0, "above"),
    ("pg.uptime_sec", 600.0, "below"),
    ("vfs.fs.free_pct", 10.0, "below"),
]


def limits_frame(spark: SparkSession, thresholds=THRESHOLDS) -> DataFrame:
    return spark.createDataFrame(thresholds, "key string, limit double, direction string")


def find_breaches(history: DataFrame, items: DataFrame, hosts: DataFrame,
                  limits: DataFrame) -> DataFrame:
    # The limits table is a fixed list of a dozen rows, so broadcasting it is safe.
    keyed = items.select("itemid", "hostid", F.col("key_").alias("key")) \
        .join(F.broadcast(limits), "key", "inner")
    rows = history.select(*SAMPLE).join(keyed, "itemid", "inner")
    passes = F.when(F.col("direction") == "above", F.col("value") > F.col("limit")) \
        .otherwise(F.col("value") < F.col("limit"))
    return (rows.filter(passes).dropDuplicates([*SAMPLE, "key", "limit", "direction"])
            .join(hosts.select("hostid", F.col("name").alias("host")), "hostid", "left")
            .select("host", "key", "itemid", "clock", "ns", "value", "limit", "direction"))


def split_landed_samples(history: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid samples of known numeric items with their UTC day, and the rest with
    a quarantine reason.  Together they hold every input row exactly once."""
    kinds = items.select("itemid", F.col("value_type").alias("_vt"))
    rows = history.join(kinds, "itemid", "left")
    reason = (F.when(F.col("_vt").isNull(), F.lit("unknown item"))
              .when(~F.col("_vt").isin(*NUMERIC_TYPES), F.lit("not numeric item"))
              .when(F.isnan("value") | F.col("value").isin(float("inf"), float("-inf")),
                    F.lit("not finite")))
    rows = rows.withColumn("reason", reason).withColumn("day", utc_day())
    valid = rows.filter(F.col("reason").isNull()).select("itemid", "clock", "value", "ns", "day")
    quarantine = rows.filter(F.col("reason").isNotNull()).select(
        "itemid", "clock", "value", "ns", "day", "reason")
    return valid, quarantine


def write_by_day(df: DataFrame, path: str, mode: str = "append") -> None:
    df.write.mode(mode).partitionBy("day").parquet(path)


def retained_samples(history: DataFrame, items: DataFrame, now: Column | None = None) -> DataFrame:
    """Samples inside their item's history period, measured back from ``now``."""
    now_col = history.agg(F.max("clock")).scalar() if now is None else now
    periods = items.select("itemid", parse_period_seconds("history").alias("_period"))
    return (history.join(periods, "itemid", "inner")
            .filter(F.col("_period").isNotNull() & (F.col("clock") >= now_col - F.col("_period")))
            .select("itemid", "clock", "value", "ns"))


LATEST_COLUMNS = ["itemid", "lastclock", "lastns", "lastvalue", "prevclock", "prevvalue"]


def top_two(samples: DataFrame) -> DataFrame:
    """Latest-value table rows (with the previous sample's ns kept for merging).

    Copies of a sample share a rank, so each task passes on little more than two
    samples per item."""
    w = Window.partitionBy("itemid").orderBy(F.col("clock").desc(), F.col("ns").desc(),
                                             F.col("value").desc())
    ranked = samples.select(*SAMPLE).withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= 2)
    sample = F.struct("clock", "ns", "value")
    both = ranked.groupBy("itemid").agg(F.max(F.when(F.col("_r") == 1, sample)).alias("last"),
                                        F.max(F.when(F.col("_r") == 2, sample)).alias("prev"))
    return both.select("itemid", *[F.col(f"{which}.{c}").alias(f"{which}{c}")
                                   for which in ("last", "prev") for c in ("clock", "ns", "value")])


def merge_latest(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of samples into the latest-value table.

    The table's two samples per item compete with the batch's samples, so a late
    sample never replaces a newer one but can become the previous one, and
    replaying a batch changes nothing.
    """
    incoming = batch.select(*SAMPLE)
    if table is not None:
        kept = table.select("itemid", F.col("lastclock").alias("clock"),
                            F.col("lastns").alias("ns"), F.col("lastvalue").alias("value")) \
            .unionByName(table.filter(F.col("prevclock").isNotNull()).select(
                "itemid", F.col("prevclock").alias("clock"), F.col("prevns").alias("ns"),
                F.col("prevvalue").alias("value")))
        incoming = kept.unionByName(incoming)
    return top_two(incoming)


LATEST_TABLE = ("itemid long, lastclock long, lastns int, lastvalue double, prevclock long, prevns int, "
                "prevvalue double, bucket int")
LATEST_BUCKETS = 64


def upsert_latest(store: Store, batch: DataFrame) -> bool:
    """Merge a batch of samples into the stored latest-value table.  Only buckets of items that
    the batch holds are read and written again."""
    rows = batch.select(*SAMPLE).filter("itemid is not null").withColumn(
        "bucket", F.pmod("itemid", F.lit(LATEST_BUCKETS)).cast("int"))
    touched = [row[0] for row in rows.select("bucket").distinct().collect()]
    if not touched:
        return False
    merged = merge_latest(store.read(only=touched), rows)
    return store.rewrite(merged.withColumn("bucket", F.pmod("itemid", F.lit(LATEST_BUCKETS)).cast("int")), touched)


REPLICATION_LAG_KEY = "pg.replication.lag_sec"
REPLICATION_LAG_LIMIT = 300.0


def gauge_trend(history: DataFrame, items: DataFrame, hosts: DataFrame, key: str, limit: float,
                direction: str = "above", bucket: int = 3600, accuracy: int = 10000) -> DataFrame:
    """Per host and time bucket of one gauge's samples: count, approximate median
    and 95th percentile (rank error at most 1/accuracy of the count), maximum, and
    how many samples passed ``limit`` in ``direction`` ('above' or 'below')."""
    gauge_items = items_with_hosts(items.filter(F.col("key_") == key), hosts).select("itemid", "host")
    rows = history.select(*SAMPLE).join(gauge_items, "itemid", "inner").dropDuplicates(SAMPLE)
    passes = F.col("value") > limit if direction == "above" else F.col("value") < limit
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return rows.groupBy("host", (F.col("clock") - F.col("clock") % bucket).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("value").alias("max_value"),
        F.count(F.when(passes, 1)).alias("samples_past_limit"))


def lag_trend(history: DataFrame, items: DataFrame, hosts: DataFrame,
              limit: float = REPLICATION_LAG_LIMIT, accuracy: int = 10000) -> DataFrame:
    """Hourly replication-lag trend per host (see ``gauge_trend``)."""
    out = gauge_trend(history, items, hosts, REPLICATION_LAG_KEY, limit, "above", 3600, accuracy)
    return out.select("host", F.col("bucket").alias("hour"), "n", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p95"), F.col("max_value").alias("max_lag"),
                      F.col("samples_past_limit").alias("samples_over_limit"))


CACHE_HIT_KEY = "pg.cache.hit_pct"
CACHE_HIT_LIMIT = 80.0


def cache_trend(history: DataFrame, items: DataFrame, hosts: DataFrame,
                limit: float = CACHE_HIT_LIMIT, accuracy: int = 10000) -> DataFrame:
    """Daily cache-hit trend per host: median, 95th percentile and samples below
    the limit (see ``gauge_trend``)."""
    out = gauge_trend(history, items, hosts, CACHE_HIT_KEY, limit, "below", 86400, accuracy)
    return out.select("host", utc_day("bucket").alias("day"), "n",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("samples_past_limit").alias("samples_below_limit"))


# ---------------------------------------------------------------- jobs

def latest_per_series(spark: SparkSession, root: str) -> DataFrame:
    """Newest numeric sample of every item, with host and item name."""
    return newest_per_series(read_table(spark, root, "history"),
                             read_table(spark, root, "item_catalog"),
                             read_table(spark, root, "hosts"))


def latest_per_item_name(spark: SparkSession, root: str) -> DataFrame:
    """Newest numeric sample per host and item name, merging same-named items."""
    return newest_per_item_name(read_table(spark, root, "history"),
                                read_table(spark, root, "item_catalog"),
                                read_table(spark, root, "hosts"))


def hourly_trends(spark: SparkSession, root: str) -> DataFrame:
    """Hourly min, mean, max and count of every numeric series, written as a
    trends table below the shared folder and read back."""
    path = job_dir(spark, "trends")
    hourly_rollup(read_table(spark, root, "history")).write.parquet(path)
    return spark.read.parquet(path)


def counter_rates(spark: SparkSession, root: str, multiplier: float = 1.0) -> DataFrame:
    """Per-second rates of counter items; resets and first samples give none."""
    counters = read_table(spark, root, "item_catalog").filter(
        F.col("value_type") == COUNTER_TYPE).select("itemid")
    samples = read_table(spark, root, "history").join(counters, "itemid", "left_semi")
    return per_second_rates(samples, multiplier)


def threshold_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Health gauge samples beyond the configured limits."""
    return find_breaches(read_table(spark, root, "history"),
                         read_table(spark, root, "item_catalog"),
                         read_table(spark, root, "hosts"), limits_frame(spark))


def history_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load landed samples, store valid ones by UTC day and quarantine the rest
    with a reason; returns the stored valid rows."""
    valid, quarantine = split_landed_samples(read_table(spark, root, "history"),
                                             read_table(spark, root, "item_catalog"))
    base = job_dir(spark, "history_ingest")
    write_by_day(valid, f"{base}/history")
    write_by_day(quarantine, f"{base}/quarantine")
    schema = "itemid long, clock long, value double, ns int, day date"
    return spark.read.schema(schema).parquet(f"{base}/history")


def history_retention(spark: SparkSession, root: str) -> DataFrame:
    """History rewritten without samples older than their item's period."""
    kept = retained_samples(read_table(spark, root, "history"),
                            read_table(spark, root, "item_catalog"))
    path = job_dir(spark, "history_retained")
    kept = kept.withColumn("day", utc_day())
    kept.write.partitionBy("day").parquet(path)
    return spark.read.schema(kept.schema).parquet(path).select("itemid", "clock", "value", "ns")


def latest_value_upsert(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The latest-value table after merging the folder's history into it; ``path`` names the table
    of earlier runs."""
    store = Store(spark, path or job_dir(spark, "latest_values"), LATEST_TABLE, "bucket")
    upsert_latest(store, read_table(spark, root, "history"))
    return store.read().select(*LATEST_COLUMNS)


def replication_lag_trend(spark: SparkSession, root: str) -> DataFrame:
    """Hourly replication-lag quantiles, maximum and samples over the 300 s limit
    per host."""
    return lag_trend(read_table(spark, root, "history"), read_table(spark, root, "item_catalog"),
                     read_table(spark, root, "hosts"))


def cache_hit_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily cache hit ratio quantiles and samples below the 80 percent limit per host."""
    return cache_trend(read_table(spark, root, "history"), read_table(spark, root, "item_catalog"),
                       read_table(spark, root, "hosts"))


JOBS = ["cache_hit_trend", "replication_lag_trend", "latest_per_series", "latest_per_item_name", "hourly_trends", "counter_rates",
        "threshold_breaches", "history_ingest", "history_retention", "latest_value_upsert"]
