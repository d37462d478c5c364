"""Unpacking the JSON samples that collectors store: activity and statement
dumps, and node health documents fanned out into scalar series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import bool_to_decimal, full_timestamp, utc_day
from fleetlens.operators.documents import (
    explode_elements, field, has_any_key, is_json_kind, parsed, as_object,
)
from fleetlens.plans.catalog import (
    ACTIVITY_DUMP, NODE_CONFIG, NODE_DOCUMENT, STATEMENT_DUMP, items_with_hosts, named_items,
)
from fleetlens.plans.nodes import HEARTBEAT_SECONDS, heartbeat_keep
from fleetlens.session import job_dir
from fleetlens.sources.tables import read_table

TEXT_SAMPLE = ["itemid", "clock", "ns", "value"]


def samples_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    items = named_items(read_table(spark, root, "item_catalog"),
                        read_table(spark, root, "hosts"), name)
    return read_table(spark, root, "history_text").select(*TEXT_SAMPLE) \
        .join(items.select("itemid", "host"), "itemid", "inner").dropDuplicates(TEXT_SAMPLE)


def unpack_activity(samples: DataFrame) -> DataFrame:
    rows = explode_elements(samples).filter(F.col("fields").isNotNull())
    e = F.col("element")
    return rows.select(
        "host", "itemid", "clock", "ns", F.col("pos").cast("int").alias("pos"),
        field(e, "datname", "string").alias("datname"),
        field(e, "duration", "double").alias("duration"),
        field(e, "query", "string").alias("query"),
        full_timestamp(field(e, "query_start", "string")).alias("query_start"))


# Field names of the two statement dump layouts, in the order min, avg, max,
# rows, total, cpu.
LAYOUT_A = ("_min", "_avg", "_max", "_rows", "_time", "_cpu")
LAYOUT_B = ("min_calls", "avg_calls", "max_calls", "rows_ret", "total_time", "percentage_cpu")
MEASURES = ("min", "avg", "max", "rows", "total", "cpu")


def unpack_statements(samples: DataFrame) -> DataFrame:
    rows = explode_elements(samples).filter(F.col("fields").isNotNull())
    e = F.col("element")
    is_a = has_any_key(F.col("fields"), LAYOUT_A)
    measures = [F.when(is_a, field(e, a, "double")).otherwise(field(e, b, "double")).alias(m)
                for a, b, m in zip(LAYOUT_A, LAYOUT_B, MEASURES)]
    return rows.select(
        "host", "itemid", "clock", "ns", F.col("pos").cast("int").alias("pos"),
        F.when(is_a, "a").otherwise("b").alias("layout"),
        field(e, "query", "string").alias("query"),
        field(e, "calls", "double").alias("calls"), *measures)


# Node document paths and the series key each one feeds.
NODE_METRIC_PATHS = [
    ("cluster_unlocked", "patroni.cluster_unlocked"),
    ("db_port_check_failed_cluster_members", "patroni.db_port_check_failed_cluster_members"),
    ("patroni_monitoring_error", "patroni.monitoring_error"),
    ("patroni_monitoring_state", "patroni.monitoring_state"),
    ("role", "patroni.role"),
    ("patroni.scope", "patroni.scope"),
    ("state", "patroni.state"),
    ("patroni.version", "patroni.version"),
    ("visible_cluster_members", "patroni.visible_cluster_members"),
]


def fan_out_node_documents(samples: DataFrame) -> DataFrame:
    """One row per present path of each node document: (host, itemid, clock, ns,
    key, value), value as text; JSON null gives NULL, a missing path no row."""
    doc = parsed("value")
    rows = samples.select("host", "itemid", "clock", "ns", doc.alias("doc")) \
        .filter(as_object(F.col("doc")).isNotNull())
    entries = F.array(*[
        F.struct(F.lit(key).alias("key"),
                 F.try_variant_get(F.col("doc"), f"$.{path}", "variant").alias("v"))
        for path, key in NODE_METRIC_PATHS])
    out = rows.select("host", "itemid", "clock", "ns", F.explode(entries).alias("m")) \
        .filter(F.col("m.v").isNotNull())
    return out.select("host", "itemid", "clock", "ns", F.col("m.key").alias("key"),
                      F.try_variant_get(F.col("m.v"), "$", "string").alias("value"))


HEARTBEAT_KEYS = ("patroni.scope", "patroni.version")


def derive_node_series(metrics: DataFrame, heartbeat: int = HEARTBEAT_SECONDS) -> DataFrame:
    """Dependent series: the unlocked flag as 0/1, scope and version thinned by
    the change-or-heartbeat rule, the other keys unchanged."""
    base = metrics.select("host", "key", "clock", "ns", "value")
    flag = (base.filter(F.col("key") == "patroni.cluster_unlocked")
            .withColumn("value", bool_to_decimal("value")).filter(F.col("value").isNotNull()))
    thinned = heartbeat_keep(
        base.filter(F.col("key").isin(*HEARTBEAT_KEYS) & F.col("value").isNotNull()),
        heartbeat, keys=("host", "key"), order=("clock", "ns"))
    rest = base.filter(~F.col("key").isin("patroni.cluster_unlocked", *HEARTBEAT_KEYS))
    return flag.unionByName(thinned.select("host", "key", "clock", "ns", "value")) \
        .unionByName(rest)


# Items whose samples must hold JSON, and the top-level kind they must have.
JSON_ITEMS = {ACTIVITY_DUMP: "array", STATEMENT_DUMP: "array",
              NODE_DOCUMENT: "object", NODE_CONFIG: "object"}


def count_parse_failures(history_text: DataFrame, items: DataFrame, hosts: DataFrame) -> DataFrame:
    kinds = items.filter(F.col("name").isin(*JSON_ITEMS))
    named = items_with_hosts(kinds, hosts).select("itemid", "host", "item_name")
    rows = history_text.select(*TEXT_SAMPLE).join(named, "itemid", "inner").dropDuplicates(TEXT_SAMPLE)
    ok = F.when(F.col("item_name").isin(*[n for n, k in JSON_ITEMS.items() if k == "array"]),
                is_json_kind("value", "array")).otherwise(is_json_kind("value", "object"))
    return rows.groupBy("host", "item_name", utc_day().alias("day")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(~ok, 1)).alias("failures"))


# ---------------------------------------------------------------- jobs

def unpack_activity_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Every stored activity dump expanded into one row per listed statement."""
    return unpack_activity(samples_named(spark, root, ACTIVITY_DUMP))


def unpack_statement_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Every stored statement dump, either layout, as rows of one schema."""
    return unpack_statements(samples_named(spark, root, STATEMENT_DUMP))


def extract_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Node health documents fanned out into their nine scalar series."""
    return fan_out_node_documents(samples_named(spark, root, NODE_DOCUMENT))


def node_metric_derivation(spark: SparkSession, root: str) -> DataFrame:
    """Dependent node series derived from the documents, appended to a text
    history table below the shared folder and read back."""
    derived = derive_node_series(extract_metrics(spark, root))
    path = job_dir(spark, "node_series")
    derived = derived.withColumn("day", utc_day())
    derived.write.partitionBy("day").parquet(path)
    return spark.read.schema(derived.schema).parquet(path).select("host", "key", "clock", "ns", "value")


def dump_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per host, JSON item and day: stored samples and those that fail to parse."""
    return count_parse_failures(read_table(spark, root, "history_text"),
                                read_table(spark, root, "item_catalog"),
                                read_table(spark, root, "hosts"))


JOBS = ["unpack_activity_dumps", "unpack_statement_dumps", "extract_metrics",
        "node_metric_derivation", "dump_parse_failures"]
