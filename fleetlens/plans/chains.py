"""Preprocessing that is configured item by item.

Every item has an ordered chain of steps, kept as data beside the samples.  Items with equal
chains are worked through together, so the plan grows with the distinct chains, not the items.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import utc_day
from fleetlens.operators.steps import (
    boolean_to_decimal, change_per_second, discard_unchanged_within, multiplied, preprocess,
)
from fleetlens.plans.disks import COUNTERS, SECTOR_BYTES, SERIES_COUNTERS, monitored_lines, parse_stat_lines
from fleetlens.plans.dumps import NODE_METRIC_PATHS, extract_metrics
from fleetlens.plans.nodes import HEARTBEAT_SECONDS
from fleetlens.session import job_dir
from fleetlens.sources.store import Store

SERIES = ("host", "key")
PREPROCESSED = "host string, key string, clock long, ns int, value double, text string, day date"

# What a step of a chain is called, and how it is made from its parameter.
STEPS = {
    "rate": lambda _: change_per_second(SERIES),
    "times": multiplied,
    "boolean": lambda _: boolean_to_decimal(),
    "discard": lambda seconds: discard_unchanged_within(SERIES, int(seconds)),
}


@dataclass(frozen=True)
class Chain:
    """The steps, as (name, parameter), of all items whose key is ``item`` up to its ``[``."""
    item: str
    steps: tuple[tuple[str, float | None], ...] = ()
    text: bool = False


def _disk_steps(counter: str) -> tuple:
    if counter == "io.active":
        return ()
    return (("rate", None), ("times", SECTOR_BYTES)) if counter.endswith("sectors") else (("rate", None),)


NODE_STEPS = {"patroni.cluster_unlocked": (("boolean", None),),
              "patroni.scope": (("discard", HEARTBEAT_SECONDS),),
              "patroni.version": (("discard", HEARTBEAT_SECONDS),)}
TEXT_KEYS = ("patroni.monitoring_error", "patroni.role", "patroni.scope", "patroni.version")
DEFAULT_CHAINS = (
    *(Chain(f"custom.vfs.dev.{counter}", _disk_steps(counter)) for counter in SERIES_COUNTERS),
    *(Chain(key, NODE_STEPS.get(key, ()), key in TEXT_KEYS) for _, key in NODE_METRIC_PATHS))


def raw_disk_samples(parsed: DataFrame) -> DataFrame:
    """Counters of each device as text samples under their series keys."""
    pairs = F.array(*[F.struct(F.lit(f"custom.vfs.dev.{series}").alias("item"), F.col(column).cast("string").alias("value"))
                      for column, series in zip(COUNTERS, SERIES_COUNTERS)])
    rows = parsed.select("host", "device", "clock", F.inline(pairs))
    return rows.select("host", F.concat("item", F.lit("["), "device", F.lit("]")).alias("key"), "item", "clock",
                       F.lit(0).alias("ns"), "value")


def apply_chains(samples: DataFrame, chains: Iterable[Chain]) -> DataFrame:
    """Samples (host, key, item, clock, ns, value as text) after their item's chain, as numbers in
    ``value`` or as ``text``.  NULL values and items without a chain are left out, and so is what
    should be a number and isn't a finite one."""
    alike: dict[tuple, list[str]] = defaultdict(list)
    for chain in chains:
        alike[chain.steps, chain.text].append(chain.item)
    out = None
    for (steps, text), items in alike.items():
        rows = samples.filter(F.col("item").isin(items) & F.col("value").isNotNull()).select(*SERIES, "clock", "ns", "value")
        rows = preprocess(rows, [STEPS[name](parameter) for name, parameter in steps])
        number = F.col("value").try_cast("double") if not text else F.lit(None).cast("double")
        rows = rows.select(*SERIES, "clock", "ns", number.alias("value"),
                           (F.col("value") if text else F.lit(None)).cast("string").alias("text"))
        if not text:
            rows = rows.filter(F.abs("value") < float("inf"))
        out = rows if out is None else out.unionByName(rows)
    return out


# ---------------------------------------------------------------- jobs

def item_preprocessing(spark: SparkSession, root: str, chains: Iterable[Chain] = DEFAULT_CHAINS,
                       path: str | None = None) -> DataFrame:
    """Raw disk counters and node document fields after each item's own preprocessing, appended to
    a history store; ``path`` names the store of earlier runs."""
    disks = raw_disk_samples(parse_stat_lines(monitored_lines(spark, root)))
    nodes = extract_metrics(spark, root).select("host", "key", F.col("key").alias("item"), "clock", "ns", "value")
    base = job_dir(spark, "preprocessing")
    disks.unionByName(nodes).write.partitionBy("item").parquet(f"{base}/samples")
    samples = spark.read.schema("host string, key string, clock long, ns int, value string, item string").parquet(
        f"{base}/samples")
    store = Store(spark, path or f"{base}/history", PREPROCESSED)
    store.append(apply_chains(samples, chains).withColumn("day", utc_day()))
    return store.read().drop("day")


JOBS = ["item_preprocessing"]
