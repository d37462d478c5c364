"""Hourly trends that are kept from run to run instead of being computed anew.

Landed samples go to one store, and each hour of a series to another as a partial aggregate:
counts, minimum, maximum and sum.  Partial aggregates merge, so samples that arrive late correct
their hour without its other samples being read, and wider buckets come from hours alone.

The trends follow the log of the samples.  Each run that they haven't merged yet is merged under
its own name, so a run that failed half-way is caught up by the next one and none counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import utc_day
from fleetlens.plans.history import SAMPLE, distinct_samples
from fleetlens.session import job_dir
from fleetlens.sources.store import Store
from fleetlens.sources.tables import read_table

HOUR = 3600
SAMPLES = "itemid long, clock long, ns int, value double, day date"
TRENDS = ("itemid long, clock long, num long, known long, value_min double, value_max double, "
          "value_sum double, day date")


def open_stores(spark: SparkSession, path: str) -> tuple[Store, Store]:
    """The samples and the trends below ``path``."""
    return Store(spark, f"{path}/samples", SAMPLES), Store(spark, f"{path}/trends", TRENDS)


def add_samples(samples: Store, landed: DataFrame, run: str | None = None) -> bool:
    """Store the landed samples that aren't there yet; False if there are none.  Only the days
    that they belong to are compared."""
    landed = distinct_samples(landed).withColumn("day", utc_day())
    days = [day for day, in landed.select("day").distinct().collect()]
    held = samples.read(only=days).alias("held")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"held.{c}")) for c in SAMPLE]
    return samples.append(landed.alias("new").join(held, same, "left_anti"), run)


def merge_partials(partials: DataFrame, bucket: int = HOUR) -> DataFrame:
    """Partial aggregates of the same series and bucket become one."""
    start = (F.col("clock") - F.col("clock") % bucket).alias("clock")
    return partials.groupBy("itemid", start).agg(
        F.sum("num").alias("num"), F.sum("known").alias("known"), F.min("value_min").alias("value_min"),
        F.max("value_max").alias("value_max"), F.sum("value_sum").alias("value_sum"))


def update_trends(samples: Store, trends: Store) -> int:
    """Merge what was added to ``samples`` since the last update; returns the number of runs."""
    merged = {run["run"] for run in trends.log()}
    waiting = [run for run in samples.log() if run["run"] not in merged]
    for run in waiting:
        value = F.col("value")
        single = samples.read_run(run["run"]).select(
            "itemid", "clock", F.lit(1).alias("num"), value.isNotNull().cast("int").alias("known"),
            value.alias("value_min"), value.alias("value_max"), value.alias("value_sum"))
        before = trends.read(only=run["added"]).drop("day")
        both = merge_partials(before.unionByName(merge_partials(single)))
        trends.rewrite(both.withColumn("day", utc_day()), run["added"], run["run"])
    return len(waiting)


def read_trends(trends: Store, bucket: int = HOUR, first=None, last=None) -> DataFrame:
    """Trends per series and ``bucket`` (seconds, whole hours), of the UTC days from ``first`` to
    ``last`` when given."""
    if bucket % HOUR:
        raise ValueError("a bucket is made of whole hours")
    return merge_partials(trends.read(first, last), bucket).select(
        "itemid", "clock", "num", "value_min",
        F.try_divide("value_sum", "known").alias("value_avg"), "value_max")


# ---------------------------------------------------------------- jobs

def trend_store(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Hourly trends of all samples so far; ``path`` names the stores of earlier runs."""
    samples, trends = open_stores(spark, path or job_dir(spark, "trends"))
    add_samples(samples, read_table(spark, root, "history"))
    update_trends(samples, trends)
    return read_trends(trends)


JOBS = ["trend_store"]
