"""Stores that collector and derivation jobs append to.

Samples are written as Parquet partitioned by UTC day, the layout the history
readers prune on.  A job's samples are keyed by the host's item of the given
name, resolved through the item catalog by host technical name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import utc_day


def append_by_day(df: DataFrame, path: str) -> None:
    """Append rows with a ``clock`` column to a day-partitioned Parquet table."""
    df.withColumn("day", utc_day()).write.mode("append").partitionBy("day").parquet(path)


def as_item_samples(samples: DataFrame, items: DataFrame, hosts: DataFrame,
                    item_name: str) -> DataFrame:
    """(itemid, clock, value, ns) rows for the host's item called ``item_name``;
    hosts without such an item give no rows."""
    keyed = (items.filter(F.col("name") == item_name).select("itemid", "hostid")
             .join(hosts.select("hostid", "host"), "hostid"))
    return samples.join(keyed, "host", "inner").select(
        "itemid", "clock", "value", F.lit(0).alias("ns"))
