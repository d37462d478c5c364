"""Selecting monitoring series through the item catalog.

The catalog tables (hosts, items, tags, applications) hold one row per host or
series.  They are filtered first, and Spark decides from their measured size
whether to broadcast them; past the broadcast threshold the same joins run as
shuffle joins, so nothing here assumes the catalog fits in memory.  Tag and
application links are applied as semi-joins, so an item with repeated tags or
links still gives each sample exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.tables import read_table

ACTIVITY_DUMP = "PostgreSQL: pg_stat_activity dump"
STATEMENT_DUMP = "PostgreSQL: pg_stat_statements dump"
NODE_DOCUMENT = "Patroni node's collected data"
NODE_CONFIG = "Patroni node's configuration"
STAT_ACTIVITY_APP = "Postgres Stat Activity"
APPLICATION_TAG = "Application"


def items_with_hosts(items: DataFrame, hosts: DataFrame) -> DataFrame:
    """Items whose host exists, with ``host`` = the host's visible name."""
    return items.join(hosts.select("hostid", F.col("name").alias("host")), "hostid", "inner") \
        .withColumnRenamed("name", "item_name")


def named_items(items: DataFrame, hosts: DataFrame, name: str) -> DataFrame:
    return items_with_hosts(items.filter(F.col("name") == name), hosts) \
        .select("itemid", "host", "item_name")


def tagged_items(items: DataFrame, hosts: DataFrame, item_tag: DataFrame,
                 tag: str, value: str) -> DataFrame:
    tags = item_tag.filter((F.col("tag") == tag) & (F.col("value") == value)).select("itemid")
    return items_with_hosts(items.join(tags, "itemid", "left_semi"), hosts) \
        .select("itemid", "hostid", "host", "item_name")


def application_items(items: DataFrame, hosts: DataFrame, applications: DataFrame,
                      links: DataFrame, name: str) -> DataFrame:
    apps = applications.filter(F.col("name") == name).select("applicationid")
    linked = links.join(apps, "applicationid", "left_semi").select("itemid")
    return items_with_hosts(items.join(linked, "itemid", "left_semi"), hosts) \
        .select("itemid", "hostid", "host", "item_name")


def samples_of(history: DataFrame, items: DataFrame) -> DataFrame:
    return history.join(items, "itemid", "inner")


# ---------------------------------------------------------------- jobs

def series_by_name(spark: SparkSession, root: str, name: str = ACTIVITY_DUMP) -> DataFrame:
    """Text samples of the items with a given name on every host."""
    items = named_items(read_table(spark, root, "item_catalog"),
                        read_table(spark, root, "hosts"), name)
    return samples_of(read_table(spark, root, "history_text"), items).select(
        "host", "itemid", "clock", "ns", "value")


def series_by_tag(spark: SparkSession, root: str, tag: str = APPLICATION_TAG,
                  value: str = STAT_ACTIVITY_APP) -> DataFrame:
    """Numeric samples of every item carrying a tag and value."""
    items = tagged_items(read_table(spark, root, "item_catalog"), read_table(spark, root, "hosts"),
                         read_table(spark, root, "item_tag"), tag, value)
    return samples_of(read_table(spark, root, "history"), items).select(
        "host", "item_name", "itemid", "clock", "ns", "value")


def series_by_application(spark: SparkSession, root: str,
                          name: str = STAT_ACTIVITY_APP) -> DataFrame:
    """Numeric samples of every item linked to an application of a given name."""
    items = application_items(read_table(spark, root, "item_catalog"),
                              read_table(spark, root, "hosts"),
                              read_table(spark, root, "applications"),
                              read_table(spark, root, "items_applications"), name)
    return samples_of(read_table(spark, root, "history"), items).select(
        "host", "item_name", "itemid", "clock", "ns", "value")


JOBS = ["series_by_name", "series_by_tag", "series_by_application"]
