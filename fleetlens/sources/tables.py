"""Batch readers with declared schemas.

A telemetry folder holds one Parquet dataset per table, ``<root>/<name>.parquet``
(a file or a folder of files).  Every reader applies the schema from
``fleetlens.schemas`` so column types never depend on the files.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import COPY_KEYS, TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema (``fmt`` may be parquet or json)."""
    reader = spark.read.schema(TABLES[name])
    if fmt == "parquet":
        return reader.parquet(table_path(root, name))
    return reader.format(fmt).load(f"{root.rstrip('/')}/{name}.{fmt}")


def distinct_readings(df: DataFrame, name: str) -> DataFrame:
    """Drop repeated copies of one reading, keyed as the table declares."""
    keys = COPY_KEYS.get(name)
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()


class Tables:
    """Lazy access to the tables of one telemetry folder.

    ``tables.sessions`` and friends are de-duplicated readings; the raw tables are
    available by name through ``tables.raw(name)``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def sessions(self) -> DataFrame:
        return distinct_readings(self.raw("activity_snapshots"), "activity_snapshots")

    @cached_property
    def locks(self) -> DataFrame:
        return self.raw("lock_snapshots").dropDuplicates()

    @cached_property
    def statements(self) -> DataFrame:
        return distinct_readings(self.raw("statement_snapshots"), "statement_snapshots")

    @cached_property
    def polls(self) -> DataFrame:
        return distinct_readings(self.raw("node_polls"), "node_polls")

    @cached_property
    def disk_raw(self) -> DataFrame:
        return distinct_readings(self.raw("disk_raw"), "disk_raw")

    @cached_property
    def hosts(self) -> DataFrame:
        return self.raw("hosts")

    @cached_property
    def items(self) -> DataFrame:
        return self.raw("item_catalog")

    @cached_property
    def history(self) -> DataFrame:
        return self.raw("history")

    @cached_property
    def history_text(self) -> DataFrame:
        return self.raw("history_text")
