"""Declared schemas of every input table.  Readers never infer a schema."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


_TYPES = {"BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(),
          "DOUBLE": DoubleType(), "BOOLEAN": BooleanType(), "TIMESTAMP": TimestampType()}


def _struct(spec: str) -> StructType:
    """Build a flat StructType from ``"name TYPE, name TYPE, ..."``."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name]))
    return StructType(fields)


HOSTS = _struct("hostid BIGINT, host STRING, name STRING, status INT")
ITEM_CATALOG = _struct(
    "itemid BIGINT, hostid BIGINT, name STRING, key_ STRING, value_type INT, "
    "delay STRING, history STRING, status INT")
ITEM_TAG = _struct("itemtagid BIGINT, itemid BIGINT, tag STRING, value STRING")
APPLICATIONS = _struct("applicationid BIGINT, hostid BIGINT, name STRING")
ITEMS_APPLICATIONS = _struct("itemappid BIGINT, applicationid BIGINT, itemid BIGINT")
HISTORY = _struct("itemid BIGINT, clock BIGINT, value DOUBLE, ns INT")
HISTORY_TEXT = _struct("itemid BIGINT, clock BIGINT, value STRING, ns INT")

ACTIVITY_SNAPSHOTS = _struct(
    "host STRING, snapshot_ts TIMESTAMP, datid INT, datname STRING, pid INT, "
    "leader_pid INT, usesysid STRING, usename STRING, application_name STRING, "
    "client_addr STRING, client_hostname STRING, client_port INT, "
    "backend_start TIMESTAMP, xact_start TIMESTAMP, query_start TIMESTAMP, "
    "state_change TIMESTAMP, wait_event_type STRING, wait_event STRING, state STRING, "
    "backend_xid STRING, backend_xmin STRING, query STRING, backend_type STRING")

LOCK_SNAPSHOTS = _struct(
    "host STRING, snapshot_ts TIMESTAMP, locktype STRING, database BIGINT, "
    "relation BIGINT, page INT, tuple INT, virtualxid STRING, transactionid STRING, "
    "classid BIGINT, objid BIGINT, objsubid INT, virtualtransaction STRING, pid INT, "
    "mode STRING, granted BOOLEAN, fastpath BOOLEAN")

STATEMENT_SNAPSHOTS = _struct(
    "host STRING, snapshot_ts TIMESTAMP, userid BIGINT, dbid BIGINT, queryid BIGINT, "
    "query STRING, calls BIGINT, total_exec_time DOUBLE, min_exec_time DOUBLE, "
    "max_exec_time DOUBLE, mean_exec_time DOUBLE, rows BIGINT")

MEMBER = StructType([
    StructField("host", StringType()),
    StructField("port", IntegerType()),
    StructField("reachable", BooleanType()),
])
NODE_POLLS = StructType([
    StructField("host", StringType()),
    StructField("clock", LongType()),
    StructField("state", StringType()),
    StructField("role", StringType()),
    StructField("cluster_unlocked", BooleanType()),
    StructField("in_recovery", BooleanType()),
    StructField("patroni", StructType([
        StructField("scope", StringType()),
        StructField("version", StringType()),
    ])),
    StructField("members", ArrayType(MEMBER)),
    StructField("config", StringType()),
    StructField("error", StringType()),
])

DISK_RAW = _struct("host STRING, device STRING, clock BIGINT, line STRING")

TABLES = {
    "hosts": HOSTS,
    "item_catalog": ITEM_CATALOG,
    "item_tag": ITEM_TAG,
    "applications": APPLICATIONS,
    "items_applications": ITEMS_APPLICATIONS,
    "history": HISTORY,
    "history_text": HISTORY_TEXT,
    "activity_snapshots": ACTIVITY_SNAPSHOTS,
    "lock_snapshots": LOCK_SNAPSHOTS,
    "statement_snapshots": STATEMENT_SNAPSHOTS,
    "node_polls": NODE_POLLS,
    "disk_raw": DISK_RAW,
}

# Rows that agree on these columns are copies of one reading.
COPY_KEYS = {
    "activity_snapshots": ["host", "snapshot_ts", "pid"],
    "statement_snapshots": ["host", "snapshot_ts", "userid", "dbid", "queryid"],
    "node_polls": ["host", "clock"],
    "disk_raw": ["host", "device", "clock"],
}

__all__ = ["TABLES", "COPY_KEYS", "DoubleType", "LongType", "TimestampType"]
