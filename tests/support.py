"""Helpers for comparing a job's DataFrame with DuckDB SQL over the same files."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


TABLE_NAMES = [
    "hosts", "item_catalog", "item_tag", "applications", "items_applications", "history",
    "history_text", "activity_snapshots", "lock_snapshots", "statement_snapshots",
    "node_polls", "disk_raw",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    table = con.execute(sql).to_arrow_table()
    cols = []
    for field in table.schema:
        col = table.column(field.name)
        if pa.types.is_timestamp(field.type):
            col = col.cast(pa.timestamp("us", tz="UTC")).cast(pa.int64())
        elif pa.types.is_date(field.type):
            col = col.cast(pa.string())
        cols.append(col.to_pylist())
    return table.schema.names, list(zip(*cols)) if cols else []


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    sel = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            sel.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, DateType):
            sel.append(F.col(f.name).cast("string").alias(f.name))
        else:
            sel.append(F.col(f.name))
    rows = df.select(*sel).collect()
    return df.columns, [tuple(r) for r in rows]


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if hasattr(v, "__float__") and not isinstance(v, int):
        return float(f"{float(v):.9g}")
    return v


def normalise(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-8, abs_tol=1e-9)
    return x == y


def _pair_leftovers(left: list, right: list) -> tuple[list, list]:
    """Match rows that differ only by floating-point noise."""
    right = list(right)
    unmatched = []
    for row in left:
        for i, other in enumerate(right):
            if len(row) == len(other) and all(_close(x, y) for x, y in zip(row, other)):
                del right[i]
                break
        else:
            unmatched.append(row)
    return unmatched, right


def assert_same(df: DataFrame, root: str, sql: str, expect_rows: bool = True):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalise(s_rows), normalise(d_rows)
    if a != b:
        only_s, only_d = _pair_leftovers(list((a - b).elements()), list((b - a).elements()))
        if only_s or only_d:
            raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; spark only "
                                 f"{only_s[:5]}; duckdb only {only_d[:5]}")
    if expect_rows:
        assert s_rows, "no rows to compare"
    return len(s_rows)
