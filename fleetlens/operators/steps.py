"""Per-series preprocessing steps applied in order to a sample DataFrame.

A step is a function DataFrame -> DataFrame over samples with columns
``series`` (one or more key columns), ``clock``, ``ns`` and ``value``.  The steps
mirror what a monitoring server does to a dependent item before storing it: read a
JSON path, turn a word into 0/1, take a per-second rate with a multiplier, and
drop unchanged values within a heartbeat.  ``preprocess`` chains them with
``DataFrame.transform``, so the whole chain is one Catalyst plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import bool_to_decimal
from fleetlens.operators.documents import parsed

Step = Callable[[DataFrame], DataFrame]


def json_path(path: str) -> Step:
    """Replace ``value`` by the scalar at ``path`` of the JSON document it holds;
    samples where the path is missing are dropped, JSON null gives NULL."""
    def step(df: DataFrame) -> DataFrame:
        v = F.try_variant_get(parsed("value"), f"$.{path}", "variant")
        return (df.withColumn("_v", v).filter(F.col("_v").isNotNull())
                .withColumn("value", F.try_variant_get("_v", "$", "string")).drop("_v"))
    return step


def boolean_to_decimal() -> Step:
    """Turn true/false words and numbers into '1'/'0'; anything else is dropped."""
    def step(df: DataFrame) -> DataFrame:
        return df.withColumn("value", bool_to_decimal("value")).filter(F.col("value").isNotNull())
    return step


def change_per_second(series: Sequence[str], multiplier: float = 1.0) -> Step:
    """Per-second rate against the previous sample; the first sample and any
    decrease give no sample."""
    from fleetlens.operators.sequence import day_chunk, with_previous

    def step(df: DataFrame) -> DataFrame:
        rows = df.withColumn("value", F.col("value").cast("double"))
        rows = with_previous(rows, list(series), ["clock", "ns", "value"], [], day_chunk("clock"))
        p = F.col("prev")
        dt = (F.col("clock") - p["clock"]).cast("double") + (F.col("ns") - p["ns"]) / F.lit(1e9)
        dv = F.col("value") - p["value"]
        return (rows.filter(p.isNotNull() & (dv >= 0) & (dt > 0))
                .withColumn("value", F.lit(multiplier) * dv / dt).drop("prev"))
    return step


def multiplied(factor: float) -> Step:
    """Multiply numbers; texts that hold none are dropped."""
    def step(df: DataFrame) -> DataFrame:
        return df.withColumn("value", F.col("value").try_cast("double") * factor).filter(F.col("value").isNotNull())
    return step


def discard_unchanged_within(series: Sequence[str], heartbeat: int) -> Step:
    """Keep a sample only if its value changed or ``heartbeat`` seconds passed
    since the last kept one."""
    from fleetlens.plans.nodes import heartbeat_keep

    def step(df: DataFrame) -> DataFrame:
        return heartbeat_keep(df.select(*series, "clock", "ns", "value"), heartbeat,
                              keys=tuple(series), order=("clock", "ns"))
    return step


def preprocess(samples: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply ``steps`` in order."""
    out = samples
    for s in steps:
        out = out.transform(s)
    return out
