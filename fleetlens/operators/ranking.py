"""Ranking and top-k within a scope."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, scope: Sequence[str], order: Sequence[Column],
                name: str = "rank", k: int | None = None) -> DataFrame:
    """Number rows of each scope from 1 in ``order``; keep ranks up to ``k``.

    ``order`` must end with a unique key so ranks are deterministic.  With ``k``
    set, Spark plans a per-partition group limit before the shuffle, so a large
    scope sends at most ``k`` rows per task across the network.
    """
    w = Window.partitionBy(*scope).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w))
    if k is not None:
        out = out.filter(F.col(name) <= k)
    return out
