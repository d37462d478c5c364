"""Turning per-series evaluations and sample clocks into time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.sequence import CHUNK, day_chunk, in_chunks, with_next, with_previous


def problem_intervals(evaluations: DataFrame, keys: Sequence[str], clock: str = "clock",
                      flag: str = "flag") -> DataFrame:
    """Problems from true/false evaluations, per series in clock order.

    Starting OK, a problem opens at a true evaluation while OK and closes at the
    next false one (``end`` = its clock); one still open has ``end`` NULL.  Only the
    rows where the flag changes are kept before pairing starts with ends.  These few are
    checkpointed, so the second ordering step does not evaluate everything again.
    """
    ev = evaluations.select(*keys, clock, flag, day_chunk(clock).alias(CHUNK))
    ev = with_previous(ev, keys, [clock], [flag], CHUNK, alias="_prev")
    changed = F.col(flag) != F.coalesce(F.col("_prev")[flag], F.lit(False))
    transitions = ev.filter(changed).select(*keys, clock, flag, CHUNK).checkpoint()
    paired = with_next(transitions, keys, [clock], [flag], CHUNK, alias="_next")
    return (paired.filter(F.col(flag))
            .select(*keys, F.col(clock).alias("start"),
                    F.col("_next")[clock].alias("end")))


def silences(clocks: DataFrame, keys: Sequence[str], seconds: int, now: Column,
             clock: str = "clock") -> DataFrame:
    """Intervals without a sample for ``seconds``: from the last sample plus
    ``seconds`` to the next sample, or open (``end`` NULL) when the silence lasts
    until ``now``."""
    distinct = in_chunks(clocks.select(*keys, clock), keys, day_chunk(clock)).distinct()
    paired = with_next(distinct, keys, [clock], [], CHUNK, alias="_next")
    gaps = (paired.filter(F.col("_next").isNotNull()
                          & (F.col("_next")[clock] - F.col(clock) > seconds))
            .select(*keys, (F.col(clock) + seconds).alias("start"),
                    F.col("_next")[clock].alias("end")))
    last = clocks.groupBy(*keys).agg(F.max(clock).alias("_last"))
    still_open = (last.filter(now - F.col("_last") >= seconds)
                  .select(*keys, (F.col("_last") + seconds).alias("start"),
                          F.lit(None).cast("bigint").alias("end")))
    return gaps.unionByName(still_open)
