"""Order-dependent operators over long series, split into time chunks.

A window partitioned only by a series key puts the whole series into one task,
which fails when one host or item holds a large share of all rows.  These helpers
partition by (series, chunk) instead, where the chunk is a time bucket, and carry
the last row of each chunk to the next one through a small per-chunk summary.
The result equals an unsplit window, row for row.  Rows whose key or time is NULL belong
to no series and are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_fl_chunk"


def in_chunks(df: DataFrame, keys: Sequence[str], chunk: Column) -> DataFrame:
    """Deal rows out by series and time chunk, kept in column ``CHUNK``.

    Later steps that get ``chunk=CHUNK`` find the rows where they need them."""
    return df.withColumn(CHUNK, chunk).repartition(*keys, CHUNK)


def _dealt(df: DataFrame, keys: Sequence[str], used: Sequence[str],
           chunk: Column | str) -> tuple[DataFrame, DataFrame, str]:
    """The rows by series and chunk, the rows to summarise chunks from, and the chunk's column.

    Rows without a key or chunk leave here, before the join that follows would filter only
    one of its sides.  So rows with no further columns serve both uses from one shuffle.  Of wider rows, only a
    summary made before the shuffle moves a second time."""
    name = chunk if isinstance(chunk, str) else CHUNK
    if not isinstance(chunk, str):
        df = df.withColumn(CHUNK, chunk)
    for column in (*keys, name):
        df = df.filter(F.col(column).isNotNull())
    dealt = df.repartition(*keys, name)
    narrow = set(df.columns) <= {*keys, *used, name}
    return dealt, dealt if narrow else df, name


def with_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   fields: Sequence[str], chunk: Column | str, alias: str,
                   direction: str = "previous") -> DataFrame:
    """Add struct column ``alias`` holding ``order`` and ``fields`` of the row just
    before (``direction='previous'``) or after (``'next'``) each row of its series.

    ``order`` must order a series totally; the first (or last) row gets NULL.
    ``chunk`` is an expression, or the name of a column that stays in the result.
    """
    rec_cols = list(dict.fromkeys([*order, *fields]))
    rec = F.struct(*[F.col(c) for c in rec_cols])
    df, summed, name = _dealt(df, keys, rec_cols, chunk)
    w = Window.partitionBy(*keys, name).orderBy(*[F.col(c) for c in order])
    wc = Window.partitionBy(*keys).orderBy(name)
    if direction == "previous":
        inner = F.lag(rec).over(w)
        edge = F.max(rec)
        carried = F.lag("_fl_edge").over(wc)
    else:
        inner = F.lead(rec).over(w)
        edge = F.min(rec)
        carried = F.lead("_fl_edge").over(wc)
    rows = df.withColumn("_fl_inner", inner)
    edges = (summed.groupBy(*keys, name).agg(edge.alias("_fl_edge"))
             .withColumn("_fl_carry", carried).drop("_fl_edge"))
    out = (rows.join(edges, [*keys, name])
           .withColumn(alias, F.coalesce("_fl_inner", "_fl_carry"))
           .drop("_fl_inner", "_fl_carry"))
    return out if isinstance(chunk, str) else out.drop(CHUNK)


def with_previous(df, keys, order, fields, chunk, alias="prev"):
    return with_neighbour(df, keys, order, fields, chunk, alias, "previous")


def with_next(df, keys, order, fields, chunk, alias="next"):
    return with_neighbour(df, keys, order, fields, chunk, alias, "next")


def with_last_non_null(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       fields: Sequence[str], chunk: Column | str,
                       prefix: str = "prev_") -> DataFrame:
    """For every field ``f`` add ``prefix + f``: a struct of ``order`` and ``value``
    from the latest earlier row of the series where ``f`` is not NULL."""
    df, summed, name = _dealt(df, keys, [*order, *fields], chunk)
    w = (Window.partitionBy(*keys, name).orderBy(*[F.col(c) for c in order])
         .rowsBetween(Window.unboundedPreceding, -1))
    wc = (Window.partitionBy(*keys).orderBy(name)
          .rowsBetween(Window.unboundedPreceding, -1))

    def rec(f):
        return F.when(F.col(f).isNotNull(),
                      F.struct(*[F.col(c) for c in order], F.col(f).alias("value")))

    rows = df.select("*", *[F.last(rec(f), ignorenulls=True).over(w).alias(f"_fl_in_{f}")
                            for f in fields])
    edges = summed.groupBy(*keys, name).agg(*[F.max(rec(f)).alias(f"_fl_edge_{f}")
                                              for f in fields])
    edges = edges.select(*keys, name, *[
        F.last(f"_fl_edge_{f}", ignorenulls=True).over(wc).alias(f"_fl_carry_{f}")
        for f in fields])
    out = rows.join(edges, [*keys, name])
    for f in fields:
        out = out.withColumn(prefix + f, F.coalesce(f"_fl_in_{f}", f"_fl_carry_{f}"))
    return out.drop(*([] if isinstance(chunk, str) else [CHUNK]), *[f"_fl_in_{f}" for f in fields],
                    *[f"_fl_carry_{f}" for f in fields])


def with_halo(df: DataFrame, ts: str, chunk_seconds: int, halo_seconds: int) -> DataFrame:
    """Assign rows to time chunks for trailing windows of up to ``halo_seconds``.

    Each row goes to its own chunk (``_fl_context`` false) and, when it lies within
    ``halo_seconds`` of the next chunk's start, also to that chunk as context.
    Windows computed per (series, chunk) then see their full look-back; callers
    drop the context rows afterwards.
    """
    if halo_seconds > chunk_seconds:
        raise ValueError("halo must not exceed the chunk length")
    c = F.floor(F.col(ts) / F.lit(chunk_seconds))
    slots = F.array(
        F.struct(c.alias("chunk"), F.lit(False).alias("context")),
        F.when(F.col(ts) >= (c + 1) * chunk_seconds - halo_seconds,
               F.struct((c + 1).alias("chunk"), F.lit(True).alias("context"))))
    return (df.withColumn("_fl_slot", F.explode(slots))
            .filter(F.col("_fl_slot").isNotNull())
            .withColumn(CHUNK, F.col("_fl_slot.chunk"))
            .withColumn("_fl_context", F.col("_fl_slot.context"))
            .drop("_fl_slot"))


def day_chunk(clock: str = "clock") -> Column:
    """Default time chunk: the UTC day of an epoch-seconds column."""
    return F.floor(F.col(clock) / F.lit(86400))


def ts_day_chunk(ts: str) -> Column:
    """Default time chunk for a timestamp column."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000))
