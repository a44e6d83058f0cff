"""Operators over ordered series: previous value, runs, first maximum.

A series is the set of rows sharing ``keys``, ordered by the ``order`` columns ascending
with NULLs first. One series may hold a large share of all rows, so nothing here uses a
window partitioned by the series alone, which would put that series in a single task.
Instead rows are range-partitioned on (keys, order): each range partition ("chunk") holds a
contiguous stretch of the global order, and a hot series is spread over many chunks. Windows
run per (series, chunk). Only the first series of each chunk can continue from the previous
chunk, so the cross-chunk corrections form a table of at most one row per chunk, which is
small by construction and broadcast back.

Rows that tie on (keys, order) are interchangeable for these operators
(their values are equal by the series' definition of order), so any order
among them gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.session import ensure_checkpoint_dir


def _chunked(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             chunks: int | None, tie: str | None) -> DataFrame:
    """Range-partition on (keys, order[, tie]) and number each range.

    ``tie`` is an optional column that makes the order total so that even
    many rows equal in (keys, order) can be split over chunks; it must be
    reproducible (e.g. a row's position in its source file), so that a
    retried task places every row in the same chunk.

    The split points come from a random sample, so the chunked rows are written
    once to the checkpoint folder: all that is derived from them sees the same chunks.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = df.withColumn("_tie", F.col(tie) if tie else F.lit(0).cast("bigint"))
    sort = [F.col(c).asc_nulls_first() for c in [*keys, *order, "_tie"]]
    return base.repartitionByRange(n, *sort).withColumn("_chunk", F.spark_partition_id()).checkpoint()


def _local_window(keys: Sequence[str], order: Sequence[str]) -> Window:
    return Window.partitionBy(*keys, "_chunk").orderBy(
        *[F.col(c).asc_nulls_first() for c in [*order, "_tie"]])


def _same(a: Column, b: Column) -> Column:
    return F.coalesce(a.eqNullSafe(b), F.lit(False))


def _key_struct(prefix: str, keys: Sequence[str]) -> Column:
    return F.struct(*[F.col(k).alias(k) for k in keys]).alias(prefix)


def _sort_struct(keys: Sequence[str], order_cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(k) for k in keys], *[F.col(c) for c in order_cols], F.col("_tie"))


def _boundaries(rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                value: str, with_runs: bool, floating: bool = False) -> DataFrame:
    """One row per non-empty chunk: its first and last row (series and value),
    the previous chunk's last row, and for runs the run offsets."""
    sk = _sort_struct(keys, order_cols)
    first = F.struct(_key_struct("k", keys), F.col(value).alias("v"))
    last_fields = [_key_struct("k", keys), F.col(value).alias("v")]
    if with_runs:
        last_fields.append(F.col("_lidx").alias("i"))
    per_chunk = rows.groupBy("_chunk").agg(
        F.min_by(first, sk).alias("_f"), F.max_by(F.struct(*last_fields), sk).alias("_l"))
    # at most one row per chunk, so these windows see a small table
    wc = Window.orderBy("_chunk")
    t = (per_chunk
         .withColumn("_pk", F.lag("_l.k").over(wc))
         .withColumn("_pv", F.lag("_l.v").over(wc)))
    cont_series = _same(F.col("_f.k"), F.col("_pk"))
    t = t.withColumn("_cs", cont_series)
    t = t.withColumn("_prev", F.when(F.col("_cs"), F.col("_pv")))
    if with_runs:
        cont_run = (F.col("_cs") & F.col("_f.v").isNotNull() & F.col("_pv").isNotNull()
                    & (F.col("_f.v") == F.col("_pv")))
        if floating:
            cont_run = cont_run & ~F.isnan("_f.v") & ~F.isnan("_pv")
        t = t.withColumn("_cr", cont_run)
        single = _same(F.col("_f.k"), F.col("_l.k"))
        contrib = (F.col("_l.i") + 1) - F.when(single & F.col("_cr"), 1).otherwise(0)
        ws = Window.partitionBy("_l.k").orderBy("_chunk").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        t = t.withColumn("_cum", F.sum(contrib).over(ws))
        t = t.withColumn("_off", F.when(F.col("_cs"), F.lag("_cum").over(wc)))
    keep = t.where(F.col("_cs"))
    cols = [F.col("_chunk")] + [F.col(f"_f.k.{k}").alias(k) for k in keys] + [
        F.col("_prev").alias("_bprev")]
    if with_runs:
        cols += [F.col("_off").alias("_boff"), F.col("_cr").alias("_bcr")]
    return keep.select(*cols)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  value: str, prev_col: str = "prev", chunks: int | None = None,
                  tie: str | None = None) -> DataFrame:
    """Adds ``prev_col``: the ``value`` of the row just before, in series order
    (NULL for a series' first row)."""
    rows = _chunked(df, keys, order, chunks, tie)
    w = _local_window(keys, order)
    rows = (rows.withColumn("_lprev", F.lag(value).over(w))
                .withColumn("_lfirst", F.lag(F.lit(1)).over(w).isNull()))
    fix = _boundaries(rows, keys, order, value, with_runs=False)
    joined = rows.join(F.broadcast(fix), [*keys, "_chunk"], "left")
    prev = F.when(F.col("_lfirst"), F.col("_bprev")).otherwise(F.col("_lprev"))
    out = [c for c in df.columns if c != tie]
    return joined.withColumn(prev_col, prev).select(*out, prev_col)


def with_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              value: str, run_col: str = "run_no", chunks: int | None = None,
              tie: str | None = None) -> DataFrame:
    """Adds ``run_col``: the 0-based index, within its series, of the run the row
    belongs to. A run is a maximal stretch of consecutive equal non-NULL values;
    every NULL (and NaN) is a run of its own."""
    rows = _chunked(df, keys, order, chunks, tie)
    w = _local_window(keys, order)
    v = F.col(value)
    prev = F.lag(v).over(w)
    first = F.lag(F.lit(1)).over(w).isNull()
    breaks = first | v.isNull() | prev.isNull() | (v != prev)
    floating = dict(df.dtypes)[value] in ("double", "float")
    if floating:
        breaks = breaks | F.isnan(v) | F.isnan(prev)
    rows = rows.withColumn("_start", breaks.cast("int"))
    rows = rows.withColumn("_lidx", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - 1)
    fix = _boundaries(rows, keys, order, value, with_runs=True, floating=floating)
    joined = rows.join(F.broadcast(fix), [*keys, "_chunk"], "left")
    run = (F.coalesce(F.col("_boff"), F.lit(0)) + F.col("_lidx")
           - F.when(F.col("_bcr"), 1).otherwise(0))
    out = [c for c in df.columns if c != tie]
    return joined.withColumn(run_col, run.cast("bigint")).select(*out, run_col)


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[str], position_col: str = "position",
                  chunks: int | None = None) -> DataFrame:
    """Adds ``position_col``: the row's 0-based place in its series. ``order`` must have no ties."""
    # a null is a run of its own, so the runs of a column of nulls number the rows
    alone = df.withColumn("_none", F.lit(None).cast("int"))
    return with_runs(alone, keys, order, "_none", position_col, chunks).drop("_none")


def with_running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                       total_col: str = "total", chunks: int | None = None) -> DataFrame:
    """Adds ``total_col``: the sum of ``value`` over the series up to and including the row.
    ``order`` must have no ties."""
    rows = _chunked(df, keys, order, chunks, None)
    own = F.sum(value).over(_local_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    # only a chunk's first series can have rows in earlier chunks, so this has a row per chunk at most
    carried = (rows.groupBy(*keys, "_chunk").agg(F.sum(value).alias("_sum"))
               .withColumn("_carried", F.sum("_sum").over(earlier)).where(F.col("_carried").isNotNull()).drop("_sum"))
    return (rows.withColumn("_own", own).join(F.broadcast(carried), [*keys, "_chunk"], "left")
            .select(*df.columns, (F.col("_own") + F.coalesce("_carried", F.lit(0))).alias(total_col)))


def zero_first_max(df: DataFrame, keys: Sequence[str], pos: str, value: str) -> DataFrame:
    """Sets to 0 only the first row (smallest ``pos``) holding its series'
    maximum of ``value``; every other row, later equal maxima included, keeps
    its value. The maximum and its first position come from one partial
    aggregate; rows are matched on (keys, pos, value), a near-unique key, so a
    hot series does not gather in one task. Among exact duplicate rows at that
    position only one is changed."""
    neg_pos = -F.col(pos).cast("decimal(20,0)")
    best = (df.where(F.col(value).isNotNull())
              .groupBy(*keys)
              .agg(F.max(F.struct(F.col(value).alias("v"), neg_pos.alias("np"))).alias("_m"))
              .select(*keys, (-F.col("_m.np")).cast(df.schema[pos].dataType).alias(pos),
                      F.col("_m.v").alias(value), F.lit(True).alias("_hit")))
    match = [*keys, pos, value]
    joined = df.join(best, match, "left")
    w = Window.partitionBy(*match).orderBy(*[F.col(c) for c in match])
    rn = F.row_number().over(w)
    newv = F.when(F.col("_hit") & (rn == 1), F.lit(0).cast(df.schema[value].dataType)) \
        .otherwise(F.col(value))
    return joined.select(*[newv.alias(c) if c == value else F.col(c) for c in df.columns])
