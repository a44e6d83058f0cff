"""Relational operators: latest versions, de-duplication, ranking and top-k.

Each takes and returns a DataFrame and never collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Rows that a task can group, sort and join in a few hundred MB.
ROWS_PER_TASK = 100_000


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def partitions_for(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many partitions hold the rows of ``df`` at about ``rows_per_task`` each.

    For steps whose tasks keep their rows in memory: with the session's fixed number of shuffle
    partitions, they would need more of it the larger the tables are. The rows are counted,
    which for a stored table reads no more than the files' footers.
    """
    return max(1, -(-df.count() // rows_per_task))


def latest_versions(df: DataFrame, key: str | Sequence[str], version: str,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Rows tied on (key, version) must be copies of each other. Written as a
    grouped ``max_by`` per column, which plans as a hash aggregate with a
    map-side partial step, so a key's versions are merged before the shuffle
    and no sort is needed. A NULL value in the winning version stays NULL.
    """
    keys = _cols(key)
    wanted = [c for c in (columns or df.columns) if c not in keys and c != version]
    aggs = [F.max_by(c, version).alias(c) for c in wanted]
    aggs.append(F.max(version).alias(version))
    out = df.groupBy(*keys).agg(*aggs)
    order = [c for c in df.columns if c in set(keys) | set(wanted) | {version}]
    return out.select(*order)


def distinct_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key where rows sharing the key are copies (re-deliveries).

    The copies are identical, so ``max`` returns the same row as any pick;
    unlike ``first`` it is deterministic, so a retried task reproduces its
    output and Spark can share the plan between branches of one query.
    """
    keys = _cols(key)
    others = [c for c in df.columns if c not in keys]
    out = df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in others])
    return out.select(*df.columns)


def keep_first(df: DataFrame, record: Sequence[str] | Column, order_col: str,
               copies_col: str = "copies") -> DataFrame:
    """Collapse repeated records, keeping the smallest ``order_col`` of each.

    ``record`` is the list of columns (or one column) that define a record;
    NULL equals NULL. Returns ``order_col`` and the number of copies. A record
    repeated many times is merged by the partial aggregate before the shuffle,
    so a hot record does not land whole in one task.
    """
    group = [record] if isinstance(record, Column) else [F.col(c) for c in record]
    return (df.groupBy(*group)
              .agg(F.min(order_col).alias(order_col), F.count(F.lit(1)).alias(copies_col))
              .select(order_col, copies_col))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """At most ``k`` rows in ``order``; ties must be broken inside ``order``.

    Plans as ``TakeOrderedAndProject``: each task keeps its own k best rows and
    only those reach the final merge.
    """
    return df.orderBy(*order).limit(k)


def top_dense_ranks(df: DataFrame, measure: str, ranks: int,
                    partition_by: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``measure`` is among the ``ranks`` largest distinct values.

    Ties are all kept, so more than ``ranks`` rows are usual; a NULL measure
    is not a value and never ranks. Written as a
    dense-rank window filtered by rank, which Spark plans with a partial
    ``WindowGroupLimit`` before the shuffle: each task keeps only its rows in
    the top ranks, so the final window sees little more than the result.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.col(measure).desc())
    return (df.where(F.col(measure).isNotNull())
              .withColumn("_r", F.dense_rank().over(w))
              .where(F.col("_r") <= ranks).drop("_r"))


def leaders_per_group(df: DataFrame, group: str | Sequence[str], measure: str,
                      nulls_first: bool = True) -> DataFrame:
    """Rows ranked first by ``measure`` descending within each group, ties kept.

    With ``nulls_first`` a NULL measure ranks above every number (the
    PostgreSQL ordering of ``DESC``). A rank window filtered to rank 1 is
    planned with a partial ``WindowGroupLimit``: each task forwards only its
    own leaders per group, so a large group is cut down before the shuffle.
    """
    keys = _cols(group)
    m = F.col(measure)
    order = m.desc_nulls_first() if nulls_first else m.desc_nulls_last()
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1).drop("_r")


def rows_at_max(df: DataFrame, measure: str) -> DataFrame:
    """Every row whose ``measure`` equals the column maximum (NULLs never match).

    The maximum is a one-row aggregate (partial per task), broadcast into a
    semi join, so the rows are read twice but never shuffled.
    """
    best = df.agg(F.max(measure).alias(measure)).where(F.col(measure).isNotNull())
    return df.join(F.broadcast(best), measure, "left_semi").select(*df.columns)


def aligned_ratio(num: DataFrame, den: DataFrame, keys: Sequence[str], num_col: str,
                  den_col: str, out: str = "ratio") -> DataFrame:
    """Divide two keyed series aligned on ``keys``: a key on one side only (or a
    zero denominator) gives NULL. One full outer join on the keys."""
    both = num.select(*keys, num_col).join(den.select(*keys, den_col), list(keys), "full")
    return both.select(*keys, num_col, den_col,
                       F.try_divide(F.col(num_col).cast("double"),
                                    F.col(den_col).cast("double")).alias(out))
