"""Comparisons of two collections: multiset equality and numeric closeness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default tolerances of the closeness test: |a - b| <= ATOL + RTOL * |b|.
RTOL = 1e-5
ATOL = 1e-8


def multiset_compare(a: DataFrame, b: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Per group, the multiset sizes of ``value`` on each side and whether the
    two multisets are equal.

    Each side is counted per (group, value) with a partial aggregate, the
    counts are combined with one full outer join on (group, value), and equal
    means every value has the same count on both sides. A hot group is
    spread over its values, never gathered into one task.
    """
    keys = list(group)
    ca = a.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_a"))
    cb = b.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_b"))
    both = ca.join(cb, [*keys, value], "full")
    an = F.coalesce(F.col("_a"), F.lit(0))
    bn = F.coalesce(F.col("_b"), F.lit(0))
    return both.groupBy(*keys).agg(
        F.sum(an).cast("bigint").alias("a_size"),
        F.sum(bn).cast("bigint").alias("b_size"),
        (F.count_if(an != bn) == 0).alias("equal"))


def all_close_report(a: DataFrame, b: DataFrame, keys: Sequence[str], a_col: str, b_col: str,
                     rtol: float = RTOL, atol: float = ATOL) -> DataFrame:
    """One row: keys compared, keys far apart, keys on one side only, verdict.

    The test is asymmetric: the scale uses ``b``. A NULL on either side of a
    matched key counts as far.
    """
    k = list(keys)
    left = a.select(*k, F.col(a_col).cast("double").alias("_a"), F.lit(True).alias("_ia"))
    right = b.select(*k, F.col(b_col).cast("double").alias("_b"), F.lit(True).alias("_ib"))
    both = left.join(right, k, "full")
    matched = F.col("_ia").isNotNull() & F.col("_ib").isNotNull()
    close = F.abs(F.col("_a") - F.col("_b")) <= F.lit(atol) + F.lit(rtol) * F.abs(F.col("_b"))
    out = both.agg(
        F.count_if(matched).alias("compared"),
        F.count_if(matched & ~F.coalesce(close, F.lit(False))).alias("far"),
        F.count_if(~matched).alias("unmatched"))
    return out.withColumn("all_close", (F.col("far") == 0) & (F.col("unmatched") == 0))
