"""Seeded random integers generated on the cluster.

``rand(seed)`` depends on how rows are partitioned; here each value is a hash
of (row id, seed), so the same seed gives the same numbers however many
partitions or executors produce them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def uniform_integers(spark: SparkSession, n: int, lo: int, hi: int, seed: int,
                     partitions: int | None = None) -> DataFrame:
    """``n`` rows ``(pos, value)`` with value uniform in ``[lo, hi)``."""
    if hi <= lo:
        raise ValueError("hi must be greater than lo")
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    value = F.lit(lo) + F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(hi - lo))
    return ids.select(F.col("id").alias("pos"), value.cast("bigint").alias("value"))
