"""Running totals that a stream keeps up to date: every batch adds its signed changes once.

The totals are a keyed table whose rows name the batch that wrote them. A batch that runs again
after a stop is found there and not added twice, as long as the caller publishes the totals
before it merges the tables from which it worked out the changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources.sinks import is_keyed_table, read_keyed, upsert_latest


def holds_batch(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether the totals at ``path`` already hold batch ``batch_id``."""
    return is_keyed_table(spark, path) and not read_keyed(spark, path).where(F.col("batch") >= batch_id).isEmpty()


def read_totals(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The totals after the newest batch; a table without rows before the first one."""
    empty = spark.createDataFrame([], schema)
    return read_keyed(spark, path).select(*empty.columns) if is_keyed_table(spark, path) else empty


def add_changes(spark: SparkSession, changes: DataFrame, path: str, schema: str, batch_id: int) -> None:
    """Add ``changes`` to the totals at ``path``.

    The first column of ``schema`` is the key, the others are summed. There may be several rows
    per key; null is a key like any other. Keys whose sums come down to zero stay in the table.
    """
    held = read_totals(spark, path, schema)
    key, *sums = held.columns
    types = dict(held.dtypes)
    totals = held.unionByName(changes).groupBy(key).agg(*[F.sum(c).cast(types[c]).alias(c) for c in sums])
    upsert_latest(spark, totals.withColumn("batch", F.lit(batch_id).cast("bigint")), path, key, "batch")
