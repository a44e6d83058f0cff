"""Daily payment revenue from the payment feed read as a stream.

Re-delivered payments may arrive any time later, so there is no watermark:
``dropDuplicates("payment_id")`` keeps every seen id in the streaming state
store, checkpointed with the query. It is RocksDB, which keeps the ids on the
executors' disks instead of their heaps. The per-day aggregate runs in update mode and each micro-batch's
changed days are upserted into the daily table, the newest batch winning,
which makes a re-run batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsmith.session import new_work_path
from rowsmith.sources import schemas
from rowsmith.sources.sinks import is_keyed_table, read_keyed, upsert_latest
from rowsmith.sources.tables import stream_source

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DAILY_SCHEMA = "payment_day date, payment_count bigint, revenue decimal(22,2)"


def read_payment_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.PAYMENT)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def daily_revenue(payments: DataFrame) -> DataFrame:
    """Distinct payments and exact revenue per calendar day (streaming or batch)."""
    return (payments.dropDuplicates(["payment_id"])
                    .groupBy(F.to_date("payment_date").alias("payment_day"))
                    .agg(F.count(F.lit(1)).alias("payment_count"),
                         F.sum(F.col("amount").cast("decimal(38,2)")).alias("revenue")))


def start_daily_revenue_stream(spark: SparkSession, feed: DataFrame, table_path: str,
                               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the daily table up to date.

    A query takes its state store from the session as it starts, and a restarted one from its
    checkpoint; the session's own setting is put back.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        versioned = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        upsert_latest(spark, versioned, table_path, "payment_day", "_batch")

    writer = (daily_revenue(feed).writeStream.outputMode("update")
              .foreachBatch(apply).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def read_daily_revenue(spark: SparkSession, table_path: str) -> DataFrame:
    return read_keyed(spark, table_path).select(
        "payment_day", "payment_count", F.col("revenue").cast("decimal(22,2)").alias("revenue"))


def payment_stream_daily_revenue(spark: SparkSession, data_dir: str,
                                 work: str | None = None) -> DataFrame:
    """Consume the payment table as a stream into running daily totals."""
    base = work or new_work_path(spark, "payment_stream_daily_revenue")
    folder, glob = stream_source(spark, data_dir, "payment")
    feed = read_payment_stream(spark, folder, glob=glob)
    q = start_daily_revenue_stream(spark, feed, f"{base}/daily", f"{base}/checkpoint")
    q.awaitTermination()
    if not is_keyed_table(spark, f"{base}/daily"):
        return spark.createDataFrame([], DAILY_SCHEMA)
    return read_daily_revenue(spark, f"{base}/daily")


DAILY_REVENUE_SQL = """
WITH pay AS (SELECT DISTINCT ON (payment_id) * FROM payment)
SELECT CAST(payment_date AS DATE) AS payment_day, CAST(count(*) AS BIGINT) AS payment_count,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM pay GROUP BY 1
"""
