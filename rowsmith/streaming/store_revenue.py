"""Each store's revenue from payments and rentals that both arrive as streams, in any order.

Both feeds form one streaming query, so each micro-batch holds new rows of either. Payments seen
are kept in one table and the current version of each rental in another. A batch takes the
payments of its rentals away from the stores they counted for, and adds them, with the new
payments, where the newest versions lead: a payment that comes before its rental waits under no
store, and one whose rental moves to another copy moves along.

The new totals are published before the two tables are merged, as both merges change nothing when
they are repeated. A batch that runs again after a stop finds itself in the totals and only repeats
the merges, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsmith.operators.relational import distinct_by_key, latest_versions
from rowsmith.plans.rental_model import MONEY_OUT, MONEY_SUM
from rowsmith.session import new_work_path
from rowsmith.sources.sinks import insert_new_keys, is_keyed_table, read_keyed, upsert_latest
from rowsmith.sources.tables import Tables, stream_source
from rowsmith.streaming.payments import read_payment_stream
from rowsmith.streaming.rental_feed import read_rental_stream
from rowsmith.streaming.totals import add_changes, holds_batch, read_totals

PAYMENT = ["payment_id", "rental_id", "amount"]
RENTAL = ["rental_id", "inventory_id", "last_update"]
REVENUE_SCHEMA = "store_id int, payments bigint, revenue decimal(38,2)"


def both_feeds(payments: DataFrame, rentals: DataFrame) -> DataFrame:
    """One stream of the rows of both; ``payment_id`` is null for rentals."""
    return payments.select(*PAYMENT).unionByName(rentals.select(*RENTAL), allowMissingColumns=True)


def revenue_by_store(payments: DataFrame, rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payments and revenue per store, with a null store for payments that lead to none."""
    per_rental = payments.groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(F.col("amount").cast(MONEY_SUM)).alias("revenue"))
    return (per_rental.join(rentals.select("rental_id", "inventory_id"), "rental_id", "left")
            .join(inventory.select("inventory_id", "store_id"), "inventory_id", "left")
            .groupBy("store_id").agg(F.sum("payments").alias("payments"), F.sum("revenue").alias("revenue")))


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, inventory: DataFrame, work: str) -> None:
    """Bring the totals and both tables under ``work`` up to date with one micro-batch."""
    tables = {"payments": batch.where("payment_id is not null").select(*PAYMENT),
              "rentals": batch.where("payment_id is null").select(*RENTAL)}
    if not holds_batch(spark, f"{work}/revenue", batch_id):
        paid, moved = distinct_by_key(tables["payments"], "payment_id"), latest_versions(tables["rentals"], "rental_id", "last_update")
        held = {name: read_keyed(spark, f"{work}/{name}") if is_keyed_table(spark, f"{work}/{name}") else rows.limit(0)
                for name, rows in tables.items()}
        paid = paid.join(held["payments"].select("payment_id"), "payment_id", "left_anti")
        again = held["payments"].join(moved.select("rental_id"), "rental_id", "left_semi").select(*PAYMENT)
        touched = moved.select("rental_id").unionByName(paid.select("rental_id")).distinct()
        before = held["rentals"].join(touched, "rental_id", "left_semi").select(*RENTAL)
        after = latest_versions(before.unionByName(moved), "rental_id", "last_update")
        less = revenue_by_store(again, before, inventory).select(
            "store_id", (-F.col("payments")).alias("payments"), (-F.col("revenue")).alias("revenue"))
        more = revenue_by_store(again.unionByName(paid), after, inventory)
        add_changes(spark, less.unionByName(more), f"{work}/revenue", REVENUE_SCHEMA, batch_id)
    insert_new_keys(spark, tables["payments"], f"{work}/payments", "payment_id")
    upsert_latest(spark, tables["rentals"], f"{work}/rentals", "rental_id", "last_update")


def start_store_revenue_stream(spark: SparkSession, payments: DataFrame, rentals: DataFrame, inventory: DataFrame,
                               work: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``work``/revenue up to date; its checkpoint lies beside it."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            apply_batch(spark, batch, batch_id, inventory, work)
        finally:
            batch.unpersist()

    writer = both_feeds(payments, rentals).writeStream.foreachBatch(apply).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_store_revenue(spark: SparkSession, work: str) -> DataFrame:
    """Payments and revenue per store after the newest batch."""
    return (read_totals(spark, f"{work}/revenue", REVENUE_SCHEMA).where("payments > 0")
            .withColumn("revenue", F.col("revenue").cast(MONEY_OUT)))


def payment_stream_revenue_by_store(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Consume the payment and rental tables as streams into revenue per store."""
    work = work or new_work_path(spark, "payment_stream_revenue_by_store")
    (pay_folder, pay_glob), (rent_folder, rent_glob) = (stream_source(spark, data_dir, name) for name in ("payment", "rental"))
    start_store_revenue_stream(spark, read_payment_stream(spark, pay_folder, glob=pay_glob),
                               read_rental_stream(spark, rent_folder, glob=rent_glob),
                               Tables(spark, data_dir).inventory, work).awaitTermination()
    return read_store_revenue(spark, work)


REVENUE_BY_STORE_SQL = """
SELECT i.store_id, CAST(count(*) AS BIGINT) AS payments, CAST(sum(p.amount) AS DECIMAL(22,2)) AS revenue
FROM (SELECT DISTINCT ON (payment_id) * FROM payment) p
LEFT JOIN (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1) r
  ON r.rental_id = p.rental_id
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY i.store_id
"""
