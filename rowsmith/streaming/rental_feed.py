"""The rental feed as a stream: current-state table and open rentals per store.

Each micro-batch is merged into the current-state table with
``upsert_latest`` (latest version per rental wins). Spark's ``foreachBatch``
may re-run a batch after a restart; the merge is idempotent, so the table
ends up as if every batch were applied once.

Open rentals per store are kept incrementally: for the rentals a batch
touches, their state before and after the batch is compared and the change
per store is added to a small table of totals *before* the state is merged. A
re-run batch finds itself in the totals and skips them, so no change is
counted twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsmith.operators.relational import latest_versions
from rowsmith.plans.rental_state import RENTAL_COLUMNS, merge_rental_feed
from rowsmith.session import new_work_path
from rowsmith.sources import schemas
from rowsmith.sources.tables import Tables, stream_source
from rowsmith.sources.sinks import is_keyed_table, read_keyed
from rowsmith.streaming.totals import add_changes, holds_batch, read_totals

STORE_COUNTS_SCHEMA = "store_id int, open_rentals bigint, rentals bigint"


def read_rental_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The rental feed files under ``source_dir`` as a stream (declared schema)."""
    reader = spark.readStream.schema(schemas.RENTAL)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _store_contrib(rows: DataFrame, inventory: DataFrame) -> DataFrame:
    inv = inventory.select("inventory_id", "store_id")
    return (rows.join(inv, "inventory_id")
                .groupBy("store_id")
                .agg(F.count_if(F.col("return_date").isNull()).alias("open_rentals"),
                     F.count(F.lit(1)).alias("rentals")))


def latest_store_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Open and all rentals per store after the newest batch."""
    return read_totals(spark, counts_path, STORE_COUNTS_SCHEMA).where("rentals > 0")


def _update_store_counts(spark: SparkSession, latest: DataFrame, state_path: str,
                         counts_path: str, inventory: DataFrame, batch_id: int) -> None:
    if holds_batch(spark, counts_path, batch_id):
        return
    cols = RENTAL_COLUMNS
    if is_keyed_table(spark, state_path):
        old = read_keyed(spark, state_path).select(*cols).join(latest.select("rental_id"), "rental_id", "left_semi")
    else:
        old = spark.createDataFrame([], latest.select(*cols).schema)
    new = latest_versions(old.unionByName(latest.select(*cols)), "rental_id", "last_update")
    before = _store_contrib(old, inventory).select(
        "store_id", (-F.col("open_rentals")).alias("open_rentals"), (-F.col("rentals")).alias("rentals"))
    changes = before.unionByName(_store_contrib(new, inventory))
    add_changes(spark, changes, counts_path, STORE_COUNTS_SCHEMA, batch_id)


def start_rental_feed_stream(spark: SparkSession, feed: DataFrame, state_path: str,
                             checkpoint: str, inventory: DataFrame | None = None,
                             counts_path: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream that maintains the current-state table (and, given
    ``inventory`` and ``counts_path``, open rentals per store)."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        # the batch's latest versions feed both steps: compute them once
        latest = latest_versions(batch.select(*RENTAL_COLUMNS), "rental_id", "last_update")
        latest = latest.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if inventory is not None and counts_path is not None:
                _update_store_counts(spark, latest, state_path, counts_path, inventory,
                                     batch_id)
            merge_rental_feed(spark, latest, state_path)
        finally:
            latest.unpersist()

    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def rental_stream_current_state(spark: SparkSession, data_dir: str,
                                work: str | None = None) -> DataFrame:
    """Consume the rental table as a stream into the current-state table."""
    base = work or new_work_path(spark, "rental_stream_current_state")
    folder, glob = stream_source(spark, data_dir, "rental")
    feed = read_rental_stream(spark, folder, glob=glob)
    q = start_rental_feed_stream(spark, feed, f"{base}/state", f"{base}/checkpoint")
    q.awaitTermination()
    if not is_keyed_table(spark, f"{base}/state"):
        return spark.createDataFrame([], schemas.RENTAL)
    return read_keyed(spark, f"{base}/state").select(*RENTAL_COLUMNS)


def rental_stream_open_by_store(spark: SparkSession, data_dir: str,
                                work: str | None = None) -> DataFrame:
    """Consume the rental table as a stream, keeping open and all rentals per store."""
    base = work or new_work_path(spark, "rental_stream_open_by_store")
    folder, glob = stream_source(spark, data_dir, "rental")
    feed = read_rental_stream(spark, folder, glob=glob)
    inventory = Tables(spark, data_dir).inventory
    q = start_rental_feed_stream(spark, feed, f"{base}/state", f"{base}/checkpoint",
                                 inventory=inventory, counts_path=f"{base}/store_counts")
    q.awaitTermination()
    return latest_store_counts(spark, f"{base}/store_counts")


OPEN_BY_STORE_SQL = """
WITH cur AS (SELECT * FROM rental
             QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT i.store_id, CAST(count(*) FILTER (WHERE c.return_date IS NULL) AS BIGINT) AS open_rentals,
       CAST(count(*) AS BIGINT) AS rentals
FROM cur c JOIN inventory i ON i.inventory_id = c.inventory_id
GROUP BY i.store_id
"""
