"""The history table of rentals: what was recorded about a rental at any time.

Each version of a rental holds from its own last_update to that of the next version. A version
that arrives late takes its place between the others and shortens the period before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.operators.relational import distinct_by_key, partitions_for
from rowsmith.session import new_work_path
from rowsmith.sources.sinks import is_keyed_table, manifest_number, read_keyed, upsert_latest
from rowsmith.sources.tables import Tables

FACTS = ["rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id"]
HISTORY_COLUMNS = [*FACTS, "valid_from", "valid_to"]
VERSION = ["rental_id", "valid_from"]


def merge_rental_history(spark: SparkSession, feed: DataFrame, table_path: str) -> None:
    """Merge one batch of the rental feed into the history table at ``table_path``.

    Only new versions, and those whose period they shorten, are written. Batches may come in any
    order, overlap or be applied again; stopped at any point, a merge can simply be run again.
    Rentals are dealt out once, into as many partitions as the batch needs.
    """
    parts = partitions_for(feed)
    arrived = distinct_by_key(feed.select(*FACTS, F.col("last_update").alias("valid_from"))
                              .repartition(parts, "rental_id"), VERSION)
    known = arrived.select("*", F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(True).alias("_new"))
    if is_keyed_table(spark, table_path):
        touched = arrived.select("rental_id").distinct()
        held = (read_keyed(spark, table_path).select(*HISTORY_COLUMNS, F.lit(False).alias("_new"))
                .join(touched, "rental_id", "left_semi"))
        arrived_only = known.join(held.select(*VERSION), VERSION, "left_anti")
        known = held.unionByName(arrived_only).repartition(parts, "rental_id")
    following = F.lead("valid_from").over(Window.partitionBy("rental_id").orderBy("valid_from"))
    changed = (known.withColumn("_until", following)
               .where(F.col("_new") | ~F.col("valid_to").eqNullSafe(F.col("_until")))
               .select(*FACTS, "valid_from", F.col("_until").alias("valid_to"),
                       F.lit(manifest_number(spark, table_path) + 1).cast("long").alias("merge_number")))
    upsert_latest(spark, changed, table_path, VERSION, "merge_number")


def read_rental_history(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per version of a rental; ``valid_to`` is null for the current one."""
    return read_keyed(spark, table_path).select(*HISTORY_COLUMNS)


def rentals_as_of(history: DataFrame, moment: str) -> DataFrame:
    """The state of every rental as it was recorded at ``moment``, a timestamp without time zone."""
    at = F.lit(moment).cast("timestamp_ntz")
    holds = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(holds)


def rental_version_history(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Load the rental feed into a history table and return the table.

    The versions of the latest month are merged as a batch of their own, as a monthly delivery
    after the first load would be.
    """
    path = table_path or new_work_path(spark, "rental_version_history")
    feed = Tables(spark, data_dir).rental
    month = feed.agg(F.trunc(F.max("last_update"), "month").cast("timestamp_ntz")).first()[0]
    merge_rental_history(spark, feed.where(F.col("last_update") < F.lit(month)), path)
    merge_rental_history(spark, feed.where(F.col("last_update") >= F.lit(month)), path)
    return read_rental_history(spark, path)


VERSION_HISTORY_SQL = """
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id,
       last_update AS valid_from,
       lead(last_update) OVER (PARTITION BY rental_id ORDER BY last_update) AS valid_to
FROM (SELECT DISTINCT ON (rental_id, last_update) * FROM rental)
"""


def _month(moment: str | Column) -> Column:
    return F.year(moment) * 12 + F.month(moment) - 1


def rental_month_end_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals open at each month's end as recorded by then, and as known today.

    Every version is open at the ends of a stretch of months: from the later of its rental date and
    its record date to the earlier of its return and the next version. Only where such stretches
    begin and end is counted, so a rental that stays open for years is still two rows.
    """
    feed = Tables(spark, data_dir).rental.select("rental_id", "rental_date", "return_date", "last_update")
    versions = distinct_by_key(feed, ["rental_id", "last_update"])
    in_turn = Window.partitionBy("rental_id").orderBy("last_update")
    newest = in_turn.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    never = F.lit(2 ** 30)

    def until(moment: Column) -> Column:
        # the last month whose end is not after the moment
        return F.coalesce(_month(moment) - 1, never)

    known = versions.select(
        _month("last_update").alias("recorded"), _month("rental_date").alias("rented"), until(F.col("return_date")).alias("back"),
        until(F.lead("last_update").over(in_turn)).alias("replaced"), F.lead("last_update").over(in_turn).isNull().alias("latest"),
        _month(F.last("rental_date").over(newest)).alias("rented_now"), until(F.last("return_date").over(newest)).alias("back_now"))
    first, last = F.greatest("recorded", "rented"), F.least("back", "replaced")

    def change(name: str, begin: Column, end: Column, counts: Column) -> list[Column]:
        there = counts & (begin <= end)
        return [F.struct(F.lit(name).alias("kind"), begin.alias("month"), there.cast("int").alias("change")),
                F.struct(F.lit(name).alias("kind"), (end + 1).alias("month"), (-there.cast("int")).alias("change"))]

    changes = known.select(F.inline(F.array(
        *change("recorded", first, last, F.lit(True)),
        *change("known", F.col("rented"), F.col("back"), F.col("latest")),
        *change("both", F.greatest(first, "rented_now"), F.least(last, "back_now"), F.lit(True)))))
    span = versions.agg(F.min(_month("last_update")).alias("_from"), F.max(_month("last_update")).alias("_to"))
    months = span.where("_from is not null").select(F.explode(F.sequence("_from", "_to")).alias("month"), "_from")
    # what began before the first month counts from there; a few hundred rows remain for the running totals
    per_month = (changes.where("change <> 0").join(F.broadcast(span))
                 .groupBy(F.greatest("month", "_from").alias("month"), "kind").agg(F.sum("change").alias("change"))
                 .groupBy("month").pivot("kind", ["recorded", "known", "both"]).agg(F.sum("change")))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = months.join(per_month, "month", "left").select("month", *[
        F.coalesce(F.sum(kind).over(so_far), F.lit(0)).alias(kind) for kind in ("recorded", "known", "both")])
    return totals.select(
        F.make_date(F.expr("int(month div 12)"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
        F.col("recorded").alias("recorded_open"), F.col("known").alias("known_open"),
        (F.col("known") - F.col("both")).alias("added"), (F.col("recorded") - F.col("both")).alias("removed"))


MONTH_END_RESTATED_SQL = """
WITH v AS (SELECT DISTINCT ON (rental_id, last_update) * FROM rental),
m AS (SELECT unnest(generate_series(date_trunc('month', (SELECT min(last_update) FROM v)),
                                    (SELECT max(last_update) FROM v), INTERVAL 1 MONTH)) AS month),
then_ AS (SELECT m.month, v.* FROM m JOIN v ON v.last_update < m.month + INTERVAL 1 MONTH
          QUALIFY row_number() OVER (PARTITION BY m.month, v.rental_id ORDER BY v.last_update DESC) = 1),
now_ AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
both_ AS (
  SELECT m.month, n.rental_id,
         n.rental_date < m.month + INTERVAL 1 MONTH
           AND (n.return_date IS NULL OR n.return_date >= m.month + INTERVAL 1 MONTH) AS known,
         coalesce(t.rental_date < m.month + INTERVAL 1 MONTH
           AND (t.return_date IS NULL OR t.return_date >= m.month + INTERVAL 1 MONTH), false) AS recorded
  FROM m CROSS JOIN now_ n LEFT JOIN then_ t ON t.month = m.month AND t.rental_id = n.rental_id)
SELECT CAST(month AS DATE) AS month, CAST(count(*) FILTER (WHERE recorded) AS BIGINT) AS recorded_open,
       CAST(count(*) FILTER (WHERE known) AS BIGINT) AS known_open,
       CAST(count(*) FILTER (WHERE known AND NOT recorded) AS BIGINT) AS added,
       CAST(count(*) FILTER (WHERE recorded AND NOT known) AS BIGINT) AS removed
FROM both_ GROUP BY month
"""
