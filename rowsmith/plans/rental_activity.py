"""Rentals over time: daily stock movement, customer retention and late returns.

All of it is about current rentals, each rental's version with the greatest last_update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.functions.expressions import micros_between
from rowsmith.plans.rental_model import current_rentals
from rowsmith.plans.rental_state import CURRENT_STATE_SQL
from rowsmith.sources.tables import Tables

MICROS_PER_DAY = 86_400_000_000


def rental_daily_out_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day with movement: rentals started, returned, and still out at the day's end.

    A start adds one rental to those out and a return takes one away; the running total of these
    changes is what is out. A return recorded before its rental counts in both columns, but that
    rental is never out. Movements are summed per copy and day before they meet the stores.
    """
    t = Tables(spark, data_dir)
    backwards = F.coalesce(F.col("return_date") < F.col("rental_date"), F.lit(False))
    change = F.when(backwards, 0).otherwise(1)
    one, none = F.lit(1), F.lit(0)
    start = F.struct(F.to_date("rental_date").alias("day"), one.alias("rented"), none.alias("returned"),
                     change.alias("change"))
    end = F.struct(F.to_date("return_date").alias("day"), none.alias("rented"), one.alias("returned"),
                   (-change).alias("change"))
    counts = ["rented", "returned", "change"]
    moves = (current_rentals(t, ["rental_id", "inventory_id", "rental_date", "return_date"])
             .select("inventory_id", F.inline(F.array(start, end))).where(F.col("day").isNotNull())
             .groupBy("inventory_id", "day").agg(*[F.sum(c).alias(c) for c in counts]))
    by_store = (moves.join(t.inventory.select("inventory_id", "store_id"), "inventory_id")
                .groupBy("store_id", "day").agg(*[F.sum(c).alias(c) for c in counts]))
    so_far = Window.partitionBy("store_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_store.select("store_id", "day", "rented", "returned", F.sum("change").over(so_far).alias("out_at_end"))


DAILY_OUT_SQL = f"""
WITH r AS (SELECT i.store_id, c.rental_date, c.return_date
           FROM ({CURRENT_STATE_SQL}) c JOIN inventory i ON i.inventory_id = c.inventory_id),
days AS (SELECT store_id, CAST(rental_date AS DATE) AS day FROM r
         UNION SELECT store_id, CAST(return_date AS DATE) FROM r WHERE return_date IS NOT NULL)
SELECT d.store_id, d.day,
       CAST(count(*) FILTER (WHERE CAST(rental_date AS DATE) = d.day) AS BIGINT) AS rented,
       CAST(count(*) FILTER (WHERE CAST(return_date AS DATE) = d.day) AS BIGINT) AS returned,
       CAST(count(*) FILTER (WHERE rental_date < d.day + 1 AND (return_date IS NULL OR
            (return_date >= d.day + 1))) AS BIGINT) AS out_at_end
FROM days d JOIN r ON r.store_id = d.store_id GROUP BY d.store_id, d.day
"""


def rental_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each month's newcomers rent again in each later month.

    A customer is reduced to the set of months with a rental, in each task before the shuffle, so
    one with very many rentals weighs no more than others.
    """
    rentals = current_rentals(Tables(spark, data_dir), ["rental_id", "customer_id", "rental_date"])
    month = F.year("rental_date") * 12 + F.month("rental_date") - 1
    active = rentals.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    first = F.array_min("months")
    counts = (active.select(first.alias("first"), F.explode("months").alias("month"))
              .groupBy("first", (F.col("month") - F.col("first")).alias("months_later"))
              .agg(F.count(F.lit(1)).alias("customers")))
    # every customer of a cohort rents in its first month, so that month has the cohort's size
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    return counts.select(
        F.make_date(F.expr("first div 12").cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_later", "customers", size.alias("cohort_size"),
        (F.col("customers") / size).alias("share"))


COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', rental_date) AS month FROM ({CURRENT_STATE_SQL})),
c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY customer_id),
n AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT CAST(c.cohort AS DATE) AS cohort_month,
       CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS months_later,
       CAST(count(*) AS BIGINT) AS customers, CAST(any_value(cohort_size) AS BIGINT) AS cohort_size,
       count(*) / any_value(cohort_size) AS share
FROM m JOIN c ON c.customer_id = m.customer_id JOIN n ON n.cohort = c.cohort GROUP BY c.cohort, m.month
"""


def rental_late_returns_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns per store and month of return, and those among them later than the film's period.

    Returns are counted per copy, month and started days out before they meet the films' terms,
    so that a copy with very many rentals is merged in each task.
    """
    t = Tables(spark, data_dir)
    returned = (current_rentals(t, ["rental_id", "inventory_id", "rental_date", "return_date"])
                .where(F.col("return_date").isNotNull())
                .withColumn("micros", micros_between("rental_date", "return_date").cast("long")))
    counts = (returned.groupBy("inventory_id", F.trunc("return_date", "month").alias("month"),
                               F.expr(f"(micros + {MICROS_PER_DAY - 1}) div {MICROS_PER_DAY}").alias("days_out"))
              .agg(F.count(F.lit(1)).alias("n")))
    terms = t.film_rental_terms.where(F.col("rental_duration").isNotNull()).select("film_id", "rental_duration")
    copies = t.inventory.select("inventory_id", "film_id", "store_id").join(terms, "film_id").drop("film_id")
    late = F.when(F.col("days_out") > F.col("rental_duration"), F.col("n")).otherwise(0)
    return (counts.join(copies, "inventory_id").groupBy("store_id", "month")
            .agg(F.sum("n").alias("returns"), F.sum(late).alias("late_returns")))


LATE_RETURNS_SQL = f"""
SELECT i.store_id, CAST(date_trunc('month', c.return_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS returns,
       CAST(count(*) FILTER (WHERE c.return_date > c.rental_date + to_days(f.rental_duration)) AS BIGINT)
         AS late_returns
FROM ({CURRENT_STATE_SQL}) c JOIN inventory i ON i.inventory_id = c.inventory_id
JOIN film_rental_terms f ON f.film_id = i.film_id
WHERE c.return_date IS NOT NULL AND f.rental_duration IS NOT NULL GROUP BY ALL
"""
