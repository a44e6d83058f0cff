"""Ordered-series reports over the event stream and the rental schema.

The series view turns events into integer series: series_id is the user,
pos the event id, value floor(value / 10). Series order is pos, then value
with NULLs first; repeated rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.expressions import safe_floor
from rowsmith.operators.sequences import with_previous, with_runs, zero_first_max
from rowsmith.plans.rental_model import current_rentals, unique_payments
from rowsmith.sources.tables import Tables

SERIES_ORDER = ["pos", "value"]


def series_view(events: DataFrame) -> DataFrame:
    """(series_id, pos, value) from events with a user."""
    return (events.where(F.col("user_id").isNotNull())
                  .select(F.col("user_id").alias("series_id"),
                          F.col("event_id").alias("pos"),
                          safe_floor(F.col("value") / F.lit(10.0)).alias("value")))


def _series(spark: SparkSession, data_dir: str, with_tie: bool = False) -> DataFrame:
    """The series view; with ``with_tie`` also ``_row``, a reproducible row
    identity (file and position in it) that splits repeated rows over chunks."""
    events = Tables(spark, data_dir).events
    view = series_view(events)
    if not with_tie:
        return view
    row = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return (events.where(F.col("user_id").isNotNull())
                  .select(F.col("user_id").alias("series_id"),
                          F.col("event_id").alias("pos"),
                          safe_floor(F.col("value") / F.lit(10.0)).alias("value"),
                          row.alias("_row")))


_SERIES_VIEW_SQL = """series AS (
  SELECT user_id AS series_id, event_id AS pos,
         CASE WHEN value IS NULL OR isnan(value) OR isinf(value)
                OR value / 10 >= 9.223372036854775808e18 OR value / 10 < -9.223372036854775808e18
              THEN NULL ELSE CAST(floor(value / 10) AS BIGINT) END AS value
  FROM events WHERE user_id IS NOT NULL)"""


def negate_between(spark: SparkSession, data_dir: str, lo: int = 3, hi: int = 8) -> DataFrame:
    """Every series value strictly between ``lo`` and ``hi`` has its sign flipped."""
    s = _series(spark, data_dir)
    v = F.col("value")
    return s.select("series_id", "pos",
                    F.when((v > lo) & (v < hi), -v).otherwise(v).alias("value"))


NEGATE_BETWEEN_SQL = f"""
WITH {_SERIES_VIEW_SQL}
SELECT series_id, pos, CASE WHEN value > 3 AND value < 8 THEN -value ELSE value END AS value
FROM series
"""


def replace_first_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the first occurrence of each series' maximum is set to zero."""
    return zero_first_max(_series(spark, data_dir), ["series_id"], "pos", "value")


REPLACE_FIRST_MAX_SQL = f"""
WITH {_SERIES_VIEW_SQL},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY pos, value NULLS FIRST) AS rn,
         max(value) OVER (PARTITION BY series_id) AS mx FROM series),
firsts AS (SELECT series_id, min(rn) AS frn FROM numbered WHERE value = mx GROUP BY series_id)
SELECT n.series_id, n.pos, CASE WHEN n.rn = f.frn THEN 0 ELSE n.value END AS value
FROM numbered n LEFT JOIN firsts f ON f.series_id = n.series_id
"""


def max_after_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the largest value directly following a zero."""
    prev = with_previous(_series(spark, data_dir, with_tie=True), ["series_id"], SERIES_ORDER,
                         "value", tie="_row")
    return prev.groupBy("series_id").agg(
        F.max(F.when(F.col("prev") == 0, F.col("value"))).alias("max_after_zero"))


MAX_AFTER_ZERO_SQL = f"""
WITH {_SERIES_VIEW_SQL},
p AS (SELECT series_id, value,
             lag(value) OVER (PARTITION BY series_id ORDER BY pos, value NULLS FIRST) AS prev
      FROM series)
SELECT series_id, max(value) FILTER (WHERE prev = 0) AS max_after_zero FROM p GROUP BY series_id
"""


def run_length_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series collapsed into runs of equal consecutive values."""
    runs = with_runs(_series(spark, data_dir, with_tie=True), ["series_id"], SERIES_ORDER,
                     "value", tie="_row")
    return (runs.groupBy("series_id", "run_no")
                .agg(F.min("value").alias("value"),
                     F.count(F.lit(1)).alias("run_length"),
                     F.min("pos").alias("start_pos")))


RUN_LENGTH_ENCODE_SQL = f"""
WITH {_SERIES_VIEW_SQL},
o AS (SELECT *, lag(value) OVER w AS prev, row_number() OVER w AS rn FROM series
      WINDOW w AS (PARTITION BY series_id ORDER BY pos, value NULLS FIRST)),
s AS (SELECT *, sum(CASE WHEN rn = 1 OR value IS NULL OR prev IS NULL OR value <> prev
                         THEN 1 ELSE 0 END)
                OVER (PARTITION BY series_id ORDER BY rn) - 1 AS run_no FROM o)
SELECT series_id, CAST(run_no AS BIGINT) AS run_no, min(value) AS value,
       CAST(count(*) AS BIGINT) AS run_length,
       min(pos) AS start_pos
FROM s GROUP BY series_id, run_no
"""


def customer_rating_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, maximal streaks of consecutive rentals of films with the
    same rating, in rental_date then rental_id order."""
    t = Tables(spark, data_dir)
    cur = current_rentals(t, ["rental_id", "inventory_id", "customer_id", "rental_date"])
    rated = (cur.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
                .join(t.film.select("film_id", "rating"), "film_id")
                .select("customer_id", "rental_date", "rental_id", "rating"))
    runs = with_runs(rated, ["customer_id"], ["rental_date", "rental_id"], "rating")
    return (runs.groupBy("customer_id", "run_no")
                .agg(F.min("rating").alias("rating"),
                     F.count(F.lit(1)).alias("run_length"),
                     F.min_by("rental_id", F.struct("rental_date", "rental_id"))
                     .alias("first_rental_id")))


_CURRENT = """cur AS (SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)"""

RATING_STREAKS_SQL = f"""
WITH {_CURRENT},
r AS (SELECT c.customer_id, c.rental_date, c.rental_id, f.rating FROM cur c
      JOIN inventory i ON i.inventory_id = c.inventory_id JOIN film f ON f.film_id = i.film_id),
o AS (SELECT *, lag(rating) OVER w AS prev, row_number() OVER w AS rn FROM r
      WINDOW w AS (PARTITION BY customer_id ORDER BY rental_date, rental_id)),
s AS (SELECT *, sum(CASE WHEN rn = 1 OR rating <> prev THEN 1 ELSE 0 END)
                OVER (PARTITION BY customer_id ORDER BY rn) - 1 AS run_no FROM o)
SELECT customer_id, CAST(run_no AS BIGINT) AS run_no, min(rating) AS rating,
       CAST(count(*) AS BIGINT) AS run_length,
       arg_min(rental_id, rn) AS first_rental_id
FROM s GROUP BY customer_id, run_no
"""


def customer_max_after_free_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the largest payment made directly after a 0.00 payment."""
    pay = unique_payments(Tables(spark, data_dir)).select(
        "customer_id", "payment_date", "payment_id", "amount")
    prev = with_previous(pay, ["customer_id"], ["payment_date", "payment_id"], "amount")
    return prev.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.max(F.when(F.col("prev") == 0, F.col("amount"))).alias("max_after_free"))


MAX_AFTER_FREE_PAYMENT_SQL = """
WITH pay AS (SELECT DISTINCT ON (payment_id) * FROM payment),
p AS (SELECT customer_id, amount,
             lag(amount) OVER (PARTITION BY customer_id ORDER BY payment_date, payment_id) AS prev
      FROM pay)
SELECT customer_id, CAST(count(*) AS BIGINT) AS payments,
       max(amount) FILTER (WHERE prev = 0) AS max_after_free
FROM p GROUP BY customer_id
"""
