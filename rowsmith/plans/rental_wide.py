"""One wide table of rentals, so that reports need no joins of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.expressions import hours_between
from rowsmith.plans.rental_model import (
    MONEY_OUT,
    category_links,
    current_rentals,
    customer_cities,
    payments_per_rental,
    rental_partitions,
)
from rowsmith.plans.rental_state import CURRENT_STATE_SQL
from rowsmith.session import new_work_path
from rowsmith.sources.sinks import write_table
from rowsmith.sources.tables import Tables


def wide_rentals(t: Tables) -> DataFrame:
    """One row per current rental with its film, categories, store, city and payments.

    A link that leads nowhere leaves the columns behind it null, the list of categories empty and
    the number of payments 0; it never drops the rental. The facts about copies and customers are
    joined up among themselves first, so rentals meet each of them once.
    """
    names = category_links(t).groupBy("film_id").agg(F.sort_array(F.collect_list("category_name")).alias("names"))
    films = t.film.select("film_id", "title").join(names, "film_id", "left")
    copies = t.inventory.select("inventory_id", "store_id", "film_id").join(films, "film_id", "left")
    parts = rental_partitions(t)
    rentals = current_rentals(t, ["rental_id", "rental_date", "return_date", "customer_id", "inventory_id"], parts)
    return (rentals.join(payments_per_rental(t, parts), "rental_id", "left")
            .join(copies, "inventory_id", "left")
            .join(customer_cities(t), "customer_id", "left")
            .select("rental_id", "rental_date", "return_date", hours_between("rental_date", "return_date").alias("hours"),
                    "customer_id", "city_name", "store_id", "film_id", "title",
                    F.coalesce("names", F.array().cast("array<string>")).alias("category_names"),
                    F.coalesce("payments", F.lit(0)).cast("long").alias("payment_count"),
                    F.col("amount").cast(MONEY_OUT).alias("paid_amount")))


def rental_report_table(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the wide rental table and return it."""
    return write_table(wide_rentals(Tables(spark, data_dir)),
                       table_path or new_work_path(spark, "rental_report_table") + "/rentals")


REPORT_TABLE_SQL = f"""
WITH names AS (
  SELECT l.film_id, list(c.name ORDER BY c.name) AS category_names
  FROM (SELECT DISTINCT film_id, category_id FROM film_category) l
  JOIN category c ON c.category_id = l.category_id JOIN film f ON f.film_id = l.film_id GROUP BY l.film_id),
paid AS (SELECT rental_id, count(*) AS payment_count, sum(amount) AS paid_amount
         FROM (SELECT DISTINCT ON (payment_id) * FROM payment) WHERE rental_id IS NOT NULL GROUP BY rental_id)
SELECT r.rental_id, r.rental_date, r.return_date,
       date_diff('microsecond', r.rental_date, r.return_date) / 3600000000.0 AS hours,
       r.customer_id, ci.city AS city_name, i.store_id, i.film_id, f.title,
       coalesce(n.category_names, []) AS category_names, coalesce(p.payment_count, 0) AS payment_count,
       CAST(p.paid_amount AS DECIMAL(22,2)) AS paid_amount
FROM ({CURRENT_STATE_SQL}) r
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id LEFT JOIN film f ON f.film_id = i.film_id
LEFT JOIN names n ON n.film_id = i.film_id LEFT JOIN rental_customer u ON u.customer_id = r.customer_id
LEFT JOIN address a ON a.address_id = u.address_id LEFT JOIN city ci ON ci.city_id = a.city_id
LEFT JOIN paid p ON p.rental_id = r.rental_id
"""
