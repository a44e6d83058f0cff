"""Film-rental reports.

Each report reads the rental schema through ``Tables`` and returns a lazy
DataFrame. The rental feed is reduced to its current state first; payments
count once per payment_id; category and city names are grouped exactly as
stored, so namesakes under different ids merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.expressions import micros_between, micros_to_hours
from rowsmith.operators.relational import leaders_per_group, top_dense_ranks, top_k
from rowsmith.operators.statistics import nearest_in_grid, quantile_grid
from rowsmith.plans.rental_model import (
    MONEY_OUT,
    category_links,
    current_rentals,
    customer_cities,
    payments_by_film,
    rental_film_ids,
    unique_payments,
)
from rowsmith.sources.tables import Tables

# ---------------------------------------------------------------- films per category


def films_per_category(t: Tables) -> DataFrame:
    """Number of distinct film links per category name, largest first."""
    return (category_links(t)
            .groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("film_count"))
            .orderBy(F.desc("film_count")))


def rental_films_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of films in each category name, largest first; namesake
    categories merge and empty categories are absent."""
    return films_per_category(Tables(spark, data_dir))


FILMS_PER_CATEGORY_SQL = """
WITH links AS (
  SELECT DISTINCT fc.film_id, fc.category_id FROM film_category fc
  WHERE fc.film_id IN (SELECT film_id FROM film))
SELECT c.name AS category_name, CAST(count(*) AS BIGINT) AS film_count
FROM links l JOIN category c ON l.category_id = c.category_id
GROUP BY c.name ORDER BY film_count DESC
"""

# ---------------------------------------------------------------- actors by rentals


def actor_rental_count_table(t: Tables) -> DataFrame:
    """rental_count per actor_id over current rentals and distinct credits.

    Rentals are counted per inventory copy and then per film before meeting
    the actor bridge, so the fan-out join sees one row per film, not per rental.
    """
    per_copy = (current_rentals(t, ["rental_id", "inventory_id"])
                .groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n")))
    per_film = (per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id").agg(F.sum("n").alias("n")))
    credits = (t.film_actor.select("actor_id", "film_id").distinct()
               .join(t.actor.select("actor_id"), "actor_id", "left_semi"))
    counts = (credits.join(per_film, "film_id")
              .groupBy("actor_id").agg(F.sum("n").cast("bigint").alias("rental_count")))
    names = t.actor.select("actor_id", "first_name", "last_name")
    return counts.join(names, "actor_id").select("actor_id", "first_name", "last_name",
                                                 "rental_count")


def actor_rental_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every actor with at least one rental of their films, with the count."""
    return actor_rental_count_table(Tables(spark, data_dir))


def rental_top_actors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k actors whose films were rented most; ties by smaller actor_id."""
    counts = actor_rental_count_table(Tables(spark, data_dir))
    best = top_k(counts, k, [F.desc("rental_count"), F.asc("actor_id")])
    return best.select("first_name", "last_name", "rental_count")


_CURRENT_RENTALS_CTE = """cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)"""

ACTOR_RENTAL_COUNTS_SQL = f"""
WITH {_CURRENT_RENTALS_CTE},
credits AS (SELECT DISTINCT actor_id, film_id FROM film_actor
            WHERE actor_id IN (SELECT actor_id FROM actor))
SELECT a.actor_id, a.first_name, a.last_name, CAST(count(*) AS BIGINT) AS rental_count
FROM cur r JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN credits c ON c.film_id = i.film_id
JOIN actor a ON a.actor_id = c.actor_id
GROUP BY a.actor_id, a.first_name, a.last_name
"""

TOP_ACTORS_SQL = f"""
SELECT first_name, last_name, rental_count FROM ({ACTOR_RENTAL_COUNTS_SQL}) x
ORDER BY rental_count DESC, actor_id LIMIT 10
"""

# ---------------------------------------------------------------- revenue by category


def category_revenue(t: Tables) -> DataFrame:
    """Exact payment total per category name (full amount to each category of a film)."""
    per_film = payments_by_film(t)
    return (per_film.join(category_links(t), "film_id")
            .groupBy("category_name")
            .agg(F.sum("amount").alias("total_spent")))


def rental_top_revenue_category(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The category name on which the most money was spent; ties by smaller name."""
    rev = category_revenue(Tables(spark, data_dir))
    best = top_k(rev, k, [F.desc("total_spent"), F.asc("category_name")])
    return best.select("category_name", F.col("total_spent").cast(MONEY_OUT).alias("total_spent"))


_PAYMENT_CATEGORY_CTE = f"""{_CURRENT_RENTALS_CTE},
pay AS (SELECT DISTINCT ON (payment_id) * FROM payment),
links AS (SELECT DISTINCT fc.film_id, fc.category_id, c.name FROM film_category fc
          JOIN category c ON c.category_id = fc.category_id
          WHERE fc.film_id IN (SELECT film_id FROM film)),
reach AS (
  SELECT p.payment_id, p.amount, p.payment_date, l.name AS category_name
  FROM pay p JOIN cur r ON p.rental_id = r.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN links l ON l.film_id = i.film_id)"""

TOP_REVENUE_CATEGORY_SQL = f"""
WITH {_PAYMENT_CATEGORY_CTE}
SELECT category_name, CAST(sum(amount) AS DECIMAL(22,2)) AS total_spent
FROM reach GROUP BY category_name ORDER BY total_spent DESC, category_name LIMIT 1
"""


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and exact revenue per category name and calendar month of payment."""
    t = Tables(spark, data_dir)
    month = F.trunc(F.col("payment_date"), "month").alias("month")
    per_film = payments_by_film(t, [month])
    return (per_film.join(category_links(t), "film_id")
            .groupBy("category_name", "month")
            .agg(F.sum("payments").cast("bigint").alias("payments"),
                 F.sum("amount").cast(MONEY_OUT).alias("revenue")))


CATEGORY_MONTHLY_REVENUE_SQL = f"""
WITH {_PAYMENT_CATEGORY_CTE}
SELECT category_name, CAST(date_trunc('month', payment_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS payments, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM reach GROUP BY 1, 2
"""


def payment_amount_quantiles_approx(spark: SparkSession, data_dir: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of payment amounts per category name.

    Tasks summarise their share of a category in a sketch and only sketches are
    shuffled, so a category holding most payments needs no more memory than a
    small one. Categories of under 400 payments get the amount at the nearest
    rank; in larger ones the rank is off by less than 0.01 * n.
    """
    t = Tables(spark, data_dir)
    pay = unique_payments(t).where(F.col("rental_id").isNotNull()).select("rental_id", "amount")
    films = rental_film_ids(t, [])
    reach = (pay.join(films.select("rental_id", "film_id"), "rental_id")
             .join(category_links(t), "film_id"))
    return (reach.groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("n"), F.count("amount").alias("_known"),
                 quantile_grid("amount", accuracy).alias("_q"))
            .select("category_name", "n",
                    nearest_in_grid("_q", "_known", 0.5).cast("decimal(12,2)").alias("p50"),
                    nearest_in_grid("_q", "_known", 0.9).cast("decimal(12,2)").alias("p90")))


# ---------------------------------------------------------------- unstocked films


def rental_unstocked_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of films with no inventory copy; equal titles are not merged."""
    t = Tables(spark, data_dir)
    return (t.film.select("film_id", "title")
            .join(t.inventory.select("film_id"), "film_id", "left_anti")
            .select("title"))


UNSTOCKED_FILMS_SQL = """
SELECT f.title FROM film f
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""

def inventory_idle_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory copies that no version of any rental names, counted per store
    and category name (a copy of a film in two categories counts in both).

    The rented copy ids are a distinct aggregate of the feed, so the anti join
    meets one row per copy rather than one per rental.
    """
    t = Tables(spark, data_dir)
    rented = t.rental.select("inventory_id").distinct()
    idle = (t.inventory.select("inventory_id", "film_id", "store_id")
            .join(rented, "inventory_id", "left_anti"))
    return (idle.join(category_links(t), "film_id")
                .groupBy("store_id", "category_name")
                .agg(F.count(F.lit(1)).alias("idle_copies")))


IDLE_COPIES_SQL = """
WITH links AS (
  SELECT DISTINCT fc.film_id, fc.category_id, c.name FROM film_category fc
  JOIN category c ON c.category_id = fc.category_id
  WHERE fc.film_id IN (SELECT film_id FROM film))
SELECT i.store_id, l.name AS category_name, CAST(count(*) AS BIGINT) AS idle_copies
FROM inventory i JOIN links l ON l.film_id = i.film_id
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id)
GROUP BY 1, 2
"""

# ---------------------------------------------------------------- actors in a category


def rental_top_actors_in_category(spark: SparkSession, data_dir: str,
                                  category: str = "Children", ranks: int = 3) -> DataFrame:
    """Actors with one of the ``ranks`` largest film counts in a category, ties kept."""
    t = Tables(spark, data_dir)
    cat_ids = t.category.where(F.col("name") == category).select("category_id")
    cat_films = (t.film_category.join(F.broadcast(cat_ids), "category_id", "left_semi")
                 .select("film_id").distinct()
                 .join(t.film.select("film_id"), "film_id", "left_semi"))
    credits = (t.film_actor.select("actor_id", "film_id").distinct()
               .join(t.actor.select("actor_id"), "actor_id", "left_semi"))
    counts = (credits.join(cat_films, "film_id", "left_semi")
              .groupBy("actor_id").agg(F.count(F.lit(1)).alias("film_count")))
    top = top_dense_ranks(counts, "film_count", ranks)
    names = t.actor.select("actor_id", "first_name", "last_name")
    return top.join(names, "actor_id").select("first_name", "last_name", "film_count")


def rental_top_actors_per_category(spark: SparkSession, data_dir: str,
                                   ranks: int = 3) -> DataFrame:
    """For every category name, the actors with one of the ``ranks`` largest
    counts of distinct films in it, ties kept.

    The dense rank is partitioned by category name and filtered by rank, so
    each task forwards only its own leading rows per category.
    """
    t = Tables(spark, data_dir)
    links = category_links(t).select("film_id", "category_name").distinct()
    credits = (t.film_actor.select("actor_id", "film_id").distinct()
               .join(t.actor.select("actor_id"), "actor_id", "left_semi"))
    counts = (credits.join(links, "film_id")
              .groupBy("category_name", "actor_id")
              .agg(F.count(F.lit(1)).alias("film_count")))
    top = top_dense_ranks(counts, "film_count", ranks, partition_by=["category_name"])
    names = t.actor.select("actor_id", "first_name", "last_name")
    return top.join(names, "actor_id").select("category_name", "actor_id", "first_name",
                                              "last_name", "film_count")


TOP_ACTORS_PER_CATEGORY_SQL = """
WITH links AS (
  SELECT DISTINCT fc.film_id, c.name AS category_name FROM film_category fc
  JOIN category c ON c.category_id = fc.category_id
  WHERE fc.film_id IN (SELECT film_id FROM film)),
credits AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
counts AS (
  SELECT l.category_name, a.actor_id, a.first_name, a.last_name,
         CAST(count(*) AS BIGINT) AS film_count
  FROM credits cr JOIN links l ON l.film_id = cr.film_id
  JOIN actor a ON a.actor_id = cr.actor_id
  GROUP BY l.category_name, a.actor_id, a.first_name, a.last_name),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY category_name ORDER BY film_count DESC)
                  AS r FROM counts)
SELECT category_name, actor_id, first_name, last_name, film_count FROM ranked WHERE r <= 3
"""

# ---------------------------------------------------------------- city activity


def rental_city_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active (1) and inactive (0) customers per city name, most inactive first."""
    t = Tables(spark, data_dir)
    cust = t.rental_customer.select("customer_id", "address_id", "active")
    addr = t.address.select("address_id", "city_id")
    city = t.city.select("city_id", F.col("city").alias("city_name"))
    joined = cust.join(addr, "address_id").join(city, "city_id")
    return (joined.groupBy("city_name")
            .agg(F.count_if(F.col("active") == 1).alias("active_customers"),
                 F.count_if(F.col("active") == 0).alias("inactive_customers"))
            .orderBy(F.desc("inactive_customers")))


# ---------------------------------------------------------------- rental hours by city and category


def city_category_hours(t: Tables) -> DataFrame:
    """Rentals, returned rentals and total hours per (city name, category name).

    Durations are summed as whole microseconds in DECIMAL(38,0) (exact and
    order-independent) and converted to hours once. Rentals are aggregated per
    (inventory copy, customer) before the dimension joins and per (film, city)
    before the category bridge, so the large feed is reduced early and the hot
    bulk customer becomes a handful of partial-aggregate rows.
    """
    cur = current_rentals(t, ["rental_id", "inventory_id", "customer_id",
                              "rental_date", "return_date"])
    us = micros_between("rental_date", "return_date").cast("decimal(38,0)")
    per_copy_customer = cur.groupBy("inventory_id", "customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count(us).alias("returned"),
        F.sum(us).alias("us"))
    inv = t.inventory.select("inventory_id", "film_id")
    per_film_city = (per_copy_customer
                     .join(customer_cities(t), "customer_id")
                     .join(inv, "inventory_id")
                     .join(t.film.select("film_id"), "film_id", "left_semi")
                     .groupBy("film_id", "city_name")
                     .agg(F.sum("rentals").alias("rentals"),
                          F.sum("returned").alias("returned"),
                          F.sum("us").alias("us")))
    return per_film_city.join(category_links(t), "film_id").select(
        "city_name", "category_name", "rentals", "returned", "us")


def _sum_hours(df: DataFrame) -> DataFrame:
    return (df.groupBy("city_name", "category_name")
              .agg(F.sum("rentals").cast("bigint").alias("rentals"),
                   F.sum("returned").cast("bigint").alias("returned"),
                   micros_to_hours(F.sum("us")).alias("total_hours")))


def rental_hours_by_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rental hours and rental counts for every (city name, category name)."""
    return _sum_hours(city_category_hours(Tables(spark, data_dir)))


def _city_leaders(t: Tables, keep) -> DataFrame:
    rows = city_category_hours(t).where(keep)
    hours = _sum_hours(rows).select("city_name", "category_name", "total_hours")
    return leaders_per_group(hours, "city_name", "total_hours", nulls_first=True)


def rental_city_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city name, the category with the most rental hours among categories
    starting with 'a' (any case), or among all categories for hyphenated cities.
    A pair whose rentals are all open has NULL hours and ranks first."""
    t = Tables(spark, data_dir)
    keep = F.col("category_name").ilike("a%") | F.col("city_name").contains("-")
    return _city_leaders(t, keep)


def rental_city_top_category_city_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The other reading of the city report: cities starting with 'a'/'A' or
    containing '-', each with its top category by rental hours."""
    t = Tables(spark, data_dir)
    c = F.col("city_name")
    keep = c.startswith("a") | c.startswith("A") | c.contains("-")
    return _city_leaders(t, keep)
