"""Shared building blocks of the rental reports.

The rental table is a change feed; every report works on its current state
(latest version per rental). Payments may be re-delivered and count once per
payment_id. These helpers keep those rules in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.relational import distinct_by_key, latest_versions, partitions_for
from rowsmith.sources.tables import Tables

# Money is summed as DECIMAL(38,2) so no intermediate sum can overflow, and
# narrowed to the report type at the end.
MONEY_SUM = "decimal(38,2)"
MONEY_OUT = "decimal(22,2)"


def rental_partitions(t: Tables) -> int:
    """Partitions by rental_id in which rentals and their payments can be joined in memory."""
    return max(partitions_for(t.rental), partitions_for(t.payment))


def current_rentals(t: Tables, columns: Sequence[str] | None = None, parts: int | None = None) -> DataFrame:
    """Per rental_id the version with the greatest last_update, in ``parts`` partitions if given."""
    feed = t.rental.repartition(parts, "rental_id") if parts else t.rental
    return latest_versions(feed, "rental_id", "last_update", columns)


def unique_payments(t: Tables) -> DataFrame:
    """Payments once per payment_id (re-delivered rows are exact copies)."""
    return distinct_by_key(t.payment, "payment_id")


def category_links(t: Tables) -> DataFrame:
    """Distinct (film_id, category_id) links of existing films and categories,
    with the category name as stored.

    The category table is a fixed list (a few dozen rows), so it is broadcast.
    """
    films = t.film.select("film_id")
    links = (t.film_category.select("film_id", "category_id").distinct()
             .join(films, "film_id", "left_semi"))
    cats = t.category.select("category_id", F.col("name").alias("category_name"))
    return links.join(F.broadcast(cats), "category_id", "inner").select(
        "film_id", "category_id", "category_name")


def customer_cities(t: Tables) -> DataFrame:
    """customer_id -> city name, for customers whose address and city exist."""
    cust = t.rental_customer.select("customer_id", "address_id")
    addr = t.address.select("address_id", "city_id")
    city = t.city.select("city_id", F.col("city").alias("city_name"))
    return (cust.join(addr, "address_id", "inner")
                .join(city, "city_id", "inner")
                .select("customer_id", "city_name"))


def payments_per_rental(t: Tables, parts: int, extra_keys: Sequence = ()) -> DataFrame:
    """Payment count and exact sum per rental_id (and ``extra_keys``), each
    payment_id once; payments without a rental are left out.

    Copies share their rental_id, so one shuffle by rental_id serves both the
    removal of copies (grouping by rental and payment id) and the per-rental
    sums, and it leaves the result in ``parts`` partitions like the current
    rentals it is joined with next.
    """
    extra = list(extra_keys)
    pay = t.payment.where(F.col("rental_id").isNotNull())
    once = (pay.repartition(parts, "rental_id")
               .groupBy("rental_id", "payment_id", *extra)
               .agg(F.max("amount").alias("amount")))
    extra_cols = [c for c in once.columns if c not in ("rental_id", "payment_id", "amount")]
    return once.groupBy("rental_id", *extra_cols).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.col("amount").cast(MONEY_SUM)).alias("amount"))


def payments_by_film(t: Tables, extra_keys: Sequence = ()) -> DataFrame:
    """Payment count and exact sum per film (and ``extra_keys``), payments once
    per payment_id, reaching films through current rentals and inventory.

    Payments are summed per rental first, then per inventory copy, then per
    film, so each join sees an already reduced side. Films must exist.
    ``extra_keys`` are aliased columns over the payment row (e.g. its month).
    """
    parts = rental_partitions(t)
    per_rental = payments_per_rental(t, parts, extra_keys)
    extra_cols = [c for c in per_rental.columns if c not in ("rental_id", "payments", "amount")]
    rentals = current_rentals(t, ["rental_id", "inventory_id"], parts)
    per_copy = (per_rental.join(rentals, "rental_id", "inner")
                .groupBy("inventory_id", *extra_cols)
                .agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount")))
    inv = t.inventory.select("inventory_id", "film_id")
    per_film = (per_copy.join(inv, "inventory_id", "inner")
                .groupBy("film_id", *extra_cols)
                .agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount")))
    return per_film.join(t.film.select("film_id"), "film_id", "left_semi")


def rental_film_ids(t: Tables, columns: Sequence[str]) -> DataFrame:
    """Current rentals with their film_id (inventory and film must exist)."""
    cur = current_rentals(t, ["rental_id", "inventory_id", *columns])
    inv = t.inventory.select("inventory_id", "film_id")
    return (cur.join(inv, "inventory_id", "inner")
               .join(t.film.select("film_id"), "film_id", "left_semi"))
