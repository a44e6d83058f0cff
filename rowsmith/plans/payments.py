"""Payment jobs: the de-duplicated payment table, reconciliation with
rentals, customer rankings and multiset comparisons.

Payments may be re-delivered; rows sharing payment_id are copies and count
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.comparisons import all_close_report, multiset_compare
from rowsmith.operators.relational import top_k
from rowsmith.plans.rental_model import (
    MONEY_OUT,
    MONEY_SUM,
    current_rentals,
    payments_per_rental,
    rental_partitions,
    unique_payments,
)
from rowsmith.session import new_work_path
from rowsmith.sources.sinks import insert_new_keys, read_keyed
from rowsmith.sources.tables import Tables

PAYMENT_COLUMNS = ["payment_id", "customer_id", "staff_id", "rental_id", "amount",
                   "payment_date"]


def load_payments(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Merge a batch of payments into the payment table, inserting only new ids."""
    insert_new_keys(spark, batch.select(*PAYMENT_COLUMNS), table_path, "payment_id")


def payment_dedup(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Load payments (declared schema) into a clean table without re-delivered
    copies, and return the table."""
    path = table_path or new_work_path(spark, "payment_dedup")
    load_payments(spark, Tables(spark, data_dir).payment, path)
    return read_keyed(spark, path).select(*PAYMENT_COLUMNS)


PAYMENT_DEDUP_SQL = """
SELECT DISTINCT ON (payment_id) payment_id, customer_id, staff_id, rental_id, amount, payment_date
FROM payment
"""


def payment_rental_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rental id known to the feed or named by a payment, with whether
    the rental exists, how many payments name it and their exact sum."""
    t = Tables(spark, data_dir)
    parts = rental_partitions(t)
    rentals = (t.rental.select("rental_id").repartition(parts, "rental_id").distinct()
               .withColumn("has_rental", F.lit(True)))
    paid = payments_per_rental(t, parts).select(
        "rental_id", F.col("payments").alias("payment_count"),
        F.col("amount").cast(MONEY_OUT).alias("paid_amount"))
    both = rentals.join(paid, "rental_id", "full")
    return both.select(
        "rental_id", F.coalesce("has_rental", F.lit(False)).alias("has_rental"),
        F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
        "paid_amount")


PAYMENT_RECONCILE_SQL = """
WITH pay AS (SELECT DISTINCT ON (payment_id) * FROM payment),
r AS (SELECT DISTINCT rental_id FROM rental),
p AS (SELECT rental_id, count(*) AS n, sum(amount) AS s FROM pay
      WHERE rental_id IS NOT NULL GROUP BY rental_id)
SELECT coalesce(r.rental_id, p.rental_id) AS rental_id, r.rental_id IS NOT NULL AS has_rental,
       CAST(coalesce(p.n, 0) AS BIGINT) AS payment_count,
       CAST(p.s AS DECIMAL(22,2)) AS paid_amount
FROM r FULL OUTER JOIN p ON r.rental_id = p.rental_id
"""


def customer_revenue_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k customers who paid the most in total; ties by smaller customer_id."""
    per = (unique_payments(Tables(spark, data_dir)).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("payments"),
                F.sum(F.col("amount").cast(MONEY_SUM)).alias("total_amount")))
    best = top_k(per, k, [F.desc("total_amount"), F.asc("customer_id")])
    return best.select("customer_id", "payments",
                       F.col("total_amount").cast(MONEY_OUT).alias("total_amount"))


CUSTOMER_REVENUE_TOP_K_SQL = """
WITH pay AS (SELECT DISTINCT ON (payment_id) * FROM payment)
SELECT customer_id, CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
FROM pay GROUP BY customer_id ORDER BY total_amount DESC, customer_id LIMIT 100
"""


def multiset_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, whether the rentals paid for equal the rentals taken as
    multisets (a rental paid twice or never makes them differ)."""
    t = Tables(spark, data_dir)
    taken = current_rentals(t, ["rental_id", "customer_id"]).select("customer_id", "rental_id")
    paid = (unique_payments(t).where(F.col("rental_id").isNotNull())
            .select("customer_id", "rental_id"))
    return multiset_compare(taken, paid, ["customer_id"], "rental_id")


MULTISET_EQUAL_SQL = """
WITH cur AS (SELECT * FROM rental
             QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT ON (payment_id) * FROM payment),
a AS (SELECT customer_id, rental_id, count(*) AS n FROM cur GROUP BY 1, 2),
b AS (SELECT customer_id, rental_id, count(*) AS n FROM pay WHERE rental_id IS NOT NULL
      GROUP BY 1, 2),
j AS (SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
             coalesce(a.n, 0) AS an, coalesce(b.n, 0) AS bn
      FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id AND a.rental_id = b.rental_id)
SELECT customer_id, CAST(sum(an) AS BIGINT) AS a_size, CAST(sum(bn) AS BIGINT) AS b_size,
       bool_and(an = bn) AS equal
FROM j GROUP BY customer_id
"""


def all_close(spark: SparkSession, a: DataFrame, b: DataFrame, key: str = "payment_id",
              a_col: str = "a", b_col: str = "b") -> DataFrame:
    """Whether two keyed results agree within |a - b| <= 1e-8 + 1e-5 |b|."""
    return all_close_report(a, b, [key], a_col, b_col)


def payment_refunds_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month of payment: distinct payments, refunds (negative
    amounts) among them, their exact total and the refund share."""
    pay = unique_payments(Tables(spark, data_dir))
    refund = F.col("amount") < 0
    per = pay.groupBy(F.trunc("payment_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(refund).alias("refunds"),
        F.sum(F.when(refund, F.col("amount").cast(MONEY_SUM))).cast(MONEY_OUT)
        .alias("refund_total"))
    return per.withColumn("refund_share",
                          F.col("refunds").cast("double") / F.col("payments").cast("double"))


REFUNDS_BY_MONTH_SQL = """
WITH pay AS (SELECT DISTINCT ON (payment_id) * FROM payment)
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS refunds,
       CAST(sum(amount) FILTER (WHERE amount < 0) AS DECIMAL(22,2)) AS refund_total,
       count(*) FILTER (WHERE amount < 0)::DOUBLE / count(*) AS refund_share
FROM pay GROUP BY 1
"""


def customer_rental_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer_id seen in current rentals or payments: rentals, open
    rentals, first and latest rental date, distinct payments and their exact
    total. Each side is a partial aggregate, so a bulk customer is merged
    task by task before the single full outer join."""
    t = Tables(spark, data_dir)
    cur = current_rentals(t, ["rental_id", "customer_id", "rental_date", "return_date"])
    rentals = cur.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_if(F.col("return_date").isNull()).alias("open_rentals"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("latest_rental"))
    paid = unique_payments(t).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.col("amount").cast(MONEY_SUM)).cast(MONEY_OUT).alias("total_paid"))
    both = rentals.join(paid, "customer_id", "full")
    z = F.lit(0).cast("bigint")
    return both.select("customer_id",
                       F.coalesce("rentals", z).alias("rentals"),
                       F.coalesce("open_rentals", z).alias("open_rentals"),
                       "first_rental", "latest_rental",
                       F.coalesce("payments", z).alias("payments"), "total_paid")


CUSTOMER_RENTAL_SUMMARY_SQL = """
WITH cur AS (SELECT * FROM rental
             QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT ON (payment_id) * FROM payment),
r AS (SELECT customer_id, count(*) AS rentals, count(*) FILTER (WHERE return_date IS NULL) AS o,
             min(rental_date) AS f, max(rental_date) AS l FROM cur GROUP BY customer_id),
p AS (SELECT customer_id, count(*) AS n, sum(amount) AS s FROM pay GROUP BY customer_id)
SELECT coalesce(r.customer_id, p.customer_id) AS customer_id,
       CAST(coalesce(r.rentals, 0) AS BIGINT) AS rentals,
       CAST(coalesce(r.o, 0) AS BIGINT) AS open_rentals,
       r.f AS first_rental, r.l AS latest_rental,
       CAST(coalesce(p.n, 0) AS BIGINT) AS payments, CAST(p.s AS DECIMAL(22,2)) AS total_paid
FROM r FULL OUTER JOIN p ON r.customer_id = p.customer_id
"""
