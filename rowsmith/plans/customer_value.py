"""How valuable each customer is: how recently, how often and for how much they rent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.sequences import with_position
from rowsmith.plans.payments import customer_rental_summary
from rowsmith.plans.rental_model import MONEY_OUT
from rowsmith.session import new_work_path
from rowsmith.sources.sinks import write_table

GRADES = 5


def grade_limits(rows: DataFrame, key: str, measure: str, grades: int = GRADES) -> DataFrame:
    """One row with an array, ``measure``: the values that must be exceeded for each grade above 1.

    A value has grade ``1 + floor(grades * b / n)`` if ``b`` of the ``n`` rows have smaller ones. So
    it reaches grade ``k + 1`` once it exceeds the value at place ``ceil(k * n / grades)`` of the
    sorted rows. Rows are sorted in ranges, so no task holds them all; ``key`` is unique.
    """
    n = rows.count()
    wanted = [-(-k * n // grades) - 1 for k in range(1, grades)]
    placed = with_position(rows.select(key, measure, F.lit(0).alias("_all")), ["_all"], [measure, key], "_place")
    # a place may be wanted for several grades when there are few rows
    found = placed.where(F.col("_place").isin(wanted)).withColumn("_place", F.explode(F.filter(
        F.lit(wanted), lambda w: w == F.col("_place"))))
    return found.agg(F.collect_list(measure).alias(measure))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spending of every customer with a rental, each graded from 1 to 5."""
    customers = write_table(
        customer_rental_summary(spark, data_dir).where("rentals > 0").select(
            "customer_id", F.col("latest_rental").alias("last_rental"), "rentals",
            F.coalesce("total_paid", F.lit(0).cast(MONEY_OUT)).alias("spent")),
        new_work_path(spark, "customer_value_scores"))
    scores = {"recency": "last_rental", "frequency": "rentals", "spending": "spent"}

    def graded(rows: DataFrame, score: str) -> DataFrame:
        measure = scores[score]
        limits = grade_limits(customers, "customer_id", measure).select(F.col(measure).alias("_limits"))
        grade = F.size(F.filter("_limits", lambda limit: limit < F.col(measure))) + 1
        return rows.join(F.broadcast(limits)).withColumn(score, grade).drop("_limits")

    return reduce(graded, scores, customers)


CUSTOMER_VALUE_SQL = """
WITH r AS (SELECT customer_id, max(rental_date) AS last_rental, count(*) AS rentals
           FROM (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
           GROUP BY customer_id),
p AS (SELECT customer_id, sum(amount) AS spent FROM (SELECT DISTINCT ON (payment_id) * FROM payment) GROUP BY customer_id),
c AS (SELECT r.*, CAST(coalesce(p.spent, 0) AS DECIMAL(22,2)) AS spent FROM r LEFT JOIN p ON p.customer_id = r.customer_id)
SELECT customer_id, last_rental, rentals, spent,
       CAST(1 + (5 * (rank() OVER (ORDER BY last_rental) - 1)) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + (5 * (rank() OVER (ORDER BY rentals) - 1)) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + (5 * (rank() OVER (ORDER BY spent) - 1)) // count(*) OVER () AS INTEGER) AS spending
FROM c
"""
