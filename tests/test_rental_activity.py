"""Hand-made rentals for the activity reports, the wide table, recommendations and actor ranks."""

import datetime as dt
import os

from pyspark.sql import functions as F

from rowsmith.plans import census, rental, rental_activity
from rowsmith.sources import schemas
from tests.test_income_model import census as write_census


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def at(day, hour=0, micros=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day - 1, hours=hour, microseconds=micros)


def feed(spark, folder, *rentals):
    """Rentals (rental_id, customer_id, inventory_id, start, return)."""
    write(spark, folder, "rental", [(r, start, copy, customer, back, 1, at(90)) for r, customer, copy, start, back in rentals],
          schemas.RENTAL)


def test_out_at_the_end_of_the_day(spark, scratch):
    write(spark, scratch, "inventory", [(1, 7, 5)], "inventory_id long, film_id long, store_id int")
    feed(spark, scratch,
         (1, 1, 1, at(1, 10), at(3)),  # back at midnight: still out when day 2 ends
         (2, 1, 1, at(1, 11), at(1, 12)),
         (3, 1, 1, at(3, 9), at(2, 9)),  # returned before it began: never out
         (4, 1, 1, at(3, 9), None),
         (5, 1, 99, at(3, 9), None))  # no such copy
    got = rental_activity.rental_daily_out_by_store(spark, scratch).orderBy("day").collect()
    assert [(r.day.day, r.rented, r.returned, r.out_at_end) for r in got] == [(1, 2, 1, 1), (2, 0, 1, 1), (3, 2, 1, 1)]


def test_late_by_a_fraction_of_a_second(spark, scratch):
    write(spark, scratch, "inventory", [(1, 7, 5), (2, 8, 5), (3, 9, 5)], "inventory_id long, film_id long, store_id int")
    write(spark, scratch, "film_rental_terms", [(7, 3), (8, None)], "film_id long, rental_duration int")
    feed(spark, scratch, (1, 1, 1, at(1, 10), at(4, 10)), (2, 1, 1, at(1, 10), at(4, 10, 1)), (3, 1, 1, at(1), None),
         (4, 1, 1, at(9), at(2)), (5, 1, 2, at(1), at(30)), (6, 1, 3, at(1), at(30)), (7, 1, 1, at(20), at(40)))
    got = rental_activity.rental_late_returns_by_store(spark, scratch).orderBy("month").collect()
    assert [(r.store_id, r.month.month, r.returns, r.late_returns) for r in got] == [(5, 1, 3, 1), (5, 2, 1, 1)]


def test_cohorts_over_a_year_end(spark, scratch):
    feed(spark, scratch, (1, 1, 1, dt.datetime(2023, 11, 30), None), (2, 1, 1, at(1), None), (3, 1, 1, at(2), None),
         (4, 2, 1, dt.datetime(2023, 11, 1), None), (5, 3, 1, at(1), None))
    got = rental_activity.rental_cohort_retention(spark, scratch).orderBy("cohort_month", "months_later").collect()
    assert [(str(r.cohort_month), *r[1:]) for r in got] == [
        ("2023-11-01", 0, 2, 2, 1.0), ("2023-11-01", 2, 1, 2, 0.5), ("2024-01-01", 0, 1, 1, 1.0)]


def test_splitting_a_weight_changes_nothing(spark, scratch):
    write_census(spark, scratch, (20, "Male", 40, "<=50K"), (50, "Male", 40, ">50K"), (None, "Male", 40, None))
    rows = spark.read.parquet(f"{scratch}/census.parquet").withColumn("education", F.lit("HS-grad"))
    for name, weights in (("whole", {0: [6], 1: [4], 2: [10]}), ("split", {0: [1, 5], 1: [2, 2], 2: [3, 7]})):
        parts = spark.createDataFrame([(i, w) for i, ws in weights.items() for w in ws], "row_id long, fnlwgt long")
        rows.drop("fnlwgt").join(parts, "row_id").select(*rows.columns).write.parquet(f"{scratch}/{name}/census.parquet")
    got = [tuple(census.census_population_by_education(spark, f"{scratch}/{n}").first()) for n in ("whole", "split")]
    assert got == [("HS-grad", 20, 0.2, 20)] * 2


def test_top_actors_in_category_keep_ties_and_namesakes(spark, scratch):
    write(spark, scratch, "category", [(1, "Children"), (2, "Children"), (3, "children")], "category_id long, name string")
    write(spark, scratch, "film", [(f,) for f in range(1, 7)], "film_id long")
    write(spark, scratch, "film_category", [(1, 1), (1, 2), (2, 1), (3, 2), (4, 1), (5, 3), (99, 1)], "film_id long, category_id long")
    write(spark, scratch, "actor", [(1, "ANN", "LEE"), (2, "ANN", "LEE"), (3, "Bo", "Ek"), (4, "Cy", "Ray"), (5, "Di", "Fox"),
                                    (6, "Ed", "Orr")], "actor_id long, first_name string, last_name string")
    credits = {1: [1, 2, 3, 4], 2: [1, 2, 3], 3: [1, 2, 3, 99], 4: [1, 1, 2], 5: [4], 6: [5, 6]}
    write(spark, scratch, "film_actor", [(a, f) for a, films in credits.items() for f in films], "actor_id long, film_id long")
    got = rental.rental_top_actors_in_category(spark, scratch).collect()
    assert sorted(map(tuple, got)) == [("ANN", "LEE", 3), ("ANN", "LEE", 4), ("Bo", "Ek", 3), ("Cy", "Ray", 2)]
