"""Rental reports end to end on a small schema built here (made-up rows)
covering the ranking, NULL and grouping rules."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from rowsmith.operators.relational import partitions_for
from rowsmith.plans import rental, rental_model
from rowsmith.sources.schemas import PAYMENT, RENTAL
from rowsmith.sources.tables import Tables

T0 = dt.datetime(2023, 1, 1)


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
        os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def shop(spark, scratch):
    f = os.path.join(scratch, "shop")
    _write(spark, f, "category", [(1, "Action", T0), (2, "animation", T0), (3, "Drama", T0),
                                  (4, "Archive", T0), (5, "Action", T0)],
           "category_id long, name string, last_update timestamp_ntz")
    _write(spark, f, "film", [(i, f"FILM {i}", None, 2020, Decimal("0.99"), 90, "PG", T0)
                              for i in range(1, 6)],
           "film_id long, title string, description string, release_year int, "
           "rental_rate decimal(4,2), length int, rating string, last_update timestamp_ntz")
    # film 1 in two categories named Action (ids 1 and 5); film 2 animation; film 3 Drama;
    # film 4 Action; a repeated pair; category 4 has no film
    _write(spark, f, "film_category", [(1, 1, T0), (1, 5, T0), (2, 2, T0), (3, 3, T0),
                                       (4, 1, T0), (4, 1, T0)],
           "film_id long, category_id long, last_update timestamp_ntz")
    _write(spark, f, "inventory", [(10 + i, i, 1, T0) for i in range(1, 6)],
           "inventory_id long, film_id long, store_id int, last_update timestamp_ntz")
    _write(spark, f, "city", [(1, "Aden", 1, T0), (2, "Kita-ku", 1, T0), (3, "Aden", 1, T0),
                              (4, "Zug", 1, T0)],
           "city_id long, city string, country_id long, last_update timestamp_ntz")
    _write(spark, f, "address", [(i, "x", "d", i, None, None, T0) for i in range(1, 5)],
           "address_id long, address string, district string, city_id long, "
           "postal_code string, phone string, last_update timestamp_ntz")
    _write(spark, f, "rental_customer",
           [(1, 1, "A", "B", None, 1, 1, T0), (2, 1, "C", "D", None, 2, 0, T0),
            (3, 1, "E", "F", None, 3, None, T0), (4, 1, "G", "H", None, 4, 2, T0)],
           "customer_id long, store_id int, first_name string, last_name string, "
           "email string, address_id long, active int, create_date timestamp_ntz")
    h = dt.timedelta(hours=1)
    rentals = [
        # Aden (customers 1 and 3, two city ids): film 2 (animation) 10h, film 1 (Action) 10h
        (1, T0, 12, 1, T0 + 10 * h, 1, T0), (2, T0, 11, 3, T0 + 10 * h, 1, T0),
        # Kita-ku: Drama returned 5h; Action (film 4) only open -> NULL hours win
        (3, T0, 13, 2, T0 + 5 * h, 1, T0), (4, T0, 14, 2, None, 1, T0),
        # Zug: animation 2.5 hours with a fraction of a second
        (5, T0, 12, 4, T0 + dt.timedelta(hours=2, minutes=30, microseconds=500), 1, T0),
        # rental 6 first returned, then re-opened by a newer version
        (6, T0, 15, 4, T0 + h, 1, T0), (6, T0, 15, 4, None, 1, T0 + h),
    ]
    _write(spark, f, "rental", rentals, RENTAL)
    pay = [(1, 1, 1, 1, Decimal("5.00"), T0), (2, 3, 1, 2, Decimal("2.50"), T0),
           (3, 2, 1, 3, Decimal("5.00"), T0), (3, 2, 1, 3, Decimal("5.00"), T0),
           (4, 2, 1, None, Decimal("9.00"), T0), (5, 4, 1, 5, Decimal("-1.00"), T0)]
    _write(spark, f, "payment", pay, PAYMENT)
    _write(spark, f, "actor", [(1, "ANN", "LEE", T0), (2, "ANN", "LEE", T0), (3, "BO", "KIM", T0)],
           "actor_id long, first_name string, last_name string, last_update timestamp_ntz")
    _write(spark, f, "film_actor", [(2, 1, T0), (1, 2, T0), (3, 3, T0), (1, 1, T0)],
           "actor_id long, film_id long, last_update timestamp_ntz")
    return f


def test_city_top_category_null_first_and_ties(spark, shop):
    got = sorted((r.city_name, r.category_name, r.total_hours)
                 for r in rental.rental_city_top_category(spark, shop).collect())
    # Aden (two city ids, one name): film 1 sits in two categories named Action, so its
    # 10 hours count twice (20) against animation's 10; Kita-ku (hyphen) ranks all
    # categories and its open-only Action (NULL hours) beats Drama; Zug: animation only
    assert got[:2] == [("Aden", "Action", 20.0), ("Kita-ku", "Action", None)]
    assert got[2][:2] == ("Zug", "animation")
    assert got[2][2] == pytest.approx((2.5 * 3600 + 0.0005) / 3600, rel=1e-15)
    assert len(got) == 3


def test_city_top_category_keeps_ties(spark, shop, scratch):
    from pyspark.sql import functions as F

    from rowsmith.operators.relational import leaders_per_group

    hours = rental.rental_hours_by_city_category(spark, shop).where(
        F.col("city_name") == "Aden").withColumn("total_hours", F.lit(10.0))
    assert leaders_per_group(hours, "city_name", "total_hours").count() == 2


def test_city_prefix_reading(spark, shop):
    got = sorted((r.city_name, r.category_name)
                 for r in rental.rental_city_top_category_city_prefix(spark, shop).collect())
    assert got == [("Aden", "Action"), ("Kita-ku", "Action")]


def test_films_per_category_merges_namesakes(spark, shop):
    got = {r.category_name: r.film_count
           for r in rental.rental_films_per_category(spark, shop).collect()}
    assert got == {"Action": 3, "animation": 1, "Drama": 1}


def test_city_activity_flags(spark, shop):
    got = {r.city_name: (r.active_customers, r.inactive_customers)
           for r in rental.rental_city_activity(spark, shop).collect()}
    assert got == {"Aden": (1, 0), "Kita-ku": (0, 1), "Zug": (0, 0)}


def test_top_revenue_category_tie_by_name(spark, shop):
    # film 1 (two Action ids) is credited 2.50 twice; the copied payment counts once,
    # the payment without a rental nowhere; Action and Drama tie and the name decides
    rev = rental.category_revenue(Tables(spark, shop))
    totals = {r.category_name: r.total_spent for r in rev.collect()}
    assert totals == {"Action": Decimal("5.00"), "animation": Decimal("4.00"),
                      "Drama": Decimal("5.00")}
    top = rental.rental_top_revenue_category(spark, shop).collect()
    assert [(r.category_name, r.total_spent) for r in top] == [("Action", Decimal("5.00"))]


def test_top_actors_namesakes_stay_apart(spark, shop):
    got = [tuple(r) for r in rental.rental_top_actors(spark, shop, k=2).collect()]
    # actor 1 (films 1 and 2, one credit repeated): rentals 1 + 2; actors 2 and 3 (one
    # rental each) are namesakes of 1 or tie with each other; ties go to the smaller id
    counts = {r.actor_id: r.rental_count for r in rental.actor_rental_counts(spark, shop).collect()}
    assert counts == {1: 3, 2: 1, 3: 1}
    assert got == [("ANN", "LEE", 3), ("ANN", "LEE", 1)]


def test_partitions_grow_with_the_rows(spark, shop, monkeypatch):
    assert [partitions_for(spark.range(n), 100) for n in (0, 100, 1001)] == [1, 1, 11]
    monkeypatch.setattr(rental_model, "partitions_for", lambda df: 9)
    plan = rental.category_monthly_revenue(spark, shop)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(rental_id" in line]
    assert len(dealt) == 2 and all(", 9)" in line for line in dealt)
