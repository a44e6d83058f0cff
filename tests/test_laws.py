"""Laws the jobs promise, checked on the sample tables."""

import pytest
from pyspark.sql import functions as F
from rowsmith.plans import census, distribution, rental, series
from rowsmith.sources.tables import Tables
from tests.helpers import sf_dir


@pytest.fixture(scope="module")
def d():
    return sf_dir("odd")


def test_run_lengths_sum_to_series_size(spark, d):
    runs = series.run_length_encode(spark, d)
    per = runs.groupBy("series_id").agg(F.sum("run_length").alias("n"))
    sizes = series.series_view(Tables(spark, d).events).groupBy("series_id").count()
    assert per.join(sizes, "series_id", "full").where(
        F.col("n").isNull() | F.col("count").isNull() | (F.col("n") != F.col("count"))).count() == 0
    # adjacent runs differ unless one is NULL
    w = runs.alias("a").join(runs.alias("b"), (F.col("a.series_id") == F.col("b.series_id"))
                             & (F.col("b.run_no") == F.col("a.run_no") + 1))
    assert w.where(F.col("a.value") == F.col("b.value")).count() == 0


def test_rating_streaks_cover_every_rental(spark, d):
    streaks = series.customer_rating_streaks(spark, d)
    t = Tables(spark, d)
    from rowsmith.plans.rental_model import current_rentals

    joined = (current_rentals(t, ["rental_id", "inventory_id", "customer_id"])
              .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
              .join(t.film.select("film_id"), "film_id").count())
    assert streaks.agg(F.sum("run_length")).first()[0] == joined


def test_top_actors_are_the_head_of_the_ranking(spark, d):
    full = rental.actor_rental_counts(spark, d).orderBy(F.desc("rental_count"), "actor_id")
    head = [(r.first_name, r.last_name, r.rental_count) for r in full.limit(10).collect()]
    top = [tuple(r) for r in rental.rental_top_actors(spark, d).collect()]
    assert top == head


def test_country_shares_sum(spark, d):
    shares = census.census_country_shares(spark, d)
    total = shares.agg(F.sum("share")).first()[0]
    c = Tables(spark, d).census
    want = c.where(F.col("native_country").isNotNull()).count() / c.count()
    assert total == pytest.approx(want, abs=1e-12)
    assert shares.where((F.col("share") < 0) | (F.col("share") > 1)).count() == 0


def test_deciles_never_decrease(spark, d):
    vals = [r.value for r in distribution.film_length_deciles(spark, d).orderBy("p").collect()]
    assert len(vals) == 11 and vals == sorted(vals)


def test_results_survive_repartitioning(spark, d):
    from rowsmith.operators.sequences import with_runs

    view = series.series_view(Tables(spark, d).events)
    a = with_runs(view, ["series_id"], ["pos", "value"], "value", chunks=3)
    b = with_runs(view.repartition(11), ["series_id"], ["pos", "value"], "value", chunks=17)
    key = ["series_id", "pos", "value", "run_no"]
    assert sorted(map(tuple, a.select(*key).collect()), key=repr) == \
        sorted(map(tuple, b.select(*key).collect()), key=repr)
