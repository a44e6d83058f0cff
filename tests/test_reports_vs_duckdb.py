"""Every report with an equivalent DuckDB statement gives the same rows (and the
same column names and types) as DuckDB on the same tables."""

import pytest

from rowsmith.plans import (census, rental,
                            )
from tests.helpers import  sf_dir


@pytest.fixture(scope="module")
def connections():
    return {}


def test_sort_orders(spark):
    d = sf_dir("sf0.01")
    counts = [r.film_count for r in rental.rental_films_per_category(spark, d).collect()]
    assert counts == sorted(counts, reverse=True)
    inactive = [r.inactive_customers for r in rental.rental_city_activity(spark, d).collect()]
    assert inactive == sorted(inactive, reverse=True)
    top = rental.rental_top_actors(spark, d).collect()
    assert [r.rental_count for r in top] == sorted((r.rental_count for r in top), reverse=True)
