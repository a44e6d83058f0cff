"""Approximate quantiles: every reported value is an actual value of its group
whose rank lies within 0.01 n of the wanted rank, or is the nearest one in groups
too small for that bound to be reachable. Groups, n, min and max are exact."""

import numpy as np
from rowsmith.plans import census, rental
from tests.helpers import duck, sf_dir


def _check(values: np.ndarray, got, q: float) -> None:
    s = np.sort(values)
    n = len(s)
    ranks = np.nonzero(s == got)[0]
    assert ranks.size, f"{got} is not a value of the group"
    assert min(abs(ranks - q * (n - 1))) <= max(0.01 * n, 0.5) + 1e-9


def test_payment_amount_quantiles(spark):
    d = sf_dir("sf0.01")
    con = duck(d)
    rows = con.execute("""
        WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER
                       (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
        pay AS (SELECT DISTINCT ON (payment_id) * FROM payment),
        links AS (SELECT DISTINCT fc.film_id, fc.category_id, c.name FROM film_category fc
                  JOIN category c ON c.category_id = fc.category_id
                  WHERE fc.film_id IN (SELECT film_id FROM film))
        SELECT l.name, p.amount FROM pay p JOIN cur r ON p.rental_id = r.rental_id
        JOIN inventory i ON i.inventory_id = r.inventory_id JOIN links l ON l.film_id = i.film_id
    """).fetchall()
    groups: dict[str, list] = {}
    for name, amount in rows:
        groups.setdefault(name, []).append(float(amount))
    got = {r.category_name: r for r in rental.payment_amount_quantiles_approx(spark, d).collect()}
    assert set(got) == set(groups)
    for name, vals in groups.items():
        arr = np.array(vals)
        assert got[name].n == len(arr)
        _check(arr, float(got[name].p50), 0.5)
        _check(arr, float(got[name].p90), 0.9)


def test_census_age_quartiles(spark):
    d = sf_dir("odd")
    con = duck(d)
    got = census.census_age_profile_approx(spark, d).collect()
    exact = {(r[0], r[1]): r for r in con.execute(
        "SELECT race, sex, count(age), min(age), max(age) FROM census "
        "WHERE race IS NOT NULL AND sex IS NOT NULL GROUP BY race, sex").fetchall()}
    assert {(r.race, r.sex) for r in got} == set(exact)
    for r in got:
        _, _, n, mn, mx = exact[(r.race, r.sex)]
        assert (r.n, r.min, r.max) == (n, mn, mx)
        if n == 0:
            assert r.p25 is None
            continue
        ages = np.array([a for (a,) in con.execute(
            "SELECT age FROM census WHERE race = ? AND sex = ? AND age IS NOT NULL",
            [r.race, r.sex]).fetchall()])
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            _check(ages, v, q)
