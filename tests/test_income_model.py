"""The fitted income model is the minimum it claims to be, and handles odd training rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowsmith.operators.regression import fit_logistic
from rowsmith.plans import census_model
from tests.helpers import sf_dir


def brute_force(x, y, penalty):
    """Plain gradient descent on the scaled features."""
    z = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / x.std(0, ddof=1)])
    ridge = np.array([0.0] + [penalty] * x.shape[1])
    w = np.zeros(z.shape[1])
    for _ in range(60_000):
        p = 1 / (1 + np.exp(-z @ w))
        w -= 0.5 * (z.T @ (p - y) / len(y) + 2 * ridge * w)
    return 1 / (1 + np.exp(-z @ w))


def test_fit_equals_gradient_descent(spark):
    draw = np.random.default_rng(3)
    x = draw.integers(0, 9, (200, 2)).astype(float)
    y = (x[:, 0] + draw.normal(0, 3, 200) > 5).astype(float)
    rows = spark.createDataFrame([(i, *map(float, a), int(b)) for i, (a, b) in enumerate(zip(x, y))],
                                 "id int, a double, b double, y int")
    model = fit_logistic(rows, ["a", "b"], "y", 0.005)
    got = [r[0] for r in rows.orderBy("id").select(model.probability()).collect()]
    assert np.allclose(got, brute_force(x, y, 0.005), atol=1e-9)


def test_constant_feature_and_separable_labels(spark):
    rows = spark.createDataFrame([(k, 7, int(k > 5)) for k in range(10)], "a int, b int, y int")
    model = fit_logistic(rows, ["a", "b"], "y", 0.005)
    assert model.scales[1] == 0
    p = [r[0] for r in rows.orderBy("a").select(model.probability()).collect()]
    assert p == sorted(p) and abs(sum(p) - 4) < 1e-9
    # far from the constant the feature still counts for nothing
    assert rows.withColumn("b", F.lit(900)).orderBy("a").select(model.probability()).first()[0] == p[0]


def census(spark, folder, *people):
    columns = ("row_id long, age long, workclass string, fnlwgt long, education string, education_num long, "
               "marital_status string, occupation string, relationship string, race string, sex string, "
               "capital_gain long, capital_loss long, hours_per_week long, native_country string, salary string")
    rows = [(i, age, "?", 1, None, 9, "Married-civ-spouse" if i % 2 else "Divorced", None, "Wife", "White", sex, 0, 0,
             hours, None, salary) for i, (age, sex, hours, salary) in enumerate(people)]
    spark.createDataFrame(rows, columns).write.parquet(os.path.join(folder, "census.parquet"))


def test_scores_of_unusable_people_and_unknown_salaries(spark, scratch):
    census(spark, scratch, (20, "Male", 40, "<=50K"), (50, "Female", 45, ">50K"), (60, "Male", 30, ">50K"),
           (44, "Male", 40, None), (None, "Male", 40, ">50K"), (30, None, 40, ">50K"), (30, "Male", None, None))
    got = {r.row_id: r.p_high for r in census_model.census_income_scores(spark, scratch).collect()}
    assert [i for i in range(7) if got[i] is None] == [4, 5, 6]
    assert got[0] + got[1] + got[2] == pytest.approx(2, abs=1e-9)


def test_one_class_gives_no_scores(spark, scratch):
    census(spark, scratch, (20, "Male", 40, "<=50K"), (50, "Female", 45, "<=50K"), (50, "Female", 45, None))
    assert [r.p_high for r in census_model.census_income_scores(spark, scratch).collect()] == [None] * 3


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mean_score_is_the_share_of_high_earners(spark, scale):
    d = sf_dir(scale)
    people = census_model.with_features(spark.read.parquet(f"{d}/census.parquet")).dropna()
    scored = people.join(census_model.census_income_scores(spark, d), "row_id")
    assert scored.count() == people.count()
    assert abs(scored.agg(F.avg("p_high") - F.avg("high")).first()[0]) < 1e-9
