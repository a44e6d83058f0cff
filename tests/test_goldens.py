"""The worked examples: small inputs built here with their stated answers."""

import math
import random

import pytest
from pyspark.sql import functions as F

from rowsmith.operators.comparisons import all_close_report, multiset_compare
from rowsmith.operators.relational import keep_first
from rowsmith.operators.sequences import with_previous, with_runs, zero_first_max
from rowsmith.plans import distribution, series


def series_df(spark, values, sid=1):
    return spark.createDataFrame([(sid, i, v) for i, v in enumerate(values)],
                                 "series_id long, pos long, value long")


def rows_df(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "row_id long, vals array<long>")


def test_multiset_equal(spark):
    a = spark.createDataFrame([(1, v) for v in [1, 2, 2, 4]], "g long, v long")
    b = spark.createDataFrame([(1, v) for v in [4, 2, 1, 2]], "g long, v long")
    r = multiset_compare(a, b, ["g"], "v").collect()[0]
    assert (r.a_size, r.b_size, r.equal) == (4, 4, True)


def test_max_after_zero(spark):
    prev = with_previous(series_df(spark, [6, 2, 0, 3, 0, 0, 5, 7, 0]), ["series_id"],
                         ["pos"], "value")
    out = prev.agg(F.max(F.when(F.col("prev") == 0, F.col("value")))).collect()[0][0]
    assert out == 5


def test_run_length_encode(spark):
    runs = with_runs(series_df(spark, [2, 2, 2, 3, 3, 3, 5]), ["series_id"], ["pos"], "value")
    got = (runs.groupBy("run_no").agg(F.min("value").alias("v"), F.count("*").alias("n"))
           .orderBy("run_no").collect())
    assert [(r.v, r.n) for r in got] == [(2, 3), (3, 3), (5, 1)]


def test_negate_between(spark, scratch):
    values = [3, 4, 7, 8, 0, None, -5]
    rows = [(k, 1, None if v is None else v * 10.0 + 9.5) for k, v in enumerate(values)] + [(99, None, 50.0)]
    spark.createDataFrame(rows, "event_id long, user_id long, value double").write.parquet(f"{scratch}/events.parquet")
    got = series.negate_between(spark, scratch).orderBy("pos").collect()
    assert [r.value for r in got] == [3, -4, -7, 8, 0, None, -5]


def test_replace_first_max(spark):
    out = zero_first_max(series_df(spark, [5, 9, 2, 9]), ["series_id"], "pos", "value")
    assert [r.value for r in out.orderBy("pos").collect()] == [5, 0, 2, 9]


CONTAIN_ROWS = [[1, 2, 3], [4, 5, 6], [7, 8, 9], [10, 11, 12], [1, 4, 7], [2, 5, 8], [3, 6, 9],
                [10, 11, 12]]


def test_distinct_keep_first(spark):
    rows = [[1, 2, 3], [4, 5, 6], [1, 2, 3], [7, 8, 9], [4, 5, 6], [10, 11, 12], [7, 8, 9],
            [1, 2, 3]]
    out = keep_first(rows_df(spark, rows), F.col("vals"), "row_id").collect()
    assert sorted(r.row_id for r in out) == [0, 1, 3, 5]
    assert sum(r.copies for r in out) == 8


# Calorie tally of the distribution example: value -> count.
CALORIES = {50: 3, 70: 2, 80: 1, 90: 7, 100: 17, 110: 29, 120: 10, 130: 2, 140: 3, 150: 2, 160: 1}


def test_distribution_example(spark, scratch):
    lengths = [v for v, n in CALORIES.items() for _ in range(n)] + [None]
    spark.createDataFrame([(k, v) for k, v in enumerate(lengths)], "film_id long, length int").write.parquet(
        f"{scratch}/film.parquet")
    r = distribution.distribution_vs_threshold(spark, scratch).first()
    assert (r.n, r.median, r.first_percentile_above) == (77, 110, 4)
    assert r.mean == pytest.approx(106.883117, abs=1e-6) and r.mean_gap == pytest.approx(46.883117, abs=1e-6)
    assert r.pct_above == pytest.approx(96.103896, abs=1e-6) and r.std == pytest.approx(19.484119, abs=1e-6)
    deciles = distribution.film_length_deciles(spark, scratch).orderBy("p").collect()
    assert [d.value for d in deciles] == pytest.approx([50, 90, 100, 100, 110, 110, 110, 110, 120, 124, 160])


def test_all_close_tolerance(spark):
    a = spark.createDataFrame([(1, 1.0), (2, 100.0), (3, 5.0), (4, 7.0)], "k long, a double")
    b = spark.createDataFrame([(1, 1.0 + 5e-6), (2, 100.0 + 2e-3), (3, 5.0), (5, 1.0)],
                              "k long, b double")
    r = all_close_report(a, b, ["k"], "a", "b").collect()[0]
    assert (r.compared, r.far, r.unmatched, r.all_close) == (3, 1, 2, False)


def test_rows_at_max_and_aligned_ratio(spark):
    from rowsmith.operators.relational import aligned_ratio, rows_at_max

    df = spark.createDataFrame([(1, 5), (2, 9), (3, 9), (4, None)], "id long, h long")
    assert sorted(r.id for r in rows_at_max(df, "h").collect()) == [2, 3]
    empty = spark.createDataFrame([(1, None)], "id long, h long")
    assert rows_at_max(empty, "h").count() == 0
    num = spark.createDataFrame([("a", 1), ("b", 3)], "k string, x long")
    den = spark.createDataFrame([("a", 4), ("c", 2), ("b", 0)], "k string, y long")
    got = {r.k: r.ratio for r in aligned_ratio(num, den, ["k"], "x", "y").collect()}
    assert got == {"a": 0.25, "b": None, "c": None}


def test_relabel_unmapped_is_null(spark):
    from rowsmith.functions.expressions import relabel

    df = spark.createDataFrame([("Married-civ-spouse",), ("Divorced",), (None,)], "m string")
    got = [r[0] for r in df.select(relabel("m", {"Married-civ-spouse": "married",
                                                 "Never-married": "single"})).collect()]
    assert got == ["married", None, None]


def test_census_sectors_and_pay_gap(spark, scratch):
    from rowsmith.plans import census
    from rowsmith.sources import schemas

    def row(row_id, workclass, occupation, sex, salary):
        given = dict(row_id=row_id, workclass=workclass, occupation=occupation, sex=sex, salary=salary)
        return tuple(given.get(f.name) for f in schemas.CENSUS)

    # people made up for the test
    people = [row(0, "Private", "Smith", "Female", ">50K"), row(1, "private", "Smith", "Female", None),
              row(2, "?", "Smith", "Male", ">50K"), row(3, "Local-gov", "Nurse", "Male", "<=50K"),
              row(4, "?", "Cook", "Female", ">50K"), row(5, None, "Nurse", "Female", ">50K")]
    spark.createDataFrame(people, schemas.CENSUS).write.parquet(scratch + "/census.parquet")
    labels = census.census_sector_labels(spark, scratch, scratch + "/missing")
    assert {r.row_id: r.sector for r in labels.collect()} == {
        0: "private", 1: None, 2: None, 3: "public", 4: None, 5: None}
    assert {tuple(r) for r in spark.read.parquet(scratch + "/missing").collect()} == {("private", 1), ("?", 2)}
    assert {tuple(r) for r in census.census_pay_gap_by_occupation(spark, scratch).collect()} == {
        ("Smith", 0.5, 1.0, 0.5), ("Nurse", 1.0, 0.0, None), ("Cook", 1.0, None, None)}
