"""User callbacks and the seeded generator."""

import pandas as pd
from pyspark.sql import functions as F

from rowsmith.operators.callbacks import filter_with, group_reduce
from rowsmith.sources.generate import uniform_integers
from tests.helpers import sf_dir


def high_share(s: pd.Series) -> float:
    return float((s == ">50K").mean() * 100.0)


def test_group_reduce_matches_native(spark):
    census = spark.read.parquet(f"{sf_dir('odd')}/census.parquet").where(
        F.col("occupation").isNotNull())
    got = {r.occupation: r.result for r in
           group_reduce(census, ["occupation"], "salary", high_share).collect()}
    native = {r.occupation: r.p for r in census.groupBy("occupation").agg(
        (F.count_if(F.coalesce(F.col("salary") == ">50K", F.lit(False))) * 100.0
         / F.count("*")).alias("p")).collect()}
    assert got.keys() == native.keys()
    for k in got:
        assert abs(got[k] - native[k]) < 1e-9


def test_filter_with_matches_native(spark):
    census = spark.read.parquet(f"{sf_dir('odd')}/census.parquet")

    def long_week(hours: pd.Series, age: pd.Series) -> pd.Series:
        return (hours > 40) & (age < 30)

    got = filter_with(census, ["hours_per_week", "age"], long_week).count()
    assert got == census.where((F.col("hours_per_week") > 40) & (F.col("age") < 30)).count()


def test_uniform_integers_partition_independent(spark):
    a = uniform_integers(spark, 5000, 3, 9, seed=7, partitions=1).orderBy("pos").collect()
    b = uniform_integers(spark, 5000, 3, 9, seed=7, partitions=13).orderBy("pos").collect()
    assert a == b
    values = [r.value for r in a]
    assert min(values) == 3 and max(values) == 8
    counts = pd.Series(values).value_counts()
    assert counts.min() > 5000 / 6 * 0.8
    c = uniform_integers(spark, 5000, 3, 9, seed=8).orderBy("pos").collect()
    assert a != c
