"""Physical plan checks: filters and column pruning reach the scan, the
reports evaluate no Python, and skew-prone windows are not keyed by the
series alone."""

import re

from pyspark.sql import functions as F

from rowsmith.operators.sequences import _chunked
from rowsmith.plans import census, rental, series
from tests.helpers import sf_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_pruning_reach_parquet(spark):
    p = plan(census.census_max_age(spark, sf_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(race), IsNotNull(sex), EqualTo(race," in p
    assert "ReadSchema: struct<age:bigint,race:string,sex:string>" in p


def test_reports_stay_in_the_jvm(spark):
    d = sf_dir("sf0.01")
    for df in [rental.rental_city_top_category(spark, d), census.census_age_profile(spark, d),
               series.run_length_encode(spark, d)]:
        p = plan(df)
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_series_windows_are_chunked(spark):
    p = plan(series.max_after_zero(spark, sf_dir("sf0.01")))
    assert re.search(r"Window \[.*\], \[series_id#\d+L?, _chunk#\d+\]", p)
    # one long series is dealt over the chunks, in order
    rows = spark.range(5000).selectExpr("7L as s", "id as p")
    chunks = (_chunked(rows, ["s"], ["p"], 8, None).groupBy("_chunk")
              .agg(F.min("p").alias("first"), F.max("p").alias("last")).orderBy("_chunk").collect())
    assert len(chunks) == 8
    assert all(a.last + 1 == b.first for a, b in zip(chunks, chunks[1:]))


def test_leaders_are_cut_before_the_shuffle(spark):
    p = plan(rental.rental_city_top_category(spark, sf_dir("sf0.01")))
    assert "WindowGroupLimit" in p and "Partial" in p
