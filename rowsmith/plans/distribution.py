"""Where a threshold sits in a distribution: film lengths against 60 minutes.

Lengths are whole minutes, so the exact percentile aggregate (whose buffer
holds one entry per distinct value) stays small for any number of films.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.expressions import percent_where
from rowsmith.operators.statistics import first_index_above
from rowsmith.sources.tables import Tables

DECILES = list(range(0, 101, 10))
PERCENTS = list(range(1, 101))


def _lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).film.select(F.col("length").cast("double").alias("v")) \
        .where(F.col("v").isNotNull())


def distribution_vs_threshold(spark: SparkSession, data_dir: str,
                              threshold: float = 60) -> DataFrame:
    """Mean, gap to the threshold, median, first whole percentile above the
    threshold, percentage of values above it and sample standard deviation,
    all from one aggregate."""
    v = F.col("v")
    out = _lengths(spark, data_dir).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.percentile(v, 0.5).alias("median"),
        F.percentile(v, [p / 100.0 for p in PERCENTS]).alias("_p"),
        percent_where(v > F.lit(threshold)).alias("pct_above"),
        F.stddev_samp(v).alias("std"))
    return out.select(
        "n", "mean", (F.col("mean") - F.lit(float(threshold))).alias("mean_gap"), "median",
        first_index_above(F.col("_p"), threshold, offset=1).alias("first_percentile_above"),
        F.when(F.col("n") > 0, F.col("pct_above")).alias("pct_above"), "std")


_PERCENT_LIST = ", ".join(f"{p / 100.0}" for p in PERCENTS)
_DECILE_LIST = ", ".join(f"{p / 100.0}" for p in DECILES)

DISTRIBUTION_SQL = f"""
WITH v AS (SELECT CAST(length AS DOUBLE) AS v FROM film WHERE length IS NOT NULL),
q AS (SELECT quantile_cont(v, [{_PERCENT_LIST}]) AS qs FROM v)
SELECT CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, avg(v) - 60 AS mean_gap,
       quantile_cont(v, 0.5) AS median,
       (SELECT CAST(nullif(list_position(list_transform(qs, lambda x: x > 60), true), 0) AS INT)
        FROM q) AS first_percentile_above,
       CASE WHEN count(v) > 0 THEN 100.0 * count(*) FILTER (WHERE v > 60) / count(v) END
         AS pct_above,
       stddev_samp(v) AS std
FROM v
"""


def film_length_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles 0, 10, ..., 100 of film length, one row each."""
    per = _lengths(spark, data_dir).agg(
        F.count("v").alias("n"),
        F.percentile("v", [p / 100.0 for p in DECILES]).alias("_p"))
    return (per.where(F.col("n") > 0)
               .select(F.posexplode("_p").alias("k", "value"))
               .select((F.col("k") * 10).cast("int").alias("p"), "value"))


DECILES_SQL = f"""
WITH q AS (SELECT quantile_cont(CAST(length AS DOUBLE), [{_DECILE_LIST}]) AS qs
           FROM film WHERE length IS NOT NULL)
SELECT CAST((k - 1) * 10 AS INT) AS p, qs[k] AS value
FROM q, range(1, 12) t(k) WHERE qs IS NOT NULL
"""
