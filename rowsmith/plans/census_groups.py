"""Combinations of traits that many people share, and how often they go with a high income."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.plans.census import HIGH
from rowsmith.sources.tables import Tables

TRAITS = ("workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country")


def census_income_groups(spark: SparkSession, data_dir: str, least_percent: int = 1) -> DataFrame:
    """Every combination of trait labels held by enough people, with its share of high earners and lift.

    A group can only be large if each of its labels is, and at most ``100 / least_percent`` labels
    of a trait are. Other labels are blanked first and equal rows counted, so all combinations are
    taken of few distinct rows, however long the census is.
    """
    rows = Tables(spark, data_dir).census.select(*TRAITS, (F.col("salary") == HIGH).alias("high"))
    total, high = rows.agg(F.count(F.lit(1)), F.count_if("high")).first()
    labels = (rows.select(F.inline(F.array(*[F.struct(F.lit(t).alias("trait"), F.col(t).alias("label")) for t in TRAITS])))
              .groupBy("trait", "label").agg(F.count(F.lit(1)).alias("n")))
    common = labels.where(F.col("label").isNotNull() & (F.col("n") * 100 >= total * least_percent)).collect()
    kept = {t: [r.label for r in common if r.trait == t] for t in TRAITS}
    distinct = (rows.groupBy(*[F.when(F.col(t).isin(kept[t]), F.col(t)).alias(t) for t in TRAITS])
                .agg(F.count(F.lit(1)).alias("n"), F.count_if("high").alias("high_n")))
    # a null in a trait that the group is about stands for blanked labels, which make no group
    meant = reduce(and_, [(F.grouping(t) == 1) | F.col(t).isNotNull() for t in TRAITS])
    groups = (distinct.cube(*TRAITS).agg(F.sum("n").alias("n"), F.sum("high_n").alias("high_n"), meant.alias("_meant"))
              .where(F.col("_meant") & (F.col("n") * 100 >= total * least_percent)
                     & F.coalesce(*[F.col(t) for t in TRAITS]).isNotNull()))
    share = F.col("high_n") / F.col("n")
    return groups.select(*TRAITS, "n", "high_n", share.alias("high_share"),
                         (share / F.lit(high / total) if high else F.lit(None).cast("double")).alias("lift"))


INCOME_GROUPS_SQL = f"""
WITH g AS (
  SELECT {', '.join(TRAITS)}, count(*) AS n, count(*) FILTER (WHERE salary = '>50K') AS high_n,
         {' AND '.join(f'(grouping({t}) = 1 OR {t} IS NOT NULL)' for t in TRAITS)} AS meant,
         {' + '.join(f'grouping({t})' for t in TRAITS)} AS open_traits
  FROM census GROUP BY CUBE ({', '.join(TRAITS)}))
SELECT {', '.join(TRAITS)}, CAST(n AS BIGINT) AS n, CAST(high_n AS BIGINT) AS high_n, high_n / n AS high_share,
       high_n / n / nullif((SELECT count(*) FILTER (WHERE salary = '>50K') / count(*) FROM census), 0) AS lift
FROM g WHERE meant AND open_traits < 8 AND n * 100 >= (SELECT count(*) FROM census)
"""
