"""Who earns a high income: a model fitted to the census, and a score for every person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.regression import fit_logistic
from rowsmith.plans.census import HIGH
from rowsmith.sources.tables import Tables

FEATURES = ["age", "education_num", "hours_per_week", "married", "male"]
PENALTY = 0.005


def with_features(census: DataFrame) -> DataFrame:
    """Adds ``married``, ``male`` (null if the sex is unknown) and ``high`` (null if the salary is)."""
    return census.select(
        "row_id", "age", "education_num", "hours_per_week",
        F.col("marital_status").startswith("Married").cast("int").alias("married"),
        (F.col("sex") == "Male").cast("int").alias("male"), (F.col("salary") == HIGH).cast("int").alias("high"))


def census_income_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's estimated chance of a high income, whether or not their salary is known.

    Null for people of unknown age, working week or sex, and for everyone if all known salaries
    are of one class.
    """
    people = with_features(Tables(spark, data_dir).census)
    model = fit_logistic(people, FEATURES, "high", PENALTY)
    chance = F.lit(None).cast("double") if model is None else model.probability()
    return people.select("row_id", chance.alias("p_high"))
