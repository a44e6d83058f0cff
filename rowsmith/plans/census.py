"""Census income reports.

One person per census row. Group keys that are NULL are dropped (a NULL sex
is nobody's sex), but every row stays in denominators such as "all people".
'?' is an ordinary label. A high earner has salary '>50K'. Percentages that
are rounded use half-to-even rounding on the binary value.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.functions.expressions import (
    AGE_GROUP_LABELS,
    bin_label,
    bin_ordinal,
    count_where,
    flag_in_list,
    relabel,
    round_half_even,
)
from rowsmith.operators.callbacks import filter_with, group_mean_of
from rowsmith.operators.relational import aligned_ratio, keep_first, rows_at_max, top_k
from rowsmith.operators.statistics import approx_summary, summary
from rowsmith.session import new_work_path
from rowsmith.sources.sinks import write_table
from rowsmith.sources.tables import Tables

HIGH = ">50K"
LOW = "<=50K"

# Degrees that count as higher education.
HIGHER_DEGREES = ("Bachelors", "Prof-school", "Assoc-acdm", "Assoc-voc", "Masters", "Doctorate")


def _census(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).census


def _is_high() -> F.Column:
    return F.col("salary") == F.lit(HIGH)


def census_count_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of people of each (non-null) sex."""
    c = _census(spark, data_dir)
    return (c.where(F.col("sex").isNotNull()).groupBy("sex")
             .agg(F.count(F.lit(1)).alias("n")))


COUNT_BY_SEX_SQL = """
SELECT sex, CAST(count(*) AS BIGINT) AS n FROM census WHERE sex IS NOT NULL GROUP BY sex
"""


def census_mean_age(spark: SparkSession, data_dir: str, sex: str = "Male") -> DataFrame:
    """Mean of the non-null ages of one sex; no row when there is none."""
    c = _census(spark, data_dir)
    return (c.where(F.col("sex") == sex)
             .agg(F.avg(F.col("age").cast("double")).alias("mean_age"),
                  F.count("age").alias("_n"))
             .where(F.col("_n") > 0).select("mean_age"))


MEAN_AGE_SQL = """
SELECT avg(age)::DOUBLE AS mean_age FROM census WHERE sex = 'Male' HAVING count(age) > 0
"""


def census_country_share(spark: SparkSession, data_dir: str,
                         country: str = "United-States") -> DataFrame:
    """Fraction of all census rows whose native country is ``country``."""
    c = _census(spark, data_dir)
    return c.agg(F.coalesce(
        F.try_divide(count_where(F.col("native_country") == country).cast("double"),
                     F.count(F.lit(1)).cast("double")), F.lit(0.0)).alias("share"))


COUNTRY_SHARE_SQL = """
SELECT coalesce(count(*) FILTER (WHERE native_country = 'United-States')::DOUBLE
                / nullif(count(*), 0), 0.0) AS share FROM census
"""


def census_country_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every native country's row count and share of all rows (NULL country
    rows count in the total only)."""
    c = _census(spark, data_dir)
    per = c.groupBy("native_country").agg(F.count(F.lit(1)).alias("n"))
    # one row per distinct country label: a small, bounded set of rows
    total = F.sum("n").over(Window.partitionBy())
    return (per.withColumn("share", F.col("n").cast("double") / total.cast("double"))
               .where(F.col("native_country").isNotNull())
               .select("native_country", "n", "share"))


COUNTRY_SHARES_SQL = """
SELECT native_country, CAST(count(*) AS BIGINT) AS n,
       count(*)::DOUBLE / (SELECT count(*) FROM census) AS share
FROM census WHERE native_country IS NOT NULL GROUP BY native_country
"""


def census_age_by_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of age per salary class."""
    c = _census(spark, data_dir)
    age = F.col("age").cast("double")
    return (c.where(F.col("salary").isNotNull()).groupBy("salary")
             .agg(F.avg(age).alias("mean_age"), F.stddev_samp(age).alias("std_age")))


AGE_BY_SALARY_SQL = """
SELECT salary, avg(age)::DOUBLE AS mean_age, stddev_samp(age)::DOUBLE AS std_age
FROM census WHERE salary IS NOT NULL GROUP BY salary
"""


def census_high_earners_educated(spark: SparkSession, data_dir: str,
                                 degrees: Sequence[str] = HIGHER_DEGREES) -> DataFrame:
    """Whether every high earner holds one of ``degrees`` (true when none exist)."""
    c = _census(spark, data_dir)
    bad = _is_high() & ~flag_in_list("education", degrees)
    return c.agg((count_where(bad) == 0).alias("all_educated"))


HIGH_EARNERS_EDUCATED_SQL = """
SELECT count(*) FILTER (WHERE salary = '>50K' AND coalesce(education IN
  ('Bachelors','Prof-school','Assoc-acdm','Assoc-voc','Masters','Doctorate'), false) = false) = 0
  AS all_educated FROM census
"""


def census_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age count, mean, sample std, min, quartiles and max per (race, sex)."""
    c = _census(spark, data_dir).where(F.col("race").isNotNull() & F.col("sex").isNotNull())
    return summary(c, ["race", "sex"], "age")


AGE_PROFILE_SQL = """
SELECT race, sex, CAST(count(age) AS BIGINT) AS n, avg(age)::DOUBLE AS mean,
       stddev_samp(age)::DOUBLE AS std, min(age)::DOUBLE AS min,
       quantile_cont(age, 0.25)::DOUBLE AS p25, quantile_cont(age, 0.5)::DOUBLE AS p50,
       quantile_cont(age, 0.75)::DOUBLE AS p75, max(age)::DOUBLE AS max
FROM census WHERE race IS NOT NULL AND sex IS NOT NULL GROUP BY race, sex
"""


def census_age_profile_approx(spark: SparkSession, data_dir: str,
                              accuracy: int = 10000) -> DataFrame:
    """Exact n, min, max and approximate age quartiles per (race, sex)."""
    c = _census(spark, data_dir).where(F.col("race").isNotNull() & F.col("sex").isNotNull())
    return approx_summary(c, ["race", "sex"], "age", accuracy=accuracy)


def census_max_age(spark: SparkSession, data_dir: str, race: str = "Asian-Pac-Islander",
                   sex: str = "Male") -> DataFrame:
    """Greatest age among people of one race and sex (NULL when none)."""
    c = _census(spark, data_dir)
    return (c.where((F.col("race") == race) & (F.col("sex") == sex))
             .agg(F.max("age").alias("max_age")))


MAX_AGE_SQL = """
SELECT max(age) AS max_age FROM census WHERE race = 'Asian-Pac-Islander' AND sex = 'Male'
"""


def census_marital_earnings(spark: SparkSession, data_dir: str, sex: str = "Male",
                            prefix: str = "Married") -> DataFrame:
    """High-earner percentage of married and single people of one sex, and
    which of the two is strictly higher (both false on a tie, NULL if alone)."""
    c = _census(spark, data_dir)
    status = F.when(F.col("marital_status").startswith(prefix), "married").otherwise("single")
    per = (c.where((F.col("sex") == sex) & F.col("marital_status").isNotNull())
            .groupBy(status.alias("status"))
            .agg(round_half_even(
                F.try_divide(count_where(_is_high()).cast("double") * 100.0,
                             F.count(F.lit(1)).cast("double")), 2).alias("high_pct")))
    # at most two rows remain, so a window over all of them is cheap
    w = Window.partitionBy()
    n_status = F.count(F.lit(1)).over(w)
    other = F.max("high_pct").over(w)
    lowest = F.min("high_pct").over(w)
    is_higher = (F.when(n_status < 2, F.lit(None).cast("boolean"))
                  .otherwise((F.col("high_pct") == other) & (other > lowest)))
    return per.select("status", "high_pct", is_higher.alias("is_higher"))


MARITAL_EARNINGS_SQL = """
WITH per AS (
  SELECT CASE WHEN starts_with(marital_status, 'Married') THEN 'married' ELSE 'single' END
           AS status,
         round_even(100.0 * count(*) FILTER (WHERE salary = '>50K') / count(*), 2)::DOUBLE
           AS high_pct
  FROM census WHERE sex = 'Male' AND marital_status IS NOT NULL GROUP BY 1)
SELECT status, high_pct,
       CASE WHEN count(*) OVER () < 2 THEN NULL
            ELSE high_pct = max(high_pct) OVER () AND max(high_pct) OVER () > min(high_pct) OVER ()
       END AS is_higher
FROM per
"""


def census_rows_at_max_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every census row working the longest week: row_id, hours_per_week, salary."""
    c = _census(spark, data_dir).select("row_id", "hours_per_week", "salary")
    return rows_at_max(c, "hours_per_week")


ROWS_AT_MAX_HOURS_SQL = """
SELECT row_id, hours_per_week, salary FROM census
WHERE hours_per_week = (SELECT max(hours_per_week) FROM census)
"""


def census_longest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest working week, how many work it and their high-earner percentage."""
    c = _census(spark, data_dir).where(F.col("hours_per_week").isNotNull())
    per = c.groupBy("hours_per_week").agg(
        F.count(F.lit(1)).alias("n"), count_where(_is_high()).alias("_high"))
    top = top_k(per, 1, [F.desc("hours_per_week")])
    return top.select(F.col("hours_per_week").alias("max_hours"), "n",
                      (F.col("_high").cast("double") * 100.0 / F.col("n")).alias("high_pct"))


LONGEST_HOURS_SQL = """
SELECT hours_per_week AS max_hours, CAST(count(*) AS BIGINT) AS n,
       100.0 * count(*) FILTER (WHERE salary = '>50K') / count(*) AS high_pct
FROM census WHERE hours_per_week = (SELECT max(hours_per_week) FROM census)
GROUP BY hours_per_week
"""


def census_hours_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly hours per native country for each salary class, 1 place."""
    c = _census(spark, data_dir).where(
        F.col("native_country").isNotNull() & F.col("salary").isNotNull()
        & F.col("hours_per_week").isNotNull())
    # the pivot values are declared, so no extra job is run to discover them
    piv = (c.groupBy("native_country")
            .pivot("salary", [LOW, HIGH])
            .agg(F.avg(F.col("hours_per_week").cast("double"))))
    return piv.select("native_country",
                      round_half_even(F.col(LOW), 1).alias("hours_low"),
                      round_half_even(F.col(HIGH), 1).alias("hours_high"))


HOURS_PIVOT_SQL = """
SELECT native_country,
       round_even(avg(hours_per_week) FILTER (WHERE salary = '<=50K') * 10, 0) / 10 AS hours_low,
       round_even(avg(hours_per_week) FILTER (WHERE salary = '>50K') * 10, 0) / 10 AS hours_high
FROM census WHERE native_country IS NOT NULL AND salary IS NOT NULL
  AND hours_per_week IS NOT NULL
GROUP BY native_country
"""


def census_education_hours_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly hours per education level for each salary class, 1 place."""
    c = _census(spark, data_dir).where(
        F.col("education").isNotNull() & F.col("salary").isNotNull()
        & F.col("hours_per_week").isNotNull())
    piv = (c.groupBy("education")
            .pivot("salary", [LOW, HIGH])
            .agg(F.avg(F.col("hours_per_week").cast("double"))))
    return piv.select("education",
                      round_half_even(F.col(LOW), 1).alias("hours_low"),
                      round_half_even(F.col(HIGH), 1).alias("hours_high"))


EDUCATION_HOURS_PIVOT_SQL = """
SELECT education,
       round_even(avg(hours_per_week) FILTER (WHERE salary = '<=50K') * 10, 0) / 10 AS hours_low,
       round_even(avg(hours_per_week) FILTER (WHERE salary = '>50K') * 10, 0) / 10 AS hours_high
FROM census WHERE education IS NOT NULL AND salary IS NOT NULL AND hours_per_week IS NOT NULL
GROUP BY education
"""


def age_groups(df: DataFrame) -> DataFrame:
    """Adds ``age_group`` from the half-open census age bins."""
    return df.withColumn("age_group", bin_label("age"))


def census_age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's age group."""
    return age_groups(_census(spark, data_dir).select("row_id", "age"))


_AGE_GROUP_CASE = """CASE WHEN age >= 0 AND age < 16 THEN '<16'
            WHEN age >= 16 AND age < 35 THEN 'young'
            WHEN age >= 35 AND age < 70 THEN 'adult'
            WHEN age >= 70 AND age < 150 THEN 'retiree' END"""

AGE_GROUPS_SQL = f"SELECT row_id, age, {_AGE_GROUP_CASE} AS age_group FROM census"


def census_head_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` census rows in source (row_id) order with their age groups."""
    c = _census(spark, data_dir).select("row_id", "age")
    return age_groups(top_k(c, n, [F.asc("row_id")]))


HEAD_ROWS_SQL = f"""
SELECT row_id, age, {_AGE_GROUP_CASE} AS age_group FROM census ORDER BY row_id LIMIT 10
"""


def age_group_earners(c: DataFrame) -> DataFrame:
    grouped = age_groups(c.select("age", "salary")).where(F.col("age_group").isNotNull())
    per = grouped.groupBy("age_group").agg(
        count_where(_is_high()).alias("high_n"), F.count(F.lit(1)).alias("total_n"))
    pct = F.when(F.col("high_n") > 0, round_half_even(
        F.col("high_n").cast("double") * 100.0 / F.col("total_n"), 2))
    return per.select("age_group", "high_n", "total_n", pct.alias("high_pct"))


def census_age_group_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-earner count, group size and rounded percentage per age group."""
    return age_group_earners(_census(spark, data_dir))


AGE_GROUP_EARNERS_SQL = f"""
SELECT age_group, CAST(count(*) FILTER (WHERE salary = '>50K') AS BIGINT) AS high_n,
       CAST(count(*) AS BIGINT) AS total_n,
       CASE WHEN count(*) FILTER (WHERE salary = '>50K') > 0 THEN
         round_even(100.0 * count(*) FILTER (WHERE salary = '>50K') / count(*), 2)::DOUBLE END
         AS high_pct
FROM (SELECT salary, {_AGE_GROUP_CASE} AS age_group FROM census) x
WHERE age_group IS NOT NULL GROUP BY age_group
"""


def census_top_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age group with the highest rounded high-earner percentage; ties go
    to the earliest group in bin order."""
    per = age_group_earners(_census(spark, data_dir)).where(F.col("high_pct").isNotNull())
    best = top_k(per.withColumn("_ord", bin_ordinal("age_group", AGE_GROUP_LABELS)), 1,
                 [F.desc("high_pct"), F.asc("_ord")])
    return best.select("age_group", "high_pct")


TOP_AGE_GROUP_SQL = f"""
SELECT age_group, high_pct FROM ({AGE_GROUP_EARNERS_SQL}) x WHERE high_pct IS NOT NULL
ORDER BY high_pct DESC, CASE age_group WHEN '<16' THEN 0 WHEN 'young' THEN 1
  WHEN 'adult' THEN 2 ELSE 3 END LIMIT 1
"""


def census_occupation_filter(spark: SparkSession, data_dir: str, max_mean_age: float = 40,
                             hours_above: int = 5) -> DataFrame:
    """Occupations with mean age <= ``max_mean_age`` where everyone works more
    than ``hours_above`` hours a week."""
    c = _census(spark, data_dir).where(F.col("occupation").isNotNull())
    per = c.groupBy("occupation").agg(
        F.avg(F.col("age").cast("double")).alias("mean_age"),
        F.min("hours_per_week").alias("min_hours"),
        F.count(F.lit(1)).alias("n"))
    return per.where((F.col("mean_age") <= max_mean_age) & (F.col("min_hours") > hours_above))


OCCUPATION_FILTER_SQL = """
SELECT occupation, avg(age)::DOUBLE AS mean_age, min(hours_per_week) AS min_hours,
       CAST(count(*) AS BIGINT) AS n
FROM census WHERE occupation IS NOT NULL GROUP BY occupation
HAVING avg(age) <= 40 AND min(hours_per_week) > 5
"""


def census_occupation_high_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded percentage of high earners per occupation."""
    c = _census(spark, data_dir).where(F.col("occupation").isNotNull())
    per = c.groupBy("occupation").agg(
        F.count(F.lit(1)).alias("n"), count_where(_is_high()).alias("_h"))
    return per.select("occupation", "n", round_half_even(
        F.col("_h").cast("double") * 100.0 / F.col("n"), 2).alias("high_pct"))


OCCUPATION_HIGH_PCT_SQL = """
SELECT occupation, CAST(count(*) AS BIGINT) AS n,
       round_even(100.0 * count(*) FILTER (WHERE salary = '>50K') / count(*), 2)::DOUBLE
         AS high_pct
FROM census WHERE occupation IS NOT NULL GROUP BY occupation
"""


def census_occupation_high_pct_by_callback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded high-earner percentage per occupation, from a user pandas
    function that scores salaries batch by batch (the callback path; the
    native aggregate in ``census_occupation_high_pct`` is the fast one)."""
    def percent_high(salary: pd.Series) -> pd.Series:
        return (salary == HIGH) * 100.0

    c = _census(spark, data_dir).where(F.col("occupation").isNotNull())
    return group_mean_of(c, ["occupation"], "salary", percent_high, "high_pct")


OCCUPATION_HIGH_PCT_BY_CALLBACK_SQL = """
SELECT occupation, 100.0 * count(*) FILTER (WHERE salary = '>50K') / count(*) AS high_pct
FROM census WHERE occupation IS NOT NULL GROUP BY occupation
"""


def census_occupation_filter_by_callback(spark: SparkSession, data_dir: str,
                                         max_mean_age: float = 40,
                                         hours_above: int = 5) -> DataFrame:
    """The occupation statistics of ``census_occupation_filter`` kept by a
    user pandas predicate over several columns instead of a native filter."""
    def passes(mean_age: pd.Series, min_hours: pd.Series) -> pd.Series:
        return (mean_age <= max_mean_age) & (min_hours > hours_above)

    c = _census(spark, data_dir).where(F.col("occupation").isNotNull())
    per = c.groupBy("occupation").agg(
        F.avg(F.col("age").cast("double")).alias("mean_age"),
        F.min("hours_per_week").alias("min_hours"),
        F.count(F.lit(1)).alias("n"))
    return filter_with(per, ["mean_age", "min_hours"], passes)


def census_salary_counts_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """High and low earners and all rows per race, in one aggregate."""
    c = _census(spark, data_dir).where(F.col("race").isNotNull())
    return c.groupBy("race").agg(
        count_where(_is_high()).alias("high_n"),
        count_where(F.col("salary") == LOW).alias("low_n"),
        F.count(F.lit(1)).alias("n"))


SALARY_COUNTS_BY_RACE_SQL = """
SELECT race, CAST(count(*) FILTER (WHERE salary = '>50K') AS BIGINT) AS high_n,
       CAST(count(*) FILTER (WHERE salary = '<=50K') AS BIGINT) AS low_n,
       CAST(count(*) AS BIGINT) AS n
FROM census WHERE race IS NOT NULL GROUP BY race
"""

# The fifteen columns that make up a census record (everything but row_id).
RECORD_COLUMNS = ("age", "workclass", "fnlwgt", "education", "education_num",
                  "marital_status", "occupation", "relationship", "race", "sex",
                  "capital_gain", "capital_loss", "hours_per_week", "native_country", "salary")


def census_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated census records collapsed to their first row_id, with copy counts."""
    return keep_first(_census(spark, data_dir), RECORD_COLUMNS, "row_id")


DISTINCT_RECORDS_SQL = f"""
SELECT min(row_id) AS row_id, CAST(count(*) AS BIGINT) AS copies
FROM census GROUP BY {", ".join(RECORD_COLUMNS)}
"""


def census_capital_net_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of capital gain minus capital loss per education level and salary class."""
    c = _census(spark, data_dir).where(F.col("education").isNotNull() & F.col("salary").isNotNull())
    return c.groupBy("education", "salary").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("capital_gain") - F.col("capital_loss")).cast("double")).alias("mean_net"))


CAPITAL_NET_BY_EDUCATION_SQL = """
SELECT education, salary, CAST(count(*) AS BIGINT) AS n,
       avg(capital_gain - capital_loss)::DOUBLE AS mean_net
FROM census WHERE education IS NOT NULL AND salary IS NOT NULL GROUP BY education, salary
"""


def census_pay_gap_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of high earners among the women and the men of each occupation, and their ratio.

    An occupation held by one sex only stays, with a null ratio.
    """
    c = _census(spark, data_dir).where(F.col("occupation").isNotNull())

    def shares(sex: str, name: str) -> DataFrame:
        high = count_where(_is_high()).cast("double") / F.count(F.lit(1))
        return c.where(F.col("sex") == sex).groupBy("occupation").agg(high.alias(name))

    return aligned_ratio(shares("Female", "women_share"), shares("Male", "men_share"),
                         ["occupation"], "women_share", "men_share")


PAY_GAP_BY_OCCUPATION_SQL = """
WITH s AS (SELECT occupation, sex, count(*) FILTER (WHERE salary = '>50K') / count(*) AS share
           FROM census WHERE occupation IS NOT NULL AND sex IN ('Female', 'Male')
           GROUP BY occupation, sex)
SELECT occupation, max(share) FILTER (WHERE sex = 'Female') AS women_share,
       max(share) FILTER (WHERE sex = 'Male') AS men_share,
       max(share) FILTER (WHERE sex = 'Female')
         / nullif(max(share) FILTER (WHERE sex = 'Male'), 0) AS ratio
FROM s GROUP BY occupation
"""

# The sector of each work class.
SECTORS = {
    "Private": "private",
    "Federal-gov": "public",
    "Local-gov": "public",
    "State-gov": "public",
    "Self-employed": "self-employed",
    "Self-employed-inc": "self-employed",
}


def census_sector_labels(spark: SparkSession, data_dir: str, missing_dir: str | None = None) -> DataFrame:
    """Each person's work class and its sector; labels that ``SECTORS`` lacks give null.

    Those labels are written with their row counts to ``missing_dir``, by default a
    fresh folder of the run, so that the dictionary can be completed.
    """
    labelled = _census(spark, data_dir).select("row_id", "workclass",
                                               relabel("workclass", SECTORS).alias("sector"))
    missing = (labelled.where(F.col("sector").isNull() & F.col("workclass").isNotNull())
               .groupBy("workclass").agg(F.count(F.lit(1)).alias("n")))
    write_table(missing, missing_dir or new_work_path(spark, "census_sector_labels") + "/missing")
    return labelled


SECTOR_LABELS_SQL = """
SELECT row_id, workclass, CASE
         WHEN workclass = 'Private' THEN 'private'
         WHEN workclass IN ('Federal-gov', 'Local-gov', 'State-gov') THEN 'public'
         WHEN workclass IN ('Self-employed', 'Self-employed-inc') THEN 'self-employed' END AS sector
FROM census
"""


def census_population_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated people, share of high earners and median age per education level.

    Each row stands for ``fnlwgt`` people. Weights are summed per level and age before anything is
    ordered, so the cumulative weights run over a few hundred rows however long the census is.
    """
    rows = _census(spark, data_dir).where((F.col("fnlwgt") > 0) & F.col("education").isNotNull())
    by_age = rows.groupBy("education", "age").agg(
        F.sum("fnlwgt").alias("people"), F.sum(F.when(_is_high(), F.col("fnlwgt")).otherwise(0)).alias("high"))
    of_known_age = F.when(F.col("age").isNotNull(), F.col("people"))
    level = Window.partitionBy("education")
    by_age = by_age.select(
        "*", F.sum(of_known_age).over(level).alias("_known"), F.sum(of_known_age).over(
            level.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_so_far"))
    return by_age.groupBy("education").agg(
        F.sum("people").alias("people"),
        (F.sum("high").cast("double") / F.sum("people")).alias("high_share"),
        F.min(F.when(F.col("_so_far") * 2 >= F.col("_known"), F.col("age"))).alias("median_age"))


POPULATION_BY_EDUCATION_SQL = """
WITH c AS (SELECT * FROM census WHERE fnlwgt > 0 AND education IS NOT NULL),
run AS (SELECT education, age, sum(fnlwgt) OVER (PARTITION BY education ORDER BY age) AS so_far,
               sum(fnlwgt) OVER (PARTITION BY education) AS known
        FROM c WHERE age IS NOT NULL),
med AS (SELECT education, min(age) AS median_age FROM run WHERE 2 * so_far >= known GROUP BY education)
SELECT c.education, CAST(sum(fnlwgt) AS BIGINT) AS people,
       sum(CASE WHEN salary = '>50K' THEN fnlwgt ELSE 0 END) / sum(fnlwgt) AS high_share,
       any_value(median_age) AS median_age
FROM c LEFT JOIN med ON med.education = c.education GROUP BY c.education
"""
