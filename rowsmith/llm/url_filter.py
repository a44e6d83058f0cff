"""Judge urls by curated rules, and by a classifier of host and path where no rule fits."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.common import column, fresh_name

#: Labelled rows beyond this many are left out of training, in order of their urls' hashes.
MAX_LABELLED = 20_000
BUCKETS = 1 << 16
LENGTHS = (3, 4, 5)


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (rule, verdict) that fits, as a struct, or null.

    A rule is a host and the start of a path. It fits that host and its subdomains. The list is
    a setting of at most some hundred rules: it becomes one expression.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def grams(host: Column, path: Column) -> Column:
    """Runs of three to five characters of host and path, told apart and with marked ends."""
    runs = lambda text, tag: [
        F.transform(F.regexp_extract_all(F.concat(F.lit("^"), text, F.lit("$")), F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)),
                    lambda gram: F.concat(F.lit(tag), gram)) for n in LENGTHS]
    return F.concat(*runs(host, "h"), *runs(path, "p"))


def train(labelled: DataFrame, url: str = "url", label: str = "label", max_labelled: int = MAX_LABELLED) -> PipelineModel:
    """Logistic regression on hashed character n-grams, from a small table of labelled urls.

    ``label`` is 1 for urls to block. Rows with a null label are ignored. ``max_labelled`` bounds
    the training table; an empty one gives a model that blocks nothing.
    """
    address = column(labelled, url)
    rows = (labelled.where(column(labelled, label).isNotNull())
            .select(grams(host_of(address), path_of(address)).alias("grams"),
                    column(labelled, label).cast("double").alias("label"), F.xxhash64(address).alias("at"))
            .orderBy("at", "label").limit(max_labelled).drop("at").coalesce(1))
    if rows.isEmpty():
        rows = labelled.sparkSession.createDataFrame([([], 0.0)], "grams array<string>, label double")
    steps = [HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True),
             LogisticRegression(maxIter=30, regParam=0.001, standardization=False)]
    return Pipeline(stages=steps).fit(rows)


def judge_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str]] = (), url: str = "url",
               threshold: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict``.

    The verdict (allow or block) is that of the longest fitting rule, else block where the model's
    probability reaches ``threshold``. Null urls and those without ``://`` have an empty host and
    path. New columns get underscores in front where ``pages`` holds their names. No row is lost.
    """
    host, path, rule, chance, verdict = (
        fresh_name(pages, n) for n in ("host", "path", "rule", "block_probability", "verdict"))
    address = column(pages, url)
    # the model's columns stay in a frame of their own names until the end
    kept = F.struct(*[column(pages, c) for c in pages.columns]).alias("kept") if pages.columns else F.lit(None).alias("kept")
    split = pages.select(kept, host_of(address).alias("own_host"), path_of(address).alias("own_path"))
    scored = model.transform(split.withColumn("grams", grams(F.col("own_host"), F.col("own_path"))))
    found = rule_of(F.col("own_host"), F.col("own_path"), rules)
    judged = scored.select("kept", "own_host", "own_path", found.alias("found"),
                           vector_to_array("probability")[1].alias("chance"))
    by_model = F.when(F.col("chance") >= threshold, "block").otherwise("allow")
    return judged.select("kept.*", F.col("own_host").alias(host), F.col("own_path").alias(path),
                         F.col("found.rule").alias(rule), F.col("chance").alias(chance),
                         F.coalesce("found.verdict", by_model).alias(verdict))
