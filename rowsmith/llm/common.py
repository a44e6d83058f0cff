"""Helpers shared by the training-data operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.session import hadoop_path, new_work_path


#: The folders that ``saved`` wrote in this process, by their last names, which are unique.
_written: dict[str, str] = {}


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    The folder is deleted when the application ends.
    """
    spark = df.sparkSession
    path = new_work_path(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    fs, p = hadoop_path(spark, path)
    fs.deleteOnExit(p)
    _written[p.getName()] = path
    return spark.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Delete the folders of tables that ``saved`` wrote, once nothing will read them again.

    Files from anywhere else stay, whatever tables are given.
    """
    for table in tables:
        for name in {file.split("/")[-2] for file in table.inputFiles()} & _written.keys():
            fs, folder = hadoop_path(table.sparkSession, _written.pop(name))
            fs.delete(folder, True)


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not hold, whatever its letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = "_" + base
    return base


def column(df: DataFrame, name: str) -> Column:
    """The top-level column ``name``, also when the name holds dots or backticks."""
    return df["`" + name.replace("`", "``") + "`"]


def hot_keys(facts: DataFrame, key: str, share: int) -> DataFrame:
    """Keys holding more than one ``share``-th of all rows: fewer than ``share`` rows.

    Returns the key and ``_salts``, the number of parts its rows should be dealt into.
    """
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = facts.agg(F.count(F.lit(1)).alias("_total"))
    return (counts.join(F.broadcast(total), F.col("_n") * share > F.col("_total"))
            .select(key, F.ceil(F.col("_n") * share / F.col("_total")).cast("int").alias("_salts")))


def join_lookup(facts: DataFrame, lookup: DataFrame, key: str, spread: Column,
                how: str = "left", share: int = 500) -> DataFrame:
    """Join many ``facts`` to at most one ``lookup`` row per ``key``, whatever the skew.

    Rows of hot keys are dealt over several salts by the hash of ``spread``, and the
    lookup row of a hot key is repeated once per salt. The list of hot keys is broadcast;
    it has fewer than ``share`` rows by construction.
    """
    hot = F.broadcast(saved(hot_keys(facts.where(F.col(key).isNotNull()), key, share), "hot-keys"))
    salted = (facts.join(hot, key, "left")
              .withColumn("_salt", F.coalesce(F.pmod(F.xxhash64(spread), F.col("_salts")), F.lit(0)).cast("int"))
              .drop("_salts"))
    copies = (lookup.join(hot, key, "left")
              .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
              .drop("_salts"))
    return salted.join(copies, [key, "_salt"], how).drop("_salt")


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links (``a``, ``b``): rows (``node``, ``component``).

    ``component`` is the smallest node reachable. In each step every node points to the
    neighbour (or itself) that comes first, and the graph is contracted along these pointers.
    The first step goes by the nodes' own order, which settles links that lead to the smallest
    node of a group. Later ones go by fresh random orders, which about halve the graph even
    where it is one long chain. The pointers
    are composed from the last step back to the first. Everything stays in Spark tables.
    Nodes without links do not appear.
    """
    steps: list[DataFrame] = []

    def tidy(df: DataFrame, a: str, b: str) -> DataFrame:
        return saved(df.where(F.col(a) != F.col(b))
                     .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), "links")

    left = tidy(links, "a", "b")
    while not left.isEmpty():
        order = lambda name: F.xxhash64(F.col(name), F.lit(len(steps))) if steps else F.lit(0)
        rank = lambda name: F.struct(order(name).alias("order"), F.col(name).alias("node"))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pointers = saved(both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("_first"))
                         .select("node", F.least("_first", rank("node"))["node"].alias("component")), "components")
        steps.append(pointers)
        moved = left
        for end in ("a", "b"):
            target = pointers.select(F.col("node").alias(end), F.col("component").alias("_" + end))
            moved = join_lookup(moved, target, end, F.struct("a", "b"))
        left = tidy(moved, "_a", "_b")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)

    def compose(later: DataFrame, earlier: DataFrame) -> DataFrame:
        up = later.select(F.col("node").alias("component"), F.col("component").alias("_top"))
        return (join_lookup(earlier, up, "component", F.col("node"))
                .select("node", F.coalesce("_top", "component").alias("component")))

    roots = saved(reduce(compose, reversed(steps)), "components")
    smallest = roots.groupBy("component").agg(F.min("node").alias("_least"))
    return join_lookup(roots, smallest, "component", F.col("node")).select("node", F.col("_least").alias("component"))
