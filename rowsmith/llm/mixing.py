"""Mix sources to target weights by cutting a random order at each source's exact budget."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from rowsmith.llm.common import column, fresh_name, saved
from rowsmith.sources.tables import read_table

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Each source's keys fall into two to this power ranges.
RANGE_BITS = 12
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shares(sizes: Mapping[str | None, int], weights: Mapping[str | None, float],
           max_repeats: float = MAX_REPEATS) -> dict[str | None, float]:
    """Split the total size by weight; no source gets more than ``max_repeats`` times its size.

    What a capped source cannot take is shared again by weight among the others.
    """
    targets: dict[str | None, float] = {}
    open_, rest = {s for s, n in sizes.items() if n > 0 and weights[s] > 0}, float(sum(sizes.values()))
    while open_:
        unit = rest / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > max_repeats * sizes[s]}
        if not full:
            targets |= {s: unit * weights[s] for s in open_}
            break
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        rest -= sum(targets[s] for s in full)
        open_ -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def alternating_weights(sources: list[str | None], cycle: tuple[float, ...] = WEIGHTS) -> dict[str | None, float]:
    """The weights of ``cycle``, dealt in turn to the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, text: str = "text",
        source: str = "source", doc_id: str = "doc_id", max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``docs`` with how many words of each document the mix takes.

    Adds ``size``, ``source_size``, ``target`` and ``taken`` (names that ``docs`` already holds
    get underscores in front). Every row gets a key hashed from its id and text. Sizes are
    summed per source and range of keys, prefix sums of these find the range in which a source's
    budget ends, and only that range is sorted; a row is then kept by comparing its key with
    its source's cut. A budget above the source's size repeats whole epochs first. The row at
    the cut is taken in part, so a source's words add up to its target (rounded down).

    Null and empty texts have size 0; a null source is a source of its own. Equal rows have
    equal keys and share the words left at a cut evenly, rounded down. ``weights`` has an entry
    for every source and is a setting, so one row per source passes through the driver; by
    default the weights are ``alternating_weights``. An empty table stays empty.
    """
    spark = docs.sparkSession
    new = {n: fresh_name(docs, n) for n in ("size", "source_size", "target", "taken", "mix_key", "mix_at")}
    size = word_count(column(docs, text).cast("string"))
    key = F.xxhash64(column(docs, doc_id), column(docs, text))
    narrow = saved(docs.select(column(docs, source).alias("source"), key.alias("key"), size.alias("size"))
                   .groupBy("source", "key").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("copies")), "mix")
    sizes = {r["source"]: r["size"] for r in narrow.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = shares(sizes, weights if weights is not None else alternating_weights(list(sizes)), max_repeats)
    plan = spark.createDataFrame(
        [(s, n, targets[s], int(targets[s] // n) if n else 0, int(targets[s]) % n if n else 0) for s, n in sizes.items()],
        "source string, source_size long, target double, epochs long, budget long")

    # keys are spread evenly, so equal ranges of them are equal shares of a source
    ranged = narrow.withColumn("chunk", F.shiftright("key", 64 - RANGE_BITS))
    by_source = Window.partitionBy("source")
    before = F.coalesce(F.sum("size").over(by_source.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = (ranged.groupBy("source", "chunk").agg(F.sum("size").alias("size"))
            .withColumn("before", before)
            .join(F.broadcast(plan.withColumnRenamed("source", "_s")), F.col("source").eqNullSafe(F.col("_s")))
            .where("before <= budget and budget < before + size")
            .select("_s", F.col("chunk").alias("_chunk"), "before", "budget"))
    inside = F.sum("size").over(Window.partitionBy("source").orderBy("key")) - F.col("size") + F.col("before")
    cuts = (ranged.join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("_s")) & (F.col("chunk") == F.col("_chunk")))
            .withColumn("at", inside).where("at <= budget and budget < at + size")
            .select("source", F.col("key").alias("cut"), F.floor((F.col("budget") - F.col("at")) / F.col("copies")).alias("part")))
    cut_of = {r["source"]: (r["cut"], r["part"]) for r in cuts.collect()}
    rows = [(s, n, t, e, *cut_of.get(s, (None, 0))) for s, n, t, e, _ in plan.collect()]
    schema = T.StructType([T.StructField(n, t()) for n, t in (
        ("s", T.StringType), ("source_size", T.LongType), ("target", T.DoubleType), ("epochs", T.LongType),
        ("cut", T.LongType), ("part", T.LongType))])
    at = F.broadcast(spark.createDataFrame(rows, schema).select(F.struct("*").alias(new["mix_at"])))
    cut = lambda field: F.col(new["mix_at"])[field]
    own = F.col(new["mix_key"])
    extra = F.when(own < cut("cut"), F.col(new["size"])).when(own == cut("cut"), cut("part")).otherwise(0)
    return (docs.withColumns({new["size"]: size, new["mix_key"]: key})
            .join(at, column(docs, source).eqNullSafe(cut("s")), "left")
            .withColumns({new["source_size"]: cut("source_size"), new["target"]: cut("target"),
                          new["taken"]: F.least(cut("epochs") * F.col(new["size"]) + extra,
                                                F.floor(F.lit(max_repeats) * F.col(new["size"])))})
            .drop(new["mix_key"], new["mix_at"]))


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word."""
    parts = F.regexp_extract_all(text, F.lit(r"(?s)([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    return F.array_join(F.slice(parts, 1, n.cast("int")), "")


def mixed_documents(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """The documents of the mix: a row for each time a document is taken, the last one cut if need be.

    Columns as in ``docs``; ``n_chars`` counts the code points of the text that is left.
    """
    counted = mix(docs.select("doc_id", "text", "lang", "source", "n_chars"), weights)
    times = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    part = F.col("taken") - (F.col("epoch") - 1) * F.col("size")
    cut = counted.where("taken > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1), times)))
    text = F.when(part < F.col("size"), first_words(F.col("text"), part)).otherwise(F.col("text"))
    return (cut.withColumn("text", text)
            .select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document gives to a mix weighing the sources 5, 2, 1 in turn."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")
