"""Remove boilerplate lines: lines that spread over many distinct sites."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowsmith.llm.common import column, fresh_name, join_lookup, saved
from rowsmith.sources.tables import read_table

MIN_SITES = 10
#: Estimates within this share of the threshold are replaced by exact counts.
MARGIN = 0.2
#: Characters that count as white space at the ends of a line.
BLANKS = " \t\r\v\f\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


@F.pandas_udf(StringType())
def without_lines(text: pd.Series, gone: pd.Series) -> pd.Series:
    def cut(t, drop):
        if t is None or drop is None:
            return t
        drop = set(drop)
        return "\n".join(line for i, line in enumerate(t.split("\n")) if i not in drop)
    return pd.Series([cut(t, d) for t, d in zip(text, gone)], dtype=object)


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Lines on at least ``min_sites`` distinct sites: rows (``line``, ``first``).

    ``lines`` has ``line`` (a digest), ``site`` and ``row``; ``first`` is the least ``row``.
    HyperLogLog sketches of the sites merge line by line; where an estimate lies near the
    threshold, the sites are counted exactly.
    """
    sketches = saved(
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("sites"), F.min("row").alias("first"),
             F.count(F.lit(1)).alias("n"))
        .where((F.col("n") >= min_sites) & (F.col("sites") >= min_sites * (1 - MARGIN))), "line-sketches")
    unsure = F.col("sites") < min_sites * (1 + MARGIN)
    # one row per line and site first, so that no line is larger than its number of sites
    exact = (lines.select("line", "site").distinct()
             .join(sketches.where(unsure).select("line"), "line", "left_semi")
             .groupBy("line").agg(F.count(F.lit(1)).alias("exact")))
    return (sketches.join(exact, "line", "left")
            .where(F.coalesce("exact", "sites") >= min_sites).select("line", "first"))


def drop_spread_lines(docs: DataFrame, text: str = "text", site: str = "source", doc_id: str = "doc_id",
                      min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` distinct sites share.

    The first document (least ``doc_id``) that holds such a line keeps it, so nothing is lost
    altogether. Lines are compared without white space at their ends; blank lines stay. Adds
    ``removed_lines`` (with underscores in front if ``docs`` holds that name). No row is dropped:
    a text may become empty, and null texts stay null. A null site counts as one site. Rows equal
    in id and text are treated alike.
    """
    removed, key, gone = (fresh_name(docs, n) for n in ("removed_lines", "line_row", "line_gone"))
    row = F.xxhash64(column(docs, doc_id), column(docs, text))
    lines = saved(
        docs.select(F.struct(column(docs, doc_id).alias("id"), row.alias("key")).alias("row"),
                    F.coalesce(F.concat(F.lit("="), column(docs, site).cast("string")), F.lit("")).alias("site"),
                    F.posexplode(F.split(column(docs, text), "\n")).alias("pos", "line"))
        .withColumn("line", F.btrim("line", F.lit(BLANKS))).where("line <> ''")
        .withColumn("line", F.unhex(F.md5("line"))), "lines")
    spread = saved(spread_lines(lines, min_sites), "spread-lines")
    cuts = (join_lookup(lines.select("line", "row", "pos"), spread, "line", F.col("row"), "inner")
            .where(F.col("row") != F.col("first"))
            .groupBy(F.col("row.key").alias(key)).agg(F.collect_set("pos").alias(gone)))
    out = docs.withColumn(key, row).join(cuts, key, "left")
    changed = F.col(gone).isNotNull()
    old = column(out, text)
    new = F.when(changed, without_lines(F.when(changed, old), F.col(gone))).otherwise(old)
    names = ["`" + c.replace("`", "``") + "`" for c in docs.columns]
    return (out.withColumn(text, new).withColumn(removed, F.coalesce(F.size(gone), F.lit(0)))
            .select(*names, removed))


def documents_without_spread_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return drop_spread_lines(docs)
