"""Folders of one-line text files of comma-separated numbers.

Each file holds one series: its numbers in order on one line, separated by commas and padded with
spaces. A file may be far larger than a task's memory: it is read in blocks, with the comma as the
record separator, and each number's position is its place in its block plus the numbers in the
blocks before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.session import new_work_path
from rowsmith.sources.sinks import write_table


def read_numeric_vectors(spark: SparkSession, folder: str, suffix: str | None = None) -> DataFrame:
    """(series, pos, value) for every number in every file of ``folder``.

    ``series`` is the file name (minus ``suffix`` when given), ``pos`` the
    0-based position in the file and ``value`` the number as DOUBLE.
    Surrounding whitespace is ignored; empty fields are skipped, but count as positions.
    """
    fields = spark.read.option("lineSep", ",").text(folder).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_name").alias("series"),
        F.col("_metadata.file_block_start").alias("_block"),
        # grows along each block, since a task reads it from front to back
        F.monotonically_increasing_id().alias("_id"), "value")
    # written once, so that numbers and block sizes come from the same reading
    fields = write_table(fields, new_work_path(spark, "numeric-fields"))
    blocks = fields.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_file", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    number = F.regexp_replace("value", r"^\s+|\s+$", "")
    name = F.regexp_replace("series", r"\Q" + suffix + r"\E$", "") if suffix else F.col("series")
    return (fields.join(blocks, ["_file", "_block"]).where(number != "")
            .select(name.alias("series"), (F.col("_id") + F.col("_shift")).alias("pos"), number.cast("double").alias("value")))
