"""Prepare the documents for training: quality, boilerplate, near copies, mix, sequences.

Each stage takes (spark, docs, data_dir) and works on what the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm import lines, mixing, near_text, packing, quality
from rowsmith.llm.common import saved
from rowsmith.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects."""
    network = quality.train_on_tables(spark, data_dir, docs)
    return docs.where(quality.quality_score(network, F.col("text")) >= quality.KEEP_FROM).select(*COLUMNS)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that ten or more sources share, but for their first document."""
    return (lines.drop_spread_lines(docs.select(*COLUMNS))
            .withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")).select(*COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_text.one_of_each(docs.select(*COLUMNS)).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut or repeat the sources to their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents end to end in sequences of 2,048 ids."""
    return packing.pack(docs, packing.read_vocabulary())


STAGES = [
    ("quality", keep_good),
    ("lines", cut_boilerplate),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents, each written before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
