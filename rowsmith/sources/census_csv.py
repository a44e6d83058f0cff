"""The census extract as delivered: header CSV files with hyphenated names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from rowsmith.sources.schemas import CENSUS_COLUMNS
from rowsmith.sources.sinks import write_table

# Column names as they appear in the extract's header line.
EXTRACT_NAMES = [name.replace("_", "-") for name, _ in CENSUS_COLUMNS]
EXTRACT_SCHEMA = StructType([StructField(n.replace("_", "-"), t) for n, t in CENSUS_COLUMNS])


def read_census_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the extract with its declared schema; names get underscores.

    The header is checked against the declared names. Values are taken
    exactly as written (no trimming, '?' stays a label); an empty field is
    NULL. A value that does not fit its type fails the read.
    """
    df = (spark.read.schema(EXTRACT_SCHEMA)
          .option("header", True)
          .option("enforceSchema", False)
          .option("mode", "FAILFAST")
          .option("nullValue", "")
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    return df.toDF(*[name for name, _ in CENSUS_COLUMNS])


def load_census_file(spark: SparkSession, source: str, table_path: str) -> DataFrame:
    """Read the extract at ``source`` and write it as the typed census table."""
    return write_table(read_census_csv(spark, source), table_path)
