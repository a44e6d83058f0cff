"""Reading the warehouse tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowsmith.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Lazy Parquet scan of ``name``; filters and column pruning reach the reader."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Named access to the tables under one folder, e.g. ``Tables(spark, d).film``."""

    _declared = {
        "rental": schemas.RENTAL,
        "payment": schemas.PAYMENT,
        "census": schemas.CENSUS,
    }

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name, self._declared.get(name))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter to read table ``name`` as a file stream.

    A table stored as a folder of Parquet files is streamed from that folder;
    a table stored as one file is streamed from its parent folder, filtered to
    that file's name.
    """
    from rowsmith.session import is_directory

    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return path, None
    return data_dir.rstrip("/"), f"{name}.parquet"
