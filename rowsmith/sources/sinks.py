"""Keyed tables: Parquet folders that batches are merged into, safe to stop at any point.

A keyed table is a folder of immutable parts, each a Parquet folder of its own, and numbered
manifests under ``_manifests`` that list the parts making up each state of the table:

* A merge writes its rows as a new part and then publishes a manifest that names it, by one
  rename. Stopped before the rename, it leaves the table as it was; run again, it gives the
  result of an uninterrupted run.
* A small batch writes little: its part lies beside the others, and readers merge them. Parts
  of similar size are joined into one now and then, so their number stays logarithmic in the
  size of the table, and each row is rewritten only as often.
* Nothing is overwritten or deleted. A reader keeps the state it began with; ``unused_parts``
  lists what a clean-up may remove.

One writer at a time: of two that publish the same manifest, the later one fails and can be
run again. The file system's rename must not replace an existing file or show half of one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowsmith.operators.relational import ROWS_PER_TASK, distinct_by_key, latest_versions
from rowsmith.session import hadoop_path

#: A part is joined with the newer ones once it is at most so many times as large as they are.
JOIN_WITHIN = 2


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def manifest_number(spark: SparkSession, path: str) -> int:
    """The number of the newest manifest of the table at ``path``; 0 if there is none yet."""
    fs, folder = hadoop_path(spark, f"{path}/_manifests")
    if not fs.exists(folder):
        return 0
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return max((int(name[:-5]) for name in names if name.endswith(".json") and name[0] != "."), default=0)


def _manifest_path(path: str, number: int) -> str:
    return f"{path}/_manifests/{number:012d}.json"


def _read_manifest(spark: SparkSession, path: str, number: int) -> dict[str, Any]:
    fs, file = hadoop_path(spark, _manifest_path(path, number))
    stream = fs.open(file)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _publish(spark: SparkSession, path: str, number: int, manifest: dict[str, Any]) -> None:
    """Make ``manifest`` the table's state ``number``: written aside, then renamed into place."""
    fs, final = hadoop_path(spark, _manifest_path(path, number))
    _, aside = hadoop_path(spark, f"{path}/_manifests/_{uuid.uuid4().hex}")
    stream = fs.create(aside)
    stream.write(bytearray(json.dumps(manifest), "utf-8"))
    stream.close()
    if fs.exists(final) or not fs.rename(aside, final):
        raise RuntimeError(f"another writer has published state {number} of {path}; run the merge again")


def _write_part(df: DataFrame, path: str) -> dict[str, Any]:
    name = f"part-{uuid.uuid4().hex}"
    df.hint("rebalance").write.parquet(f"{path}/{name}")
    rows = df.sparkSession.read.schema(df.schema).parquet(f"{path}/{name}").count()
    return {"name": name, "rows": rows}


def _read_parts(spark: SparkSession, path: str, manifest: dict[str, Any],
                parts: Sequence[dict[str, Any]]) -> DataFrame:
    """The rows of some of a table's parts, one per key."""
    schema = StructType.fromJson(manifest["schema"])
    if not parts:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*[f"{path}/{part['name']}" for part in parts])
    if manifest["version"] is None or len(parts) == 1:
        return rows
    # as many partitions as the rows need, whose number the manifest knows
    tasks = -(-sum(part["rows"] for part in parts) // ROWS_PER_TASK)
    return latest_versions(rows.repartition(tasks, *manifest["key"]), manifest["key"], manifest["version"])


def is_keyed_table(spark: SparkSession, path: str) -> bool:
    """Whether a first merge into ``path`` has been published."""
    return manifest_number(spark, path) > 0


def read_keyed(spark: SparkSession, path: str, number: int | None = None) -> DataFrame:
    """The rows of a keyed table, one per key; of an earlier state if ``number`` is given."""
    manifest = _read_manifest(spark, path, number or manifest_number(spark, path))
    return _read_parts(spark, path, manifest, manifest["parts"])


def unused_parts(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """Part folders that none of the newest ``keep`` states uses: joined parts, or left by a stop.

    The part of a merge that is still running is among them, so clean up between merges.
    """
    newest = manifest_number(spark, path)
    used = {part["name"] for number in range(max(1, newest - keep + 1), newest + 1)
            for part in _read_manifest(spark, path, number)["parts"]}
    fs, folder = hadoop_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(f"{path}/{name}" for name in names if name.startswith("part-") and name not in used)


def _add(spark: SparkSession, rows: DataFrame, path: str, key: list[str], version: str | None) -> None:
    """Publish ``rows`` as one more part, then join parts of similar size."""
    number = manifest_number(spark, path)
    manifest = (_read_manifest(spark, path, number) if number
                else {"schema": json.loads(rows.schema.json()), "key": key, "version": version, "parts": []})
    part = _write_part(rows, path)
    if part["rows"] == 0 and number:
        return
    parts = [*manifest["parts"], part] if part["rows"] else []
    _publish(spark, path, number + 1, {**manifest, "parts": parts})

    first, size = len(parts) - 1, part["rows"]
    while first > 0 and parts[first - 1]["rows"] <= JOIN_WITHIN * size:
        first -= 1
        size += parts[first]["rows"]
    if first < len(parts) - 1:
        joined = _write_part(_read_parts(spark, path, manifest, parts[first:]), path)
        _publish(spark, path, number + 2, {**manifest, "parts": [*parts[:first], joined]})


def upsert_latest(spark: SparkSession, batch: DataFrame, path: str, key: str | Sequence[str],
                  version: str) -> None:
    """Merge ``batch`` into the table at ``path``: per key the greatest ``version`` wins.

    Copies (same key and version) count once; an older version never replaces a newer one,
    whatever the order batches arrive in, and a batch applied again changes nothing. The
    first batch, which may be empty, sets the table's columns.
    """
    keys = _keys(key)
    _add(spark, latest_versions(batch, keys, version), path, keys, version)


def insert_new_keys(spark: SparkSession, batch: DataFrame, path: str, key: str | Sequence[str]) -> None:
    """Add the rows of ``batch`` whose key is not yet in the table.

    Rows sharing a key within the batch must be copies; one is kept. Parts then hold different
    keys, so readers need not merge them. Null is a key like any other.
    """
    keys = _keys(key)
    fresh = distinct_by_key(batch, keys)
    if is_keyed_table(spark, path):
        held = read_keyed(spark, path).select(*keys)
        known = reduce(and_, [fresh[k].eqNullSafe(held[k]) for k in keys])
        fresh = fresh.join(held, known, "left_anti")
    _add(spark, fresh.select(*batch.columns), path, keys, None)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the written table, read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
