"""Comparison helpers: run the same question in DuckDB and compare results."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = [
    "region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events",
    "embeddings", "category", "film", "film_category", "film_rental_terms", "actor", "film_actor", "inventory",
    "city", "address", "rental_customer", "rental", "payment", "census",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    """The folder of one sample scale under TEST_DATA_DIR (skips if absent)."""
    import pytest

    path = os.path.join(data_root(), sf)
    if not os.path.isdir(path):
        pytest.skip(f"sample tables {sf} not present under TEST_DATA_DIR")
    return path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else "nan"
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of_spark(df, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall()),
                  key=repr)


def assert_same_rows(df, con, sql: str, places: int = 6):
    got = rows_of_spark(df, places)
    want = rows_of_duck(con, sql, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"


_DUCK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
               "BOOLEAN": "boolean", "DATE": "date", "TIMESTAMP": "timestamp_ntz",
               "FLOAT": "float", "VARCHAR[]": "array<string>"}


def duck_schema(con, sql: str):
    rel = con.sql(sql)
    out = []
    for name, t in zip(rel.columns, rel.types):
        t = str(t)
        out.append((name, t.lower().replace(" ", "") if t.startswith("DECIMAL")
                    else _DUCK_TYPES.get(t, t)))
    return out


def spark_schema(df):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
