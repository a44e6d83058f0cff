"""User callbacks on the Arrow-batched slow path.

The reports never need these (their logic is native), but a caller can pass
an arbitrary pandas function:

* ``group_reduce`` reduces each group's column with ``fn(Series) -> scalar``
  through a grouped-aggregate Pandas UDF. Spark hands a whole group to one
  Python call, so a group must fit in one worker; prefer a native aggregate
  for hot keys.
* ``group_mean_of`` averages what ``fn(Series) -> Series`` makes of the values; the function
  sees batches of any rows and Spark averages per group, so a group may have any size.
* ``filter_with`` keeps rows for which ``fn(*Series) -> bool Series`` is true,
  evaluated batch by batch through a scalar Pandas UDF.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_reduce(df: DataFrame, keys: Sequence[str], value: str, fn: Callable,
                 return_type: str = "double", name: str = "result") -> DataFrame:
    """One row per group: ``fn`` applied to the group's ``value`` column."""
    udf = F.pandas_udf(fn, return_type)
    return df.groupBy(*keys).agg(udf(F.col(value)).alias(name))


def group_mean_of(df: DataFrame, keys: Sequence[str], value: str, fn: Callable,
                  name: str = "result") -> DataFrame:
    """One row per group: the mean of ``fn`` (vectorised, giving numbers) over ``value``."""
    udf = F.pandas_udf(fn, "double")
    return df.select(*keys, udf(F.col(value)).alias(name)).groupBy(*keys).agg(F.avg(name).alias(name))


def filter_with(df: DataFrame, columns: Sequence[str], fn: Callable) -> DataFrame:
    """Rows for which ``fn`` (vectorised over the given columns) returns true;
    a NULL result drops the row."""
    udf = F.pandas_udf(fn, "boolean")
    return df.where(F.coalesce(udf(*[F.col(c) for c in columns]), F.lit(False)))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
