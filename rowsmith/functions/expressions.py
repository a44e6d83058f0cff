"""Column expressions.

All are built from native Spark functions so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

# Half-open age bins of the census reports: [0,16) '<16', [16,35) 'young',
# [35,70) 'adult', [70,150) 'retiree'; anything else has no group.
AGE_GROUP_EDGES = (0, 16, 35, 70, 150)
AGE_GROUP_LABELS = ("<16", "young", "adult", "retiree")

_LONG_MIN = -9.223372036854775808e18
_LONG_END = 9.223372036854775808e18


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, places: int) -> Column:
    """Scale, round half to even on the binary value, unscale (NumPy's rounding).

    ``F.round`` rounds half up and ``F.bround`` works on decimal digits, so
    neither reproduces 0.125 -> 0.12 or 1.015 -> 1.01.
    """
    scale = float(10 ** places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Signed whole microseconds from ``start`` to ``end``; NULL if either is NULL.

    Subtracting two timestamps gives an exact day-time interval; for
    timestamps without time zone it is the wall-clock difference whatever the
    session time zone. (``timestamp_diff`` converts through the session zone
    and is off by an hour when a value falls in a daylight-saving gap.)
    """
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(38,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def micros_to_hours(micros: Column) -> Column:
    return micros.cast("double") / F.lit(float(MICROS_PER_HOUR))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Signed fractional hours between two timestamps at microsecond precision."""
    return micros_to_hours(micros_between(start, end))


def count_where(pred: Column) -> Column:
    """Rows where ``pred`` is true; NULL counts as false."""
    return F.count_if(F.coalesce(pred, F.lit(False)))


def percent_where(pred: Column, denominator: Column | None = None) -> Column:
    """100 * rows meeting ``pred`` / all rows; a NULL predicate stays in the denominator."""
    den = denominator if denominator is not None else F.count(F.lit(1))
    return F.try_divide(count_where(pred).cast("double") * F.lit(100.0), den.cast("double"))


def flag_in_list(c: str | Column, values: Sequence) -> Column:
    """Membership in a literal list; a missing value gives false."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def relabel(c: str | Column, mapping: Mapping) -> Column:
    """Relabel through a literal dictionary; unmapped and NULL values become NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def bin_label(c: str | Column, edges: Sequence[float] = AGE_GROUP_EDGES,
              labels: Sequence[str] = AGE_GROUP_LABELS) -> Column:
    """Label of the half-open bin [edges[k], edges[k+1]) holding the value, else NULL."""
    v = _col(c)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (v >= F.lit(lo)) & (v < F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def bin_ordinal(label: str | Column, labels: Sequence[str] = AGE_GROUP_LABELS) -> Column:
    """Position of a bin label in bin order (0-based), NULL for an unknown label."""
    out = None
    for k, name in enumerate(labels):
        cond = _col(label) == F.lit(name)
        out = F.when(cond, F.lit(k)) if out is None else out.when(cond, F.lit(k))
    return out


def safe_floor(c: str | Column) -> Column:
    """``floor`` of a double as BIGINT, NULL for NULL, NaN, infinities or out of range."""
    x = _col(c).cast("double")
    ok = x.isNotNull() & ~F.isnan(x) & (x >= F.lit(_LONG_MIN)) & (x < F.lit(_LONG_END))
    return F.when(ok, F.floor(x).cast("bigint"))
