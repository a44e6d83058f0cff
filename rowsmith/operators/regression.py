"""Logistic regression fitted by Newton's method, one distributed aggregate per step.

Rows that agree in all features and the label are counted first, so each step reads distinct
combinations instead of rows. A step sums the loss, its gradient and its curvature over them in
a single aggregate; only those sums (a few dozen numbers) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.session import new_work_path
from rowsmith.sources.sinks import write_table

MOST_STEPS = 50
#: The fit ends when no slope of the mean loss is larger.
FLAT = 1e-12


@dataclass(frozen=True)
class LogisticModel:
    """Weights of scaled features; a feature with scale 0 was constant and counts for nothing."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    weights: tuple[float, ...]
    bias: float

    def scaled(self) -> list[Column]:
        return [(F.col(name).cast("double") - mean) / scale if scale else F.lit(0.0)
                for name, mean, scale in zip(self.features, self.means, self.scales)]

    def logit(self) -> Column:
        return reduce(add, [z * w for z, w in zip(self.scaled(), self.weights)], F.lit(self.bias))

    def probability(self) -> Column:
        """The chance of label 1; null where a feature is null."""
        known = reduce(lambda a, b: a & b, [F.col(name).isNotNull() for name in self.features])
        return F.when(known, 1 / (1 + F.exp(-self.logit())))


def _scales(counted: DataFrame, features: Sequence[str]) -> tuple[list[float], list[float]]:
    """Mean and sample standard deviation of each feature (0 for a constant one)."""
    n = F.sum("_rows")
    sums = counted.agg(n, *[F.sum(F.col(f).cast("double") * F.col("_rows")) / n for f in features],
                       *[F.min(f) != F.max(f) for f in features]).first()
    total, means, varies = sums[0], sums[1:len(features) + 1], sums[len(features) + 1:]
    squares = counted.agg(*[F.sum(F.pow(F.col(f).cast("double") - mean, F.lit(2)) * F.col("_rows"))
                            for f, mean in zip(features, means)]).first()
    return list(means), [(s / (total - 1)) ** 0.5 if v else 0.0 for s, v in zip(squares, varies)]


def _slopes(scaled: DataFrame, w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss with weights ``w`` over counted, scaled rows, with its gradient and curvature."""
    inputs = [c for c in scaled.columns if c.startswith("_z")]
    # an array constant is handed to the compiled plan, so all steps share one plan
    weights = F.array(*map(F.lit, w.tolist()))
    rows = scaled.withColumn("_logit", reduce(add, [F.get(weights, F.lit(i)) * F.col(z) for i, z in enumerate(inputs)]))
    rows = rows.withColumn("_p", 1 / (1 + F.exp(-F.col("_logit"))))
    logit, n, p, y = map(F.col, ("_logit", "_rows", "_p", "_y"))
    loss = F.log1p(F.exp(-F.abs(logit))) + F.greatest(logit, F.lit(0.0)) - y * logit
    pairs = list(combinations_with_replacement(range(len(inputs)), 2))
    sums = np.array(rows.agg(F.sum(n), F.sum(n * loss), *[F.sum(n * (p - y) * F.col(z)) for z in inputs],
                             *[F.sum(n * p * (1 - p) * F.col(inputs[i]) * F.col(inputs[j])) for i, j in pairs]
                             ).first(), dtype=float)
    means = sums[1:] / sums[0]
    curvature = np.zeros((len(inputs), len(inputs)))
    for (i, j), value in zip(pairs, means[1 + len(inputs):]):
        curvature[i, j] = curvature[j, i] = value
    return means[0], means[1:1 + len(inputs)], curvature


def fit_logistic(rows: DataFrame, features: Sequence[str], label: str, penalty: float) -> LogisticModel | None:
    """The model that minimises the mean log loss plus ``penalty`` times the squared weights.

    Features are scaled to mean 0 and sample deviation 1 over ``rows``; the bias is free of the
    penalty, so the mean prediction equals the mean label. Rows with a null feature or label
    are left out. None if the remaining labels are all the same, or no row remains.
    """
    known = rows.select(*features, label).dropna()
    counted = write_table(known.groupBy(*features, label).agg(F.count(F.lit(1)).alias("_rows")),
                          new_work_path(rows.sparkSession, "logistic-counts"))
    low, high = counted.agg(F.min(label), F.max(label)).first()
    if low == high:
        return None
    means, scales = _scales(counted, features)

    def model(w: np.ndarray) -> LogisticModel:
        return LogisticModel(tuple(features), tuple(means), tuple(scales), tuple(map(float, w[1:])), float(w[0]))

    weights = np.zeros(len(features) + 1)
    columns = [F.lit(1.0), *model(weights).scaled()]
    scaled = counted.select(F.col("_rows").cast("double").alias("_rows"), F.col(label).cast("double").alias("_y"),
                            *[z.alias(f"_z{i}") for i, z in enumerate(columns)])
    ridge = np.array([0.0, *[2 * penalty] * len(features)])

    def at(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, gradient, curvature = _slopes(scaled, w)
        return loss + ridge @ w**2 / 2, gradient + ridge * w, curvature + np.diag(ridge)

    loss, gradient, curvature = at(weights)
    for _ in range(MOST_STEPS):
        if np.abs(gradient).max() <= FLAT:
            break
        step = np.linalg.solve(curvature, gradient)
        found = at(weights - step)
        while found[0] > loss + 1e-12 and np.abs(step).max() > FLAT:
            step = step / 2
            found = at(weights - step)
        weights = weights - step
        loss, gradient, curvature = found
    return model(weights)
