"""How several factors each change the odds of an event, the others being equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fitted_coefficients(design: np.ndarray, rows: np.ndarray, events: np.ndarray) -> np.ndarray:
    """Coefficients of the logistic model with a ridge penalty of half their squared sum.

    ``design`` has a line for each kind of row, ``rows`` and ``events`` count the rows of that kind and those
    with the event.  Newton steps are halved until they lower the loss, so they reach its only minimum.
    """
    def loss(b: np.ndarray) -> float:
        z = design @ b
        return float(rows @ np.logaddexp(0, z) - events @ z + b @ b / 2)

    b = np.zeros(design.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-design @ b))
        gradient = design.T @ (rows * p - events) + b
        if np.abs(gradient).max() < 1e-10 * (1 + rows.sum()):
            break
        step = np.linalg.solve((design.T * (rows * p * (1 - p))) @ design + np.eye(len(b)), gradient)
        size = 1.0
        while loss(b - size * step) > loss(b) and size > 1e-9:
            size /= 2
        b = b - size * step
    return b


def factor_odds(rows: DataFrame, factors: list[str], event: Column, total: str, count: str) -> DataFrame:
    """``(factor, value, <total>, <count>, odds_ratio)`` for every value of every factor, and for the intercept.

    ``total`` and ``count`` name the numbers of rows and of rows with the ``event``.  Factors must have few values:
    Spark counts the rows of every combination, and only these counts reach the model.
    """
    cells = rows.groupBy(*factors).agg(F.count(F.lit(1)).alias("_rows"), F.count_if(event).alias("_events")).collect()
    n, events = (np.array([c[name] for c in cells], float) for name in ("_rows", "_events"))
    names = [("intercept", "")] + [(f, v) for f in factors for v in sorted({c[f] for c in cells}, key=lambda v: (v is None, v or ""))]
    design = np.array([[f == "intercept" or c[f] == v for f, v in names] for c in cells], float).reshape(len(cells), len(names))
    odds = np.exp(fitted_coefficients(design, n, events))
    lines = [F.struct(F.lit(f).alias("factor"), F.lit(v).cast("string").alias("value"), F.lit(int(a)).cast("bigint").alias(total),
                      F.lit(int(b)).cast("bigint").alias(count), F.lit(float(o)).alias("odds_ratio"))
             for (f, v), a, b, o in zip(names, n @ design, events @ design, odds, strict=True)]
    return rows.sparkSession.range(1).select(F.inline(F.array(*lines)))
