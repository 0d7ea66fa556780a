"""Testing whether outcomes differ between groups by more than chance."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def independence_tests(rows: DataFrame, outcome: tuple[str, list[str]], factors: dict[str, list[str]]) -> DataFrame:
    """Pearson's chi-square test of the outcome against every factor, with Cramer's V.

    ``outcome`` and ``factors`` name a column and the values it may take.  A
    factor that takes fewer than two values, or meets fewer than two outcomes,
    has nothing to test: its statistic is 0, its p-value and V are null.
    """
    column, outcomes = outcome

    def number(name: str, values: list[str]):
        return F.array_position(F.array(*[F.lit(v) for v in values]), F.col(name)).cast("double").alias(name)

    numbered = rows.select(number(column, outcomes), *[number(f, values) for f, values in factors.items()])
    n, met, *taken = numbered.agg(
        F.count(F.lit(1)), F.count_distinct(column), *[F.count_distinct(f) for f in factors]).first()
    sizes = rows.sparkSession.createDataFrame(
        [(i, f, n, min(k, met)) for i, (f, k) in enumerate(zip(factors, taken, strict=True))],
        "featureIndex int, factor string, n bigint, _least int")
    if n:
        vectors = VectorAssembler(inputCols=list(factors), outputCol="_factors").transform(numbered)
        tested = ChiSquareTest.test(vectors, "_factors", column, flatten=True)
    else:
        tested = rows.sparkSession.createDataFrame([], "featureIndex int, pValue double, degreesOfFreedom int, statistic double")
    some = F.col("_least") > 1
    return sizes.join(tested, "featureIndex", "left").select(
        "factor", "n",
        F.when(some, F.col("statistic")).otherwise(0.0).alias("chi_square"),
        F.when(some, F.col("degreesOfFreedom")).otherwise(0).cast("bigint").alias("degrees_of_freedom"),
        F.when(some, F.round("pValue", 6)).alias("p_value"),
        F.when(some, F.sqrt(F.col("statistic") / (F.col("n") * (F.col("_least") - 1)))).alias("cramers_v"))
