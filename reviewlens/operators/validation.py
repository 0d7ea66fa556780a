"""Validating the keyword detector against manual labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import lexicon
from reviewlens.functions.numeric import ratio_or_zero

POSITIVE = "OUI"
NEGATIVE = "NON"


def validation_sample(flagged_comments: DataFrame, per_class: int = 50, seed: int = 42) -> DataFrame:
    """Reproducible sample: per flag class, the lowest ``md5('<seed>:<id>')`` ranks.

    Filtering on the rank lets Spark keep the top rows of each task before the
    shuffle, so each class moves at most ``per_class`` rows per task.
    """
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("comment_id").cast("string")))
    order = Window.partitionBy("is_refactoring").orderBy(key, F.col("comment_id"))
    return (
        flagged_comments.withColumn("sample_rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("sample_rank") <= per_class)
        .select("comment_id", "is_refactoring", "body", "sample_rank")
    )


def annotated_comments(annotations: DataFrame, flags: DataFrame) -> DataFrame:
    """Usable labels (exactly OUI or NON) joined to the current comment's flag."""
    a = annotations.where(F.col("consensus_final").isin(POSITIVE, NEGATIVE))
    return a.join(flags.select("comment_id", "is_refactoring"), "comment_id").select(
        "comment_id", "pr_id", "consensus_final",
        F.col("is_refactoring").alias("predicted"),
        (F.col("consensus_final") == F.lit(POSITIVE)).alias("actual"),
    )


def _scores(df: DataFrame) -> list:
    p, a = F.col("predicted"), F.col("actual")
    return [
        F.count_if(p & a).alias("tp"),
        F.count_if(p & ~a).alias("fp"),
        F.count_if(~p & a).alias("fn"),
        F.count_if(~p & ~a).alias("tn"),
    ]


def _with_metrics(counts: DataFrame) -> DataFrame:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = ratio_or_zero(tp, tp + fp)
    recall = ratio_or_zero(tp, tp + fn)
    f1 = ratio_or_zero(F.lit(2.0) * precision * recall, precision + recall)
    return counts.withColumn("precision", precision).withColumn("recall", recall).withColumn("f1", f1)


def confusion_metrics(annotated: DataFrame) -> DataFrame:
    """TP, FP, FN, TN, precision, recall and F1 (a zero denominator gives 0)."""
    return _with_metrics(annotated.agg(*_scores(annotated)))


def confusion_metrics_by(annotated: DataFrame, group: str) -> DataFrame:
    return _with_metrics(annotated.groupBy(group).agg(*_scores(annotated)))


def metric_intervals(annotated: DataFrame, resamples: int = 20_000, seed: int = 42) -> DataFrame:
    """Precision, recall and F1 with their 95% bootstrap intervals, one row each.

    In a resample every row has a random weight of its own, Poisson distributed with mean 1.  The sum of n
    such weights is Poisson distributed with mean n, so the rows are only counted, in one pass, and the
    sums are drawn.  The result depends neither on the order of rows nor on how they are partitioned.
    """
    counts = annotated.agg(*_scores(annotated)).first()
    random = np.random.default_rng(seed)
    tp, fp, fn = (np.append(n, random.poisson(n, resamples)).astype(float) for n in (counts.tp, counts.fp, counts.fn))

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.divide(part, whole, out=np.zeros_like(part), where=whole > 0)

    # The first value is that of the rows as they are.
    precision, recall = share(tp, tp + fp), share(tp, tp + fn)
    rows = []
    for name, values in (("precision", precision), ("recall", recall), ("f1", share(2 * precision * recall, precision + recall))):
        low, high = np.quantile(values[1:], [0.025, 0.975])
        rows.append((name, float(values[0]), float(low), float(high)))
    return annotated.sparkSession.createDataFrame(rows, "metric string, value double, low double, high double")


def lexicon_ablation(annotated: DataFrame) -> DataFrame:
    """How the keyword detector scores without each of its labels in turn.

    ``annotated`` holds the matched ``labels`` and the ``actual`` label of every
    annotated comment.  Without a label, only comments that match nothing else
    lose their prediction, so all rows of the result come from one set of counts.
    """
    actual = F.col("actual")
    counts = []
    for i, label in enumerate(lexicon.lexicon_labels()):
        alone = F.col("labels") == F.array(F.lit(label))
        counts += [F.count_if(F.array_contains("labels", label)).alias(f"_matched{i}"),
                   F.count_if(alone & actual).alias(f"_true{i}"), F.count_if(alone & ~actual).alias(f"_false{i}")]
    found = F.size("labels") > 0
    totals = annotated.agg(F.count_if(found & actual).alias("_tp"), F.count_if(found & ~actual).alias("_fp"),
                           F.count_if(actual).alias("_actual"), *counts)
    rows = totals.select("_tp", "_fp", "_actual", F.inline(F.array(*[
        F.struct(F.lit(label).alias("label"), F.col(f"_matched{i}").alias("matched"),
                 F.col(f"_true{i}").alias("only_true"), F.col(f"_false{i}").alias("only_false"))
        for i, label in enumerate(lexicon.lexicon_labels())])))
    without = rows.withColumn("tp", F.col("_tp") - F.col("only_true")).withColumn(
        "fp", F.col("_fp") - F.col("only_false")).withColumn("fn", F.col("_actual") - F.col("tp"))
    return _with_metrics(without).select("label", "matched", "only_true", "only_false", "precision", "recall", "f1")
