"""A learned alternative to the keyword lexicon, trained on manual labels.

Bodies are tokenised into words (Unicode letters, digits, underscore), hashed
into term frequencies, weighted by IDF and fed to a logistic regression.  Both
training and scoring are distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import text_or_empty
from reviewlens.operators.validation import NEGATIVE, POSITIVE

NUM_FEATURES = 1 << 16


def labelled_comments(annotations: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments with a usable consensus label: label 1.0 for OUI, 0.0 for NON."""
    a = annotations.where(F.col("consensus_final").isin(POSITIVE, NEGATIVE)).select(
        "comment_id", (F.col("consensus_final") == F.lit(POSITIVE)).cast("double").alias("label"))
    return a.join(comments.select("comment_id", text_or_empty("body").alias("text")), "comment_id")


def suggestion_pipeline(reg_param: float = 0.05, max_iter: int = 100) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}_]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
    ])


def train(labelled: DataFrame) -> PipelineModel:
    return suggestion_pipeline().fit(labelled)


def score(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """Probability that each comment suggests a refactoring, and the decision."""
    c = comments.select("comment_id", text_or_empty("body").alias("text"), *(
        ["is_refactoring"] if "is_refactoring" in comments.columns else []))
    scored = model.transform(c)
    return scored.select(
        "comment_id",
        *(["is_refactoring"] if "is_refactoring" in comments.columns else []),
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") == 1.0).alias("predicted_suggestion"),
    )
