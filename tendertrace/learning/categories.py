"""Predict a contract's category from its subject text."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.functions.text import words

# Number of hashed features. Keeps the model size independent of the vocabulary size.
WORD_FEATURES = 2**15


def _with_words(contracts: DataFrame) -> DataFrame:
    return contracts.withColumn("words", F.coalesce(words("subject"), F.array()))


def train(labelled: DataFrame) -> PipelineModel | None:
    """Fit single-pass naive Bayes to predict ``category`` from ``subject``. Return None for empty input."""
    if labelled.isEmpty():
        return None
    stages = [
        StringIndexer(inputCol="known_category", outputCol="label"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=WORD_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.1),
    ]
    return Pipeline(stages=stages).fit(
        _with_words(labelled.selectExpr("subject", "category AS known_category"))
    )


def predict(model: PipelineModel | None, contracts: DataFrame) -> DataFrame:
    """Add the ``predicted`` category and its probability as ``confidence``. Both are null if ``model`` is None."""
    if model is None:
        return contracts.selectExpr(
            "*",
            "CAST(NULL AS string) AS predicted",
            "CAST(NULL AS double) AS confidence",
        )
    indexer, hasher, classifier = model.stages
    return classifier.transform(hasher.transform(_with_words(contracts))).select(
        *contracts.columns,
        F.get(F.lit(indexer.labels), F.col("prediction").cast("int")).alias(
            "predicted"
        ),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the count and accuracy of predictions that have a non-null ``category`` label."""
    return predictions.selectExpr(
        "count(category) AS n_labelled", "avg(double(predicted = category)) AS accuracy"
    )
