"""Predict a contract's expected price from its subject, category and procurement method."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import pin
from tendertrace.functions.text import words

# Number of hashed features. Keeps the model size independent of the vocabulary size.
TERM_FEATURES = 2**16
# L2 penalty in equivalent training examples, so a term must occur several times to affect predictions.
RIDGE_EXAMPLES = 10
TOLERANCE = 1e-4
# Predictions are clamped to the range of the money type.
LOWEST, HIGHEST = 0.01, 1e16


def _with_terms(contracts: DataFrame) -> DataFrame:
    """Add ``terms``: the subject's words plus one term each for the category, the method and their interaction."""
    categorical_terms = F.expr(
        "array(concat_ws(':', 'category:', category), concat_ws(':', 'method:', string(method_id)),"
        " format_string('both:%s:%s', category, string(method_id)))"
    )
    return contracts.withColumn(
        "terms", F.concat(F.coalesce(words("subject"), F.array()), categorical_terms)
    )


def train(contracts: DataFrame) -> PipelineModel | None:
    """Fit ridge regression to the log of ``total_value``, which must be positive. Return None for empty input.

    Prices span orders of magnitude, and the log transform gives each term a multiplicative effect.
    """
    examples = pin(
        _with_terms(contracts).selectExpr("terms", "ln(total_value) AS label")
    )
    n_examples = examples.count()
    if not n_examples:
        return None
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=TERM_FEATURES,
            binary=True,
        ),
        LinearRegression(
            regParam=RIDGE_EXAMPLES / n_examples,
            standardization=False,
            tol=TOLERANCE,
            maxIter=2**31 - 1,
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def predict_prices(model: PipelineModel | None, contracts: DataFrame) -> DataFrame:
    """Add ``expected_value`` and ``log_ratio``, which is positive for contracts that cost more than expected.

    Return an empty DataFrame if ``model`` is None.
    """
    if model is None:
        predictions = contracts.limit(0).selectExpr("*", "0D AS prediction")
    else:
        predictions = model.transform(_with_terms(contracts))
    expected = f"least(greatest(exp(prediction), double({LOWEST})), double({HIGHEST}))"
    return predictions.selectExpr(
        *contracts.columns,
        f"{expected} AS expected_value",
        f"ln(total_value / {expected}) AS log_ratio",
    )


def error(predictions: DataFrame) -> DataFrame:
    """Return one row with the contract count and the root mean square and mean of ``log_ratio``."""
    return predictions.selectExpr(
        "count(*) AS n_contracts",
        "sqrt(avg(log_ratio * log_ratio)) AS rms_log_ratio",
        "avg(log_ratio) AS bias",
    )
