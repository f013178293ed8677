"""Machine learning jobs. The path of each saved model is recorded in the store's metadata."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.execution import run_concurrently, pin, pin_as_table
from tendertrace.learning import anomalies, categories, communities, prices, segments
from tendertrace.operators.bidding import get_tender_participants
from tendertrace.operators.joins import union_all
from tendertrace.operators.ties import build_ties
from tendertrace.plans.context import open_graph
from tendertrace.sources.inputs import Source, open_inputs
from tendertrace.storage.store import Change, Store, Target

# Models are trained on contracts signed before this date and evaluated on later ones.
TRAIN_BEFORE = date(2026, 1, 1)


def category_classifier(
    spark: SparkSession,
    source: Source,
    *,
    target: Target = None,
    train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train a classifier on contract subjects and predict a category for each contract outside the training set.

    Saves the model as ``category_model`` and its held-out accuracy in ``category_accuracy``.
    """
    is_train = (
        (F.isnotnull("category") & (F.col("signed_on") < train_before))
        .eqNullSafe(True)
        .alias("training")
    )
    contracts = pin(
        open_inputs(spark, source)
        .facts.select("contract_id", "category", "subject", is_train)
        .distinct()
    )
    model = categories.train(contracts.filter("training"))
    predictions = categories.predict(model, contracts.filter("NOT training")).drop(
        "subject", "training"
    )
    with Store(spark, target).change() as change:
        predictions = _save_model_and_predictions(
            change, "category_model", model, "predicted_categories", predictions
        )
        change.replace("category_accuracy", categories.accuracy(predictions))
    return predictions


def expected_value_model(
    spark: SparkSession,
    source: Source,
    *,
    target: Target = None,
    train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train a price model and compare each held-out contract's actual value with its predicted value.

    Saves the model as ``price_model`` and its held-out error in ``price_error``.
    """
    priced = open_inputs(spark, source).facts.filter("total_value > 0")
    contracts = priced.select(
        "contract_id", "total_value", "subject", "category", "method_id", "signed_on"
    ).distinct()
    model = prices.train(contracts.filter(F.col("signed_on") < train_before))
    predictions = prices.predict_prices(
        model, contracts.filter(F.col("signed_on") >= train_before)
    )
    predictions = predictions.select(
        "contract_id", "total_value", "expected_value", "log_ratio"
    )
    with Store(spark, target).change() as change:
        predictions = _save_model_and_predictions(
            change, "price_model", model, "expected_values", predictions
        )
        change.replace("price_error", prices.error(predictions))
    return predictions


def supplier_segments(
    spark: SparkSession,
    source: Source,
    *,
    target: Target = None,
    groups: int = segments.SEGMENTS
) -> DataFrame:
    """Cluster suppliers by sales profile, and write each segment's centroid and size to ``segment_centres``."""
    segmented = segments.assign_segments(
        segments.build_supplier_profiles(open_inputs(spark, source).facts), groups
    )
    Store(spark, target).replace("segment_centres", segments.segment_centres(segmented))
    return segmented


def bidding_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Detect communities of co-bidding or linked suppliers as candidate cartels."""
    inputs = open_inputs(spark, source)
    bidders = pin_as_table(get_tender_participants(inputs.bids))
    (pairs, bidding_hubs), ties = run_concurrently(
        spark, lambda: communities.bidding_bonds(bidders), lambda: build_ties(inputs)
    )
    hubs = pin_as_table(union_all(communities.tie_hubs(ties), *bidding_hubs))
    return communities.describe(
        communities.propagate_labels(pairs, hubs), bidders, inputs.suppliers
    )


def supplier_anomaly_ranking(
    spark: SparkSession, source: Source, *, target: Target = None
) -> DataFrame:
    """Rank suppliers for audit by how anomalous their contracts, links and bids are.

    Writes the fitted surprisal values of each risk indicator to ``sign_surprises``.
    """
    inputs = open_inputs(spark, source)
    indicators = anomalies.compute_risk_indicators(
        open_graph(spark, inputs), build_ties(inputs), inputs.bids
    )
    surprisals = Store(spark, target).replace(
        "sign_surprises", anomalies.fit_surprisal_model(indicators)
    )
    return anomalies.rank_suppliers(indicators, surprisals)


def _save_model_and_predictions(
    change: Change,
    name: str,
    model: PipelineModel | None,
    table: str,
    predictions: DataFrame,
) -> DataFrame:
    """Save the predictions and the model, if any, and return the saved predictions."""
    writes = [lambda: change.replace(table, predictions)]
    if model is not None:
        writes.append(
            lambda: model.write().session(change.spark).save(change.attachment(name))
        )
    return run_concurrently(change.spark, *writes)[0]
