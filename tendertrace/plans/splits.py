"""Additional jobs for detecting purchases split to stay under the bidding threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tendertrace.model import THRESHOLD, WINDOW_DAYS, Amount
from tendertrace.operators import arrivals, split_counts, splitting, subjects
from tendertrace.operators.splitting import PAIR_IDS, PARTY_IDS
from tendertrace.plans.context import open_graph
from tendertrace.sources.inputs import Source, open_inputs
from tendertrace.storage.store import Store, Target


def split_purchase_pairs_strict(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Find split pairs whose combined value exceeds the threshold."""
    return splitting.find_strict_split_pairs(
        open_graph(spark, source, graph_at), threshold, days
    )


def split_episodes(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Sessionize the small contracts between two parties into episodes instead of reporting overlapping pairs."""
    return split_counts.split_episodes(
        open_graph(spark, source, graph_at), threshold, days
    )


def split_rolling_totals(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Detect purchases split into many contracts whose rolling total exceeds the threshold."""
    return split_counts.split_rolling_totals(
        open_graph(spark, source, graph_at), threshold, days
    )


def split_across_linked_suppliers(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Find purchases split between two address-linked suppliers."""
    return splitting.split_across_linked_suppliers(
        open_graph(spark, source, graph_at), threshold, days
    )


def split_within_group(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Find purchases split between branches of the same company."""
    return splitting.split_within_group(
        open_graph(spark, source, graph_at), threshold, days
    )


def split_same_subject(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Find split pairs with near-duplicate subjects, the strongest indicator of a single purchase."""
    return subjects.split_same_subject(
        open_graph(spark, source, graph_at), threshold, days
    )


def similar_subject_pairs(
    spark: SparkSession,
    source: Source,
    *,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
    similarity: float = subjects.NEAR_DUPLICATE_THRESHOLD,
) -> DataFrame:
    """Find near-duplicate small purchases that one agency made from different suppliers."""
    return subjects.similar_subject_pairs(
        open_inputs(spark, source).facts, threshold, days, similarity
    )


def split_parameter_sweep(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    thresholds: Sequence[int] = split_counts.SWEEP_THRESHOLDS,
    windows: Sequence[int] = split_counts.SWEEP_WINDOWS,
) -> DataFrame:
    """Count findings for each combination of threshold and window, so that auditors can tune them."""
    return split_counts.run_parameter_sweep(
        open_graph(spark, source, graph_at), thresholds, windows
    )


def new_split_alerts(
    spark: SparkSession,
    source: Source,
    *,
    graph_at: Target = None,
    target: Target = None,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Append split pairs involving new feed contracts to the alert table, skipping pairs already recorded."""
    inputs = open_inputs(spark, source)
    graph = arrivals.snapshot_graph(
        open_graph(spark, inputs, graph_at), "signed_on", "total_value"
    )
    new_contracts = arrivals.get_new_contracts(inputs.feed, graph).drop("feed_id")
    pairs = splitting.new_split_pairs(
        new_contracts, graph.contract_rows, threshold, days
    )
    alerts = pairs.select(*PAIR_IDS, *PARTY_IDS, "gap_days", "combined_value", "n_new")
    return Store(spark, target).insert_absent("new_split_alerts", alerts, PAIR_IDS)
