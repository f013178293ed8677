"""Rank suppliers for audit using an explainable anomaly score.

The empirical distribution of each risk indicator is estimated from all suppliers. A supplier's
surprisal for an indicator is the negative log of the fraction of suppliers with a value at least
as high, and its score is the sum over indicators (Li et al., "ECOD", IEEE TKDE 2022). No labels
or hand-tuned weights are needed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.execution import run_concurrently, pin, pin_as_table
from tendertrace.functions.values import is_just_under_threshold, safe_divide
from tendertrace.model import THRESHOLD, WINDOW_DAYS, Amount, Graph
from tendertrace.operators.bidding import (
    get_tender_participants,
    find_linked_participants,
)
from tendertrace.operators.joins import lookup, join_metrics
from tendertrace.operators.ranking import number_rows
from tendertrace.operators.split_counts import dealing_summary
from tendertrace.operators.ties import count_links

RISK_INDICATORS = (
    "n_split_pairs",
    "split_rate",
    "just_under_rate",
    "largest_agency_share",
    "n_links",
    "linked_bid_rate",
    "win_rate",
    "fruitless_bids",
)
# Smoothing pseudocount added to rate denominators, so that one out of one is not extreme.
PRIOR_CASES = 4
# Indicator values are grouped into log-scale bins about 2% wide, which bounds the model size.
BINS_PER_DOUBLING = 32


def compute_risk_indicators(
    graph: Graph,
    ties: DataFrame,
    bids: DataFrame,
    threshold: Amount = THRESHOLD,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Compute `RISK_INDICATORS` for every supplier. Higher values are more suspicious, and 0 means no signal."""
    metric_dfs = run_concurrently(
        bids.sparkSession,
        lambda: pin(_contract_indicators(graph, threshold, days)),
        lambda: pin(count_links(ties)),
        lambda: pin(_bid_indicators(pin_as_table(get_tender_participants(bids)), ties)),
    )
    indicators = graph.suppliers.select("supplier_id", "supplier")
    for metric_df in metric_dfs:
        indicators = join_metrics(indicators, metric_df, ["supplier_id"])
    return pin(indicators.select("supplier_id", "supplier", *RISK_INDICATORS))


def _contract_indicators(graph: Graph, threshold: Amount, days: int) -> DataFrame:
    contracts = pin(graph.contracts("signed_on", "total_value"))
    just_under_counts = (
        contracts.filter(is_just_under_threshold(threshold))
        .groupBy("supplier_id")
        .count()
    )
    summary = pin(
        dealing_summary(contracts, threshold, days).withColumn(
            "paid", F.expr("greatest(total_value, 0)")
        )
    )
    agency_totals = summary.groupBy("agency_id").agg(F.expr("sum(paid) AS budget"))
    supplier_metrics = (
        lookup(summary, agency_totals, ["agency_id"])
        .groupBy("supplier_id")
        .agg(
            F.expr(f"sum(n_contracts) + {PRIOR_CASES} AS n_cases"),
            F.expr("sum(n_split_pairs) AS n_split_pairs"),
            F.max(safe_divide("paid", "budget")).alias("largest_agency_share"),
        )
    )
    return join_metrics(
        supplier_metrics, just_under_counts, ["supplier_id"]
    ).selectExpr(
        "supplier_id",
        "n_split_pairs",
        "n_split_pairs / n_cases AS split_rate",
        "count / n_cases AS just_under_rate",
        "largest_agency_share",
    )


def _bid_indicators(participants: DataFrame, ties: DataFrame) -> DataFrame:
    smoothed_count = f"(count(*) + {PRIOR_CASES})"
    return (
        participants.join(
            find_linked_participants(participants, ties).drop("won"),
            ["tender_id", "supplier_id"],
            "left",
        )
        .groupBy("supplier_id")
        .agg(
            F.expr(f"count(n_links) / {smoothed_count} AS linked_bid_rate"),
            F.expr(f"count_if(won) / {smoothed_count} AS win_rate"),
            F.expr("if(bool_or(won), 0, count(*)) AS fruitless_bids"),
        )
    )


def _bin_indicators(indicators: DataFrame) -> DataFrame:
    """Unpivot to one row per supplier and indicator. ``step`` is the log-scale bin, or null if there is no signal."""
    args = ", ".join(
        f"'{indicator}', double({indicator})" for indicator in RISK_INDICATORS
    )
    return indicators.selectExpr(
        "supplier_id", f"stack({len(RISK_INDICATORS)}, {args}) AS (sign, strength)"
    ).selectExpr(
        "supplier_id",
        "sign",
        f"CASE WHEN strength > 0 THEN floor(log2(strength) * {BINS_PER_DOUBLING}) END AS step",
    )


def fit_surprisal_model(indicators: DataFrame) -> DataFrame:
    """Compute the surprisal (``surprise``) of each observed indicator (``sign``) and bin (``step``)."""
    window = Window.partitionBy("sign")
    tail_count = F.sum("count").over(window.orderBy(F.desc_nulls_last("step")))
    histogram = _bin_indicators(indicators).groupBy("sign", "step").count()
    return histogram.select(
        "sign",
        "step",
        F.log(F.sum("count").over(window) / tail_count).alias("surprise"),
    )


def rank_suppliers(indicators: DataFrame, surprisals: DataFrame) -> DataFrame:
    """Rank suppliers by descending ``score``, with a 1-based ``position`` and the top indicator as ``main_reason``."""
    scores = (
        lookup(_bin_indicators(indicators), surprisals, ["sign", "step"])
        .groupBy("supplier_id")
        .agg(
            # Sum as decimals so that identical indicators produce exactly equal scores.
            F.expr("double(sum(CAST(surprise AS decimal(8,6)))) AS score"),
            F.expr(
                "max_by(sign, struct(surprise, sign)) FILTER (WHERE surprise > 0) AS main_reason"
            ),
        )
    )
    ranked = number_rows(
        indicators.join(scores, "supplier_id"), [], [F.desc("score"), "supplier_id"]
    )
    return ranked.select(
        "position", "supplier_id", "supplier", "score", "main_reason", *RISK_INDICATORS
    )
