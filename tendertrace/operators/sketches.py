"""Approximate aggregations using fixed-size sketches, which merge map-side regardless of skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import run_concurrently, pin
from tendertrace.model import MONEY_TYPE
from tendertrace.operators.joins import lookup, union_all
from tendertrace.operators.ties import count_links, propagate_to_neighbours

# Log2 of the HyperLogLog register count, giving a standard error of about 1.1%.
SKETCH_BITS = 13
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Doubles retain cent precision below this amount.
MAX_EXACT_DOUBLE_AMOUNT = 10**13


def build_yearly_agency_sketches(facts: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of the agencies each supplier served per ``period`` (a year or ``undated``)."""
    period = F.expr("coalesce(CAST(year(signed_on) AS string), 'undated') AS period")
    # Hash the ids first because HLL sketches ignore empty strings.
    sketch = F.expr(f"hll_sketch_agg(xxhash64(agency_id), {SKETCH_BITS}) AS sketch")
    return (
        facts.dropna(subset=["supplier_id", "agency_id"])
        .groupBy("supplier_id", period)
        .agg(sketch)
    )


def estimate_supplier_reach(sketches: DataFrame) -> DataFrame:
    """Merge sketches from any number of loads to estimate ``approx_agencies`` per period and overall (``all``)."""
    return (
        sketches.selectExpr(
            "supplier_id", "explode(array(period, 'all')) AS period", "sketch"
        )
        .groupBy("supplier_id", "period")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_agencies"))
    )


def estimate_value_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the `QUANTILES` of contract value per method and category. Each estimate is an observed value."""
    group_cols = ["method_id", "category"]
    priced_facts = facts.filter("total_value IS NOT NULL")
    probabilities = ", ".join(map(str, QUANTILES.values()))
    estimates = (
        priced_facts.select("contract_id", *group_cols, "total_value")
        .distinct()
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS n_contracts"),
            F.expr(
                f"percentile_approx(double(total_value), array({probabilities}), {QUANTILE_ACCURACY}) AS estimates"
            ),
        )
        .selectExpr(
            *group_cols, "n_contracts", "posexplode(estimates) AS (place, estimate)"
        )
    )
    # The sketch stores doubles, so look up the exact value for amounts large enough to lose precision.
    large_amounts = (
        priced_facts.filter(
            f"total_value >= {MAX_EXACT_DOUBLE_AMOUNT} OR total_value <= -{MAX_EXACT_DOUBLE_AMOUNT}"
        )
        .groupBy(*group_cols, F.expr("double(total_value) AS estimate"))
        .agg(F.expr("min(total_value) AS amount"))
    )
    amount = f"coalesce(amount, try_cast(estimate AS {MONEY_TYPE}))"
    quantile_cols = (
        F.expr(f"max({amount}) FILTER (WHERE place = {i}) AS {name}")
        for i, name in enumerate(QUANTILES)
    )
    return (
        lookup(estimates, large_amounts, [*group_cols, "estimate"])
        .groupBy(*group_cols, "n_contracts")
        .agg(*quantile_cols)
    )


def estimate_network_reach(ties: DataFrame) -> DataFrame:
    """Return each supplier's exact ``n_links`` and estimated neighbour counts ``within_2`` and ``within_3`` hops.

    Each supplier keeps a sketch of its reachable suppliers and merges in its neighbours'
    sketches once per hop, as in HyperANF (Boldi, Rosa and Vigna, WWW 2011).
    """
    link_counts, estimates = run_concurrently(
        ties.sparkSession, lambda: pin(count_links(ties)), lambda: _estimate_reach(ties)
    )
    return link_counts.join(estimates, "supplier_id").selectExpr(
        "supplier_id",
        "n_links",
        "greatest(n_links, two) AS within_2",
        "greatest(n_links, two, three) AS within_3",
    )


def _estimate_reach(ties: DataFrame) -> DataFrame:
    def expand_one_hop(sketches: DataFrame) -> DataFrame:
        combined = union_all(
            sketches, propagate_to_neighbours(sketches, ties, "sketch", "hll_union_agg")
        )
        return pin(
            combined.groupBy("supplier_id").agg(
                F.expr("hll_union_agg(sketch) AS sketch")
            )
        )

    def estimate_neighbours(sketches: DataFrame, output_col: str) -> DataFrame:
        return sketches.selectExpr(
            "supplier_id", f"hll_sketch_estimate(sketch) - 1 AS {output_col}"
        )

    seed_sketches = ties.groupBy("supplier_id").agg(
        F.expr(f"hll_sketch_agg(xxhash64(supplier_id), {SKETCH_BITS}) AS sketch")
    )
    two_hop = expand_one_hop(expand_one_hop(seed_sketches))
    return estimate_neighbours(two_hop, "two").join(
        estimate_neighbours(expand_one_hop(two_hop), "three"), "supplier_id"
    )
