"""Purchase-splitting metrics computed without enumerating pairs.

Contracts are first aggregated to one row per agency, supplier and day. This bounds each
agency-supplier window partition by the number of calendar days, regardless of contract volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tendertrace.execution import pin
from tendertrace.functions.values import (
    TOTAL_TYPE,
    count_unordered_pairs,
    total,
    is_under_threshold,
)
from tendertrace.model import THRESHOLD, WINDOW_DAYS, Amount, Graph
from tendertrace.operators.joins import (
    lookup,
    repartition_for_fanout,
    union_all,
    join_metrics,
)
from tendertrace.operators.ranking import get_top_per_group
from tendertrace.operators.splitting import PARTY_IDS, get_small_contracts

SWEEP_THRESHOLDS = (5_000, 10_000, 20_000, 50_000)
SWEEP_WINDOWS = (0, 7, 30, 90)
AMOUNT_BANDS = 1024


def _build_signing_window(*extra_keys: str) -> WindowSpec:
    return Window.partitionBy(*PARTY_IDS, *extra_keys).orderBy(F.unix_date("signed_on"))


def _sum_between(column: str, window: WindowSpec, start: int, end: int) -> Column:
    """Sum a daily ``column`` over day offsets ``start`` to ``end``, relative to the current row."""
    return F.sum(column).over(window.rangeBetween(start, end))


def _count_pairs_ending_on_day(
    count_column: str, window: WindowSpec, days: int
) -> Column:
    """Count the pairs whose later contract was signed on the current row's date."""
    daily_count = F.col(count_column)
    return count_unordered_pairs(count_column) + daily_count * (
        _sum_between(count_column, window, -days, 0) - daily_count
    )


def dealing_summary(
    contracts: DataFrame, threshold: Amount = THRESHOLD, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return contract, repeat pair and split pair counts, plus total and split value, per agency and supplier."""
    is_small = is_under_threshold(threshold) & F.isnotnull("signed_on")
    daily = contracts.groupBy(*PARTY_IDS, "signed_on").agg(
        F.expr("count(*) AS n_contracts"),
        F.expr("sum(total_value) AS total_value"),
        F.expr("count(signed_on) AS n_dated"),
        F.count_if(is_small).alias("n_small"),
        F.sum(F.when(is_small, F.col("total_value"))).alias("small_value"),
    )
    window = _build_signing_window()
    daily_metrics = daily.withColumns(
        {
            "n_repeat_pairs": _count_pairs_ending_on_day("n_dated", window, days),
            "n_split_pairs": _count_pairs_ending_on_day("n_small", window, days),
            "n_small_nearby": _sum_between("n_small", window, -days, days),
        }
    )
    return daily_metrics.groupBy(*PARTY_IDS).agg(
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in ("n_contracts", "n_repeat_pairs", "n_split_pairs")
        ),
        total("total_value").alias("total_value"),
        total("CASE WHEN n_small_nearby > 1 THEN small_value END").alias("split_value"),
    )


def _aggregate_daily_small_contracts(graph: Graph, threshold: Amount) -> DataFrame:
    per_day = get_small_contracts(graph, threshold).groupBy(*PARTY_IDS, "signed_on")
    return per_day.agg(
        F.expr("count(*) AS n_contracts"), total("total_value").alias("total_value")
    )


def split_episodes(
    graph: Graph, threshold: Amount = THRESHOLD, days: int = WINDOW_DAYS
) -> DataFrame:
    """Sessionize small contracts into maximal runs of two or more, each at most ``days`` after the previous one."""
    window = _build_signing_window()
    gap_days = F.datediff("signed_on", F.lag("signed_on").over(window))
    return (
        _aggregate_daily_small_contracts(graph, threshold)
        .withColumn(
            "opens",
            F.when(F.coalesce(gap_days > days, F.lit(True)), F.col("signed_on")),
        )
        .withColumn("first_signed", F.max("opens").over(window))
        .groupBy(*PARTY_IDS, "first_signed")
        .agg(
            F.expr("max(signed_on) AS last_signed"),
            F.expr("sum(n_contracts) AS n_contracts"),
            total("total_value").alias("total_value"),
        )
        .filter("n_contracts > 1")
        .withColumn("over_threshold", F.col("total_value") > threshold)
    )


def split_rolling_totals(
    graph: Graph, threshold: Amount = THRESHOLD, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the agency-supplier dates where the rolling ``days`` total of small contracts exceeds the threshold."""
    window = _build_signing_window()
    rolling_totals = _aggregate_daily_small_contracts(graph, threshold).select(
        *PARTY_IDS,
        "signed_on",
        _sum_between("n_contracts", window, -days, 0).alias("n_contracts"),
        _sum_between("total_value", window, -days, 0)
        .cast(TOTAL_TYPE)
        .alias("window_value"),
    )
    return rolling_totals.filter(F.col("window_value") > threshold)


def find_flagged_suppliers(
    graph: Graph, threshold: Amount = THRESHOLD, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the suppliers with a split pair whose combined value exceeds the threshold.

    Only each day's two highest values are checked: if any pair qualifies, so does one drawn from those.
    """
    positive_contracts = get_small_contracts(graph, threshold).filter("total_value > 0")
    top_two = get_top_per_group(
        positive_contracts, [*PARTY_IDS, "signed_on"], [F.desc("total_value")], 2
    )
    daily = top_two.groupBy(*PARTY_IDS, "signed_on").agg(
        F.expr("max(total_value) AS best"), F.expr("sum(total_value) AS best_two")
    )
    max_pair_sum = F.col("best_two")
    if days > 0:
        max_pair_sum = F.greatest(
            max_pair_sum,
            F.col("best")
            + F.max("best").over(_build_signing_window().rangeBetween(-days, -1)),
        )
    return (
        daily.withColumn("best_sum", max_pair_sum)
        .filter(F.col("best_sum") > threshold)
        .select("supplier_id")
        .distinct()
    )


def run_parameter_sweep(
    graph: Graph,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
    windows: Sequence[int] = SWEEP_WINDOWS,
) -> DataFrame:
    """Count split pairs, their contracts and agencies, and strict pairs for each threshold and window."""
    thresholds, windows = sorted(set(thresholds)), sorted(set(windows))
    explode_thresholds = f"explode(array({', '.join(f'{threshold}L' for threshold in thresholds)})) AS threshold"
    explode_windows = (
        f"explode(array({', '.join(f'{days}L' for days in windows)})) AS window_days"
    )

    value_counts = _count_pairable_values(
        get_small_contracts(graph, max(thresholds)), max(windows)
    )
    value_counts = value_counts.selectExpr("*", explode_thresholds).filter(
        "total_value IS NULL OR total_value < threshold"
    )
    param_grid = (
        value_counts.sparkSession.range(1)
        .selectExpr(explode_thresholds)
        .selectExpr("*", explode_windows)
    )
    strict_counts = (
        _count_strict_pairs_by_gap(value_counts)
        .selectExpr("*", explode_windows)
        .filter("gap <= window_days")
        .drop("gap")
    )
    metrics = param_grid
    for partial_metrics in (
        _compute_pair_metrics(value_counts, windows),
        strict_counts,
    ):
        metrics = metrics.unionByName(partial_metrics, allowMissingColumns=True)
    count_columns = ("n_pairs", "n_strict", "n_contracts", "n_agencies")
    return metrics.groupBy(*param_grid.columns).agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns)
    )


def _count_pairable_values(contracts: DataFrame, days: int) -> DataFrame:
    """Return a ``count`` per agency, supplier, date and value, for contracts with another within ``days``.

    ``recent_days`` lists the parties' signing dates from ``days`` earlier through the current date.
    """
    value_counts = pin(
        contracts.groupBy(*PARTY_IDS, "signed_on", "total_value").count()
    )
    window = _build_signing_window()
    pairable_days = (
        value_counts.groupBy(*PARTY_IDS, "signed_on")
        .agg(F.expr("sum(count) AS n"))
        .select(
            *PARTY_IDS,
            "signed_on",
            F.collect_list("signed_on")
            .over(window.rangeBetween(-days, 0))
            .alias("recent_days"),
            _sum_between("n", window, -days, days).alias("n_nearby"),
        )
        .filter("n_nearby > 1")
    )
    return pin(
        lookup(
            value_counts,
            pairable_days.drop("n_nearby"),
            [*PARTY_IDS, "signed_on"],
            "inner",
        )
    )


def _compute_pair_metrics(value_counts: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Compute ``n_pairs`` and ``n_contracts`` per threshold, window and agency, with ``n_agencies`` set to 1."""
    signing_window = _build_signing_window("threshold")
    window_metrics = (
        F.struct(
            F.expr(f"{days}L AS window_days"),
            _count_pairs_ending_on_day("n", signing_window, days).alias("n_pairs"),
            _sum_between("n", signing_window, -days, days).alias("n_nearby"),
        )
        for days in windows
    )
    return (
        value_counts.groupBy(*PARTY_IDS, "threshold", "signed_on")
        .agg(F.expr("sum(count) AS n"))
        .withColumn("windows", F.array(*window_metrics))
        .selectExpr("threshold", "agency_id", "n", "inline(windows)")
        .filter("n_nearby > 1")
        .groupBy("threshold", "window_days", "agency_id")
        .agg(
            F.expr("sum(n_pairs) AS n_pairs"),
            F.expr("sum(n) AS n_contracts"),
            F.expr("1L AS n_agencies"),
        )
        .drop("agency_id")
    )


def _count_strict_pairs_by_gap(value_counts: DataFrame) -> DataFrame:
    """Compute ``n_strict`` per threshold and ``gap`` using a sort instead of a self-join.

    Each contract emits a probe row per recent day to count that day's values above
    ``threshold - total_value``. Probes are sorted together with the values and resolved by a
    running count. The count is partitioned by amount band to spread a skewed day across tasks.
    """
    positive_values = repartition_for_fanout(
        value_counts.filter("total_value > 0"), [*PARTY_IDS, "signed_on", "total_value"]
    )
    day_keys = (*PARTY_IDS, "threshold", "day")
    value_rows = positive_values.selectExpr(
        *day_keys[:-1],
        "signed_on AS day",
        "total_value AS amount",
        "count AS n_offered",
        "0L AS n_asking",
        "NULL AS gap",
    )
    probe_rows = positive_values.selectExpr(
        "*", "explode(recent_days) AS day"
    ).selectExpr(
        *day_keys,
        "threshold - total_value AS amount",
        "0L AS n_offered",
        "count AS n_asking",
        "datediff(signed_on, day) AS gap",
    )
    band = F.expr(f"floor({AMOUNT_BANDS} * double(amount) / threshold)")
    banded = pin(union_all(value_rows, probe_rows).withColumn("band", band))
    higher_bands_window = (
        Window.partitionBy(*day_keys)
        .orderBy(F.desc("band"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    band_counts = banded.groupBy(*day_keys, "band").agg(F.expr("sum(n_offered) AS n"))
    band_counts = band_counts.select(
        *day_keys, "band", F.sum("n").over(higher_bands_window).alias("n_higher")
    ).filter("n_higher > 0")
    band_window = Window.partitionBy(*day_keys, "band").orderBy(
        F.desc("amount"), "n_offered"
    )
    n_above = F.col("n_higher") + F.sum("n_offered").over(band_window)
    running_counts = join_metrics(banded, band_counts, [*day_keys, "band"]).withColumn(
        "n_above", n_above
    )
    # At gap 0, a contract over half the threshold matches itself, and each pair is counted twice.
    n_matches = "n_above - CAST(gap = 0 AND 2 * amount < threshold AS bigint)"
    return (
        running_counts.filter("n_asking > 0")
        .groupBy("threshold", "gap")
        .agg(F.expr(f"sum(n_asking * ({n_matches})) DIV if(gap = 0, 2, 1) AS n_strict"))
    )
