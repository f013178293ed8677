"""Evaluation of each detector's flags against the outcomes of closed audits."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import materialize_with_metric, pin_as_table
from tendertrace.functions.values import safe_divide
from tendertrace.operators.joins import union_all, join_metrics


def build_scorecard(
    flagged: Mapping[str, DataFrame], suppliers: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return one row of metrics per detector, computed over the distinct known suppliers it ``flagged``.

    A supplier's label is its latest confirmed or cleared audit outcome. ``hit_rate`` is the precision
    over flagged suppliers with a label, and ``recall`` is the fraction of confirmed suppliers that were flagged.
    """
    closed_audits = outcomes.filter("outcome IN ('confirmed', 'cleared')").groupBy(
        "supplier_id"
    )
    labels = closed_audits.agg(
        F.expr("max_by(outcome, audit_id) = 'confirmed' AS confirmed")
    )
    supplier_labels = suppliers.select("supplier_id").join(
        labels, "supplier_id", "left"
    )
    supplier_labels, n_confirmed = materialize_with_metric(
        pin_as_table, supplier_labels, "count_if(confirmed)"
    )

    flags = union_all(
        *(
            df.select(F.lit(name).alias("detector"), "supplier_id")
            for name, df in flagged.items()
        )
    )
    counts = (
        flags.distinct()
        .join(supplier_labels, "supplier_id")
        .groupBy("detector")
        .agg(
            F.expr("count(*) AS n_flagged"),
            F.expr("count_if(confirmed) AS n_confirmed"),
            F.expr("count_if(NOT confirmed) AS n_cleared"),
        )
    )
    detectors = suppliers.sparkSession.range(1).select(
        F.explode(F.lit(list(flagged))).alias("detector")
    )
    return join_metrics(detectors, counts, ["detector"]).withColumns(
        {
            "hit_rate": safe_divide("n_confirmed", "n_confirmed + n_cleared"),
            "recall": safe_divide("n_confirmed", str(n_confirmed)),
        }
    )
