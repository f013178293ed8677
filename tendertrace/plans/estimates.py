"""Jobs that compute approximate metrics using sketches."""

from pyspark.sql import DataFrame, SparkSession

from tendertrace.operators import sketches
from tendertrace.operators.ties import build_ties
from tendertrace.sources.inputs import Source, open_inputs
from tendertrace.storage.store import Store, Target


def approx_supplier_reach(
    spark: SparkSession, source: Source, *, target: Target = None
) -> DataFrame:
    """Estimate how many agencies each supplier serves, per year and overall.

    The yearly sketches are written to ``agency_sketches``, so any set of years can be
    merged without rescanning the contracts.
    """
    yearly_sketches = sketches.build_yearly_agency_sketches(
        open_inputs(spark, source).facts
    )
    return sketches.estimate_supplier_reach(
        Store(spark, target).replace("agency_sketches", yearly_sketches)
    )


def approx_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate contract value quantiles per method and category, as a baseline for thresholds."""
    return sketches.estimate_value_quantiles(open_inputs(spark, source).facts)


def approx_network_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each supplier's network size within two and three hops, as a check before visualizing it."""
    return sketches.estimate_network_reach(build_ties(open_inputs(spark, source)))
