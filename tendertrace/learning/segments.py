"""Cluster suppliers into segments with similar sales patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import pin
from tendertrace.functions.values import safe_divide
from tendertrace.model import THRESHOLD, Amount

SEGMENTS = 6
FEATURES = {
    "log_contracts": "ln(n_contracts)",
    "log_agencies": "ln(n_agencies)",
    "log_mean_value": "ln(mean_value)",
    "small_share": "small_share",
}


def build_supplier_profiles(
    facts: DataFrame, threshold: Amount = THRESHOLD
) -> DataFrame:
    """Aggregate positive-value contracts by supplier: count, agency count, mean value and share below ``threshold``."""
    contracts = (
        facts.select("contract_id", "supplier_id", "agency_id", "total_value")
        .dropna()
        .filter("total_value > 0")
    )
    return (
        contracts.distinct()
        .groupBy("supplier_id")
        .agg(
            F.expr("count(*) AS n_contracts"),
            F.expr("count(DISTINCT agency_id) AS n_agencies"),
            safe_divide("sum(total_value)", "count(*)").alias("mean_value"),
            F.avg((F.col("total_value") < threshold).cast("double")).alias(
                "small_share"
            ),
        )
    )


def assign_segments(
    profiles: DataFrame, n_segments: int = SEGMENTS, seed: int = 1
) -> DataFrame:
    """Run k-means on the standardized `FEATURES` and add each profile's cluster as ``segment``."""
    profiles = pin(profiles)
    stats = profiles.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in FEATURES.values())
    ).first()
    if not any(stddev for _, stddev in stats):
        return profiles.withColumn("segment", F.lit(0))
    scaled = [
        (F.expr(expr) - mean) / (stddev or 1.0)
        for expr, (mean, stddev) in zip(FEATURES.values(), stats)
    ]
    features_df = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(k=n_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return the supplier count and the means of the unscaled `FEATURES` for each segment."""
    means = (F.expr(f"avg({expr}) AS {name}") for name, expr in FEATURES.items())
    return segmented.groupBy("segment").agg(F.expr("count(*) AS n_suppliers"), *means)
