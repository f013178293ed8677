"""SparkSession builder with default configuration tuned for the jobs."""

from pyspark.sql import SparkSession

# None of these settings affect results, so the jobs also run on an externally created session.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs chain many short stages, whose generated code overflows the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Avoid formatting the full plan for listeners in every stage and zeroing memory pages of up to 64 MB in every task.
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "4m",
    # No job adds custom classes, so codegen can skip the session class loader lookup for every name.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tendertrace").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
