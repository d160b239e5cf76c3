"""SparkSession setup with the configuration the library is tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    # Enlarge the codegen cache, since iterations and streaming micro-batches repeatedly generate the same classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_DEFAULT_CONFIG = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("closebook").config(
        map={**_STARTUP_CONFIG, **(config or {})}
    )
    spark = (builder if master is None else builder.master(master)).getOrCreate()
    _apply_config_defaults(spark, _DEFAULT_CONFIG)
    return spark


def configure_file_listing(spark: SparkSession) -> None:
    """Configure Spark to list up to 1024 directories on the driver, which is much faster than one task per directory."""
    _apply_config_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1024"}
    )


def configure_recursion(spark: SparkSession) -> None:
    """Disable the recursive CTE row limit. By default, Spark fails recursive queries that exceed one million rows."""
    _apply_config_defaults(spark, {"spark.sql.cteRecursionRowLimit": "-1"})


def _apply_config_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
