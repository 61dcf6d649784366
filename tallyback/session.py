"""Spark session setup for the CLI. Results do not depend on any of these settings."""

from pyspark.sql import SparkSession

# Static settings that cannot change once a session exists. A run uses several hundred generated
# classes, and each one evicted from the codegen cache has to be compiled and warmed up again.
_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Applied unless the cluster or spark-submit sets them.
_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # The JVM does not JIT-compile larger methods, which a feed with many columns would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def get_session(builder: SparkSession.Builder | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs, from ``builder`` or the spark-submit configuration."""
    spark = (
        (builder or SparkSession.builder.appName("tallyback"))
        .config(map=_STARTUP_SETTINGS)
        .getOrCreate()
    )
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
