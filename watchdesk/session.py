"""SparkSession setup tuned for these jobs. The rest of the library runs in any session and never changes its config."""

from __future__ import annotations

from pyspark.sql import SparkSession

TUNING_DEFAULTS = {
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing a few years of monthly partitions is faster on the driver than in a distributed job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

# These reduce overhead across the many small steps of a load and can only be set at startup.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(builder: SparkSession.Builder) -> SparkSession:
    """Start a session. The builder, ``spark-submit`` and ``spark-defaults.conf`` override ``TUNING_DEFAULTS``."""
    spark = builder.appName("watchdesk").config(map=STARTUP_CONFIG).getOrCreate()
    user_conf = spark.sparkContext.getConf()
    for name, value in TUNING_DEFAULTS.items():
        spark.conf.set(name, user_conf.get(name, value))
    return spark
