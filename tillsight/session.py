"""SparkSession builders with tuned defaults. The library also works with any other session."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

COMMON_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# In local mode, run time is dominated by planning and launching many short stages.
LOCAL_SPARK_CONF = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
        "-XX:ReservedCodeCacheSize=768m -XX:MetaspaceSize=512m -Xms2g"
    ),
    "spark.broadcast.blockSize": "256k",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.shuffle.checksum.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.ui.explainMode": "simple",
}


def get_cluster_session() -> SparkSession:
    """Get or create a session under ``spark-submit``, which supplies the remaining config."""
    return (
        SparkSession.builder.appName("tillsight")
        .config(map=COMMON_SPARK_CONF)
        .getOrCreate()
    )


def get_local_session(
    cores: int | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session, using all cores by default."""
    cores = cores or os.cpu_count()
    conf = {
        **COMMON_SPARK_CONF,
        **LOCAL_SPARK_CONF,
        "spark.sql.shuffle.partitions": str(cores),
    }
    builder = SparkSession.builder.appName("tillsight").master(f"local[{cores}]")
    return builder.config(map={**conf, **(options or {})}).getOrCreate()
