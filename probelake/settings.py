"""Default Spark session settings, tuned for the lake's jobs. They do not affect results."""

import os

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Even a small write can span thousands of partition directories and should then use all cores.
COMMON_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"}

LOCAL_MODE_SETTINGS = {
    # Skip Hadoop checksums, which add 50% to the time of such writes. Parquet has its own.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # Listing a local directory is much faster than launching a task for it.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}


def apply_default_settings(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply the defaults to ``builder``, skipping keys already set in the Spark configuration."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        # spark-submit options are only readable once Python has connected to the JVM.
        SparkContext._ensure_initialized()
    conf = SparkConf()
    is_local = conf.get("spark.master", "local").startswith("local")
    settings = COMMON_SETTINGS | (LOCAL_MODE_SETTINGS if is_local else {})
    return builder.config(
        map={key: value for key, value in settings.items() if not conf.get(key)}
    )
