"""Checkpointing, staging and caching of intermediate results, resilient to executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all cluster nodes.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="probelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the scratch directory, truncating its lineage."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


def stage_as_parquet(frame: DataFrame, prefix: str) -> DataFrame:
    """Like ``checkpoint_dataframe``, but use Parquet for pruning and accurate size statistics."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, prefix)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
