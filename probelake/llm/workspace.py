"""Temporary storage for corpus-sized intermediate tables that must be deleted when a job ends."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from probelake.scratch import new_scratch_path


class Workspace:
    """A temporary directory in shared cluster storage. Staged tables survive executor loss."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)
        self._numbers = count()

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and truncate its lineage so Spark can clean up its shuffle files."""
        path = f"{self._folder}/{next(self._numbers)}"
        df.write.option("compression", "zstd").parquet(path)
        # Spark deletes shuffle files only after the plan that produced them is garbage collected.
        self._spark._jvm.System.gc()
        return self._spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Recursively delete the workspace directory."""
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit. Final results must be staged elsewhere."""
    temp_workspace = Workspace(spark, label)
    try:
        yield temp_workspace
    finally:
        temp_workspace.close()
