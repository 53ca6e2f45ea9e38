"""Parquet tables with Hive-style ``column=value`` partitioning, readable by any engine.

Concurrent writers are not supported. Data files are only ever replaced by Spark's own overwrite.
"""

import json
import secrets
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat_ws, lit, nvl, raise_error, when

from probelake.operators.groups import join_null_safe, prefilter_by_key_hash
from probelake.parallel import run_concurrently
from probelake.schemas import STRING, Fields, struct_of
from probelake.scratch import cached
from probelake.sources import filesystem
from probelake.sources.literals import literal_frame

# Values of a table's partition columns: all of them, or a leading prefix.
Partition = tuple

# A collection of partitions, each with the same number of values.
PartitionScope = Collection[Partition]

ROWS_PER_FILE = 4_000_000

# The directory name Spark uses for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_OUT_OF_SCOPE_MESSAGE = "rows for a partition that is not to be replaced"


def _writer(
    df: DataFrame, mode: str, overwrite_mode: str = "static"
) -> DataFrameWriter:
    # A random attempt ID gives each write its own staging directory. With a shared one, this write
    # would also commit any files left behind by a killed write.
    staging_options = {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}
    options = {
        "maxRecordsPerFile": ROWS_PER_FILE,
        "partitionOverwriteMode": overwrite_mode,
    }
    return df.write.mode(mode).options(**options, **staging_options)


def _partition_depth(scope: PartitionScope) -> int:
    return len(next(iter(scope), ()))


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema. It reads as empty until the first write."""

    spark: SparkSession
    path: str
    fields: Fields

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return filesystem.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._read([self.path] if self.exists() else [])

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files."""
        _writer(df.select(*self.fields), "append").parquet(self.path)

    def _read(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return literal_frame(self.spark, [], self.fields)
        reader = self.spark.read.schema(struct_of(self.fields)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(*self.fields)


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A table whose partitions can be read and overwritten independently.

    Spark writes nulls and empty strings to the same directory, so string partition columns must not
    be null; that partition is read back as an empty string.
    """

    partition_by: tuple[str, ...]

    def read(self, scope: PartitionScope | None = None) -> DataFrame:
        """Read all rows, or only the partitions in ``scope`` without listing any other files."""
        return (
            super().read()
            if scope is None
            else self._read(self._folders(scope).values())
        )

    def values_under(self, partition: Partition) -> list[str]:
        """List the next partition column's values that have a directory under ``partition``."""
        partition_dirs = self._folders([partition], len(partition) + 1)
        return sorted(
            segments[-1].partition("=")[2].replace(_HIVE_DEFAULT_PARTITION, "")
            for segments in partition_dirs
        )

    def sizes(self, df: DataFrame) -> Counter[Partition]:
        """Count the rows of ``df`` per table partition."""
        counts = df.groupBy(*self.partition_by).count().collect()
        return Counter({tuple(row[:-1]): row[-1] for row in counts})

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files."""
        self._write(df, "append")

    def append_new(self, df: DataFrame) -> Counter[Partition]:
        """Idempotently append the rows of a deduplicated ``df`` that are not yet in the table.

        Returns per-partition counts of all input rows, new or not. ``df`` is read several times.
        """
        row_counts = self.sizes(df)
        columns = list(self.fields)
        if partition_dirs := self._folders(row_counts):
            existing_df = prefilter_by_key_hash(
                self._read(partition_dirs.values()), df, columns, row_counts.total()
            )
            df = join_null_safe(df, existing_df, columns, "left_anti")
        if row_counts:
            self.append(df)
        return row_counts

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``. Fails if the directory holds unrelated content."""
        self._require_own_folder()
        self._write(df, "overwrite")

    def overwrite_directly(self, df: DataFrame) -> None:
        """Like ``overwrite``, but without a shuffle. Intended for tables with few partitions."""
        self._require_own_folder()
        writer = _writer(df.select(*self.fields), "overwrite")
        writer.partitionBy(*self.partition_by).parquet(self.path)

    def replace(self, df: DataFrame, scope: PartitionScope) -> None:
        """Overwrite the partitions in ``scope`` with ``df``, leaving all others unchanged.

        Old rows remain until all new ones are written. A dynamic overwrite only affects partitions
        that receive new rows, so any others in ``scope`` are then overwritten with an empty table.
        """
        old_files = set(self.read(scope).inputFiles())
        try:
            self._write(
                self._confined(df, scope),
                "overwrite" if old_files else "append",
                "dynamic",
            )
        except PySparkException as error:
            if _OUT_OF_SCOPE_MESSAGE in str(error):
                raise ValueError(f"{_OUT_OF_SCOPE_MESSAGE} in {self.path}") from error
            raise
        if old_files:
            self._empty_unreached(old_files, scope)

    def rewrite(self, df: DataFrame, scope: PartitionScope) -> None:
        """Like ``replace``, for a ``df`` that was read from this table after ``recover``.

        An interrupted overwrite would lose rows that exist nowhere else, so the new data is first
        staged under ``_pending``, from where ``recover`` completes the change.
        """
        if self._folders(scope):
            _writer(df.select(*self.fields), "overwrite").parquet(self._pending("rows"))
            filesystem.write_text_file(
                self.spark, self._pending("scope"), json.dumps(list(scope))
            )
            self.recover()
        elif scope:
            self.replace(df, scope)

    def recover(self) -> None:
        """Complete the pending ``rewrite``, if there is one."""
        try:
            scope = json.loads(
                filesystem.read_text_file(self.spark, self._pending("scope"))
            )
        except json.JSONDecodeError:
            # The scope file is valid JSON only between staging the rows and committing them.
            return
        staged_df = self.spark.read.schema(struct_of(self.fields)).parquet(
            self._pending("rows")
        )
        self.replace(staged_df, [tuple(partition) for partition in scope])
        filesystem.write_text_file(self.spark, self._pending("scope"), "")
        _writer(self._read([]), "overwrite").parquet(self._pending("rows"))

    def _pending(self, name: str) -> str:
        return f"{self.path}/_pending/{name}"

    def _read(self, paths: Collection[str]) -> DataFrame:
        string_partition_columns = [
            name for name in self.partition_by if self.fields[name] == STRING
        ]
        return super()._read(paths).fillna("", string_partition_columns)

    def _require_own_folder(self) -> None:
        dir_patterns = [f"{column}=*" for column in self.partition_by]
        filesystem.require_layout(
            self.spark, self.path, *dir_patterns, "part-*.parquet"
        )

    def _write(self, df: DataFrame, mode: str, overwrite_mode: str = "static") -> None:
        # Rebalancing writes one file per small partition and splits skewed ones across tasks.
        rebalanced_df = df.select(*self.fields).hint("rebalance", *self.partition_by)
        _writer(rebalanced_df, mode, overwrite_mode).partitionBy(
            *self.partition_by
        ).parquet(self.path)

    def _confined(self, df: DataFrame, scope: PartitionScope) -> DataFrame:
        """Add a check to ``df`` that fails the job before commit if a row is outside ``scope``."""
        columns = self.partition_by[: _partition_depth(scope)]
        first_column = self.partition_by[0]
        string_values = [nvl(df[name].cast("string"), lit("")) for name in columns]
        partition_key = concat_ws("\0", *string_values)
        allowed_keys = [
            "\0".join("" if value is None else str(value) for value in partition)
            for partition in scope
        ]
        validated_column = when(
            partition_key.isin(allowed_keys), df[first_column]
        ).otherwise(raise_error(_OUT_OF_SCOPE_MESSAGE))
        return df.withColumn(first_column, validated_column)

    def _empty_unreached(self, old_files: set[str], scope: PartitionScope) -> None:
        """Truncate partitions that still contain ``old_files``, at the highest possible level."""
        max_depth = len(self.partition_by)
        segments_by_file = {
            file: tuple(map(unquote, file.split("/")[-1 - max_depth : -1]))
            for file in self.read(scope).inputFiles()
        }
        depths = range(_partition_depth(scope), max_depth + 1)
        written_prefixes = {
            segments_by_file[file][:depth]
            for file in segments_by_file.keys() - old_files
            for depth in depths
        }
        stale_prefixes = {
            next(
                segments_by_file[file][:depth]
                for depth in depths
                if segments_by_file[file][:depth] not in written_prefixes
            )
            for file in segments_by_file.keys() & old_files
        }
        empty_df = self._read([])

        def truncate_partition(segments: tuple[str, ...]) -> None:
            # Without partitionBy, Spark writes a data file even for an empty DataFrame.
            writer = _writer(empty_df, "overwrite").partitionBy(self.partition_by[-1])
            writer.parquet("/".join([self.path, *segments]))

        run_concurrently(
            self.spark,
            [partial(truncate_partition, segments) for segments in stale_prefixes],
        )

    def _names(self, partition: Partition) -> tuple[str, ...]:
        """Return the unescaped ``column=value`` path segments of a partition."""
        return tuple(
            f"{column}={_HIVE_DEFAULT_PARTITION if value in (None, '') else value}"
            for column, value in zip(self.partition_by, partition)
        )

    def _folders(
        self, scope: PartitionScope, depth: int = 0
    ) -> dict[tuple[str, ...], str]:
        """Find the existing directories of ``scope``, or their subdirectories at ``depth``."""
        target_segments = {self._names(partition) for partition in scope}
        scope_depth = _partition_depth(scope)
        partition_dirs = {(): self.path} if scope else {}
        for level, column in enumerate(self.partition_by[: max(depth, scope_depth)], 1):
            target_prefixes = {segments[:level] for segments in target_segments}
            listings = filesystem.list_folder_contents(
                self.spark, partition_dirs.values()
            )
            children = {
                (*segments, unquote(child)): f"{parent_dir}/{child}"
                for (segments, parent_dir), listing in zip(
                    partition_dirs.items(), listings
                )
                for child in listing
                if child.startswith(f"{column}=")
            }
            partition_dirs = {
                segments: path
                for segments, path in children.items()
                if segments[:scope_depth] in target_prefixes
            }
        return partition_dirs


@dataclass(frozen=True)
class KeyedTable(PartitionedTable):
    """A table with one row per key."""

    key: tuple[str, ...]

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace rows by key. A key must always map to the same partition."""
        self.recover()
        if not self.exists():
            self.append(updates_df)
            return
        with cached(updates_df.select(*self.fields)) as updates_df:
            affected_partitions = self.sizes(updates_df)
            unchanged_df = join_null_safe(
                self.read(affected_partitions), updates_df, self.key, "left_anti"
            )
            self.rewrite(unchanged_df.unionByName(updates_df), affected_partitions)
