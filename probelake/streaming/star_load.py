"""Streaming load of raw lines into the star schema."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, size
from pyspark.sql.streaming import StreamingQuery

from probelake.catalog import MONTHS, TESTS, build_load_units
from probelake.functions.keys import extract_test_names
from probelake.operators.groups import prefilter_by_key_hash
from probelake.operators.star import build_star
from probelake.operators.units import get_unit_records
from probelake.parallel import run_concurrently
from probelake.schemas import FACT_COLUMNS, INT, UNIT_COLUMNS
from probelake.scratch import cached, new_scratch_path
from probelake.sources.dataset import TABLE_FIELDS
from probelake.sources.lake import Lake
from probelake.sources.raw import PackedSource
from probelake.sources.tables import PartitionedTable
from probelake.streaming.runner import read_input_stream, start

logger = logging.getLogger(__name__)

# Pending lines are hash-partitioned by object key into this many shards, each rewritten separately.
PENDING_SHARDS = 16


class StreamingLoader:
    """Incrementally loads lines for ``tests`` and ``months`` (all months if None) into ``lake``.

    Rows are deduplicated against the lake itself. This catches duplicates however late they arrive,
    including those of batch-loaded rows, and lets a replay complete a partially written batch.
    Manifests are reloaded for every batch. Lines not yet listed in any manifest are buffered in
    ``waiting`` and retried with every batch and on startup.
    """

    def __init__(
        self,
        source: PackedSource,
        lake: Lake,
        tests: Collection[str] = TESTS,
        months: Collection[str] | None = None,
    ):
        self._source = source
        self._lake = lake
        self._tests = tests
        self._months = months
        path = f"{lake.root}/waiting_lines"
        fields = {**TABLE_FIELDS["object_lines"], "shard": INT}
        self.waiting = PartitionedTable(lake.spark, path, fields, ("shard",))

    def start(
        self, object_lines: DataFrame, checkpoint_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Load pending lines whose manifest arrived since the last run, then start the query."""
        if self.waiting.exists():
            self._release(self._keys())
        return start(object_lines, self.add_lines, checkpoint_dir, every)

    def add_lines(self, object_lines: DataFrame) -> None:
        """Load the lines of a batch that are listed in a manifest, and buffer the rest."""
        with cached(self._keys()) as manifest_keys:
            self._release(manifest_keys)
            steps = [
                partial(step, object_lines, manifest_keys)
                for step in (self._store, self._set_aside)
            ]
            run_concurrently(self._lake.spark, steps)

    def _keys(self) -> DataFrame:
        months = self._source.months() if self._months is None else self._months
        return self._source.keys(build_load_units(self._tests, months))

    def _store(self, object_lines: DataFrame, manifest_keys: DataFrame) -> None:
        def append_to_table(table_name: str, df: DataFrame) -> None:
            with cached(df):
                self._lake.star[table_name].append_new(df)

        # Object keys are date-prefixed, so a range filter avoids joining against every manifest.
        min_key, max_key = object_lines.agg(
            F.min("object_key"), F.max("object_key")
        ).first()
        keys_in_range = manifest_keys.filter(
            col("object_key").between(min_key, max_key)
        )
        with cached(get_unit_records(object_lines, keys_in_range)) as records:
            # count() materializes the cache. The three writes would otherwise race to parse the lines.
            logger.info("a batch of %d records", records.count())
            writes = [
                partial(append_to_table, *table)
                for table in build_star(records).items()
            ]
            run_concurrently(self._lake.spark, writes)

    def _set_aside(self, object_lines: DataFrame, manifest_keys: DataFrame) -> None:
        candidate_lines = object_lines.filter(
            size(extract_test_names("object_key", self._tests)) > 0
        )
        unmatched_keys = (
            candidate_lines.select("object_key")
            .distinct()
            .join(manifest_keys, "object_key", "left_anti")
        )
        with cached(unmatched_keys):
            if key_count := unmatched_keys.count():
                pending_lines = prefilter_by_key_hash(
                    candidate_lines, unmatched_keys, ["object_key"], key_count
                )
                pending_lines = pending_lines.join(
                    unmatched_keys, "object_key", "left_semi"
                )
                shard = pmod(F.hash("object_key"), lit(PENDING_SHARDS))
                self.waiting.append(pending_lines.withColumn("shard", shard))

    def _release(self, manifest_keys: DataFrame) -> None:
        self.waiting.recover()
        pending_keys = self.waiting.read().select("object_key", "shard").distinct()
        if shards := self.waiting.sizes(
            pending_keys.join(manifest_keys, "object_key", "left_semi")
        ):
            pending_lines = self.waiting.read(shards)
            self._store(pending_lines.drop("shard"), manifest_keys)
            self.waiting.rewrite(
                pending_lines.join(manifest_keys, "object_key", "left_anti"), shards
            )


def stream_star_load(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
    tests: Collection[str] = TESTS,
    months: Collection[str] | None = MONTHS,
) -> DataFrame:
    """Stream raw lines into a lake and return its fact table.

    Lines are available one micro-batch after they arrive, without waiting for the next batch load.
    """
    folder = folder or new_scratch_path(spark, "streamed-lake")
    lake = Lake(spark, f"{folder}/lake")
    object_lines = read_input_stream(spark, data_dir, "object_lines")
    job = StreamingLoader(PackedSource(spark, data_dir), lake, tests, months)
    job.start(object_lines, f"{folder}/checkpoint", every).awaitTermination()
    return lake.facts.read().select(*UNIT_COLUMNS, *FACT_COLUMNS)
