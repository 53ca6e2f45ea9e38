"""Maintain a table with one current row per measurement by upserting deliveries into it."""

import sys
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, isnull, lit, struct, when

from probelake.operators.groups import (
    can_prefilter,
    get_prefilter_rejects,
    prefilter_by_key_hash,
)
from probelake.operators.measurements import filter_by_tests
from probelake.operators.star import fact_rows
from probelake.parallel import run_concurrently
from probelake.schemas import FACT_COLUMNS, FACT_FIELDS, STRING
from probelake.scratch import new_scratch_path, stage_as_parquet
from probelake.sources.dataset import read_tables
from probelake.sources.tables import KeyedTable, PartitionedTable, PartitionScope

_FIELDS = {"test_name": STRING, **FACT_FIELDS, "bucket_month": STRING}

# The id comes first because rows are sorted by this key and only prefix comparisons are fast.
_KEY = ("id", "test_name")
_VALUE_COLUMNS = tuple(name for name in FACT_COLUMNS if name not in _KEY)


def resolve_facts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest row per test and id, with its merge ``action`` and ``former_month``.

    Precedence is latest delivery month, then incoming over existing, then greatest values. This
    makes the merge idempotent and independent of row order.
    """
    tagged_dfs = [
        df.select(*_FIELDS, lit(is_new).alias("is_new"))
        for df, is_new in ((existing, False), (incoming, True))
    ]
    precedence = struct("bucket_month", "is_new", *_VALUE_COLUMNS)
    versions = (
        tagged_dfs[0]
        .unionByName(tagged_dfs[1])
        .filter(isnotnull("id"))
        .groupBy(*_KEY)
        .agg(
            F.max(precedence).alias("winner"),
            F.max(when(~col("is_new"), precedence)).alias("former"),
        )
    )
    latest = col("winner")
    previous = col("former")
    action = (
        when(previous.isNull(), "inserted")
        .when(latest.dropFields("is_new") == previous.dropFields("is_new"), "kept")
        .otherwise("updated")
    )
    return versions.select(
        "test_name",
        "id",
        *(f"winner.{name}" for name in (*_VALUE_COLUMNS, "bucket_month")),
        action.alias("action"),
        previous["bucket_month"].alias("former_month"),
    )


def compute_upsert_changes(
    existing: DataFrame, incoming: DataFrame, incoming_count: int | None = None
) -> DataFrame:
    """Return one inserted, updated or kept row per key for an upsert of ``incoming``.

    For a small delivery, ``existing`` is prefiltered by key hash during the scan, before any
    shuffle. For a large delivery, the result includes every key from both inputs.
    """
    incoming_count = incoming.count() if incoming_count is None else incoming_count
    return resolve_facts(
        prefilter_by_key_hash(existing, incoming, _KEY, incoming_count), incoming
    )


def _stage_with_affected_months(resolved: DataFrame) -> tuple[DataFrame, list[str]]:
    """Stage ``resolved`` rows and collect the months that gain or lose a row in the same pass."""
    observation = Observation()
    is_change = col("action") != "kept"
    month_metrics = [
        collect_set(when(is_change, col(name))).alias(name)
        for name in ("bucket_month", "former_month")
    ]
    staged = stage_as_parquet(
        resolved.observe(observation, *month_metrics).select(*_FIELDS, "action"),
        "fact-changes",
    )
    # Match the table, which reads a null month back as an empty string.
    return staged.fillna("", ["bucket_month"]), sorted(
        set().union(*observation.get.values())
    )


class CurrentFacts:
    """Manages the ``current`` and ``without_id`` tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.current = KeyedTable(
            spark, f"{root}/current", _FIELDS, ("bucket_month",), _KEY
        )
        self.without_id = PartitionedTable(
            spark, f"{root}/without_id", _FIELDS, ("test_name",)
        )

    def merge(self, incoming: DataFrame) -> DataFrame:
        """Upsert the ``incoming`` facts and return every current row with its ``action``.

        Only month partitions that gain or lose a row are rewritten. A merge interrupted at any
        point is safe to rerun.
        """
        tasks = [partial(self._merge_ids, incoming), partial(self._set_aside, incoming)]
        merged, _ = run_concurrently(incoming.sparkSession, tasks)
        return merged

    def _set_aside(self, incoming: DataFrame) -> None:
        # Stage these rows: they are read up to three times, and each read would rescan the input.
        null_id_facts = stage_as_parquet(
            fact_rows(incoming.filter(isnull("id"))), "facts-without-id"
        )
        self.without_id.append_new(null_id_facts)

    def _merge_ids(self, incoming: DataFrame) -> DataFrame:
        self.current.recover()
        # A new table has no rows to prefilter, so skip the count and treat the delivery as large.
        incoming_count = incoming.count() if self.current.exists() else sys.maxsize
        resolved, months = _stage_with_affected_months(
            compute_upsert_changes(self.current.read(), incoming, incoming_count)
        )
        if not months:
            return self._kept()

        def add_unchanged_rows(
            df: DataFrame, scope: PartitionScope | None = None
        ) -> DataFrame:
            """Add existing rows excluded by the prefilter. Large deliveries are not prefiltered."""
            if not can_prefilter(incoming_count):
                return df
            return df.unionByName(
                get_prefilter_rejects(self._kept(scope), resolved, _KEY)
            )

        scope = [(month,) for month in months]
        affected = resolved.filter(
            (col("action") != "kept") | col("bucket_month").isin(months)
        )
        self.current.rewrite(add_unchanged_rows(affected, scope), scope)
        return add_unchanged_rows(resolved)

    def _kept(self, scope: PartitionScope | None = None) -> DataFrame:
        return self.current.read(scope).withColumn("action", lit("kept"))


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the typed records into the stored facts and return one current row per measurement.

    The lake retains every delivered version, but most readers only need the latest.
    """
    existing, measurements = read_tables(spark, data_dir, "lake_facts", "measurements")
    facts = CurrentFacts(spark, new_scratch_path(spark, "current-facts"))
    facts.merge(existing)
    return facts.merge(filter_by_tests(measurements))
