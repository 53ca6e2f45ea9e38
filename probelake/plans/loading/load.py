"""Load any set of units from manifests and raw objects into the star tables.

Units are loaded in size-limited batches, so an interruption loses at most one batch. All units in
a batch share one query plan, with test and month as columns. Each line is fetched and parsed once,
and the three tables are written concurrently.
"""

import logging
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count_if, isnull, lit, zeroifnull

from probelake.catalog import HTTP_REQUESTS, MONTHS, TESTS, LoadUnit, build_load_units
from probelake.functions.times import timestamp_literal
from probelake.operators.groups import union_by_name
from probelake.operators.star import build_star
from probelake.parallel import run_concurrently
from probelake.schemas import FACT_COLUMNS, STAR_TABLES, TIME_COLUMNS, UNIT_COLUMNS
from probelake.scratch import cached, new_scratch_path, stage_as_parquet
from probelake.sources.lake import AUDIT_FIELDS, SIZE_COLUMNS, Lake, Star
from probelake.sources.literals import literal_frame
from probelake.sources.load_log import ERROR, WRITTEN, WriteAttempt, utc_now
from probelake.sources.raw import PackedSource, RawSource

logger = logging.getLogger(__name__)

# Maximum total object size per batch. A unit that exceeds it gets its own batch.
BATCH_BYTES = 512 * 2**30

# Failed writes are retried with exponential backoff, up to this many attempts in total.
MAX_WRITE_ATTEMPTS = 5
FIRST_PAUSE_SECONDS = 1.0

# Default for single-unit loads: the largest delivery on record.
BUSIEST_UNIT = LoadUnit(HTTP_REQUESTS, "2016-04")

# Metrics for each unit, keyed by audit column name.
UnitCounts = dict[LoadUnit, Counter[str]]

# Writes a batch's star tables and returns the row counts by partition and table.
StarWriter = Callable[[Star, UnitCounts], DataFrame]

_OBJECT_COLUMNS = [*UNIT_COLUMNS, "object_key"]


class LoadError(RuntimeError):
    """A star table could not be written after all retries."""


class UnreadableObjectsError(RuntimeError):
    """The load finished, but ``units`` had unreadable objects. ``audit`` holds its result."""

    def __init__(self, units: Sequence[LoadUnit], audit: DataFrame):
        super().__init__(
            f"unreadable objects in {', '.join(' '.join(unit) for unit in units)}"
        )
        self.units, self.audit = units, audit


def load(
    source: RawSource,
    lake: Lake,
    tests: Iterable[str] = TESTS,
    months: Iterable[str] = MONTHS,
    step_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Load every combination of ``tests`` and ``months``. See ``load_units``."""
    return load_units(source, lake, build_load_units(tests, months), step_bytes)


def load_units(
    source: RawSource,
    lake: Lake,
    units: Sequence[LoadUnit],
    step_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Overwrite the partitions of ``units`` with the current source data, which may be empty.

    Other partitions are untouched. Star table writes are idempotent, regardless of ``step_bytes``.
    Returns the new audit rows, one per unit. A unit with unreadable objects writes the readable
    ones but stays incomplete, and ``UnreadableObjectsError`` is raised after the last batch.
    """
    source.require_months({unit.bucket_month for unit in units})
    keys = source.describe(source.keys(units))
    lake.recover()
    lake.in_progress.begin(units)
    return run_load(
        source, lake, keys, units, partial(_replace_slices, lake), step_bytes
    )


def run_load(
    source: RawSource,
    lake: Lake,
    keys: DataFrame,
    units: Sequence[LoadUnit],
    writer: StarWriter,
    step_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Build, write and audit the star tables in batches. ``keys`` must include object metadata."""
    unit_counts = {unit: Counter() for unit in units}
    audit_rows = []
    with cached(keys):
        _update_unit_counts(
            unit_counts,
            keys,
            key_count=F.sum("times_listed"),
            object_count=F.count("*"),
            absent_count=count_if(isnull("size_bytes")),
            size_bytes=F.sum("size_bytes"),
        )
        for batch in _split_into_batches(unit_counts, step_bytes):
            in_batch = concat_ws("/", *UNIT_COLUMNS).isin(
                ["/".join(unit) for unit in batch]
            )
            _load_batch(source, lake, keys.filter(in_batch), batch, writer)
            audit_rows += _audit_batch(lake, batch)
    audit = literal_frame(lake.spark, audit_rows, AUDIT_FIELDS)
    if incomplete_units := [
        unit for unit in units if unit_counts[unit]["unreadable_count"]
    ]:
        raise UnreadableObjectsError(incomplete_units, audit)
    return audit


def _update_unit_counts(
    unit_counts: UnitCounts, rows: DataFrame, **counts: Column
) -> None:
    """Compute the ``counts`` aggregates over ``rows`` per unit and set them in ``unit_counts``."""
    aggregates = [zeroifnull(count).alias(name) for name, count in counts.items()]
    values_by_unit = {
        row[:2]: row[2:]
        for row in rows.groupBy(*UNIT_COLUMNS).agg(*aggregates).collect()
    }
    for unit, metrics in unit_counts.items():
        for name, value in zip(counts, values_by_unit.get(unit, [0] * len(counts))):
            metrics[name] = value


def _split_into_batches(
    unit_counts: UnitCounts, step_bytes: int
) -> Iterator[UnitCounts]:
    batch, size = {}, 0
    for unit, metrics in unit_counts.items():
        if (
            size > 0
            and metrics["size_bytes"] > 0
            and size + metrics["size_bytes"] > step_bytes
        ):
            yield batch
            batch, size = {}, 0
        batch[unit] = metrics
        size += metrics["size_bytes"]
    if batch:
        yield batch


def _load_batch(
    source: RawSource, lake: Lake, keys: DataFrame, step: UnitCounts, writer: StarWriter
) -> None:
    """Fetch, parse and write one batch. A key listed twice is counted twice, as are its records."""
    skipped = keys.filter(isnull("size_bytes")).select(
        *_OBJECT_COLUMNS, lit("absent").alias("reason")
    )
    records, unreadable = source.attempt(keys), None
    if source.finds_broken_without_parsing():
        # Drop unreadable objects before caching to avoid repeating the join in every consumer.
        records, unreadable = _split_unreadable_objects(records)
    with cached(records):
        # Counting materializes the cache, so the three writes do not race to parse the same lines.
        _update_record_counts(step, records, unreadable)
        if unreadable is None and any(
            metrics["unreadable_count"] for metrics in step.values()
        ):
            records, unreadable = _split_unreadable_objects(records)
            _update_record_counts(step, records, unreadable)
        if unreadable is not None:
            skipped = skipped.unionByName(
                unreadable.withColumn("reason", lit("unreadable"))
            )
        writes = [
            partial(writer, build_star(records), step),
            partial(_log_skipped_objects, lake, skipped, step),
        ]
        row_counts, _ = run_concurrently(lake.spark, writes)
        _update_unit_counts(
            step, row_counts, **{name: F.sum(name) for name in SIZE_COLUMNS.values()}
        )


def _split_unreadable_objects(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records of fully read objects and the keys of unreadable objects."""
    unreadable = stage_as_parquet(
        records.filter("is_broken").select(*_OBJECT_COLUMNS).distinct(), "unreadable"
    )
    return (
        records.filter("NOT is_broken").join(unreadable, _OBJECT_COLUMNS, "left_anti"),
        unreadable,
    )


def _update_record_counts(
    step: UnitCounts, rows: DataFrame, unreadable: DataFrame | None
) -> None:
    """Update each unit's record and unreadable object counts from ``rows`` and ``unreadable``."""
    if unreadable is not None:
        rows = union_by_name([rows, unreadable.withColumn("is_broken", lit(True))])
    _update_unit_counts(
        step,
        rows,
        record_count=F.sum("times_listed"),
        unreadable_count=count_if("is_broken"),
    )


def _log_skipped_objects(lake: Lake, skipped: DataFrame, step: UnitCounts) -> None:
    if count := sum(
        metrics["absent_count"] + metrics["unreadable_count"]
        for metrics in step.values()
    ):
        lake.skipped_objects.append(
            skipped.withColumn("logged_at", timestamp_literal(utc_now()))
        )
        logger.warning(
            "%d listed objects were skipped; see %s", count, lake.skipped_objects.path
        )


def _audit_batch(lake: Lake, step: UnitCounts) -> list[list]:
    for unit, metrics in step.items():
        logger.info(
            "%s %s: %d keys, %d records",
            *unit,
            metrics["key_count"],
            metrics["record_count"],
        )
    now = utc_now()
    entries = [
        {**unit._asdict(), **metrics, "logged_at": now}
        for unit, metrics in step.items()
    ]
    rows = [[entry[name] for name in AUDIT_FIELDS] for entry in entries]
    lake.audit.append(literal_frame(lake.spark, rows, AUDIT_FIELDS).coalesce(1))
    return rows


def _replace_slices(lake: Lake, star: Star, step: UnitCounts) -> DataFrame:
    """Overwrite a batch's partitions in all three tables, log the attempts and return row counts.

    Successes are logged together after the last write. If logged individually, they could combine
    with entries from an earlier interrupted load and make a partially replaced unit look complete.
    """
    units = list(step)
    errors: list[WriteAttempt] = []
    successes: list[WriteAttempt] = []

    def write_with_retry(table: str, attempt: int = 1) -> None:
        try:
            lake.star[table].replace(star[table], units)
        except Exception as error:
            errors.append(WriteAttempt(table, attempt, ERROR))
            if attempt == MAX_WRITE_ATTEMPTS:
                raise LoadError(f"gave up writing {lake.star[table].path}") from error
            logger.warning("attempt %d to write %s failed: %s", attempt, table, error)
            time.sleep(FIRST_PAUSE_SECONDS * 2 ** (attempt - 1))
            write_with_retry(table, attempt + 1)
        else:
            successes.append(WriteAttempt(table, attempt, WRITTEN))

    try:
        run_concurrently(
            lake.spark, [partial(write_with_retry, table) for table in star]
        )
    except LoadError:
        lake.log.record(units, errors)
        raise
    completed_units = [unit for unit in units if not step[unit]["unreadable_count"]]
    if incomplete_units := [unit for unit in units if step[unit]["unreadable_count"]]:
        lake.log.record(
            incomplete_units, [WriteAttempt(table, 1, ERROR) for table in STAR_TABLES]
        )
    lake.log.record(completed_units, errors + successes)
    lake.in_progress.end(completed_units)
    return lake.slice_sizes(units)


def read_unit_rows(lake: Lake, unit: LoadUnit) -> DataFrame:
    """Return the union of all star table rows for ``unit``, tagged with ``table_name``."""
    rows = union_by_name(
        table.read([unit]).withColumn("table_name", lit(name))
        for name, table in lake.star.items()
    )
    return rows.select("table_name", *FACT_COLUMNS, "report_filename", *TIME_COLUMNS)


def star_load_all_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all units into a new lake and return the key, record and written row counts per unit.

    This is the initial full load, and the baseline for all later loads.
    """
    audit = load(
        PackedSource(spark, data_dir), Lake(spark, new_scratch_path(spark, "lake"))
    )
    return audit.select(
        *UNIT_COLUMNS, "key_count", "record_count", *SIZE_COLUMNS.values()
    )


def star_load_one_unit(
    spark: SparkSession, data_dir: str, unit: LoadUnit = BUSIEST_UNIT
) -> DataFrame:
    """Load one unit into a new lake and return the rows written to its three tables.

    Shows the exact load output for a single test and delivery month.
    """
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    load(PackedSource(spark, data_dir), lake, [unit.test_name], [unit.bucket_month])
    return read_unit_rows(lake, unit)


def star_load_past_unreadable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new lake, skipping unreadable objects, and return each unit's completion status.

    An unreadable object leaves only its own unit incomplete, which ``resume`` reloads later.
    """
    source = PackedSource(spark, data_dir, check_sizes=True)
    try:
        audit = load(source, Lake(spark, new_scratch_path(spark, "lake")))
    except UnreadableObjectsError as error:
        logger.warning("%s", error)
        audit = error.audit
    return audit.selectExpr(
        *UNIT_COLUMNS,
        "unreadable_count = 0 AS finished",
        "object_count - unreadable_count - absent_count AS readable_objects",
        "unreadable_count AS unreadable_objects",
        "absent_count AS absent_objects",
        *SIZE_COLUMNS.values(),
    )
