"""The lake's write log, used to resume interrupted loads."""

import json
from collections.abc import Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, size

from probelake.catalog import LoadUnit
from probelake.schemas import (
    INT,
    LONG,
    STAR_TABLES,
    STRING,
    TIME,
    UNIT_COLUMNS,
    UNIT_FIELDS,
)
from probelake.sources import filesystem
from probelake.sources.literals import literal_frame
from probelake.sources.tables import Table

ENTRY_FIELDS = {
    "entry_no": LONG,
    "logged_at": TIME,
    **UNIT_FIELDS,
    "table_name": STRING,
    "attempt": INT,
    "outcome": STRING,
}

WRITTEN = "written"
ERROR = "error"


class WriteAttempt(NamedTuple):
    """A single attempt to write a star table."""

    table_name: str
    attempt: int
    outcome: str


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the lake's timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class LoadLog:
    """A log with one entry per load unit, star table and write attempt."""

    entries: Table

    def record(
        self, units: Sequence[LoadUnit], attempts: Iterable[WriteAttempt]
    ) -> None:
        """Log ``attempts`` for each of ``units``, in a single file so the append is atomic."""
        last_entry_no = (
            self.entries.read().agg(F.max("entry_no")).first()[0]
            if self.entries.exists()
            else 0
        )
        now = utc_now()
        events = [(*unit, *attempt) for attempt in attempts for unit in units]
        rows = [
            (entry_no, now, *event)
            for entry_no, event in enumerate(events, (last_entry_no or 0) + 1)
        ]
        self.entries.append(
            literal_frame(self.entries.spark, rows, ENTRY_FIELDS).coalesce(1)
        )

    def finished(self, units: Sequence[LoadUnit]) -> set[LoadUnit]:
        """Return the subset of ``units`` for which every star table has been written."""
        requested_df = literal_frame(self.entries.spark, units, UNIT_FIELDS)
        completed_df = (
            self.entries.read()
            .filter((col("outcome") == WRITTEN) & col("table_name").isin(*STAR_TABLES))
            .join(requested_df, list(UNIT_COLUMNS), "left_semi")
            .groupBy(*UNIT_COLUMNS)
            .agg(size(collect_set("table_name")).alias("tables"))
            .filter(col("tables") == len(STAR_TABLES))
        )
        return {
            LoadUnit(row.test_name, row.bucket_month) for row in completed_df.collect()
        }


@dataclass(frozen=True)
class InProgressTracker:
    """Tracks units whose latest load started but did not finish, even if an earlier one succeeded.

    Each change writes a new versioned snapshot, so a partial write leaves the previous one valid.
    """

    spark: SparkSession
    folder: str

    def units(self) -> set[LoadUnit]:
        """Return the in-progress units from the latest valid snapshot."""
        for file_name in reversed(self._notes()):
            with suppress(json.JSONDecodeError):
                snapshot_json = filesystem.read_text_file(
                    self.spark, f"{self.folder}/{file_name}"
                )
                return {LoadUnit(*unit) for unit in json.loads(snapshot_json)}
        return set()

    def begin(self, units: Iterable[LoadUnit]) -> None:
        """Mark ``units`` as in progress before their partitions are modified."""
        self._note(self.units().union(units))

    def end(self, units: Iterable[LoadUnit]) -> None:
        """Mark ``units`` as complete."""
        self._note(self.units().difference(units))

    def _notes(self) -> list[str]:
        return sorted(filter(str.isdigit, filesystem.names_in(self.spark, self.folder)))

    def _note(self, units: set[LoadUnit]) -> None:
        version = max(map(int, self._notes()), default=0) + 1
        filesystem.write_text_file(
            self.spark, f"{self.folder}/{version:09}", json.dumps(sorted(units))
        )
