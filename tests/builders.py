"""Builders for test rows, files and datasets. All data is synthetic."""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from probelake.catalog import HTTP_REQUESTS
from probelake.schemas import ALL_RESULT_FIELDS, struct_of
from probelake.sources.dataset import TABLE_FIELDS, table_path

NOON = datetime(2016, 4, 5, 12)

Objects = Mapping[str, Sequence[bytes]]
Manifests = Mapping[str, Sequence[str]]


def make_measurement(**values: object) -> dict:
    """Build a default measurement overridden by ``values``, which may set ``test_keys`` fields."""
    results = {name: values.pop(name) for name in ALL_RESULT_FIELDS if name in values}
    return {
        "id": "m1",
        "bucket_date": date(2016, 4, 6),
        "test_name": HTTP_REQUESTS,
        "measurement_start_time": NOON,
        "test_start_time": NOON,
        "test_runtime": 1.5,
        "test_version": "1.0",
        "probe_cc": "AA",
        "probe_asn": "AS7",
        "report_filename": "r1.json",
        "report_id": "r1",
        "test_keys": results,
        "bucket_month": "2016-04",
        **values,
    }


def measured(time: str | None, **values: object) -> dict:
    """Build a measurement that starts at the ISO timestamp ``time``."""
    return make_measurement(
        measurement_start_time=time and datetime.fromisoformat(time), **values
    )


def make_outcomes(
    time: str, failure_count: int, success_count: int, **values: object
) -> list[dict]:
    """Build the given numbers of distinct failed and successful measurements, all at ``time``."""
    results = enumerate([False] * failure_count + [True] * success_count)
    return [
        measured(time, id=str(index), success=ok, **values) for index, ok in results
    ]


def make_raw_line(**values: object) -> bytes:
    """Build a measurement as a raw JSON line, as a probe would upload it."""
    return json.dumps(make_measurement(**values), default=str).encode()


def make_time_row(
    start_time: datetime | None, calendar_time: datetime | None = None, **values: object
) -> dict:
    """Build a time dimension row, deriving its calendar fields from ``calendar_time`` if given."""
    row = {
        "start_time": start_time,
        "test_name": HTTP_REQUESTS,
        "bucket_month": "2016-04",
    }
    if timestamp := calendar_time or start_time:
        row |= {
            name: getattr(timestamp, name) for name in ("hour", "day", "month", "year")
        }
        row |= {
            "weekday": timestamp.isoweekday() % 7 + 1,
            "week": timestamp.isocalendar().week,
        }
    return row | values


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(struct_of(TABLE_FIELDS[table_name]))
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the dataset table ``table_name``."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), struct_of(TABLE_FIELDS[table_name])
    )


def add_file(data_dir: Path | str, table_name: str, rows: Iterable[dict]) -> Path:
    """Append ``rows`` to a dataset table as a new Parquet file and return its path."""
    path = Path(table_path(data_dir, table_name), f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)
    return path


def write_dataset(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a dataset to ``data_dir``. Omitted tables are written empty."""
    for table_name in TABLE_FIELDS:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def make_packed_tables(manifests: Manifests, objects: Objects) -> dict[str, list[dict]]:
    """Build the packed source tables from ``manifests`` (by month) and ``objects`` (by key)."""
    return {
        "manifest_lines": [
            {"manifest_name": f"keys/object_keys_{month}.dat", "object_key": key}
            for month, keys in manifests.items()
            for key in keys
        ],
        "object_lines": [
            {"object_key": key, "line_no": line_no, "raw_line": raw_line}
            for key, lines in objects.items()
            for line_no, raw_line in enumerate(lines, 1)
        ],
        "object_listing": [
            {
                "object_key": key,
                "size_bytes": len(b"\n".join([*lines, b""])),
                "modified_at": NOON,
            }
            for key, lines in objects.items()
        ],
    }


def write_files(root: Path, manifests: Manifests, objects: Objects) -> tuple[str, str]:
    """Write manifests and objects as plain files, and return the manifest prefix and object root."""
    files = {f"objects/{key}": lines for key, lines in objects.items()}
    for month, keys in manifests.items():
        files[f"keys/listed_{month}.dat"] = [key.encode() for key in keys]
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(b"\n".join([*lines, b""]))
    return f"{root}/keys/listed_", f"{root}/objects"


def data_file_mtimes(root: Path | str, path_substring: str = "") -> dict[str, int]:
    """Return the modification time of each Parquet file under ``root``, keyed by relative path."""
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in Path(root).rglob("part-*.parquet")
        if path_substring in str(path)
    }


def data_folders(root: Path | str) -> set[str]:
    """Return the directories that contain Parquet data files, relative to ``root``."""
    return {str(Path(name).parent) for name in data_file_mtimes(root)}
