"""Fetch objects by key on the executors.

Spark's file sources need the full list of paths on the driver up front. Manifests can list
hundreds of millions of small objects, so this module keeps the keys in a DataFrame throughout.
"""

import io
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence, zeroifnull

from probelake.parallel import register_pickle_by_value, shuffle_tasks
from probelake.schemas import BINARY, LONG, TIME, fields_of, struct_of
from probelake.sources import filesystem

register_pickle_by_value(__name__)

# Objects larger than this are divided into splits that separate tasks can read.
SPLIT_BYTES = 8 * 2**20

# Most objects are tiny, so a task's throughput depends on how many requests it keeps in flight.
MAX_CONCURRENT_REQUESTS = 16

# Sentinel size for an object whose metadata request failed. Fetching such an object fails.
UNKNOWN_SIZE = -1


def _connect(uri: str) -> tuple[fs.FileSystem, str]:
    store, root = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return store, root.rstrip("/")


def _fetch_metadata_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store, root = _connect(uri)

    def get_size_and_mtime(key: str) -> tuple[int | None, int | None]:
        # Keys come from input data, so guard against path traversal.
        if ".." not in key.split("/"):
            try:
                info = store.get_file_info(f"{root}/{key}")
            except OSError:
                return UNKNOWN_SIZE, None
            if info.is_file:
                return info.size, info.mtime_ns // 1000
        return None, None

    with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
        for batch in batches:
            metadata = list(
                pool.map(get_size_and_mtime, batch["object_key"].to_pylist())
            )
            sizes = pa.array([size for size, _ in metadata], pa.int64())
            mtimes = pa.array([mtime for _, mtime in metadata], pa.timestamp("us"))
            yield batch.append_column("size_bytes", sizes).append_column(
                "modified_at", mtimes
            )


def _fetch_line_batches(
    uri: str, piece_bytes: int, lenient: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store, root = _connect(uri)

    def read_split(split: dict) -> list[bytes]:
        key, start = split["object_key"], split["_start"]
        end = min(start + piece_bytes, split["size_bytes"])
        with io.BufferedReader(store.open_input_file(f"{root}/{key}")) as stream:
            if not 0 <= split["size_bytes"] <= stream.raw.size():
                raise OSError(f"{key} breaks off before its listed size")
            if start:
                stream.seek(start - 1)
                stream.readline()
            data = stream.read(max(end - stream.tell(), 0))
            if data and not data.endswith(b"\n"):
                data += stream.readline()
        return data.splitlines()

    def try_read_split(split: dict) -> list[bytes | None]:
        try:
            return read_split(split)
        except OSError:
            return [None]

    read_lines = try_read_split if lenient else read_split
    with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
        for batch in batches:
            for offset in range(0, batch.num_rows, MAX_CONCURRENT_REQUESTS):
                splits = batch.slice(offset, MAX_CONCURRENT_REQUESTS)
                lines = pool.map(read_lines, splits.to_pylist())
                lines_by_split = pa.array(lines, pa.list_(pa.binary()))
                split_indices = lines_by_split.value_parent_indices().to_numpy()
                positions = (
                    np.arange(len(split_indices))
                    - lines_by_split.offsets.to_numpy()[split_indices]
                    + 1
                )
                line_batch = splits.take(split_indices).append_column(
                    "_place", pa.array(positions)
                )
                yield line_batch.append_column("raw_line", lines_by_split.flatten())


def _repartition_requests(requests_df: DataFrame, *columns: str) -> DataFrame:
    """Repartition small but slow-to-process rows that Spark would otherwise pack into few tasks."""
    return requests_df.repartition(shuffle_tasks(requests_df.sparkSession), *columns)


def describe_objects(keys_df: DataFrame, root: str) -> DataFrame:
    """Add ``size_bytes`` and ``modified_at`` for each ``object_key``, null for missing objects."""
    fetch_metadata = partial(
        _fetch_metadata_batches, filesystem.full_uri(keys_df.sparkSession, root)
    )
    schema = struct_of(
        fields_of(keys_df.schema), {"size_bytes": LONG, "modified_at": TIME}
    )
    return _repartition_requests(keys_df, "object_key").mapInArrow(
        fetch_metadata, schema
    )


def _plan_splits(objects_df: DataFrame, piece_bytes: int) -> DataFrame:
    size = col("size_bytes")
    start_offsets = sequence(lit(0), greatest(size - 1, lit(0)), lit(piece_bytes))
    return objects_df.filter(size != 0).withColumn("_start", explode(start_offsets))


def _read_split_lines(
    splits_df: DataFrame, root: str, piece_bytes: int, lenient: bool = False
) -> DataFrame:
    fetch = partial(
        _fetch_line_batches,
        filesystem.full_uri(splits_df.sparkSession, root),
        piece_bytes,
        lenient,
    )
    schema = struct_of(
        fields_of(splits_df.schema), {"_place": LONG, "raw_line": BINARY}
    )
    return _repartition_requests(splits_df, "object_key", "_start").mapInArrow(
        fetch, schema
    )


def fetch_lines(
    objects_df: DataFrame,
    root: str,
    piece_bytes: int = SPLIT_BYTES,
    lenient: bool = False,
) -> DataFrame:
    """Return one row per line of each object, with the line's bytes in ``raw_line``.

    ``objects_df`` must include ``size_bytes``, as added by ``describe_objects``. An object that
    exists but cannot be read fails the task, which Spark retries. If ``lenient`` is set, each
    unreadable split yields one null line instead.
    """
    lines_df = _read_split_lines(
        _plan_splits(objects_df, piece_bytes), root, piece_bytes, lenient
    )
    return lines_df.drop("_start", "_place")


def fetch_numbered_lines(
    objects_df: DataFrame, root: str, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Fetch lines like ``fetch_lines``, adding a 1-based ``line_no``. Object keys must be unique.

    Only objects with multiple splits are read twice; the first pass counts the lines per split.
    """
    splits_df = _plan_splits(objects_df, piece_bytes)
    split_key = ["object_key", "_start"]
    non_final_splits_df = splits_df.filter(
        col("_start") + piece_bytes < col("size_bytes")
    )
    counts_df = (
        _read_split_lines(non_final_splits_df, root, piece_bytes)
        .groupBy(*split_key)
        .count()
    )
    window = Window.partitionBy("object_key").orderBy("_start")
    line_offset = F.sum("count").over(window.rowsBetween(Window.unboundedPreceding, -1))
    offsets_df = splits_df.join(counts_df, split_key, "left").withColumn(
        "_before", zeroifnull(line_offset)
    )
    line_no = (col("_before") + col("_place")).alias("line_no")
    return _read_split_lines(offsets_df, root, piece_bytes).select(
        *objects_df.columns, line_no, "raw_line"
    )
