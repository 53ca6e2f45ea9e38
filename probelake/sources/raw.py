"""Raw data sources that provide the manifests and objects for a load."""

import json
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, octet_length, zeroifnull

from probelake.catalog import LoadUnit
from probelake.operators.groups import union_by_name
from probelake.operators.records import parse_accepted_records, is_accepted, parse_lines
from probelake.operators.units import (
    STAR_INPUT_COLUMNS,
    get_unit_keys,
    get_unit_records,
)
from probelake.schemas import TIME, UNIT_COLUMNS
from probelake.sources import filesystem
from probelake.sources.dataset import read_lines_to_parse, read_table, table_path
from probelake.sources.manifests import (
    MANIFEST_PREFIX,
    listed_keys,
    listed_months,
    read_manifests,
)
from probelake.sources.object_store import describe_objects, fetch_lines

# Metadata file that records which months were packed into a dataset directory.
PACKED_MONTHS = "packed_months.json"


@dataclass(frozen=True)
class RawSource(ABC):
    """Base class for sources of monthly manifests and the JSON Lines objects they list."""

    spark: SparkSession

    def keys(self, units: Collection[LoadUnit]) -> DataFrame:
        """Return one row per load unit and ``object_key``, with ``times_listed``."""
        return get_unit_keys(
            self.listed(sorted({unit.bucket_month for unit in units})), units
        )

    @abstractmethod
    def listed(self, months: Collection[str]) -> DataFrame:
        """Return the manifest entries for ``months`` as ``bucket_month`` and ``object_key``."""

    @abstractmethod
    def describe(self, keys_df: DataFrame) -> DataFrame:
        """Add ``size_bytes`` and ``modified_at`` to ``keys_df``, null for missing objects."""

    @abstractmethod
    def records(
        self, keys_df: DataFrame, fields: Sequence[str] = STAR_INPUT_COLUMNS
    ) -> DataFrame:
        """Read the records for ``keys_df``, with unit columns, ``fields`` and ``times_listed``."""

    @abstractmethod
    def attempt(self, keys_df: DataFrame) -> DataFrame:
        """Read records like ``records``, but include ``object_key`` and tolerate fetch failures.

        ``keys_df`` must include the metadata added by ``describe``. An object that cannot be fully
        read yields a row with ``is_broken`` set to true, and may also yield records.
        """

    def finds_broken_without_parsing(self) -> bool:
        """Return whether ``attempt`` can produce its ``is_broken`` rows without parsing records."""
        return False

    def require_months(self, months: Collection[str]) -> None:
        """Raise if any of ``months`` is missing and would otherwise be treated as empty."""

    def require_write_times(self) -> None:
        """Raise if the source cannot provide object modification times."""


@dataclass(frozen=True)
class FileSource(RawSource):
    """Reads manifests and objects directly from the uploaded files.

    ``manifest_prefix`` is the part of a manifest's path before the month, such as
    ``s3a://bucket/keys/object_keys_``. Keys are paths relative to ``object_root``.
    """

    manifest_prefix: str
    object_root: str

    def listed(self, months: Collection[str]) -> DataFrame:
        return read_manifests(self.spark, self.manifest_prefix, months)

    def describe(self, keys_df: DataFrame) -> DataFrame:
        return describe_objects(
            keys_df, filesystem.require_existing_path(self.spark, self.object_root)
        )

    def records(
        self, keys_df: DataFrame, fields: Sequence[str] = STAR_INPUT_COLUMNS
    ) -> DataFrame:
        objects_df = (
            keys_df if "size_bytes" in keys_df.columns else self.describe(keys_df)
        )
        records_df = parse_accepted_records(fetch_lines(objects_df, self.object_root))
        return records_df.select(*UNIT_COLUMNS, *fields, "times_listed")

    def attempt(self, keys_df: DataFrame) -> DataFrame:
        lines_df = fetch_lines(keys_df, self.object_root, lenient=True)
        parsed_df = parse_lines(lines_df.withColumn("is_broken", isnull("raw_line")))
        filtered_df = parsed_df.filter(col("is_broken") | is_accepted())
        return filtered_df.select(
            *UNIT_COLUMNS,
            *STAR_INPUT_COLUMNS,
            "object_key",
            "times_listed",
            "is_broken",
        )


@dataclass(frozen=True)
class PackedSource(RawSource):
    """Reads manifests and objects that were packed into dataset tables, one row per line.

    With ``check_sizes``, only objects in the listing are included, and an object whose lines total
    less than its listed size is treated as unreadable because it was truncated during packing.
    """

    data_dir: str
    manifest_prefix: str = MANIFEST_PREFIX
    check_sizes: bool = False

    def listed(self, months: Collection[str]) -> DataFrame:
        return listed_keys(self._table("manifest_lines"), months, self.manifest_prefix)

    def describe(self, keys_df: DataFrame) -> DataFrame:
        return keys_df.join(self._listing(), "object_key", "left")

    def records(
        self, keys_df: DataFrame, fields: Sequence[str] = STAR_INPUT_COLUMNS
    ) -> DataFrame:
        return get_unit_records(
            read_lines_to_parse(self.spark, self.data_dir), keys_df, fields
        )

    def attempt(self, keys_df: DataFrame) -> DataFrame:
        if not self.check_sizes:
            records_df = self.records(keys_df, (*STAR_INPUT_COLUMNS, "object_key"))
            return records_df.withColumn("is_broken", lit(False))
        existing_df = keys_df.filter(isnotnull("size_bytes"))
        sizes_df = existing_df.join(
            self._packed_sizes("packed_bytes"), "object_key", "left"
        )
        truncated_df = sizes_df.filter(zeroifnull("packed_bytes") < col("size_bytes"))
        broken_df = truncated_df.select(
            *UNIT_COLUMNS, "object_key", lit(True).alias("is_broken")
        )
        records_df = self.records(existing_df, (*STAR_INPUT_COLUMNS, "object_key"))
        return union_by_name([records_df, broken_df]).fillna({"is_broken": False})

    def finds_broken_without_parsing(self) -> bool:
        return self.check_sizes

    def require_months(self, months: Collection[str]) -> None:
        months_json = filesystem.read_text_file(
            self.spark, f"{self.data_dir}/{PACKED_MONTHS}"
        )
        if months_json and (
            missing := sorted(set(months) - set(json.loads(months_json)))
        ):
            raise FileNotFoundError(
                f"{self.data_dir} was packed without {', '.join(missing)}"
            )

    def require_write_times(self) -> None:
        if not self._has_listing():
            raise FileNotFoundError(
                f"{self.data_dir} has no object_listing to tell what is new"
            )

    def months(self) -> list[str]:
        """Return the months that have a non-empty manifest."""
        return listed_months(self._table("manifest_lines"), self.manifest_prefix)

    def _has_listing(self) -> bool:
        return filesystem.exists(
            self.spark, table_path(self.data_dir, "object_listing")
        )

    def _packed_sizes(self, output_column: str) -> DataFrame:
        total_bytes = F.sum(octet_length("raw_line") + 1).alias(output_column)
        return self._table("object_lines").groupBy("object_key").agg(total_bytes)

    def _listing(self) -> DataFrame:
        """Return the object listing, falling back to sizes derived from ``object_lines``."""
        if self._has_listing():
            return self._table("object_listing")
        return self._packed_sizes("size_bytes").withColumn(
            "modified_at", lit(None).cast(TIME)
        )

    def _table(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table_name)
