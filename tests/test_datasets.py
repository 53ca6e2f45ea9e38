"""Test building a queryable dataset from uploaded files."""

import pytest

from probelake.catalog import HTTP_REQUESTS, PSIPHON, build_load_units
from probelake.plans.audits.lake import star_integrity_audit
from probelake.plans.loading.datasets import extract, pack
from probelake.plans.loading.load import load_units
from probelake.sources.dataset import TABLE_FIELDS, read_table
from probelake.sources.lake import Lake
from probelake.sources.raw import FileSource, PackedSource
from probelake.streaming.monitors import stream_network_status
from tests.builders import (
    make_dataframe,
    make_raw_line,
    make_measurement,
    make_packed_tables,
    write_files,
)
from tests.compare import assert_rows

WEB_RECORDS = [
    {"body_length_match": False, "factor": 0.8},
    {"id": None, "probe_asn": None},
]
PSIPHON_RECORDS = [{"test_name": PSIPHON}, {"test_name": PSIPHON, "test_keys": None}]

# The last two lines of the first object are intentionally malformed.
OBJECTS = {
    "a b-http_requests-1": [
        *(make_raw_line(**overrides) for overrides in WEB_RECORDS),
        b"",
        b"\xff{",
    ],
    "c-psiphon-2": [make_raw_line(**overrides) for overrides in PSIPHON_RECORDS],
    "empty-tor-3": [],
}
MANIFESTS = {"2016-04": [*OBJECTS, "", "gone-tor-4"], "2016-05": ["empty-tor-3"] * 2}
UNITS = build_load_units(months=MANIFESTS)


@pytest.fixture
def files(spark, tmp_path):
    return FileSource(spark, *write_files(tmp_path / "uploads", MANIFESTS, OBJECTS))


def test_pack_preserves_every_line(spark, files, tmp_path):
    pack(files, MANIFESTS, str(tmp_path))
    for name, rows in make_packed_tables(MANIFESTS, OBJECTS).items():
        expected = make_dataframe(spark, name, rows).drop("modified_at").collect()
        assert_rows(
            read_table(spark, str(tmp_path), name).drop("modified_at"), expected
        )


def test_extracted_records_preserve_results_and_can_be_streamed(spark, files, tmp_path):
    data_dir = str(tmp_path)
    pack(files, MANIFESTS, data_dir)
    expected_df = make_dataframe(
        spark,
        "measurements",
        [make_measurement(**overrides) for overrides in WEB_RECORDS + PSIPHON_RECORDS],
    )
    for source in (files, PackedSource(spark, data_dir)):
        extract(source, UNITS, data_dir)
        actual_df = read_table(spark, data_dir, "measurements")
        assert_rows(
            actual_df.select(*TABLE_FIELDS["measurements"]), expected_df.collect()
        )
    status_df = stream_network_status(spark, data_dir).select("test_name", "status")
    assert_rows(status_df, [(HTTP_REQUESTS, "down")])


def test_lake_can_be_queried_as_dataset(spark, files, tmp_path):
    load_units(files, Lake(spark, str(tmp_path)), UNITS)
    audit_df = star_integrity_audit(spark, str(tmp_path)).select(
        "test_name", "fact_rows", "sound"
    )
    assert_rows(audit_df, [(HTTP_REQUESTS, 2, True), (PSIPHON, 1, True)])
