"""Test month ranges, load units, record schemas and the scratch directory."""

from types import SimpleNamespace

import pytest

from probelake.catalog import (
    CALENDAR_MONTHS,
    MONTHS,
    TESTS,
    LoadUnit,
    month_range,
    build_load_units,
)
from probelake.schemas import ALL_RESULT_FIELDS, BASE_FIELDS, record_schema
from probelake.scratch import SCRATCH_DIR_CONFIG_KEY, new_scratch_path, get_scratch_dir


def test_month_range_crosses_year_boundary():
    assert month_range("2015-11", "2016-02") == (
        "2015-11",
        "2015-12",
        "2016-01",
        "2016-02",
    )


@pytest.mark.parametrize("first", ["2016-13", "2016-1", "../2016-01", "2017-01"])
def test_month_range_rejects_malformed_or_reversed_bounds(first):
    with pytest.raises(ValueError):
        month_range(first, "2016-12")


def test_catalog_month_and_load_unit_counts():
    assert (len(MONTHS), len(CALENDAR_MONTHS), len(build_load_units())) == (84, 90, 420)


def test_load_units_are_deduplicated_and_sorted_by_month():
    units = build_load_units(["tor", "tor"], ["2016-05", "2013-01", "2016-05"])
    assert units == [LoadUnit("tor", "2013-01"), LoadUnit("tor", "2016-05")]


def test_rejects_test_name_without_schema():
    with pytest.raises(ValueError, match="no schema for dns"):
        build_load_units(["dns"])


def test_record_schemas_have_base_fields_and_test_specific_results():
    schemas = [record_schema(test_name) for test_name in TESTS]
    assert all(schema.names == [*BASE_FIELDS, "test_keys"] for schema in schemas)
    assert [len(schema["test_keys"].dataType) for schema in schemas] == [3, 1, 1, 8, 9]
    assert (len(BASE_FIELDS), len(ALL_RESULT_FIELDS)) == (11, 21)


def mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a mock SparkSession running on a YARN cluster."""
    scratch_dir = conf.get(SCRATCH_DIR_CONFIG_KEY)
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: scratch_dir)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_configured_dir():
    session = mock_cluster_session({SCRATCH_DIR_CONFIG_KEY: "hdfs:///scratch/"})
    first = new_scratch_path(session, "job")
    second = new_scratch_path(session, "job")
    assert first != second and first.startswith("hdfs:///scratch/job-")


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    with pytest.raises(RuntimeError, match=SCRATCH_DIR_CONFIG_KEY):
        get_scratch_dir(mock_cluster_session({}))
