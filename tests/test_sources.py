"""Tests for reading manifests, objects, CSV files and monthly folders."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from probelake.catalog import HTTP_REQUESTS, TOR, build_load_units
from probelake.operators.star import build_star
from probelake.plans.ingest.manifests import build_work_list
from probelake.plans.ingest.rebuild import rebuild_manifests
from probelake.plans.loading.restore import import_monthly_folders
from probelake.schemas import TIME_TABLE, UNIT_COLUMNS
from probelake.sources import csv_files
from probelake.sources.dataset import read_table
from probelake.sources.lake import Lake
from probelake.sources.manifests import listed_keys, read_manifests
from probelake.sources.monthly_folders import MonthlyFolders
from probelake.sources.object_store import (
    describe_objects,
    fetch_lines,
    fetch_numbered_lines,
)
from tests.builders import make_dataframe, make_measurement, write_files
from tests.compare import assert_rows


def describe_object_keys(spark, root, *keys):
    manifest_df = make_dataframe(
        spark, "manifest_lines", [{"object_key": key} for key in keys]
    )
    return describe_objects(manifest_df.select("object_key"), str(root))


def test_month_is_parsed_from_manifest_filename(spark, tmp_path):
    manifests = {
        "2016-04": ["a-tor-1", "a-tor-1", "b-vanilla_tor-2\r"],
        "2016-05": ["c-tor-3"],
    }
    prefix, _ = write_files(tmp_path / "as of 2020-01.dat", manifests, {})
    expected = [
        (TOR, "2016-04", "a-tor-1", True, 2),
        (TOR, "2016-04", "b-vanilla_tor-2", False, 1),
    ]
    assert_rows(
        build_work_list(read_manifests(spark, prefix, ["2016-04"]), [TOR]), expected
    )


def test_missing_manifest_raises(spark, tmp_path):
    prefix, _ = write_files(tmp_path, {"2016-04": []}, {})
    with pytest.raises(AnalysisException, match="2016-05"):
        read_manifests(spark, prefix, ["2016-04", "2016-05"])


@pytest.mark.parametrize("prefix", ["it's/", "back\\slash\\", "${spark.master}/"])
def test_manifest_prefix_is_treated_as_literal(spark, prefix):
    rows = [
        {"manifest_name": f"{row_prefix}2016-04.dat", "object_key": row_prefix}
        for row_prefix in (prefix, "")
    ]
    keys_df = listed_keys(
        make_dataframe(spark, "manifest_lines", rows), ["2016-04"], prefix
    )
    assert_rows(keys_df, [("2016-04", prefix)])


def test_object_keys_are_literal_and_cannot_escape_store_root(spark, tmp_path):
    objects = {"a b/c+d%20[1]*.json": [b"abc"], "_hidden:1": [b"a"], "empty": []}
    _, root = write_files(tmp_path / "my store", {"2016-04": []}, objects)
    missing_keys = ["gone", "a b", "empty/below", "../keys/listed_2016-04.dat"]
    sizes_df = describe_object_keys(spark, root, *objects, *missing_keys).drop(
        "modified_at"
    )
    assert_rows(
        sizes_df, [*zip(objects, [4, 2, 0]), *((key, None) for key in missing_keys)]
    )


@pytest.mark.parametrize("piece_bytes", [1, 2, 7, 1000])
def test_chunked_read_returns_each_line_once(spark, tmp_path, piece_bytes):
    content = b"first\r\n\n\xe9\x85\x0c\n" + b"long" * 9 + b"\nbare\rreturn\nno end"
    (tmp_path / "key").write_bytes(content)
    fetch_args = (
        describe_object_keys(spark, tmp_path, "key", "gone"),
        str(tmp_path),
        piece_bytes,
    )
    expected = [
        b"first",
        b"",
        b"\xe9\x85\x0c",
        b"long" * 9,
        b"bare",
        b"return",
        b"no end",
    ]
    assert_rows(
        fetch_lines(*fetch_args).select("raw_line"), [(line,) for line in expected]
    )
    numbered_df = fetch_numbered_lines(*fetch_args).select("line_no", "raw_line")
    assert_rows(numbered_df, enumerate(expected, 1))


def test_country_csv_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "countries.csv"
    path.write_text('name,alpha-3,alpha-2\n"Ile, ""Nord""",NAM,NA\nNowhere,007,\n')
    countries_df = csv_files.read_country_codes(spark, str(path)).select(
        "alpha_2", "alpha_3", "name"
    )
    assert_rows(countries_df, [("NA", "NAM", 'Ile, "Nord"'), (None, "007", "Nowhere")])


def test_country_csv_missing_code_column_raises(spark, tmp_path):
    (tmp_path / "countries.csv").write_text("name,alpha-2\nNowhere,NW\n")
    with pytest.raises(ValueError, match="alpha-3"):
        csv_files.read_country_codes(spark, f"{tmp_path}/countries.csv")


def test_country_csv_round_trip_preserves_edge_cases(spark, odd_data, tmp_path):
    countries_df = read_table(spark, odd_data, "country_codes")
    csv_files.write_country_codes(countries_df, str(tmp_path))
    assert_rows(
        csv_files.read_country_codes(spark, str(tmp_path)), countries_df.collect()
    )


def test_monthly_folder_import_preserves_rows_and_is_idempotent(spark, tmp_path):
    utc_session = spark.newSession()
    utc_session.conf.set("spark.sql.session.timeZone", "UTC")
    rows = [
        make_measurement(test_start_time=datetime(2015, 12, 31, 23, 59, 59, 999_999)),
        make_measurement(measurement_start_time=None),
        make_measurement(test_name=TOR, bucket_month="2016-05"),
    ]
    star_tables = build_star(make_dataframe(utc_session, "measurements", rows))
    for test_name, month in (
        (HTTP_REQUESTS, "2016-04"),
        (TOR, "2016-05"),
        (TOR, "2016-06"),
    ):
        for name, table in star_tables.items():
            unit_df = table.filter(
                (table.test_name == test_name) & (table.bucket_month == month)
            )
            timestamp_columns = [
                column for column in unit_df.columns if column.endswith("start_time")
            ]
            unit_df = unit_df.withColumns(
                {
                    column: unit_df[column].cast("timestamp")
                    for column in timestamp_columns
                }
            )
            partition_columns = ["year", "month"] if name == TIME_TABLE else []
            path = f"{tmp_path}/old/{test_name}/{name}/{month}.parquet"
            unit_df.drop(*UNIT_COLUMNS).write.parquet(
                path, partitionBy=partition_columns
            )
    lake = Lake(spark, f"{tmp_path}/lake")
    for _ in range(2):
        import_monthly_folders(
            MonthlyFolders(spark, f"{tmp_path}/old"), lake, build_load_units()
        )
    for name, table in lake.star.items():
        assert_rows(table.read(), star_tables[name].select(*table.fields).collect())


def test_rebuild_rewrites_only_stale_manifests(spark, tmp_path):
    def run_rebuild(*keys):
        listing_df = make_dataframe(
            spark, "object_listing", [{"object_key": key} for key in keys]
        )
        return rebuild_manifests(
            listing_df, str(tmp_path), [TOR], ["2016-04", "2016-05"]
        )

    april_key = "jsonl/2016-04-01/a b-tor-1"
    may_key = "jsonl/2016-05-01/c-tor-2"
    assert_rows(
        run_rebuild(april_key, "jsonl/2016-05-01/c-psiphon-2"), [("2016-04", april_key)]
    )
    april_manifest, may_manifest = (
        tmp_path / f"object_keys_2016-0{month}.dat" for month in (4, 5)
    )
    assert (april_manifest.read_text(), may_manifest.read_text()) == (
        f"{april_key}\n",
        "",
    )
    mtime_before = april_manifest.stat().st_mtime_ns
    assert_rows(
        run_rebuild(april_key, may_key), [("2016-04", april_key), ("2016-05", may_key)]
    )
    assert april_manifest.stat().st_mtime_ns == mtime_before
