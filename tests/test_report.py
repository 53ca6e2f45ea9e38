"""Tests for the population report."""

from datetime import datetime
from pathlib import Path

import pytest

from probelake.catalog import HTTP_REQUESTS, TOR, build_load_units
from probelake.operators.countries import reported_countries
from probelake.operators.star import build_star
from probelake.plans.loading.restore import import_monthly_folders
from probelake.plans.loading.star_tables import read_times
from probelake.plans.reports import population as reporting
from probelake.plans.reports.population import PopulationReport
from probelake.schemas import TIME_TABLE
from probelake.sources.csv_files import read_country_codes
from probelake.sources.dataset import table_path
from probelake.sources.lake import Lake
from probelake.sources.monthly_folders import MonthlyFolders
from tests.builders import (
    NOON,
    add_file,
    data_file_mtimes,
    make_dataframe,
    make_measurement,
    make_time_row,
)
from tests.compare import assert_rows

NEW_YEARS_EVE = datetime(2015, 12, 31, 23, 30)

COUNTRY_CODES_CSV = "alpha-2,alpha-3\nNA,NAX\nAA,AAX\nAA,AAX\nBB,BBX\nCC,CCX\n,NOX\n"
POPULATION_ROWS = [
    ("WLD", 2019, 1000),
    ("NOX", 2019, 500),
    ("NAX", 2019, 1),
    ("NAX", 2019, 90),
    ("BBX", 2019, 50),
    ("AAX", 2019, 50),
    ("CCX", 2019, None),
    ("CCX", 2018, 700),
]


@pytest.fixture
def report(tmp_path):
    rows = [dict(zip(("iso_code_3", "year", "value"), row)) for row in POPULATION_ROWS]
    add_file(tmp_path, "population", rows)
    (tmp_path / "countries.csv").write_text(COUNTRY_CODES_CSV)
    indicator_path = table_path(tmp_path, "population")
    return PopulationReport(
        indicator_path, f"{tmp_path}/countries.csv", f"{tmp_path}/report", top=2
    )


@pytest.fixture
def lake(spark, tmp_path):
    records = [
        *(
            make_measurement(probe_cc=code)
            for code in ("ZZ", "NA", "AA", "BB", "aa", None)
        ),
        make_measurement(bucket_month="2016-05"),
        make_measurement(id=None),
        make_measurement(measurement_start_time=NEW_YEARS_EVE),
        make_measurement(measurement_start_time=None),
        make_measurement(id="other test", test_name=TOR),
    ]
    populated_lake = Lake(spark, f"{tmp_path}/lake")
    populated_lake.append(build_star(make_dataframe(spark, "measurements", records)))
    return populated_lake


def test_countries_are_ranked_after_join_with_code_as_tiebreaker(spark, report):
    population_df = spark.read.parquet(report.indicator_path)
    countries_df = read_country_codes(spark, report.countries_path)
    assert_rows(
        reported_countries(population_df, countries_df, top=2),
        [("NA",), ("AA",), ("ZZ",)],
    )


def test_report_overwrites_output_with_single_sorted_csv(report, lake):
    for _ in range(2):
        report.write(lake)
    (file,) = Path(report.output_path).glob("*.csv")
    assert (
        file.read_text()
        == "probe_cc,year,count\nAA,2015,1\nAA,2016,2\nNA,2016,1\nZZ,2016,1\n"
    )


def test_fact_is_counted_once_per_distinct_time_row(spark, report, lake):
    lake.times.append(
        make_dataframe(
            spark,
            "lake_times",
            [make_time_row(NEW_YEARS_EVE, datetime(2016, 1, 1, 2, 30))],
        )
    )
    assert_rows(
        report.counts(lake).filter("probe_cc = 'AA'"),
        [("AA", 2015, 1), ("AA", 2016, 3)],
    )


def test_month_range_reads_only_partitions_of_requested_year(lake):
    times_df = read_times(lake, HTTP_REQUESTS, ["2016-03", "2016-04", "2016-05"], 2016)
    assert_rows(times_df, [(NOON, 12, 5, 3, 14, 4, 2016)])
    assert len(times_df.inputFiles()) == 2


def test_monthly_folders_and_imported_lake_produce_same_report(
    spark, report, lake, tmp_path
):
    folders = MonthlyFolders(spark, f"{tmp_path}/old")
    imported_lake = Lake(spark, f"{tmp_path}/new")
    folders.write(dict(zip(lake.star, lake.read_star())))
    mtimes_before = data_file_mtimes(folders.root)
    csv_outputs = []
    assert (
        "http_requests/start_time_table/2016-04.parquet/year=2015/month=12"
        in "".join(mtimes_before)
    )
    import_monthly_folders(folders, imported_lake, build_load_units())
    for source in (folders, imported_lake):
        report.write(source)
        csv_outputs += [
            file.read_text() for file in Path(report.output_path).glob("*.csv")
        ]
    assert (
        csv_outputs
        == ["probe_cc,year,count\nAA,2015,1\nAA,2016,2\nNA,2016,1\nZZ,2016,1\n"] * 2
    )
    assert data_file_mtimes(folders.root) == mtimes_before


def test_write_each_ranks_countries_only_once(report, lake, monkeypatch):
    rankings = []

    def reported_countries_spy(*args):
        rankings.append(reported_countries(*args))
        return rankings[-1]

    monkeypatch.setattr(reporting, "reported_countries", reported_countries_spy)
    http_rows = [("AA", 2015, 1), ("AA", 2016, 2), ("NA", 2016, 1), ("ZZ", 2016, 1)]
    expected = [*((HTTP_REQUESTS, *row) for row in http_rows), (TOR, "AA", 2016, 1)]
    assert_rows(report.write_each(lake), expected)
    assert len(rankings) == 1


def test_year_and_month_are_parsed_from_malformed_paths_without_regex(
    spark, tmp_path, capsys
):
    # The malformed partition paths are synthetic test cases.
    expected_by_path = {
        "year=2016/month=4": (2016, 4),
        "year=-1/month=04": (-1, 4),
        "month=5/year=1/year=2017": (2017, 5),
        "year=__HIVE_DEFAULT_PARTITION__/month=": (None, None),
        "year=99999999999/bucket_month=3": (None, None),
        "": (None, None),
    }
    folders = MonthlyFolders(spark, f"{tmp_path}/an old lake")
    parquet_bytes = add_file(tmp_path, "lake_times", [make_time_row(NOON)]).read_bytes()
    for partition_path in expected_by_path:
        partition_dir = Path(
            folders.root, HTTP_REQUESTS, TIME_TABLE, "2016-04.parquet", partition_path
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / "year=7 and more.parquet").write_bytes(parquet_bytes)
    times_df = folders.read(TIME_TABLE, build_load_units()).select("year", "month")
    assert_rows(times_df, expected_by_path.values())
    times_df.explain()
    assert "regexp" not in capsys.readouterr().out
