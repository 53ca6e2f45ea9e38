"""Test the CLI end to end, from raw files to a report."""

from pathlib import Path

import pytest

from probelake.cli import build_parser, main
from probelake.queries import discover_queries
from probelake.sources.dataset import table_path
from probelake.sources.lake import Lake
from probelake.streaming.monitors import stream_network_status
from tests.builders import add_file, data_file_mtimes, make_raw_line, write_files
from tests.compare import assert_matches_statement, assert_rows


def test_parses_single_months_and_month_ranges():
    arguments = "load --dataset d --lake l --months 2013-05,2016-12:2017-01".split()
    assert build_parser().parse_args(arguments).months == [
        "2013-05",
        "2016-12",
        "2017-01",
    ]


def test_reads_arguments_from_file(tmp_path):
    (tmp_path / "settings").write_text("--lake\nmy lake\n--tests\ntor\n")
    options = build_parser().parse_args(
        ["load", "--dataset", "d", f"@{tmp_path}/settings"]
    )
    assert (options.lake, options.tests) == ("my lake", ["tor"])


def test_help_and_docs_list_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    for text in (capsys.readouterr().out, query_docs):
        assert [name for name in discover_queries() if name not in text] == []


@pytest.mark.parametrize(
    "arguments",
    [
        "load --lake l",
        "load --dataset d --lake l --months 2016-13",
        "load --dataset d --lake l --tests dns",
        "append --dataset d --lake l --since yesterday",
        "query no_such_query --dataset d",
    ],
)
def test_rejects_invalid_arguments_before_starting_spark(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())


def test_lake_commands_end_to_end(spark, tmp_path):
    objects = {
        "a-http_requests-1": [
            make_raw_line(),
            make_raw_line(id="m2"),
            make_raw_line(probe_cc="BB"),
        ]
    }
    file_args = [
        "--files",
        *write_files(tmp_path, {"2016-04": list(objects), "2016-05": []}, objects),
    ]
    add_file(tmp_path, "population", [{"iso_code_3": "AAX", "year": 2019, "value": 5}])
    (tmp_path / "countries.csv").write_text(
        "country_name,alpha-2,alpha-3\nAland,AA,AAX\n"
    )
    country_args = ["--countries", f"{tmp_path}/countries.csv"]
    report_args = [*country_args, "--indicator", table_path(tmp_path, "population")]

    def run(command, *arguments):
        main([command, "--lake", f"{tmp_path}/lake", *arguments])

    def run_with_output(command, *arguments):
        run(command, "--output", f"{tmp_path}/{command}", *arguments)
        return f"{tmp_path}/{command}"

    initial_report_dir = run_with_output(
        "load-and-report", *file_args, *report_args, "--months", "2016-04"
    )
    run("load", *file_args, "--months", "2016-05", "--tests", "tor")
    run("resume", *file_args, "--months", "2016-04:2016-05")
    run("append", *file_args, "--months", "2016-04", "--since", "2020-01-01")
    run("repair-times")
    run("import", "--folders", str(tmp_path))
    partition_sizes = Lake(spark, f"{tmp_path}/lake").slice_sizes()
    assert_rows(partition_sizes, [("http_requests", "2016-04", 6, 1, 2)])
    for report_dir in (initial_report_dir, run_with_output("report", *report_args)):
        (csv_file,) = Path(report_dir).glob("*.csv")
        assert csv_file.read_text() == "probe_cc,year,count\nAA,2016,2\n"
    integrity_df = spark.read.parquet(f"{run_with_output('audit')}/integrity")
    assert_rows(integrity_df.select("repeated_facts", "sound"), [(3, True)])
    assert spark.read.parquet(run_with_output("compact")).count() == 3
    country_names_df = spark.read.parquet(
        run_with_output("export", *country_args)
    ).select("country_name")
    assert_rows(country_names_df, [("Aland",), ("Aland",), (None,)])


@pytest.mark.parametrize(
    "arguments",
    [
        "report --lake {0}/typo --indicator {0} --countries {0} --output {0}",
        "compact --lake {0}/typo --output {0}",
        "import --lake {0} --folders {0}/typo",
    ],
)
def test_missing_input_path_raises_file_not_found(spark, tmp_path, arguments):
    with pytest.raises(FileNotFoundError, match="typo"):
        main([arg.format(tmp_path) for arg in arguments.split()])


def test_query_prints_or_writes_results(spark, odd_data, tmp_path, capsys):
    main(["query", "arrival_lag", "--dataset", odd_data])
    assert "arrived_share" in capsys.readouterr().out
    main(
        [
            "query",
            "stream_network_status",
            "--dataset",
            odd_data,
            "--output",
            f"{tmp_path}/rows",
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/rows")
    assert_matches_statement(spark, stream_network_status, odd_data, output_df)


def test_stream_rerun_without_new_data_writes_nothing(spark, odd_data, tmp_path):
    command = [
        "stream",
        "stream_network_status",
        "--dataset",
        odd_data,
        "--output",
        str(tmp_path),
    ]
    main(command)
    mtimes_before = data_file_mtimes(tmp_path)
    main(command)
    assert mtimes_before and data_file_mtimes(tmp_path) == mtimes_before


def test_packs_files_and_extracts_records(spark, tmp_path):
    objects = {"a-http_requests-1": [make_raw_line(factor=0.8)]}
    source_paths = write_files(tmp_path, {"2016-04": list(objects)}, objects)
    common_args = ["--months", "2016-04", "--output", f"{tmp_path}/data"]
    main(["pack", "--files", *source_paths, *common_args])
    main(["extract", "--dataset", f"{tmp_path}/data", *common_args])
    measurements_df = spark.read.parquet(table_path(tmp_path / "data", "measurements"))
    assert_rows(measurements_df.select("id", "test_keys.factor"), [("m1", 0.8)])
