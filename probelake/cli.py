"""Command-line interface. Cluster, credentials and scratch directory come from the Spark config."""

import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from probelake.catalog import (
    HTTP_REQUESTS,
    MONTHS,
    TESTS,
    month_range,
    build_load_units,
)
from probelake.operators.countries import RANKING_YEAR, TOP_COUNTRIES
from probelake.plans.audits.lake import (
    audit_integrity,
    audit_duplicate_ids,
    audit_time_zones,
)
from probelake.plans.ingest.rebuild import rebuild_manifests
from probelake.plans.loading.datasets import extract, pack
from probelake.plans.loading.incremental import append_new_objects, resume
from probelake.plans.loading.load import BATCH_BYTES, load
from probelake.plans.loading.restore import import_monthly_folders
from probelake.plans.maintenance.compaction import compact_facts
from probelake.plans.maintenance.retention import purge
from probelake.plans.maintenance.time_repair import repair_times
from probelake.plans.maintenance.wide_export import export_wide, denormalise_facts
from probelake.plans.reports.population import PopulationReport
from probelake.queries import discover_queries
from probelake.settings import apply_default_settings
from probelake.sources.csv_files import read_country_codes
from probelake.sources.filesystem import require_existing_path
from probelake.sources.lake import Lake
from probelake.sources.monthly_folders import MonthlyFolders
from probelake.sources.raw import FileSource, PackedSource, RawSource
from probelake.streaming.star_load import stream_star_load

# A command may return a summary DataFrame, whose first rows are printed.
Command = Callable[[SparkSession, Namespace], DataFrame | None]

_FILES_OPTION = {
    "nargs": 2,
    "metavar": ("MANIFEST_PREFIX", "OBJECT_ROOT"),
    "help": "a manifest's path up to its month, and the folder that its keys are relative to",
}


def _source(spark: SparkSession, options: Namespace) -> RawSource:
    if options.dataset:
        return PackedSource(spark, options.dataset)
    return FileSource(spark, *options.files)


def _open_existing_lake(spark: SparkSession, options: Namespace) -> Lake:
    return Lake(spark, require_existing_path(spark, options.lake))


def _build_population_report(options: Namespace) -> PopulationReport:
    paths = (options.indicator, options.countries, options.output)
    return PopulationReport(
        *paths, options.test, options.months, options.top, options.year
    )


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite the selected test and month partitions with the current source data."""
    source = _source(spark, options)
    lake = Lake(spark, options.lake)
    return load(source, lake, options.tests, options.months, options.step_bytes)


def _resume(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the partitions that were never completed or whose reload was interrupted."""
    lake = Lake(spark, options.lake)
    units = build_load_units(options.tests, options.months)
    return lake.slice_sizes(
        resume(_source(spark, options), lake, units, options.step_bytes)
    )


def _append(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append rows from objects written since a given time."""
    lake = Lake(spark, options.lake)
    units = build_load_units(options.tests, options.months)
    return append_new_objects(_source(spark, options), lake, units, options.since)


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the yearly measurements of the most populous countries as one CSV file."""
    layout_cls = MonthlyFolders if options.monthly_folders else Lake
    return _build_population_report(options).write(
        layout_cls(spark, require_existing_path(spark, options.lake))
    )


def _load_and_report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load one test, then write its report."""
    lake = Lake(spark, options.lake)
    return _build_population_report(options).load_and_write(
        _source(spark, options), lake
    )


def _import(spark: SparkSession, options: Namespace) -> DataFrame:
    """Import star-schema tables stored as TEST/TABLE/MONTH.parquet into the lake."""
    lake = Lake(spark, options.lake)
    units = build_load_units(options.tests, options.months)
    import_monthly_folders(
        MonthlyFolders(spark, require_existing_path(spark, options.folders)),
        lake,
        units,
    )
    return lake.slice_sizes(units)


def _pack(spark: SparkSession, options: Namespace) -> None:
    """Pack the raw lines of manifests and their objects into dataset tables."""
    pack(FileSource(spark, *options.files), options.months, options.output)


def _extract(spark: SparkSession, options: Namespace) -> None:
    """Extract typed records and their test results into a dataset's measurements table."""
    extract(
        _source(spark, options),
        build_load_units(options.tests, options.months),
        options.output,
    )


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Write three audit tables: orphaned keys, incorrect time zones and duplicate ids."""
    facts, times, reports = _open_existing_lake(spark, options).read_star()
    findings = {
        "integrity": audit_integrity(facts, times, reports),
        "time_zones": audit_time_zones(times),
        "repeated_ids": audit_duplicate_ids(facts),
    }
    for name, df in findings.items():
        df.write.parquet(f"{options.output}/{name}")


def _repair_times(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild time dimension partitions that are inconsistent with the fact table."""
    return repair_times(_open_existing_lake(spark, options))


def _purge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Delete facts measured before a cutoff time and any dimension rows orphaned as a result."""
    return purge(_open_existing_lake(spark, options), options.before)


def _rebuild_manifests(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the monthly manifests from an object store listing."""
    listing = spark.read.parquet(options.listing)
    manifest_entries = rebuild_manifests(
        listing, options.output, options.tests, options.months
    )
    return manifest_entries.groupBy("bucket_month").count().orderBy("bucket_month")


def _compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write a deduplicated copy of the fact table, organized by measurement time."""
    return compact_facts(
        _open_existing_lake(spark, options).facts.read(), options.output
    )


def _export(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export the star schema as a single denormalized table."""
    countries = read_country_codes(spark, options.countries)
    return export_wide(
        denormalise_facts(*_open_existing_lake(spark, options).read_star(), countries),
        options.output,
    )


def _query(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run a query on a dataset directory."""
    result = discover_queries()[options.name](spark, options.dataset)
    return result.write.parquet(options.output) if options.output else result


def _stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update a table incrementally from a dataset's new files, resuming from the last run."""
    job = discover_queries()[options.name]
    load_args = (options.tests, options.months) if job is stream_star_load else ()
    return job(spark, options.dataset, options.output, options.every, *load_args)


def _months(text: str) -> list[str]:
    try:
        ranges = [spec.partition(":") for spec in text.split(",")]
        return [
            month
            for first, _, last in ranges
            for month in month_range(first, last or first)
        ]
    except ValueError as error:
        raise ArgumentTypeError(error) from error


def _add_source_args(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--files", **_FILES_OPTION)
    source_group.add_argument(
        "--dataset", help="a dataset folder with the same lines as tables"
    )


def _add_lake_arg(parser: ArgumentParser) -> None:
    parser.add_argument("--lake", required=True, help="the lake's root folder")


def _add_months_arg(parser: ArgumentParser) -> None:
    help_text = "delivery months, such as 2016-04,2017-01:2017-06 (default: all)"
    parser.add_argument("--months", type=_months, default=MONTHS, help=help_text)


def _add_unit_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tests", nargs="+", choices=TESTS, default=TESTS, help="(default: all)"
    )
    _add_months_arg(parser)


def _add_step_bytes_arg(parser: ArgumentParser) -> None:
    help_text = (
        "log progress after about so many bytes of objects (default: %(default)s)"
    )
    parser.add_argument("--step-bytes", type=int, default=BATCH_BYTES, help=help_text)


def _add_output_arg(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="the folder to write to")


def _add_country_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--countries", required=True, help="CSV file with alpha-2 and alpha-3"
    )


def _add_report_args(parser: ArgumentParser) -> None:
    for add_args in (
        _add_lake_arg,
        _add_months_arg,
        _add_country_args,
        _add_output_arg,
    ):
        add_args(parser)
    parser.add_argument(
        "--indicator", required=True, help="Parquet with iso_code_3, year, value"
    )
    parser.add_argument("--test", choices=TESTS, default=HTTP_REQUESTS)
    parser.add_argument(
        "--top", type=int, default=TOP_COUNTRIES, help="how many countries"
    )
    parser.add_argument(
        "--year", type=int, default=RANKING_YEAR, help="when to rank them"
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``command`` to its handler."""
    parser = ArgumentParser(
        "probelake",
        description="Load and analyse network measurements.",
        epilog="@FILE stands for the arguments in that file, one on each line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *arg_builders: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_args in arg_builders:
            add_args(subparser)
        return subparser

    load_arg_builders = (_add_source_args, _add_lake_arg, _add_unit_args)
    add_command("load", _load, *load_arg_builders, _add_step_bytes_arg)
    add_command("resume", _resume, *load_arg_builders, _add_step_bytes_arg)
    add_command("append", _append, *load_arg_builders).add_argument(
        "--since",
        required=True,
        type=datetime.fromisoformat,
        help="ISO time; UTC unless zoned",
    )
    add_command("report", _report, _add_report_args).add_argument(
        "--monthly-folders",
        action="store_true",
        help="the lake is TEST/TABLE/MONTH.parquet",
    )
    add_command("load-and-report", _load_and_report, _add_source_args, _add_report_args)
    add_command("import", _import, _add_lake_arg, _add_unit_args).add_argument(
        "--folders", required=True, help="the folder that holds one folder per test"
    )
    add_command("pack", _pack, _add_months_arg, _add_output_arg).add_argument(
        "--files", required=True, **_FILES_OPTION
    )
    add_command("extract", _extract, _add_source_args, _add_unit_args, _add_output_arg)
    add_command("audit", _audit, _add_lake_arg, _add_output_arg)
    add_command("repair-times", _repair_times, _add_lake_arg)
    add_command("purge", _purge, _add_lake_arg).add_argument(
        "--before",
        required=True,
        type=datetime.fromisoformat,
        help="ISO time; UTC unless zoned",
    )
    add_command(
        "rebuild-manifests", _rebuild_manifests, _add_unit_args, _add_output_arg
    ).add_argument(
        "--listing",
        required=True,
        help="Parquet with the object_key of every stored object",
    )
    add_command("compact", _compact, _add_lake_arg, _add_output_arg)
    add_command("export", _export, _add_lake_arg, _add_country_args, _add_output_arg)

    queries = discover_queries()
    names = sorted(queries)
    query = add_command("query", _query)
    stream = add_command("stream", _stream, _add_output_arg)
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n  {queries[name].__doc__.splitlines()[0]}" for name in names
    )
    query.add_argument(
        "name", choices=names, metavar="NAME", help="one of the queries below"
    )
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    stream.add_argument(
        "name", choices=[name for name in names if name.startswith("stream_")]
    )
    stream.add_argument(
        "--every", help="keep running, at an interval such as '5 minutes'"
    )
    stream.add_argument(
        "--tests", nargs="+", choices=TESTS, default=TESTS, help="for the load"
    )
    stream.add_argument(
        "--months", type=_months, help="for the load (default: any listed one)"
    )
    for subparser in (query, stream):
        subparser.add_argument(
            "--dataset", required=True, help="the folder of the input tables"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("probelake").setLevel(logging.INFO)
    spark = apply_default_settings(
        SparkSession.builder.appName("probelake")
    ).getOrCreate()
    summary = options.command(spark, options)
    if summary is not None:
        summary.show(truncate=False)
