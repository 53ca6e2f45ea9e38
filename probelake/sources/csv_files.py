"""CSV readers and writers for the input country list and the output reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from probelake.sources import filesystem

# Maps the country code column names to their CSV headers.
_CODE_HEADERS = {"alpha_2": "alpha-2", "alpha_3": "alpha-3"}

_CSV_OPTIONS = {"header": True, "escape": '"'}


def read_country_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read the country list with all columns as strings, preserving Namibia's ``NA`` code."""
    # Use a null marker that never occurs, so only unquoted empty fields are null and "" stays empty.
    countries = spark.read.options(multiLine=True, nullValue="\0", **_CSV_OPTIONS).csv(
        path
    )
    if missing := [
        header for header in _CODE_HEADERS.values() if header not in countries.columns
    ]:
        raise ValueError(f"the header of {path} lacks {' and '.join(missing)}")
    return countries.withColumnsRenamed(
        {header: name for name, header in _CODE_HEADERS.items()}
    )


def write_country_codes(countries: DataFrame, path: str) -> None:
    """Write the country list in the format that ``read_country_codes`` expects."""
    write_report(
        countries.withColumnsRenamed(_CODE_HEADERS), path, list(_CODE_HEADERS.values())
    )


def write_report(report: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Overwrite directory ``path`` with a single sorted CSV file. Intended for small summaries."""
    filesystem.require_layout(report.sparkSession, path, "part-*.csv")
    sorted_report = report.repartition(1).sortWithinPartitions(*order_by)
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    sorted_report.write.mode("overwrite").options(
        **_CSV_OPTIONS, **whitespace_options
    ).csv(path)


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV report written by ``write_report``."""
    return (
        spark.read.schema(schema)
        .options(multiLine=True, nullValue="\0", **_CSV_OPTIONS)
        .csv(path)
    )
