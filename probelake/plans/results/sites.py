"""Likely website blocking by country, based on the input URL found only in the raw lines."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    from_json,
    regexp_extract,
    transform,
    translate,
    when,
)

from probelake.catalog import HTTP_REQUESTS
from probelake.functions.json_lines import json_type, decode_latin1
from probelake.operators.groups import with_group_aggregates
from probelake.operators.measurements import NETWORK_KEYS
from probelake.operators.records import parse_accepted_records, tag_tests
from probelake.scratch import stage_as_parquet
from probelake.sources.dataset import read_lines_to_parse


def extract_input_host(raw_line: Column | str) -> Column:
    """Extract the ASCII-lowercased host from a line's ``input``; null or empty if absent."""
    input_value = from_json(decode_latin1(raw_line), "input variant")["input"]

    def extract_host(value: Column) -> Column:
        url = when(json_type(value) == "string", value.cast("string"))
        return regexp_extract(url, "://([^/:?#]*)", 1)

    # Bind the value to a lambda argument so the line is parsed once rather than per reference.
    return translate(
        transform(array(input_value), extract_host)[0], ascii_uppercase, ascii_lowercase
    )


def site_mismatches(object_lines: DataFrame) -> DataFrame:
    """Compute each site's control mismatch rate per country and across all other countries."""
    records = parse_accepted_records(
        tag_tests(object_lines, [HTTP_REQUESTS]), [HTTP_REQUESTS]
    )
    valid_records = records.filter(
        "probe_cc IS NOT NULL AND body_length_match IS NOT NULL"
    )
    site = explode(array(extract_input_host("raw_line"))).alias("site")
    fetches = valid_records.select(
        "id", site, *NETWORK_KEYS, "measurement_start_time", "body_length_match"
    )
    site_country_counts = stage_as_parquet(
        fetches.filter("site <> ''")
        .distinct()
        .groupBy("site", *NETWORK_KEYS)
        .agg(
            count("*").alias("fetches"),
            count_if(~col("body_length_match")).alias("failed"),
        )
        .groupBy("site", "probe_cc")
        .agg(
            F.sum("fetches").alias("fetch_count"),
            F.sum("failed").alias("mismatches"),
            count(when(col("failed") > 0, col("probe_asn"))).alias("mismatch_networks"),
        ),
        "sites",
    )
    totals = {
        "all_fetches": F.sum("fetch_count"),
        "all_mismatches": F.sum("mismatches"),
    }
    return with_group_aggregates(site_country_counts, ["site"], **totals).selectExpr(
        *("site", "probe_cc", "fetch_count"),
        "mismatches / fetch_count AS mismatch_rate",
        "mismatch_networks",
        "try_divide(all_mismatches - mismatches, all_fetches - fetch_count) AS elsewhere_rate",
    )


def site_blocking_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatch rate per site and country, alongside the rate in all other countries.

    A site that mismatches in one country but matches in the others is likely blocked there.
    """
    return site_mismatches(read_lines_to_parse(spark, data_dir))
