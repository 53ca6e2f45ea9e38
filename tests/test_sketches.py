"""Tests for sketch accuracy on sample data, edge cases and data exceeding sketch capacity."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from probelake.catalog import TESTS
from probelake.plans.sketches.distinct import (
    CoverageSketches,
    approx_distinct_coverage,
    approx_test_overlap,
)
from probelake.plans.sketches.distributions import (
    approx_body_proportion_quantiles,
    approx_heavy_networks,
)
from probelake.sources.dataset import table_path
from tests.builders import make_dataframe, make_measurement
from tests.compare import assert_rows, query_duckdb


@pytest.fixture(scope="module")
def varied_data(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("varied"))
    spark.range(600_000).selectExpr(
        "string(id) AS id",
        f"array{TESTS}[pmod(hash(id), 5)] AS test_name",
        "string(id div 3) AS report_id",
        "'AS' || if(id % 3 = 0, bit_count(id), id % 150000) AS probe_asn",
        "timestamp_ntz '2016-04-05' AS measurement_start_time",
        "named_struct('body_proportion', pow(id / 6e5, 3)) AS test_keys",
        "'2016-0' || (id % 2 + 4) AS bucket_month",
        "'AA' AS probe_cc",
    ).write.parquet(table_path(output_dir, "measurements"))
    return output_dir


@pytest.fixture(params=["large_data", "varied_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = query_duckdb(
        data_dir,
        f"""SELECT test_name, bucket_month, count(DISTINCT id), count(DISTINCT report_id),
            count(DISTINCT probe_asn)
        FROM measurements WHERE test_name IN {TESTS} GROUP BY test_name, ROLLUP (bucket_month)""",
    )
    estimates = approx_distinct_coverage(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    assert {row[:2]: row[2:] for row in estimates} == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in exact_counts
    }


def test_persisted_sketches_merge_new_and_replayed_batches(spark, tmp_path):
    first_batch = [make_measurement(id=id_) for id_ in ("a", "", None)]
    second_batch = [
        make_measurement(id="b"),
        make_measurement(id="a", bucket_month="2016-05"),
    ]
    for batch in (first_batch, second_batch, first_batch):
        CoverageSketches(spark, f"{tmp_path}/sketches").add(
            make_dataframe(spark, "measurements", batch)
        )
    estimates_df = CoverageSketches(spark, f"{tmp_path}/sketches").estimates()
    expected = [("2016-04", 3), ("2016-05", 1), (None, 3)]
    assert_rows(estimates_df.select("bucket_month", "id_count"), expected)


def test_overlaps_are_within_five_percent_of_the_union(spark, data_dir):
    network_days = {test_name: set() for test_name in TESTS}
    sql = "SELECT test_name, probe_asn, measurement_start_time::DATE FROM measurements"
    for test_name, network, day in query_duckdb(data_dir, sql):
        if test_name in network_days and None not in (network, day):
            network_days[test_name].add((network, day))
    estimates = approx_test_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == list(combinations(sorted(TESTS), 2))
    for a, b, union_count, intersection_count in estimates:
        exact_counts = len(network_days[a] | network_days[b]), len(
            network_days[a] & network_days[b]
        )
        assert (union_count, intersection_count) == pytest.approx(
            exact_counts, abs=max(0.05 * exact_counts[0], 2)
        )
        assert 0 <= intersection_count <= union_count


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    sql = """SELECT probe_cc, list_sort(list(test_keys.body_proportion)) FROM measurements
        WHERE test_name = 'http_requests' AND test_keys.body_proportion BETWEEN 0 AND 1
        GROUP BY 1"""
    proportions = dict(query_duckdb(data_dir, sql))
    estimates = approx_body_proportion_quantiles(spark, data_dir).collect()
    assert len(estimates) == len({row[:2] for row in estimates}) == 5 * len(proportions)
    for country, percentile, count, estimate in estimates:
        values = proportions[country]
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert count == len(values) and lower_rank < upper_rank
        assert (
            upper_rank + 1 >= count * (percentile - 1) / 100
            and lower_rank - 1 <= count * (percentile + 1) / 100
        )


def test_heavy_hitters_include_frequent_networks_and_exclude_rare_ones(spark, data_dir):
    sql = "SELECT probe_asn, count(*) FROM measurements WHERE probe_asn NOTNULL GROUP BY 1"
    exact_counts = dict(query_duckdb(data_dir, sql))
    total = sum(exact_counts.values())
    estimates = approx_heavy_networks(spark, data_dir).collect()
    heavy_hitters = {
        network for network, count in exact_counts.items() if count >= total / 100
    }
    assert heavy_hitters <= {row.probe_asn for row in estimates}
    for network, estimate, total_rows in estimates:
        assert total_rows == total
        assert (
            abs(estimate - exact_counts[network])
            <= total / 200
            <= exact_counts[network]
        )
