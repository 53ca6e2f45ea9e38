"""Model tests: compare exact outputs with brute force and evaluate predictions on held-out rows."""

from datetime import date, datetime
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from probelake.catalog import HTTP_REQUESTS, MEEK, VANILLA_TOR
from probelake.plans.models.behaviour import (
    cluster_profiles,
    failure_profiles,
    network_behaviour_clusters,
)
from probelake.plans.models.classifier import failure_classifier, train_and_score
from probelake.plans.models.forecast import country_volume_forecast, forecast_volumes
from probelake.plans.models.unmeasured import estimate_rates, unmeasured_rate_estimates
from probelake.sources.dataset import read_table
from tests.builders import make_dataframe, make_measurement
from tests.compare import assert_rows, query_duckdb

SCORED_OUTCOMES_SQL = """-- uses: outcomes
    SELECT * REPLACE (NOT ok AS ok) FROM outcomes WHERE measurement_start_time >= '2019-07-01'"""
TRAINING_FAILURE_RATE_SQL = """-- uses: outcomes
    SELECT avg(1 - ok::INT) FROM outcomes WHERE measurement_start_time < '2019-07-01'"""
MONTHLY_VOLUMES_SQL = """
    SELECT probe_cc, date_trunc('month', measurement_start_time)::DATE, count(DISTINCT report_id)
    FROM measurements
    WHERE probe_cc NOTNULL AND report_id NOTNULL AND measurement_start_time NOTNULL GROUP BY ALL"""
OBSERVED_FAILURE_RATES_SQL = """-- uses: outcomes
    SELECT probe_asn, right(probe_asn, 1) IN ('1', '2'), count(failed), avg(failed)
    FROM (SELECT *, if(test_name = 'vanilla_tor', 1 - ok::INT, NULL) AS failed FROM outcomes)
    GROUP BY ALL"""


@pytest.fixture(params=["large_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def with_inverted_results(measurements_df, condition: str):
    test_keys = col("test_keys")
    inverted = test_keys.withField("success", ~test_keys.success)
    inverted = inverted.withField("body_length_match", ~test_keys.body_length_match)
    return measurements_df.withColumn(
        "test_keys", when(expr(condition), inverted).otherwise(test_keys)
    )


def test_classifier_scores_every_outcome_after_training_period(spark, data_dir):
    scored_df = failure_classifier(spark, data_dir).where("probability BETWEEN 0 AND 1")
    assert_rows(
        scored_df.drop("probability"), query_duckdb(data_dir, SCORED_OUTCOMES_SQL)
    )


def test_classifier_beats_training_failure_rate_baseline(spark, large_data):
    scored_rows = failure_classifier(spark, large_data).collect()
    ((baseline_rate,),) = query_duckdb(large_data, TRAINING_FAILURE_RATE_SQL)
    brier_score = fmean((row.probability - row.failed) ** 2 for row in scored_rows)
    assert brier_score < fmean((baseline_rate - row.failed) ** 2 for row in scored_rows)


def test_classifier_separates_known_networks_and_scores_unseen_network_at_base_rate(
    spark,
):
    training_rows = [
        make_measurement(
            probe_asn=asn, success=ok, measurement_start_time=datetime(2019, 6, day)
        )
        for asn, ok in (("AS1", True), ("AS2", False))
        for day in range(1, 31)
    ]
    scoring_rows = [
        make_measurement(
            probe_asn=asn, success=True, measurement_start_time=datetime(2019, 7, 1)
        )
        for asn in ("AS1", "AS2", "AS3")
    ]
    scored_df = train_and_score(
        make_dataframe(spark, "measurements", training_rows + scoring_rows)
    )
    probabilities = dict(scored_df.select("probe_asn", "probability").collect())
    assert probabilities == pytest.approx({"AS1": 0, "AS2": 1, "AS3": 0.5}, abs=0.05)


def test_classifier_has_no_label_leakage(spark, odd_data):
    measurements_df = read_table(spark, odd_data, "measurements")
    inverted_df = with_inverted_results(
        measurements_df, "measurement_start_time >= timestamp_ntz '2019-07-01'"
    )
    assert_rows(
        train_and_score(inverted_df).drop("failed"),
        train_and_score(measurements_df).drop("failed").collect(),
    )


def test_networks_with_enough_outcomes_are_clustered_by_failure_rate(spark, data_dir):
    test_names = (HTTP_REQUESTS, MEEK, VANILLA_TOR)
    outcomes_by_asn = {}
    query = "-- uses: outcomes\nSELECT probe_asn, test_name, ok FROM outcomes"
    for asn, test_name, ok in query_duckdb(data_dir, query):
        if test_name in test_names:
            outcomes_by_asn.setdefault(asn, {name: [] for name in test_names})[
                test_name
            ].append(ok)
    expected = [
        (
            asn,
            *(
                (outcomes.count(False) + 1) / (len(outcomes) + 2)
                for outcomes in outcomes_by_test.values()
            ),
        )
        for asn, outcomes_by_test in outcomes_by_asn.items()
        if sum(map(len, outcomes_by_test.values())) >= 10
    ]
    clustered_df = network_behaviour_clusters(spark, data_dir)
    assert_rows(clustered_df.where("cluster BETWEEN 0 AND 3").drop("cluster"), expected)


@pytest.mark.parametrize("dataset", ["sample_data", "large_data"])
def test_clusters_are_compact_and_networks_are_assigned_to_nearest_centroid(
    spark, dataset, request
):
    rows = network_behaviour_clusters(spark, request.getfixturevalue(dataset)).collect()
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_clusters_are_numbered_by_failure_rate_with_fewer_distinct_profiles_than_k(
    spark,
):
    rows = [
        make_measurement(id=str(i), probe_asn=asn, body_length_match=asn != "AS1")
        for asn in ("AS1", "AS2", "AS3")
        for i in range(10)
    ]
    clustered_df = cluster_profiles(
        failure_profiles(make_dataframe(spark, "measurements", rows))
    )
    assert_rows(
        clustered_df.select("probe_asn", "cluster"),
        [("AS1", 1), ("AS2", 0), ("AS3", 0)],
    )


def test_forecast_covers_six_months_for_every_training_country(spark, data_dir):
    volumes = {row[:2]: row[2] for row in query_duckdb(data_dir, MONTHLY_VOLUMES_SQL)}
    training_countries = {country for country, month in volumes if month.year < 2020}
    country_months = [
        (country, date(2020, month, 1))
        for country in training_countries
        for month in range(1, 7)
    ]
    forecasts_df = country_volume_forecast(spark, data_dir).where(
        "forecast BETWEEN 0 AND 1e18"
    )
    assert_rows(
        forecasts_df.drop("forecast"),
        [(*key, volumes.get(key, 0)) for key in country_months],
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_data):
    volumes = {row[:2]: row[2] for row in query_duckdb(large_data, MONTHLY_VOLUMES_SQL)}
    model_error = naive_error = 0
    for country, month, actual, forecast in country_volume_forecast(
        spark, large_data
    ).collect():
        model_error += abs(forecast - actual)
        naive_error += abs(volumes.get((country, month.replace(year=2019)), 0) - actual)
    assert model_error < naive_error


def test_constant_volumes_are_forecast_exactly_despite_outlier_timestamps(spark):
    timestamps = [datetime(2019, month, 9) for month in range(1, 13)]
    rows = [
        make_measurement(
            probe_cc=country, report_id=str(i), measurement_start_time=timestamp
        )
        for country, volume in (("AA", 30), ("BB", 2))
        for i in range(volume)
        for timestamp in timestamps
    ]
    epoch_row = make_measurement(
        probe_cc="CC", measurement_start_time=datetime(1970, 1, 1)
    )
    future_row = make_measurement(
        probe_cc="DD", measurement_start_time=datetime(2036, 2, 7)
    )
    forecasts_df = forecast_volumes(
        make_dataframe(spark, "measurements", [*rows, *rows[:9], epoch_row, future_row])
    )
    assert_rows(
        forecasts_df.select("probe_cc", "forecast"),
        [("AA", 30), ("BB", 2), ("CC", 0)] * 6,
    )


def test_forecast_has_no_leakage_from_forecast_period(spark, sample_data):
    measurements_df = read_table(spark, sample_data, "measurements")
    history_only_forecasts_df = forecast_volumes(
        measurements_df.where("year(measurement_start_time) < 2020")
    )
    assert_rows(
        history_only_forecasts_df.drop("actual"),
        forecast_volumes(measurements_df).drop("actual").collect(),
    )


def test_rate_is_estimated_for_every_network(spark, data_dir):
    estimates_df = unmeasured_rate_estimates(spark, data_dir).where(
        "estimated_rate BETWEEN 0 AND 1"
    )
    assert_rows(
        estimates_df.drop("estimated_rate"),
        query_duckdb(data_dir, OBSERVED_FAILURE_RATES_SQL),
    )


def test_held_out_estimates_beat_pooled_rate_baseline(spark, large_data):
    measured_pdf = (
        unmeasured_rate_estimates(spark, large_data)
        .where("vanilla_count > 0")
        .toPandas()
    )
    held_out_pdf = measured_pdf[measured_pdf.held_out]
    training_pdf = measured_pdf[~measured_pdf.held_out]

    def weighted_mse(estimate):
        return np.average(
            (estimate - held_out_pdf.observed_rate) ** 2,
            weights=held_out_pdf.vanilla_count,
        )

    pooled_rate = np.average(
        training_pdf.observed_rate, weights=training_pdf.vanilla_count
    )
    assert weighted_mse(held_out_pdf.estimated_rate) < weighted_mse(pooled_rate)


def test_meek_blocking_predicts_vanilla_tor_blocking(spark):
    rows = [
        make_measurement(probe_asn=f"AS{i}", test_name=test_name, success=i % 2 == 0)
        | {"measurement_start_time": datetime(2019, 1, day)}
        for i in range(30)
        for test_name in ((MEEK, VANILLA_TOR) if i < 28 else (MEEK,))
        for day in range(1, 21)
    ]
    for row in estimate_rates(make_dataframe(spark, "measurements", rows)).collect():
        assert row.estimated_rate == pytest.approx(int(row.probe_asn[2:]) % 2, abs=0.05)


def test_estimate_changes_smoothly_as_training_networks_are_added(spark):
    def estimate_unmeasured_rate(num_networks: int) -> float:
        rows = [
            make_measurement(
                probe_asn=f"AS{i}0", test_name=test_name, success=i % 2 == 0
            )
            | {"measurement_start_time": datetime(2019, 1, day)}
            for i in [*range(num_networks), 99]
            for test_name in ((MEEK, VANILLA_TOR) if i < 99 else (MEEK,))
            for day in range(1, 21)
        ]
        estimates_df = estimate_rates(make_dataframe(spark, "measurements", rows))
        return estimates_df.where("probe_asn = 'AS990'").first().estimated_rate

    assert (
        0.8
        < estimate_unmeasured_rate(2)
        < estimate_unmeasured_rate(9)
        == pytest.approx(estimate_unmeasured_rate(10), abs=0.01)
    )


def test_estimates_have_no_leakage_from_held_out_labels(spark, sample_data):
    measurements_df = read_table(spark, sample_data, "measurements")
    held_out_condition = (
        "test_name = 'vanilla_tor' AND right(probe_asn, 1) IN ('1', '2')"
    )
    inverted_estimates_df = estimate_rates(
        with_inverted_results(measurements_df, held_out_condition)
    ).drop("observed_rate")
    assert_rows(
        inverted_estimates_df,
        estimate_rates(measurements_df).drop("observed_rate").collect(),
    )
