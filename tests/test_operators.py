"""Tests comparing the shared operators with brute-force results on synthetic, skewed data."""

import math
from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from probelake.operators import components, skew
from probelake.operators.components import connected_components
from probelake.operators.percentiles import exact_percentiles
from probelake.operators.runs import sessionize
from probelake.operators.skew import find_hot_keys, salted_join
from probelake.operators.time_joins import as_of_join, range_semi_join
from probelake.parallel import run_concurrently
from probelake.schemas import DOUBLE, INT, STRING, TIME
from probelake.sources.literals import literal_frame
from tests.compare import assert_rows

TIMESTAMPED_FIELDS = {"key": STRING, "at": TIME}


@pytest.fixture
def unaided(spark, monkeypatch):
    """Return a session that uses shuffle joins and salts hot keys, as it would at scale."""
    monkeypatch.setattr(skew, "SMALL_KEY_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def generate_timestamped_rows(seed: int, num_rows: int, stuck: int = 0) -> list[tuple]:
    """Generate (key, timestamp, value) rows around the Unix epoch, plus ``stuck`` rows exactly at it."""
    rng, rows = Random(seed), []
    for _ in range(num_rows):
        minutes = 15 * rng.randint(-150, 150)
        microseconds = rng.randint(-1, 1)
        timestamp = datetime(1970, 1, 1) + timedelta(
            minutes=minutes, microseconds=microseconds
        )
        rows.append((rng.choice("aaabc"), timestamp, rng.randrange(3)))
    return rows + [("a", datetime(1970, 1, 1), value) for value in range(stuck)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_balances_partitions(unaided, how):
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 5 != 0 THEN id % 500 END AS key"
    skewed_df = unaided.range(6000).selectExpr("id", key_expr)
    lookup_df = unaided.range(600).selectExpr("id div 2 AS key", "id AS found")
    (hot_keys,) = find_hot_keys(skewed_df, ["key"])
    joined_df = salted_join(skewed_df, lookup_df, ["key"], hot_keys, how)
    assert_rows(joined_df, skewed_df.join(lookup_df, "key", how).collect())
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(hot_keys.hashes) == 2 and max(partition_sizes) < sum(partition_sizes) / 3


def test_uniformly_distributed_keys_are_not_salted(unaided):
    assert find_hot_keys(unaided.range(5000), ["id"]) == [skew.HotKeys()]


def test_as_of_join(unaided):
    events = generate_timestamped_rows(1, 300, stuck=150)
    readings = generate_timestamped_rows(2, 150, stuck=2)
    tolerance, expected = timedelta(hours=2), []
    for key, timestamp, value in set(events):
        candidates = [
            row[1:]
            for row in readings
            if row[0] == key and timestamp - tolerance <= row[1] <= timestamp
        ]
        expected.append((key, timestamp, value, *max(candidates, default=(None, None))))
    left_df = literal_frame(unaided, events, {**TIMESTAMPED_FIELDS, "number": INT})
    right_df = literal_frame(unaided, readings, {**TIMESTAMPED_FIELDS, "level": INT})
    joined_df = as_of_join(left_df, right_df, ["key"], "at", "level", tolerance)
    assert_rows(joined_df.select(*left_df.columns, "latest.*"), expected)


def test_range_semi_join(unaided):
    events = generate_timestamped_rows(3, 400, stuck=200)
    reference_events = generate_timestamped_rows(4, 100, stuck=1)
    expected = {
        event
        for event in events
        for key, timestamp, _ in reference_events
        if key == event[0] and abs(timestamp - event[1]) <= timedelta(minutes=30)
    }
    input_dfs = [
        literal_frame(unaided, rows, {**TIMESTAMPED_FIELDS, "number": INT})
        for rows in (events, reference_events)
    ]
    assert_rows(range_semi_join(*input_dfs, ["key"], "at", 30), expected)


def test_sessionize(unaided):
    events = sorted(generate_timestamped_rows(5, 600, stuck=3))
    sessions = []
    for previous, event in pairwise([(None, None), *events]):
        if event[0] != previous[0] or event[1] - previous[1] > timedelta(minutes=30):
            sessions.append([])
        sessions[-1].append(event)
    expected = [
        (*rows[0][:2], rows[-1][1], len(rows), len({row[2] for row in rows}))
        for rows in sessions
    ]
    events_df = literal_frame(unaided, events, {**TIMESTAMPED_FIELDS, "kind": INT})
    assert_rows(sessionize(events_df, ["key"], "at", "kind", 30), expected)


def test_exact_percentiles(unaided):
    rng, percentiles = Random(6), (1, 50, 90, 99, 100)
    values_by_key = {
        "hot": [rng.choice([2.5, rng.uniform(-9, 9)]) for _ in range(3000)],
        "hundred": [float(i) for i in range(100)],
        "dense": [1 + i / 1e9 for i in range(2000)],
        "extreme": [-1e308, 5e-324, 1e308],
        "single": [4.0],
        None: [1.0, 1.0, 7.0],
    }
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles
            ),
        )
        for key, values in values_by_key.items()
    ]
    rows = [
        (key, value)
        for key, values in values_by_key.items()
        for value in [*values, None]
    ]
    values_df = literal_frame(unaided, rows, {"key": STRING, "value": DOUBLE})
    assert_rows(exact_percentiles(values_df, ["key"], "value", percentiles), expected)


def test_connected_components_of_long_chain_star_and_ring(unaided, monkeypatch):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 5)
    unaided.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    nodes = Random(7).sample(
        [f"{letter}{n}" for letter in "aZé\U00010400" for n in range(99)], 390
    )
    chain = nodes[:200]
    star = nodes[200:380]
    ring = ["", *nodes[380:]]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(ring + ring),
    ]
    edges_df = literal_frame(
        unaided, [*edges, ("alone", "alone")], {"a": STRING, "b": STRING}
    )
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    ]
    assert_rows(connected_components(edges_df.repartition(8)), expected)


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(9).count())]
        )
    assert results == [9]
