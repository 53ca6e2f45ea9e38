"""Test top-k search against brute-force scoring of every row."""

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from probelake.llm.top_k import TopKSearch, nearest_embeddings, top_k
from probelake.statements import get_query_sql
from tests.compare import assert_rows
from tests.llm.texts import with_conflicting_columns


def vectors(spark, id_column, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"{id_column} long, vector array<long>")
    )


def assert_matches_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(get_query_sql(nearest_embeddings)).fetchall()
    actual_df = nearest_embeddings(spark, data_dir)
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert expected
    assert_rows(actual_df, expected)


@pytest.mark.parametrize("lists, largest", [(1, 2), (3, 2), (9, 50), (2, 7 * 10**8)])
def test_handles_ties_duplicates_and_large_scores_across_blocks(spark, lists, largest):
    rng = Random(lists)
    rows = [[rng.randint(-largest, largest) for _ in range(7)] for _ in range(90)]
    rows = list(enumerate([*rows, *[rows[0]] * 40, [0] * 7, [], [-1]]))
    queries, expected = rows[::10] + rows[-2:], []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        neighbors = enumerate(sorted(scored)[:4], 1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in neighbors
        ]
    search = TopKSearch(k=4, lists=lists, block_rows=30, block_queries=6)
    actual_df = top_k(
        vectors(spark, "query_id", queries), vectors(spark, "vec_id", rows), search
    )
    assert_rows(actual_df, expected)


def test_handles_fewer_than_k_rows_with_null_and_duplicate_ids(spark):
    vectors_df = vectors(
        spark, "vec_id", [(1, [-3]), (1, [-3]), (2, None), (None, [9]), (0, [5])]
    )
    assert_rows(
        top_k(vectors(spark, "query_id", [(0, [5])]), vectors_df), [(0, 1, 1, -15)]
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    for queries, rows in (([], [(1, [1])]), ([(1, [1])], [])):
        assert top_k(
            vectors(spark, "query_id", queries), vectors(spark, "vec_id", rows)
        ).isEmpty()


def test_excludes_invalid_embeddings(spark, tmp_path):
    rows = [
        [0.5, -0.0001],
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e30, 1.0],
    ]
    rows += [[-0.5, 0.25], [], [0.001]]
    table = {
        "vec_id": range(0, 900, 100),
        "embedding": pa.array(rows, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(table), tmp_path / "embeddings.parquet")
    assert_matches_sql(spark, str(tmp_path))


def test_matches_reference_sql_on_sample_data(spark, large_data):
    assert_matches_sql(spark, large_data)
