import numpy as np
from pyspark.sql import functions as F

from meterlab.llm.knn_join import quantize, replicate_to_tiles, top_k_inner_products
from meterlab.llm.queries import nearest_embeddings
from meterlab.llm.workspace import Workspace
from tests.helpers import NAN, assert_same_rows, collect_tuples
from tests.llm.corpus import run_sql_specification

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(queries: list[tuple], data: list[tuple], k: int) -> list[tuple]:
    result = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(result)


def make_clustered_vectors(count: int) -> list[tuple]:
    rng = np.random.default_rng(9)
    return list(
        enumerate(
            (
                1_000 * np.eye(8, dtype=int)[np.arange(count) % 8]
                + rng.integers(-9, 9, (count, 8))
            ).tolist()
        )
    )


def test_knn_is_exact_on_clustered_data_with_minimal_replication(spark, table):
    rows = make_clustered_vectors(1_600)
    queries = table(VECTOR_SCHEMA, rows[:80])
    data = table(VECTOR_SCHEMA, rows)
    result = top_k_inner_products(queries, data, 5, tile_queries=10, tile_rows=90)
    assert collect_tuples(result) == brute_force_knn(rows[:80], rows, 5)
    with Workspace(spark) as workspace:
        tiles, _ = replicate_to_tiles(workspace, queries, data, 6, 10, 90)
        assert tiles.select("group").distinct().count() == 8
        assert tiles.filter("NOT is_query").count() <= len(rows)


def test_handles_ties_duplicate_vectors_and_varying_norms(table):
    rng = np.random.default_rng(10)
    vectors = (rng.integers(-3, 4, (400, 3)) * rng.integers(1, 30, (400, 1))).tolist()
    rows = list(enumerate([*vectors, *[[90, 90, 90]] * 200, [0, 0, 0]]))
    result = top_k_inner_products(
        table(VECTOR_SCHEMA, rows[::6]),
        table(VECTOR_SCHEMA, rows),
        4,
        tile_queries=16,
        tile_rows=100,
    )
    assert collect_tuples(result) == brute_force_knn(rows[::6], rows, 4)


def test_handles_edge_case_rows_and_scores_beyond_double_precision(table):
    valid_rows = [(1, [2**30 + 1, 3]), (2, [2**30 + 1, 4]), (3, [2**30 + 1]), (4, [])]
    edge_case_rows = [
        (5, None),
        (6, [1, None]),
        (None, [1, 1]),
        (7, [2**31, 0]),
        valid_rows[0],
        (2, [2**30 + 2, 0]),
    ]
    vectors = table(VECTOR_SCHEMA, valid_rows + edge_case_rows).withColumns(
        {"cell": F.lit("x"), "group": F.lit("y")}
    )
    assert collect_tuples(top_k_inner_products(vectors, vectors)) == brute_force_knn(
        valid_rows, valid_rows, 5
    )


def test_quantize_floors_values_and_nulls_invalid_components(table):
    df = table("x array<float>", [([0.5, -0.001, None, NAN, float("inf"), 1e30],)])
    assert df.select(quantize(F.col("x"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_handles_empty_input(table):
    non_empty_df = table(VECTOR_SCHEMA, [(1, [1, 2])])
    empty_df = table(VECTOR_SCHEMA, [])
    assert (
        top_k_inner_products(non_empty_df, empty_df).count()
        == top_k_inner_products(empty_df, non_empty_df).count()
        == 0
    )


def test_nearest_embeddings_matches_sql_specification(spark, sample_data):
    assert_same_rows(
        nearest_embeddings(spark, sample_data).toArrow(),
        run_sql_specification(sample_data, "nearest_embeddings"),
    )
