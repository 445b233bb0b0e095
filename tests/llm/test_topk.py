import math
import random

from tests.llm.corpus import sample_rows
from tests.support import assert_same_rows, data_folder, collect_rows
from trendspark.llm.queries import nearest_embeddings
from trendspark.llm.topk import quantize, top_k

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_nearest_embeddings_match_brute_force(spark):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in xs])
        for vec_id, xs in sample_rows("embeddings", "vec_id", "embedding")
    ]
    result_df = nearest_embeddings(spark, data_folder("sf0.01"))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        result_df, brute_force([row for row in vectors if row[0] % 50 == 0], vectors, 5)
    )


def test_top_k_handles_ties_duplicates_and_ragged_vectors_across_blocks_and_passes(
    spark,
):
    rng = random.Random(1)
    vectors = [
        (n, [rng.randint(-3, 3) for _ in range(rng.randint(0, 4))]) for n in range(60)
    ]
    vectors += [(n, [3, 3, 3]) for n in range(100, 140)] + [
        (100, [3, 3, 3]),
        (7, [-1, 2, 0, 0, 9]),
    ]
    queries = [*vectors[::9], (100, [3, 3, 3]), (100, [3, 3, 3])]
    invalid_rows = [(None, [9, 9]), (200, None)]
    dfs = [
        spark.createDataFrame(rows + invalid_rows, VECTORS_SCHEMA).selectExpr(
            "*", "1 block"
        )
        for rows in (queries, vectors)
    ]
    assert_same_rows(
        top_k(*dfs, k=4, block_size=8, bins=6), brute_force(queries, vectors, 4)
    )


def test_top_k_handles_fewer_than_k_candidates_and_scores_exceeding_double_precision(
    spark,
):
    vectors = [(0, [2**30, 1]), (1, [2**30, 0]), (2, [2**30, 1]), (3, [-(2**30), 1])]
    df = spark.createDataFrame(vectors, VECTORS_SCHEMA).coalesce(1)
    assert_same_rows(top_k(df, df, k=5, bins=2**21), brute_force(vectors, vectors, 5))


def test_top_k_returns_no_rows_for_single_vector_or_empty_input(spark):
    df = spark.createDataFrame([(0, [1])], VECTORS_SCHEMA).coalesce(1)
    assert top_k(df, df).isEmpty() and top_k(df.limit(0), df.limit(0)).isEmpty()


def test_quantize_floors_values_and_drops_null_or_non_finite_embeddings(spark):
    embeddings = [
        (1, [0.5, -0.001]),
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan]),
        (5, [-math.inf]),
        (6, []),
    ]
    quantized_df = quantize(
        spark.createDataFrame(embeddings, "vec_id long, embedding array<float>")
    )
    assert sorted(collect_rows(quantized_df)) == [(1, [128, -1]), (6, [])]
