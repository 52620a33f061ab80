"""Tests that threshold-based top-k search matches brute-force scoring of all pairs."""

import math
from random import Random

import pytest

from firstrung.llm.queries import nearest_vectors
from firstrung.llm.top_k import top_k
from tests.llm.corpus import read_stored_rows, table
from tests.results import assert_same_result, run_reference_sql, collect_sorted_rows

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def test_sample_with_invalid_vectors_matches_reference_sql(spark, sample_dir, corpus):
    invalid_vectors = [None, [0.5, None], [math.nan, 0.5], [-math.inf, 0.5]]
    embeddings = read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding")
    embeddings += [
        (-20 * n, vector) for n, vector in enumerate([*invalid_vectors, [0.0] * 64], 1)
    ]
    source_dir = corpus(embeddings=embeddings)
    expected = run_reference_sql("nearest_vectors", source_dir)
    assert_same_result(nearest_vectors(spark, source_dir), expected)


@pytest.mark.parametrize("lists", [1, 2, 5])
def test_handles_ties_negative_scores_and_duplicate_vectors_across_tiles(spark, lists):
    rng = Random(lists)
    vectors = [
        [rng.randint(-1, 3) for _ in range(7)] if n % 3 else [2] * 7 for n in range(300)
    ]
    vectors += [[0] * 7, [-3] * 7, [5, -5], []]
    candidates = list(zip(rng.sample(range(-500, 500), len(vectors)), vectors))
    queries = candidates[-40:]
    input_dfs = (table(spark, SCHEMA, rows) for rows in (queries, candidates))
    result_df = top_k(*input_dfs, k=5, lists=lists, shard_vectors=20)
    assert collect_sorted_rows(result_df) == brute_force_top_k(queries, candidates, 5)


def test_handles_fewer_than_k_candidates_large_values_and_edge_case_rows(spark):
    valid_rows = [
        (1, [2**30 + 1, 3]),
        (2, [2**30 + 1, 1]),
        (3, [-(2**30), 0]),
        (4, [1, 1]),
    ]
    edge_case_rows = [
        (4, [1, 1]),
        (4, [1, 2]),
        (None, [1, 1]),
        (5, None),
        (6, [None, 1]),
        (7, [2**62, 0]),
    ]
    vectors_df = table(
        spark,
        f"{SCHEMA}, score int, shard int, query_id int",
        valid_rows + edge_case_rows,
    )
    assert collect_sorted_rows(
        top_k(vectors_df, vectors_df, k=20)
    ) == brute_force_top_k(valid_rows, valid_rows, 20)


def test_empty_input_returns_no_rows(spark, corpus):
    assert collect_sorted_rows(nearest_vectors(spark, corpus())) == []
