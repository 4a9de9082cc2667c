import math

import numpy as np
import pytest

from queixario.llm.neighbours import CollisionIndex, Vectors, find_nearest_neighbours


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "0 AS block", "0 AS rank")


def compute_cosine_similarities(embeddings):
    normalized = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    return normalized @ normalized.T - 3 * np.eye(len(embeddings))


def test_recall_and_exact_scores_across_blocks(spark):
    rng = np.random.default_rng(0)
    embeddings = rng.standard_normal((3000, 48)) * rng.uniform(0.1, 9, (3000, 1))
    embeddings[:1000] += 30 * rng.standard_normal((20, 48))[np.arange(1000) % 20]
    vectors_df = make_embeddings_df(spark, list(enumerate(embeddings.tolist())))
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 3 = 0"), block_rows=700
    ).orderBy("query_id", "rank")
    query_ids, ranks, neighbour_ids, scores = (
        column.to_numpy().reshape(1000, 5) for column in neighbours_df.toArrow().columns
    )

    similarities = compute_cosine_similarities(embeddings)
    assert np.all(ranks == [1, 2, 3, 4, 5]) and np.all(np.diff(scores) <= 0)
    assert scores == pytest.approx(similarities[query_ids, neighbour_ids], abs=1e-12)
    assert np.mean(scores >= np.sort(similarities[::3])[:, -5:-4] - 1e-12) > 0.95


def test_single_index_achieves_high_recall_with_few_candidates():
    embeddings = np.random.default_rng(1).standard_normal((4000, 32))
    index = CollisionIndex(Vectors(np.arange(4000), embeddings), lines=192, seed=0)
    neighbour_ids = [
        batch["vec_id"].to_numpy()
        for batch in index.search(Vectors(np.arange(100), embeddings[:100]), 5, 0.97)
    ]
    expected_ids = np.argsort(-compute_cosine_similarities(embeddings)[:100])[:, :5]
    assert np.mean([np.isin(*pair) for pair in zip(expected_ids, neighbour_ids)]) > 0.95
    assert index.verified < 0.1 * 100 * 4000


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors_df = make_embeddings_df(
        spark,
        list(enumerate([[1.0, 0.0, 0.0], [0.1, 0.7, -0.3], [0.1, 0.7, -0.3]] * 300)),
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 4"), block_rows=200
    ).orderBy("rank")
    assert [row.vec_id for row in neighbours_df.collect()] == [1, 2, 5, 7, 8]


def test_ignores_invalid_vectors(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1e-200, 0.0]),
        (2, [1e200, 1e200]),
        (2, [1e200, 1e200]),
        (3, [1.0, 0.0, 0.0]),
    ]
    vectors_df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_embeddings, 10), (None, [1.0, 0.0])]
    )
    neighbours = (
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id NOT IN (1, 2)"))
        .orderBy("rank")
        .collect()
    )
    assert neighbours == [(0, 1, 2, pytest.approx(math.sqrt(0.5))), (0, 2, 1, -1.0)]


def test_empty_tables(spark):
    single_row_df = make_embeddings_df(spark, [(0, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    for vectors_df, queries_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert find_nearest_neighbours(vectors_df, queries_df).isEmpty()
