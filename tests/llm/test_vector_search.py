import math

import numpy as np
import pytest

from herdpool.llm import queries
from herdpool.llm.definitions import EXACT_NEIGHBOURS_SQL
from herdpool.llm.metric_tree import MTree, exact_top_k
from herdpool.llm.projected_search import (
    KdTree,
    approximate_neighbours,
    chi_square_quantile,
)
from herdpool.llm.vector_search import TopKSearch, SphereTransform
from tests.llm.corpus import run_corpus_sql, read_stored_rows, with_conflicting_columns
from tests.support import assert_same_table, make_df, collect_sorted

INVALID_VECTORS = [
    (20, None),
    (21, [1.0, None]),
    (22, [math.nan, 1.0]),
    (23, [math.inf, 1.0]),
    (None, [9.0, 9.0]),
]
VALID_VECTORS = [
    (1, [1.0, 0.0]),
    (2, [2.0, 1.0]),
    (2, [2.0, 1.0]),
    (3, [2.0, -1.0]),
    (4, [3.0]),
    (5, [-1.0, 0.0, 7.0]),
]


def make_embeddings_df(spark, values):
    return with_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<float>", values)
    )


def make_clustered_vectors(n: int, n_dims: int) -> np.ndarray:
    """Generate clustered vectors with varying norms, a third of which are duplicates of the first."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, n_dims))[rng.integers(12, size=n)] + rng.normal(
        0, 0.15, (n, n_dims)
    )
    vectors[::3] = vectors[0]
    return vectors.astype(np.float32).astype(np.float64)


def brute_force(vectors: np.ndarray, query_step: int, k: int) -> list[tuple]:
    neighbours = []
    for query_id in range(0, len(vectors), query_step):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return neighbours


def assert_good_recall(
    actual: list[tuple], vectors: np.ndarray, query_step: int, k: int
) -> None:
    expected = brute_force(vectors, query_step, k)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [score for *_, score in actual] == pytest.approx(
        [vectors[a] @ vectors[b] for a, _, b, _ in actual], rel=1e-12
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert len(
        {(a, b) for a, _, b, _ in actual} & {(a, b) for a, _, b, _ in expected}
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    "degrees, tabulated", [(1, 3.841), (6, 12.592), (16, 26.296), (100, 124.342)]
)
def test_chi_square_quantiles_match_reference_values(degrees, tabulated):
    assert chi_square_quantile(0.95, degrees) == pytest.approx(tabulated, abs=1e-3)


def test_kd_tree_yields_all_points_in_distance_order():
    points = make_clustered_vectors(1001, 5)
    query = np.ones(5)
    order, distances = map(
        np.concatenate, zip(*KdTree(points, leaf_points=16).nearest_first(query, 3))
    )
    assert sorted(order) == list(range(1001))
    assert distances == pytest.approx(np.square(points[order] - query).sum(axis=1))
    assert (np.diff(distances) >= -1e-9).all()


def test_m_tree_is_exact_and_prunes_most_vectors():
    class CountingSearch(TopKSearch):
        n_scored = 0

        def verify(self, ids, vectors):
            self.n_scored += len(ids)
            super().verify(ids, vectors)

    vectors = np.unique(make_clustered_vectors(6000, 4), axis=0)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    sphere = SphereTransform(1.0)
    ids = np.arange(len(vectors))
    search = CountingSearch(0, vectors[0], sphere.lift_queries(vectors)[0], sphere, k=5)
    MTree(ids, vectors, sphere.lift(vectors), leaf_entries=16).search(search)
    assert search.ids.tolist() == [
        row[2] for row in brute_force(vectors, len(vectors), 5)
    ]
    assert search.n_scored < len(vectors) / 20


def test_exact_search_over_many_shards_matches_brute_force(spark):
    vectors = make_clustered_vectors(900, 6)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = exact_top_k(
        embeddings_df,
        embeddings_df.filter("vec_id % 2 = 0"),
        k=5,
        scale=4,
        shard_values=600,
    )
    assert collect_sorted(result_df) == brute_force(
        np.floor(4 * vectors).astype(int), 2, 5
    )


def test_approximate_search_over_many_shards_has_good_recall(spark):
    vectors = make_clustered_vectors(1500, 24)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = approximate_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 5 = 0"),
        k=10,
        shard_values=24 * 200,
    )
    assert_good_recall(collect_sorted(result_df), vectors, 5, 10)


def test_approximate_search_handles_edge_case_rows(spark):
    embeddings_df = make_embeddings_df(
        spark, [*VALID_VECTORS, *INVALID_VECTORS, (6, [0.0, 0.0]), (7, [])]
    )
    result_df = approximate_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id IS NULL OR vec_id = 1 OR vec_id > 5"),
        k=9,
    )
    assert collect_sorted(result_df) == [
        (1, 1, 4, 3.0),
        (1, 2, 2, 2.0),
        (1, 3, 3, 2.0),
        (1, 4, 5, -1.0),
    ]


def test_exact_search_handles_edge_case_rows(spark):
    embeddings_df = make_embeddings_df(
        spark,
        [*VALID_VECTORS, *INVALID_VECTORS, (6, [0.0, 0.0]), (7, []), (8, [3e38, 1.0])],
    )
    actual = collect_sorted(
        exact_top_k(
            embeddings_df,
            embeddings_df.filter("vec_id IN (1, 6) OR vec_id > 7"),
            k=9,
            scale=2,
        )
    )
    assert [row[2:] for row in actual if row[0] == 1] == [
        (4, 12),
        (2, 8),
        (3, 8),
        (6, 0),
        (7, 0),
        (5, -4),
    ]
    assert [row[2:] for row in actual if row[0] != 1] == [
        (vec_id, 0) for vec_id in (1, 2, 3, 4, 5, 7)
    ]


@pytest.mark.parametrize("search", [approximate_neighbours, exact_top_k])
@pytest.mark.parametrize(
    "points, asked",
    [([], VALID_VECTORS), (VALID_VECTORS, []), (VALID_VECTORS[:1], VALID_VECTORS[:1])],
)
def test_returns_empty_result_without_queries_or_candidates(
    spark, search, points, asked
):
    result_df = search(
        make_embeddings_df(spark, points), make_embeddings_df(spark, asked), k=3
    )
    assert (result_df.columns, result_df.count()) == (
        ["query_id", "rank", "vec_id", "score"],
        0,
    )


def test_recall_on_stored_embeddings(spark, data_root):
    folder = str(data_root / "sf0.1")
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_stored_rows(folder, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert_good_recall(
        collect_sorted(queries.approximate_neighbours(spark, folder)), vectors, 20, 20
    )


def test_exact_neighbours_match_reference_sql(spark, data_dir):
    expected = run_corpus_sql(data_dir, "embeddings", EXACT_NEIGHBOURS_SQL)
    assert_same_table(queries.exact_neighbours(spark, data_dir).toArrow(), expected)
