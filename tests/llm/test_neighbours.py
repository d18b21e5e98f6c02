"""Test the vector index against brute-force nearest neighbour search."""

import numpy as np
import pytest

from ampyard.llm.centroids import (
    CentroidGraph,
    assign,
    fit_balanced_centroids,
    pairwise_distances,
)
from ampyard.llm.neighbours import IndexSettings, build_index, search
from ampyard.session import create_single_partition_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_single_partition_df(spark, rows, "vec_id long, embedding array<double>")
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(count, spread=0.3):
    rng = np.random.default_rng(0)
    return rng.normal(size=(30, 16))[
        rng.integers(30, size=count)
    ] + spread * rng.normal(size=(count, 16))


def test_posting_lists_are_balanced_and_boundary_vectors_are_replicated():
    vectors = l2_normalize(
        np.vstack(
            [
                make_clustered_vectors(2000),
                1 + 0.05 * np.random.default_rng(1).normal(size=(1000, 16)),
            ]
        )
    )
    centroids = fit_balanced_centroids(vectors, 30)
    assert (
        np.bincount(pairwise_distances(vectors, centroids).argmin(axis=1)).max()
        < 3 * len(vectors) / 30
    )
    replica_counts = np.bincount(
        assign(vectors, centroids, 4, 1.5)[0], minlength=len(vectors)
    )
    assert replica_counts.min() == 1 and 1 < replica_counts.max() <= 4


def test_graph_search_finds_nearest_centroid_without_visiting_most_nodes():
    points = l2_normalize(np.random.default_rng(2).normal(size=(6050, 6)))
    graph = CentroidGraph.build(points[50:])
    for query in points[:50]:
        visited, _ = graph.search(query, 1.2)
        assert (
            visited[0] == pairwise_distances(query, graph.centroids).argmin()
            and len(visited) < 3000
        )


@pytest.mark.parametrize("spread", [0.3, 100.0])
def test_recall_against_brute_force_with_one_third_duplicates(spark_at_scale, spread):
    vectors = make_clustered_vectors(3000, spread)
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark_at_scale, enumerate(vectors.tolist()))
    index = build_index(
        embeddings_df, IndexSettings(list_size=40, tile_rows=32, sample_numbers=16_000)
    )
    result_pdf = (
        search(index, embeddings_df.where("vec_id % 50 = 0"))
        .toPandas()
        .sort_values(["query_id", "rank"])
    )
    assert list(result_pdf["rank"]) == [1, 2, 3, 4, 5] * 60
    hits = 0
    for query_id, neighbours_pdf in result_pdf.groupby("query_id"):
        scores = (l2_normalize(vectors) * l2_normalize(vectors)[query_id]).sum(axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:6]
            if vec_id != query_id
        ][:5]
        assert list(neighbours_pdf["score"]) == pytest.approx(
            sorted(scores[neighbours_pdf["vec_id"]], reverse=True), abs=1e-14
        )
        assert query_id % 3 or list(neighbours_pdf["vec_id"]) == expected_ids
        hits += len(set(expected_ids) & set(neighbours_pdf["vec_id"]))
    assert hits >= 0.9 * len(result_pdf)


def test_search_skips_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (2, [1e200, 1e200]),
        (1, [1e200, 1e200]),
        (1, [1e200, 1e200]),
        (3, [-2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings_df = embeddings(
        spark,
        [*valid_rows, (None, [1.0, 0.0]), *zip(range(50, 500, 50), invalid_vectors)],
    )
    result_df = search(
        build_index(embeddings_df), embeddings_df.where("vec_id % 50 = 0")
    )
    assert_rows_equal(
        result_df, [(0, 1, 1, 0.5**0.5), (0, 2, 2, 0.5**0.5), (0, 3, 3, -1.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    result_df = search(build_index(embeddings(spark, rows)), embeddings(spark, rows))
    assert result_df.isEmpty() and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
