"""Tests for sharded graph index recall against brute-force nearest-neighbour search."""

import numpy as np
import pytest

from ledgermill.llm.neighbours import build_index, search_index
from ledgermill.llm.queries import nearest_embeddings
from tests.llm.corpus import read_generated_rows, with_conflicting_columns
from tests.support import create_df, to_sorted_tuples

VECTORS = "vec_id bigint, embedding array<float>"


def compute_recall(
    results: list[tuple], vectors: np.ndarray, query_step: int, k: int
) -> float:
    """Return recall@k, asserting that the reported scores are exact and in descending order."""
    vectors, hits = vectors.astype(float), 0
    for query_id in range(0, len(vectors), query_step):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        _, ranks, ids, reported_scores = zip(
            *(row for row in results if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, k + 1)) and list(reported_scores) == sorted(
            reported_scores, reverse=True
        )
        assert reported_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        hits += len(
            set(ids).intersection(np.argsort(-scores.round(12), kind="stable")[:k])
        )
    return hits / len(results)


def test_recall_with_clusters_unequal_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 24))[rng.integers(30, size=4000)] + rng.normal(
        0, 0.3, (4000, 24)
    )
    vectors = (vectors * rng.lognormal(0, 0.4, (4000, 1))).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = create_df(spark, VECTORS, enumerate(vectors.tolist()))
    index_df = build_index(vectors_df, shard_size=2500)
    results = to_sorted_tuples(
        search_index(index_df, vectors_df.filter("vec_id % 40 = 0"), 10, block_size=60)
    )
    assert index_df.count() == 2 and compute_recall(results, vectors, 40, 10) >= 0.95


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (4, [-3e38, 0.0]),
        (3, [2.0, 5.0]),
    ]
    rows += [(None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_conflicting_columns(
        create_df(spark, VECTORS, rows), "part", "shard", "score"
    )
    results_df = search_index(
        build_index(vectors_df), vectors_df.filter("vec_id = 1 or vec_id >= 10"), 20
    )
    assert to_sorted_tuples(results_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, float(np.float32(-3e38))),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_results_without_candidates(spark, rows):
    vectors_df = create_df(spark, VECTORS, rows)
    assert search_index(build_index(vectors_df), vectors_df, 5).collect() == []


def test_recall_on_generated_embeddings(spark, data_dir):
    vectors = np.array(
        [
            row["embedding"]
            for row in read_generated_rows(data_dir, "embeddings", "sf0.1")
        ]
    )
    assert (
        compute_recall(
            to_sorted_tuples(nearest_embeddings(spark, str(data_dir / "sf0.1"))),
            vectors,
            20,
            20,
        )
        >= 0.95
    )
