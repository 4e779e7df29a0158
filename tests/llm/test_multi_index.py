from collections import defaultdict

import numpy as np
import pytest

from tests.support import read_rows
from tillstream.llm import jobs, multi_index

SCHEMA = "vec_id long, embedding array<double>, cell string, score string, lane string"


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "cell", "score", "lane") for row in rows], SCHEMA
    )


def recall(neighbours: list, matrix: np.ndarray, query_ids: range, k: int) -> float:
    """Validate the order and scores of all results, then return recall@k."""
    results_by_query, hits = defaultdict(list), 0
    for query_id, *result in sorted(neighbours):
        results_by_query[query_id].append(result)
    assert list(results_by_query) == list(query_ids)
    for query_id, rows in results_by_query.items():
        ranks, ids, scores = zip(*rows)
        exact_scores = (matrix * matrix[query_id]).sum(axis=1)
        exact_scores[query_id] = -np.inf
        assert ranks == tuple(range(1, k + 1))
        assert scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        assert rows == sorted(rows, key=lambda row: (-row[2], row[1]))
        hits += len(set(ids) & set(np.argsort(-exact_scores, kind="stable")[:k]))
    return hits / (k * len(query_ids))


def test_traverses_cells_by_ascending_total_distance():
    rng = np.random.default_rng(2)
    codebooks = multi_index.Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 3)))
    query = rng.normal(size=6)
    distances = -np.add.outer(codebooks.first @ query[:3], codebooks.second @ query[3:])
    assert list(codebooks.traverse(query)) == np.argsort(distances.ravel()).tolist()


def test_job_meets_recall_target(spark, corpus):
    rows = sorted(read_rows(corpus, "embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    neighbours = jobs.nearest_neighbours(spark, corpus).collect()
    assert recall(neighbours, matrix, range(0, len(rows), 20), 20) >= 0.95


def test_probes_few_cells_for_clusters_with_unequal_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(40, 15))[rng.integers(40, size=3000)]
    matrix = (matrix + rng.normal(0, 0.2, matrix.shape)) * rng.uniform(
        0.5, 2, (3000, 1)
    )
    matrix[1::3] = matrix[1]
    input_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = multi_index.build_index(input_df, training_vectors=1000)
    queries_df = input_df.filter("vec_id % 10 = 0")
    neighbours = multi_index.search(
        index, queries_df, 10, tuning_queries=100, block_rows=128
    ).collect()
    assert recall(neighbours, matrix, range(0, 3000, 10), 10) >= 0.9
    assert index.cell_sizes.sum() == 3000
    probe_depth = multi_index.tune_probe_depth(index, queries_df.toArrow(), 10)
    assert probe_depth < np.count_nonzero(index.cell_sizes) / 3


def test_search_prunes_excess_duplicate_vectors(spark):
    input_df = make_vectors_df(
        spark, [*((n, [1.0, 1.0]) for n in range(500)), (500, [2.0, 2.0])]
    )
    index = multi_index.build_index(input_df)
    assert multi_index.prune_duplicate_vectors(index, 3).cell_sizes.sum() == 4 + 1
    neighbours = multi_index.search(
        index, input_df.filter("vec_id IN (1, 400, 500)"), 3
    ).collect()
    assert [row.vec_id for row in sorted(neighbours)] == [500, 0, 2, 500, 0, 1, 0, 1, 2]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (2, [2.0]),
        (3, [-1.0, 0.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    input_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9.0, 9.0])]
    )
    queries_df = input_df.filter("vec_id = 0 OR vec_id >= 10")
    neighbours = multi_index.search(
        multi_index.build_index(input_df), queries_df, 20
    ).collect()
    assert sorted(neighbours) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_is_empty(spark, rows):
    input_df = make_vectors_df(spark, rows)
    assert multi_index.search(multi_index.build_index(input_df), input_df, 20).isEmpty()
