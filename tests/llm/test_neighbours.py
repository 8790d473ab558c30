import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from meterline.llm.jobs import nearest_embeddings
from meterline.llm.neighbour_graph import NNDescentConfig, build_index
from meterline.llm.neighbour_search import search_index
from tests.llm.corpus import stored, table, with_conflicting_columns


def embeddings(spark, rows):
    vectors_df = table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    return with_conflicting_columns(vectors_df)


def recall(rows, vectors, query_ids):
    """Validate scores and ranking against brute-force cosine similarity, and return recall@5."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours_by_query, n_hits = defaultdict(list), 0
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append(row)
    assert sorted(neighbours_by_query) == list(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -math.inf
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert all(abs(row.score - cosines[row.vec_id]) < 1e-14 for row in neighbours)
        n_hits += len(
            {row.vec_id for row in neighbours} & set(np.argsort(-cosines)[:5].tolist())
        )
    return n_hits / (5 * len(neighbours_by_query))


def test_narrow_beam_search_needs_nn_descent_for_high_recall(spark):
    vectors = np.random.default_rng(11).normal(size=(6000, 10))
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    recalls = []
    for rounds in (0, 4):
        index = build_index(
            vectors_df, NNDescentConfig(10, rounds, shard_rows=3000, block_rows=1000)
        )
        result_df = search_index(
            index, vectors_df.where("vec_id % 20 = 0"), beam=16, batch_rows=200
        )
        recalls.append(recall(result_df.collect(), vectors, range(0, 6000, 20)))
    assert recalls[0] < 0.4 and recalls[1] >= 0.95


def test_handles_duplicates_ties_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, [3.0, 4.0]) for n in range(100, 400)] + list(
        enumerate(invalid_vectors, 20)
    )
    rows += [(1, [6.0, 8.0]), (2, [1e300, 0.0]), (2, [1e300, 0.0]), (2, [-1.0, 0.0])]
    rows += [
        (None, [1.0, 0.0]),
        (3, [1.0, 0.0, 0.0]),
        (4, [0.0, 1e-300, 0.0]),
        (5, [1.0]),
    ]
    vectors_df = embeddings(spark, rows)
    result_df = search_index(
        build_index(vectors_df), vectors_df.where("vec_id <= 100 or vec_id = 399"), k=2
    )
    one, cosine = pytest.approx(1), pytest.approx(0.6)
    assert sorted(result_df.collect()) == [
        *[(1, 1, 100, one), (1, 2, 101, one), (2, 1, 1, cosine), (2, 2, 100, cosine)],
        *[(3, 1, 4, 0), (4, 1, 3, 0)],
        *[(100, 1, 1, one), (100, 2, 101, one), (399, 1, 1, one), (399, 2, 100, one)],
    ]


def test_empty_index_returns_no_neighbours(spark):
    index = build_index(embeddings(spark, []))
    assert search_index(index, embeddings(spark, [(1, [1.0])])).collect() == []


def test_job_meets_recall_target(spark, large_dir):
    rows = sorted(stored(large_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    neighbours = nearest_embeddings(spark, large_dir).collect()
    assert recall(neighbours, vectors, range(0, len(rows), 50)) >= 0.95
