"""Find approximate nearest neighbours using greedy beam search over an NN-descent graph."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.frames import get_shuffle_partitions, store
from meterline.llm.neighbour_graph import (
    NeighbourIndex,
    normalize_vectors,
    unpack_column,
    select_valid_vectors,
)
from meterline.llm.words import is_run_start

# Expand this many frontier nodes at a time to keep the work vectorized in NumPy.
_EXPANSION_BATCH_SIZE = 32
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("node_id", pa.int64()), ("score", pa.float64())]
)


def search_index(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int = 5,
    beam: int = 384,
    batch_rows: int = 512,
) -> DataFrame:
    """Find the approximate top `k` indexed rows by cosine similarity to each query's `embedding`.

    Returns `query_id` (the query's `vec_id`), a 1-based `rank`, `vec_id` and `score`, the cosine
    similarity of the original vectors in double precision. Ties are broken by ascending id, and
    rows with the query's own id are excluded. Queries run against every shard in batches of about
    `batch_rows`. `beam` is the beam width; larger values improve recall but take longer.

    Queries are filtered and deduplicated by id as in `build_index`, and are compared only with
    vectors of the same dimension. A query with fewer than `k` candidates returns all of them, and
    a query with none returns no rows.
    """
    queries = store(select_valid_vectors(queries))
    num_batches = math.ceil(max(queries.count(), 1) / batch_rows)
    first_shard = F.size("vector").cast("bigint") * index.shards
    shard_queries = queries.withColumn(
        "batch", F.pmod(F.hash("vec_id"), F.lit(num_batches))
    ).withColumn(
        "shard", F.explode(F.sequence(first_shard, first_shard + index.shards - 1))
    )
    replicated_blocks = index.blocks.withColumn(
        "batch", F.explode(F.sequence(F.lit(0), F.lit(num_batches - 1)))
    )
    shard_queries, replicated_blocks = (
        df.repartition(get_shuffle_partitions(df), "shard", "batch").groupBy(
            "shard", "batch"
        )
        for df in (shard_queries, replicated_blocks)
    )

    def search_batch(query_batch: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_batch, shard, k + 1, max(beam, k + 1))

    def select_top_n(
        df: DataFrame, partition_key: str, order_by: list, n: int
    ) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(partition_key).orderBy(*order_by))
        return df.withColumn("rank", rank).where(F.col("rank") <= n)

    # Keep k + 1 rows until self-matches are removed. Spark also applies each limit before the
    # shuffle, so heavily duplicated vectors do not cause skew.
    schema = "query_id bigint, node_id bigint, score double"
    scored_nodes = shard_queries.cogroup(replicated_blocks).applyInArrow(
        search_batch, schema
    )
    scored_nodes = select_top_n(
        scored_nodes, "query_id", [F.desc("score"), "node_id"], k + 1
    ).drop("rank")
    members = select_top_n(index.members, "node_id", ["vec_id"], k + 1).drop("rank")
    matches = scored_nodes.join(store(members), "node_id").where(
        F.col("vec_id") != F.col("query_id")
    )
    ranked = select_top_n(matches, "query_id", [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_shard(
    query_batch: pa.Table, shard: pa.Table, k: int, beam: int
) -> pa.Table:
    if not len(query_batch) or not len(shard):
        return _RESULT_SCHEMA.empty_table()
    node_ids = unpack_column(shard, "ids", np.int64).ravel()
    vectors_f64 = normalize_vectors(unpack_column(shard, "vectors", np.float64))
    vectors_f32 = vectors_f64.astype(np.float32)
    neighbour_matrix = _build_neighbour_matrix(shard)
    queries = normalize_vectors(
        pc.list_flatten(query_batch["vector"]).to_numpy().reshape(len(query_batch), -1)
    )
    results = []
    for query_id, query in zip(query_batch["vec_id"].to_pylist(), queries):
        candidates = _beam_search(
            vectors_f32, neighbour_matrix, query.astype(np.float32), beam
        )
        scores = (vectors_f64[candidates] * query).sum(axis=1)
        top_indices = np.lexsort([node_ids[candidates], -scores])[:k]
        results.append(
            [
                np.full(len(top_indices), query_id),
                node_ids[candidates[top_indices]],
                scores[top_indices],
            ]
        )
    return pa.table([*map(np.concatenate, zip(*results))], schema=_RESULT_SCHEMA)


def _build_neighbour_matrix(shard: pa.Table) -> np.ndarray:
    """Build a matrix with one row of neighbour indices per node, padded with node 0."""
    adjacency_lists = pc.list_flatten(
        shard.select(["block", "edges"]).sort_by("block")["edges"]
    )
    degrees = pc.list_value_length(adjacency_lists).to_numpy()
    matrix = np.zeros((len(degrees), degrees.max()), np.int32)
    matrix[np.arange(degrees.max()) < degrees[:, None]] = pc.list_flatten(
        adjacency_lists
    ).to_numpy()
    return matrix


def _beam_search(
    unit_vectors: np.ndarray, neighbour_matrix: np.ndarray, query: np.ndarray, beam: int
) -> np.ndarray:
    """Expand the highest-scoring candidates until all of the top `beam` have been expanded.

    Nodes are in pseudo-random order, so the first ones serve as random entry points.
    """
    candidates = np.arange(min(beam, len(unit_vectors)))
    scores = unit_vectors[candidates] @ query
    visited, expanded = np.zeros((2, len(unit_vectors)), bool)
    visited[candidates] = True
    while True:
        top_indices = np.argsort(-scores)[:beam]
        candidates = candidates[top_indices]
        scores = scores[top_indices]
        frontier = candidates[~expanded[candidates]][:_EXPANSION_BATCH_SIZE]
        if not len(frontier):
            return candidates
        new_nodes = neighbour_matrix[frontier].ravel()
        new_nodes = np.sort(new_nodes[~visited[new_nodes]])
        new_nodes = new_nodes[is_run_start(new_nodes)]
        expanded[frontier], visited[new_nodes] = True, True
        candidates = np.concatenate([candidates, new_nodes])
        scores = np.concatenate([scores, unit_vectors.take(new_nodes, axis=0) @ query])
