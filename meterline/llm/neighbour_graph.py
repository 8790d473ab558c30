"""Build a k-nearest-neighbour graph with NN-descent, based on Dong, Charikar and Li, "Efficient
k-nearest neighbor graph construction for generic similarity measures" (2011).

Distinct vectors are hash-partitioned into shards of bounded size. Each shard has its own graph, so
recall does not depend on table size. Nodes are initialized with random neighbours. Each round
self-joins the graph to find two-hop candidates and keeps the nearest. The joins shuffle only node
indices; vectors are cogrouped with the candidates once per round, in packed blocks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.frames import get_shuffle_partitions, store
from meterline.llm.words import is_run_start
from meterline.sources.folders import release, scratch_scope

# When sizing shards, this many dimensions count as one row, with a minimum of one row per vector.
_ROW_COMPONENTS = 64
_BLOCKS_SCHEMA = (
    "shard bigint, block int, size int, ids binary, vectors binary, units binary"
)
_GRAPH_SCHEMA = "shard bigint, node int, neighbours array<int>, changed int"


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for NN-descent graph construction.

    Attributes:
        degree: Number of neighbours kept per node, and the limit on reverse neighbours followed.
        max_rounds: Maximum number of NN-descent rounds.
        settled_share: Convergence threshold. Stop early once a round changes at most this fraction
            of the edges.
        shard_rows: Target number of vectors per shard, for vectors of up to 64 dimensions.
        block_rows: Number of nodes whose candidates are scored in one batch.
    """

    degree: int = 20
    max_rounds: int = 5
    settled_share: float = 0.02
    shard_rows: int = 32_768
    block_rows: int = 2048


@dataclass(frozen=True)
class NeighbourIndex:
    """A sharded graph index for approximate nearest neighbour search.

    Attributes:
        blocks: Packed nodes and their `edges` for each `shard` and `block`. A shard id is the
            vector dimension times `shards`, plus a hash bucket in [0, `shards`).
        members: Mapping from each indexed `vec_id` to its `node_id`, the minimum id among rows
            with the same vector.
        shards: Number of shards for each distinct vector dimension.
    """

    blocks: DataFrame
    members: DataFrame
    shards: int


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one finite, non-zero `vector` per non-null `vec_id`, taking the maximum if several."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    grouped_by_id = df.where(is_valid).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    return grouped_by_id.agg(F.max(vector).alias("vector"))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow or underflow when squaring."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def unpack_column(blocks: pa.Table, column_name: str, dtype: type) -> np.ndarray:
    """Deserialize a binary column from all blocks of a shard into an array with one row per node."""
    buffers = (
        blocks.select(["block", column_name]).sort_by("block")[column_name].to_pylist()
    )
    return np.frombuffer(b"".join(buffers), dtype).reshape(
        blocks["size"][0].as_py(), -1
    )


def build_index(
    df: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> NeighbourIndex:
    """Build an index over the `embedding` of each `vec_id`. Other columns are ignored.

    Rows are skipped if their id is null, or if their vector is null, empty, all zeros or contains a
    null or non-finite value. If an id has several vectors, the maximum is used. Identical vectors
    are deduplicated into one node, so duplicates do not grow the graph. Empty input produces an
    empty index.
    """
    with scratch_scope() as scratch:
        vectors = store(select_valid_vectors(df))
        nodes = store(vectors.groupBy("vector").agg(F.min("vec_id").alias("node_id")))
        members = scratch.keep(
            store(vectors.join(nodes, "vector").select("node_id", "vec_id"))
        )
        weight = F.greatest(F.size("vector") / _ROW_COMPONENTS, F.lit(1))
        num_nodes, total_weight = nodes.agg(F.count("*"), F.sum(weight)).first()
        num_shards = math.ceil((total_weight or 1) / config.shard_rows)
        blocks = store(_pack_blocks(nodes, num_shards, config.block_rows))
        graph = store(_init_random_graph(blocks, config))
        for _ in range(config.max_rounds):
            graph, previous_graph = (
                store(_run_descent_round(graph, blocks, config)),
                graph,
            )
            release(previous_graph)
            num_changed = graph.agg(F.sum("changed")).first()[0] or 0
            if num_changed <= config.settled_share * config.degree * num_nodes:
                break
        edges = (
            _with_reverse_neighbours(graph, config.degree)
            .groupBy("shard", F.floor(F.col("node") / config.block_rows).alias("block"))
            .agg(
                F.sort_array(F.collect_list(F.struct("node", "around")))[
                    "around"
                ].alias("edges")
            )
        )
        blocks = scratch.keep(
            store(blocks.join(edges, ["shard", "block"]).drop("units"))
        )
        return NeighbourIndex(blocks, members, num_shards)


def _pack_blocks(nodes: DataFrame, num_shards: int, block_rows: int) -> DataFrame:
    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("lot", "ascending"), ("node_id", "ascending")])
        vectors = pc.list_flatten(shard["vector"]).to_numpy().reshape(len(shard), -1)
        unit_vectors = normalize_vectors(vectors).astype(np.float32)
        block_starts = range(0, len(shard), block_rows)
        arrays = {
            "ids": shard["node_id"].to_numpy(),
            "vectors": vectors,
            "units": unit_vectors,
        }
        packed_columns = {
            name: [
                values[start : start + block_rows].tobytes() for start in block_starts
            ]
            for name, values in arrays.items()
        }
        block_ids = np.arange(len(block_starts), dtype=np.int32)
        key_columns = {"shard": shard["shard"][: len(block_starts)], "block": block_ids}
        return pa.table(
            {
                **key_columns,
                "size": np.full_like(block_ids, len(shard)),
                **packed_columns,
            }
        )

    node_hash = F.xxhash64("node_id")
    shard_id = F.size("vector").cast("bigint") * num_shards + F.pmod(
        node_hash, F.lit(num_shards)
    )
    sharded_nodes = nodes.withColumns({"lot": node_hash, "shard": shard_id})
    return sharded_nodes.groupBy("shard").applyInArrow(pack_shard, _BLOCKS_SCHEMA)


def _init_random_graph(blocks: DataFrame, config: NNDescentConfig) -> DataFrame:
    block_start = F.col("block") * config.block_rows
    node_indices = F.sequence(
        block_start, F.least(block_start + config.block_rows, "size") - 1
    )
    random_neighbours = F.transform(
        F.sequence(F.lit(1), F.lit(config.degree)),
        lambda salt: F.pmod(F.xxhash64("node", salt), "size").cast("int"),
    )
    nodes = blocks.select("shard", "size", F.explode(node_indices).alias("node"))
    return nodes.select(
        "shard", "node", F.array_distinct(random_neighbours).alias("neighbours")
    )


def _with_reverse_neighbours(graph: DataFrame, degree: int) -> DataFrame:
    """Add `around`: a node's neighbours plus the `degree` reverse neighbours that rank it highest."""
    edges = graph.select(
        "shard", "node", F.posexplode("neighbours").alias("rank", "other")
    )
    top_reverse = F.slice(
        F.sort_array(F.collect_list(F.struct("rank", "node")))["node"], 1, degree
    )
    reverse_graph = edges.groupBy("shard", "other").agg(top_reverse.alias("reverse"))
    joined = graph.join(
        reverse_graph.withColumnRenamed("other", "node"), ["shard", "node"], "left"
    )
    return joined.withColumn(
        "around", F.array_union("neighbours", F.coalesce("reverse", F.array()))
    )


def _run_descent_round(
    graph: DataFrame, blocks: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Run one NN-descent round, keeping the nearest one-hop and two-hop neighbours of each node."""
    graph = _with_reverse_neighbours(graph, config.degree)
    first_hops = graph.select(
        "shard", "node", "neighbours", F.explode("around").alias("via")
    )
    candidates = (
        first_hops.withColumn("known", F.array_contains("neighbours", F.col("via")))
        .join(
            graph.select("shard", F.col("node").alias("via"), "around"),
            ["shard", "via"],
        )
        .withColumn("target", F.floor(F.col("node") / config.block_rows))
        .select("shard", "target", "node", "via", "known", "around")
    )
    target_blocks = F.sequence(
        F.lit(0), F.floor((F.col("size") - 1) / config.block_rows)
    )
    replicated_vectors = blocks.select(
        "shard", F.explode(target_blocks).alias("target"), "block", "size", "units"
    )
    grouped_inputs = (
        df.repartition(get_shuffle_partitions(df), "shard", "target").groupBy(
            "shard", "target"
        )
        for df in (candidates, replicated_vectors)
    )

    def update_neighbours(block_candidates: pa.Table, shard: pa.Table) -> pa.Table:
        return _select_nearest_candidates(
            block_candidates, unpack_column(shard, "units", np.float32), config.degree
        )

    return (
        next(grouped_inputs)
        .cogroup(next(grouped_inputs))
        .applyInArrow(update_neighbours, _GRAPH_SCHEMA)
    )


def _select_nearest_candidates(
    candidates: pa.Table, unit_vectors: np.ndarray, degree: int
) -> pa.Table:
    nodes, first_hops = (
        candidates[name].to_numpy().astype(np.int64) for name in ("node", "via")
    )
    two_hop_pairs = np.repeat(
        nodes << 32, pc.list_value_length(candidates["around"]).to_numpy()
    )
    two_hop_pairs |= pc.list_flatten(candidates["around"]).to_numpy()
    pairs = np.concatenate([nodes << 32 | first_hops, two_hop_pairs])
    pairs.sort()
    pairs = pairs[is_run_start(pairs)]
    is_new = np.ones(len(pairs), bool)
    is_new[
        np.searchsorted(
            pairs, (nodes << 32 | first_hops)[candidates["known"].to_numpy()]
        )
    ] = False
    nodes = np.unique(nodes)
    neighbours = []
    change_counts = []
    offsets = [*np.searchsorted(pairs, nodes << 32).tolist(), len(pairs)]
    for node, start, end in zip(nodes.tolist(), offsets, offsets[1:]):
        candidate_nodes = pairs[start:end].astype(np.int32)
        # Rank self-loops last rather than dropping them, so isolated nodes stay in the joins.
        distances = np.where(
            candidate_nodes == node,
            np.inf,
            -(unit_vectors.take(candidate_nodes, axis=0) @ unit_vectors[node]),
        )
        top_indices = np.argsort(distances)[:degree]
        neighbours.append(candidate_nodes[top_indices])
        change_counts.append(np.count_nonzero(is_new[start + top_indices]))
    return pa.table(
        {
            "shard": candidates["shard"][: len(nodes)],
            "node": nodes.astype(np.int32),
            "neighbours": pa.array(neighbours, pa.list_(pa.int32())),
            "changed": pa.array(change_counts, pa.int32()),
        }
    )
