"""Approximate nearest neighbours of every vector in a table, without comparing all pairs.

Each iteration sorts the vectors by a random-hyperplane LSH signature, which puts similar ones
close together (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002),
and then searches blocks of consecutive rows. Blocks are split by row count, so duplicate vectors
cannot skew them. The iteration ends by checking each vector's two-hop neighbours, which finds
matches in other blocks. Iterations repeat with new hyperplanes until an exact search on a sample
shows that the target recall has been reached. The same algorithm is used for all table sizes.

Block size grows with the table, up to a limit. Larger blocks only cost computation within a task,
whereas smaller ones need more iterations, each of which shuffles the whole table many times.

The functions that run in tasks are nested, so executors don't need this package installed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.busy_keys import BusyKeys
from meterline.sources.folders import materialize, supersede

# Target number of blocks per table, subject to the minimum and maximum block sizes.
NUM_BLOCKS = 16
MIN_BLOCK_ROWS = 128
MAX_BLOCK_ROWS = 16_384
# Number of rows compared against their block at a time.
STRIP_ROWS = 128
ROWS_PER_TASK = 2**19
# Oversampling factor: LEADS * k candidates are kept between iterations to help find closer ones.
LEADS = 3
NUM_HYPERPLANES = 256
SAMPLE_ROWS = 1000
# Candidates are picked by dot products, which can't order distances that differ by less than this.
RESOLUTION = 1e-7


def find_nearest_neighbours(
    vectors: DataFrame, k: int, recall: float = 0.95, block_rows: int | None = None
) -> DataFrame:
    """Return `k` neighbours per `id` and `vector`, as `neighbour_id`, `rank` and exact `distance`.

    `recall` is the approximate fraction of results no farther away than the true k-th neighbour.
    `block_rows` defaults to a value derived from the table size.
    """
    if not (
        0 < recall < 1
        and 0 < k < (MIN_BLOCK_ROWS if block_rows is None else block_rows)
    ):
        raise ValueError(
            "recall must lie between 0 and 1, and k between 0 and block_rows"
        )
    vectors = materialize(vectors.select("id", "vector"))
    top_k = _search_until_recall(recall, vectors, k, block_rows)
    ranked = top_k.select(
        "id", F.posexplode(F.slice("found", 1, k)).alias("index", "neighbour")
    )
    return ranked.select(
        "id",
        "neighbour.neighbour_id",
        (F.col("index") + 1).alias("rank"),
        "neighbour.distance",
    )


def _search_until_recall(
    recall: float, vectors: DataFrame, k: int, block_rows: int | None
) -> DataFrame:
    count = vectors.count()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    block_rows = block_rows or min(
        max(math.ceil(count / NUM_BLOCKS), MIN_BLOCK_ROWS), MAX_BLOCK_ROWS
    )
    if count < 2:
        return _search_blocks(vectors, k, block_rows)
    k = min(k, count - 1)
    num_blocks = math.ceil(count / block_rows)
    num_partitions = max(min(parallelism, num_blocks), math.ceil(count / ROWS_PER_TASK))
    sample = vectors.orderBy(F.xxhash64("id")).take(SAMPLE_ROWS)
    sample_vectors = np.array([row.vector for row in sample])
    radii = materialize(
        _compute_exact_kth_distances(
            vectors, [row.id for row in sample], sample_vectors, k
        )
    )
    max_distance = F.col("radius") + RESOLUTION
    hits = F.sum(
        F.size(
            F.filter(F.slice("found", 1, k), lambda x: x["distance"] <= max_distance)
        )
    )
    rng, top_k = np.random.default_rng(0), None
    while True:
        hashed = _with_lsh_signature(vectors, sample_vectors, rng)
        partitioned = hashed.repartitionByRange(num_partitions, "sides", "id")
        sorted_vectors = partitioned.sortWithinPartitions("sides", "id")
        block_candidates = _search_blocks(
            sorted_vectors.drop("sides"), LEADS * k, block_rows
        )
        if top_k is None:
            top_k = materialize(block_candidates)
        else:
            top_k = supersede(
                top_k, _merge_top_k(top_k.union(block_candidates), LEADS * k)
            )
        two_hop_candidates = _find_two_hop_candidates(top_k, vectors, count, LEADS * k)
        top_k = supersede(
            top_k, _merge_top_k(top_k.union(two_hop_candidates), LEADS * k)
        )
        is_complete = top_k.where(F.size("found") >= k).count() == count
        if is_complete and top_k.join(radii, "id").agg(hits).first()[
            0
        ] >= recall * k * len(sample):
            return top_k


def _find_two_hop_candidates(
    top_k: DataFrame, vectors: DataFrame, count: int, k: int
) -> DataFrame:
    """Return, per ID and neighbour, the two-hop neighbours that may be among the ID's `k` nearest.

    Joining on the intermediate neighbour shuffles only 2k vectors for k * k candidate pairs.
    Ties are broken by lowest ID, so duplicate vectors end up pointing to the same few hot keys.
    """
    via = F.explode("found.neighbour_id").alias("via")
    edges = top_k.select("id", via)
    hot_keys = BusyKeys.among(edges, "via", count * k)
    second_hops = (
        hot_keys.join(edges, vectors.toDF("via", "vector"), ["via"], F.col("id"))
        .groupBy("id")
        .agg(F.collect_list(F.struct(F.col("via").alias("id"), "vector")))
        .toDF("via", "beyond")
    )
    radius = F.when(F.size("found") >= k, F.array_max("found.distance")).otherwise(
        math.inf
    )
    first_hops = top_k.join(vectors, "id").select(
        "id", "vector", radius.alias("reach"), via
    )
    return _filter_within_radius(
        hot_keys.join(first_hops, second_hops, ["via"], F.col("id")).drop("via")
    )


def _filter_within_radius(candidates: DataFrame) -> DataFrame:
    """Keep the candidates in `beyond` within `reach` of each row's `vector`, excluding itself."""

    def to_matrix(vectors: pa.Array) -> np.ndarray:
        return np.asarray(vectors.flatten(), dtype=float).reshape(len(vectors), -1)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            neighbours = batch["beyond"].flatten()
            row_indices = np.asarray(batch["beyond"].value_parent_indices())
            deltas = (
                to_matrix(neighbours.field("vector"))
                - to_matrix(batch["vector"])[row_indices]
            )
            distances = np.linalg.norm(deltas, axis=1)
            is_not_self = np.asarray(
                pc.not_equal(neighbours.field("id"), batch["id"].take(row_indices))
            )
            mask = is_not_self & (distances <= np.asarray(batch["reach"])[row_indices])
            matches = pa.StructArray.from_arrays(
                [distances[mask], neighbours.field("id").filter(mask)],
                ["distance", "neighbour_id"],
            )
            offsets = np.searchsorted(row_indices[mask], np.arange(len(batch) + 1))
            match_lists = pa.ListArray.from_arrays(offsets, matches)
            yield pa.record_batch({"id": batch["id"], "found": match_lists})

    schema = "id string, found array<struct<distance: double, neighbour_id: string>>"
    return candidates.mapInArrow(filter_batches, schema).where(F.size("found") > 0)


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Keep each ID's `k` nearest, deduplicating by neighbour ID as rounding may alter distances."""
    merged = F.sort_array(F.flatten(F.collect_list("found"))).alias("found")
    ids = F.col("found.neighbour_id")
    nearest = F.transform(
        F.slice(F.array_distinct(ids), 1, k),
        lambda neighbour_id: F.element_at(
            "found", F.array_position(ids, neighbour_id).cast("int")
        ),
    )
    return candidates.groupBy("id").agg(merged).withColumn("found", nearest)


def _with_lsh_signature(
    vectors: DataFrame, sample: np.ndarray, rng: np.random.Generator
) -> DataFrame:
    """Add one bit per hyperplane. Planes pass through sample vectors, so dense regions get most.

    The projection onto the last plane's normal is appended to order vectors with identical bits.
    """
    anchors = rng.choice(sample, NUM_HYPERPLANES)
    normals = rng.standard_normal(anchors.shape)
    offsets = (anchors * normals).sum(axis=1)

    @F.pandas_udf("binary")
    def compute_signatures(batch: pd.Series) -> pd.Series:
        projections = np.stack(batch) @ normals.T - offsets
        # For positive big-endian doubles, bytewise order matches numeric order.
        tie_breaker = (np.arctan(projections[:, -1:]) + 2).astype(">f8").view(np.uint8)
        signatures = np.hstack([np.packbits(projections > 0, axis=1), tie_breaker])
        return pd.Series([signature.tobytes() for signature in signatures])

    return vectors.withColumn("sides", compute_signatures("vector"))


def _search_blocks(in_order: DataFrame, k: int, block_rows: int) -> DataFrame:
    """Find each row's `k` nearest neighbours in its block of fewer than 2 * `block_rows` rows."""

    def search_block(block: pd.DataFrame) -> Iterator[pd.DataFrame]:
        ids = block["id"].to_numpy()
        points = np.stack(block["vector"])
        squared_norms = (points * points).sum(axis=1)
        num_neighbours = min(k, len(ids) - 1)
        for start in range(0, len(ids), STRIP_ROWS):
            chunk = slice(start, start + STRIP_ROWS)
            # Within a row, these scores give the same ranking as squared distances.
            scores = squared_norms - 2 * points[chunk] @ points.T
            np.fill_diagonal(scores[:, chunk], np.inf)
            nearest = np.argpartition(scores, num_neighbours - 1, axis=1)[
                :, :num_neighbours
            ]
            distances = np.linalg.norm(points[nearest] - points[chunk, None], axis=2)
            yield pd.DataFrame(
                {
                    "id": ids[chunk],
                    "distance": list(distances),
                    "neighbour_id": list(ids[nearest]),
                }
            )

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = None
        for batch in batches:
            buffer = pd.concat([buffer, batch], ignore_index=True)
            while len(buffer) >= 2 * block_rows:
                yield from search_block(buffer[:block_rows])
                buffer = buffer[block_rows:]
        if buffer is not None and len(buffer) > 1:
            yield from search_block(buffer)

    schema = "id string, distance array<double>, neighbour_id array<string>"
    neighbours = in_order.mapInPandas(search_partition, schema)
    return neighbours.select(
        "id", F.arrays_zip("distance", "neighbour_id").alias("found")
    )


def _compute_exact_kth_distances(
    vectors: DataFrame, ids: list[str], sample: np.ndarray, k: int
) -> DataFrame:
    """Compute each sample vector's exact distance to its k-th neighbour in one table scan."""

    def find_smallest_distances(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        smallest = np.empty((len(ids), 0))
        for batch in batches:
            points = np.stack(batch["vector"])
            scores = (points * points).sum(axis=1) - 2 * sample @ points.T
            nearest = np.argpartition(scores, min(k, len(points) - 1), axis=1)[
                :, : k + 1
            ]
            distances = np.linalg.norm(points[nearest] - sample[:, None], axis=2)
            smallest = np.sort(np.hstack([smallest, distances]))[:, : k + 1]
        yield pd.DataFrame(
            {"id": np.repeat(ids, smallest.shape[1]), "radius": smallest.ravel()}
        )

    # Each sample vector is its own nearest match, so its k-th neighbour has rank k + 1.
    rank = F.row_number().over(Window.partitionBy("id").orderBy("radius"))
    candidates = vectors.select("vector").mapInPandas(
        find_smallest_distances, "id string, radius double"
    )
    return (
        candidates.withColumn("place", rank)
        .where(F.col("place") == k + 1)
        .drop("place")
    )
