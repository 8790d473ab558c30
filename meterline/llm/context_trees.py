"""Context-tree weighting over bytes, based on Willems, Shtarkov and Tjalkens, "The context-tree
weighting method: basic properties" (1995).

A byte is predicted as eight binary decisions. Each of the 255 possible decisions has its own tree,
in which a node at depth d represents the preceding d bytes. Each node mixes its Krichevsky-Trofimov
(KT) estimate with its children's, weighted by how well each explains the training counts.

The weights depend only on the counts, not on input order, so the model can be trained in parallel.
An n-gram key packs a byte and its context into one integer: the byte first, then the context from
most to least recent. A node key is the decision followed by the context, so dropping its last byte
gives the parent's key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.frames import get_shuffle_partitions
from meterline.llm.words import is_run_start

MIN_DEPTH, MAX_DEPTH = 2, 4

_NGRAMS_PER_BUCKET = 50_000


@dataclass(frozen=True)
class _Level:
    """Sorted nodes at one depth, with their 0/1 bit counts and weighted log probabilities."""

    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray

    def summed_by_parent(self) -> tuple["_Level", np.ndarray]:
        """Sum node values by parent, returning the parent level and each node's parent index."""
        is_first = is_run_start(self.nodes >> 8)
        group_starts = np.flatnonzero(is_first)
        sums = (
            np.add.reduceat(values, group_starts)
            for values in (self.counts, self.log_weighted)
        )
        return _Level(self.nodes[group_starts] >> 8, *sums), np.cumsum(is_first) - 1


def _kt_estimate(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov probabilities of the next bit."""
    return (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 1)


def _kt_log_estimate(counts: np.ndarray) -> np.ndarray:
    """Return the natural log of the Krichevsky-Trofimov probability of all observed bits."""
    gamma_args = np.column_stack([counts + 0.5, counts.sum(axis=1) + 1])
    unique_args, inverse = np.unique(gamma_args.ravel(), return_inverse=True)
    log_gamma = np.array([math.lgamma(value) for value in unique_args.tolist()])[
        inverse
    ].reshape(-1, 3)
    return log_gamma[:, 0] + log_gamma[:, 1] - log_gamma[:, 2] - math.log(math.pi)


def _propagate_to_ancestors(
    level: _Level, steps: int
) -> tuple[_Level, np.ndarray, np.ndarray]:
    """Return the ancestor level `steps` up the tree and each input node's mixing coefficients.

    If a node predicts p, its ancestor predicts `base + scale * p`.
    """
    ancestors = np.arange(len(level.nodes))
    base = np.zeros((len(ancestors), 2))
    scale = np.ones((len(ancestors), 1))
    for _ in range(steps):
        child_sums, parent_indices = level.summed_by_parent()
        ancestors = parent_indices[ancestors]
        log_kt = _kt_log_estimate(child_sums.counts)
        log_total = np.logaddexp(log_kt, child_sums.log_weighted)
        kt_weight = np.exp(log_kt - log_total)[ancestors, None]
        base = (
            kt_weight * _kt_estimate(child_sums.counts)[ancestors]
            + (1 - kt_weight) * base
        )
        scale = (1 - kt_weight) * scale
        level = _Level(child_sums.nodes, child_sums.counts, log_total - math.log(2))
    return level, base, scale


def _iter_bit_predictions(ngrams: pa.Table, depth: int) -> Iterator[tuple]:
    """For each bit position, yield the depth-2 level and, per n-gram, its depth-1 node, its bit
    and the probability of that bit under the subtree rooted at depth 2."""
    keys = ngrams["key"].to_numpy()
    train_counts = ngrams["trained"].to_numpy()
    byte = keys >> 8 * depth
    context = keys & 256**depth - 1
    for bit_index in range(8):
        bits = byte >> 7 - bit_index & 1
        leaves = (256 | byte) >> 8 - bit_index << 8 * depth | context
        nodes, leaf_indices = np.unique(leaves, return_inverse=True)
        counts = np.bincount(
            2 * leaf_indices + bits, train_counts, 2 * len(nodes)
        ).reshape(-1, 2)
        roots, base, scale = _propagate_to_ancestors(
            _Level(nodes, counts, _kt_log_estimate(counts)), depth - 2
        )
        bit_probs = (base + scale * _kt_estimate(counts))[leaf_indices, bits]
        yield roots, leaves >> 8 * (depth - 1), bits, bit_probs


def compute_ngram_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add `log10_p`, the weighted log10 probability of each n-gram's byte given its context.

    `ngrams` has one row per `key`, with its training count in `trained`, which may be 0. Subtrees
    rooted at depth 2 are weighted on the executors; each has at most 256 ** (depth - 1) n-grams.
    Only the depth-1 nodes (at most 65,280) are collected to the driver, to weight the two levels
    that all subtrees share.
    """
    num_buckets = max(
        get_shuffle_partitions(ngrams), math.ceil(ngrams.count() / _NGRAMS_PER_BUCKET)
    )
    subtree_key = F.shiftright("key", 8 * (depth - 2)).bitwiseAND(0xFFFF)
    bucketed = ngrams.withColumn(
        "bucket", F.pmod(F.xxhash64(subtree_key), F.lit(num_buckets))
    )
    groups = bucketed.repartition(num_buckets, "bucket").groupBy("bucket")

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        sums = [
            roots.summed_by_parent()[0]
            for roots, *_ in _iter_bit_predictions(bucket, depth)
        ]
        columns = [[level.nodes, *level.counts.T, level.log_weighted] for level in sums]
        return pa.table(
            [*map(np.concatenate, zip(*columns))], ["node", "zeros", "ones", "below"]
        )

    node_totals = (
        groups.applyInArrow(
            aggregate_bucket, "node bigint, zeros double, ones double, below double"
        )
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in ("zeros", "ones", "below")))
        .toArrow()
        .sort_by("node")
    )
    nodes, zeros, ones, child_log_probs = (
        column.to_numpy() for column in node_totals.columns
    )
    # For a depth-1 node, the sums over its children are equivalent to a single child.
    _, base, scale = _propagate_to_ancestors(
        _Level(nodes << 8, np.column_stack([zeros, ones]), child_log_probs), 2
    )

    def predict(bucket: pa.Table) -> pa.Table:
        log10_p = np.zeros(len(bucket))
        for _, parents, bits, bit_probs in _iter_bit_predictions(bucket, depth):
            parent_indices = np.searchsorted(nodes, parents)
            log10_p += np.log10(
                base[parent_indices, bits] + scale[parent_indices, 0] * bit_probs
            )
        return bucket.drop_columns("bucket").append_column("log10_p", pa.array(log10_p))

    return groups.applyInArrow(predict, f"{ngrams.schema.toDDL()}, log10_p double")
