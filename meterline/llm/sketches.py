"""Compute shingle sets, bottom-k sketches and similarity edges for a bounded block of documents."""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from meterline.llm.words import (
    NON_WHITESPACE,
    TokenizedTexts,
    sizes_to_offsets,
    is_run_start,
    compute_window_hashes,
)

_POSTING_LIST_BATCH_SIZE = 2048


def iter_shingle_sets(
    texts: Sequence[bytes], shingle_words: int
) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order; the first k form its sketch."""
    words = TokenizedTexts(texts, NON_WHITESPACE, lower=True)
    word_hashes = words.hashes()
    shingles = compute_window_hashes(word_hashes, shingle_words)
    offsets = words.offsets.tolist()
    for start, end in zip(offsets, offsets[1:]):
        if end - start < shingle_words:
            yield compute_window_hashes(word_hashes[start:end], end - start).view(
                np.int64
            )
        else:
            sorted_shingles = np.sort(
                shingles[start : end - shingle_words + 1].view(np.int64)
            )
            yield sorted_shingles[is_run_start(sorted_shingles)]


class JaccardThreshold:
    """A Jaccard similarity threshold and its mismatch tolerance for sketches of `sketch_size`.

    Attributes:
        numerator, denominator: The threshold as an exact fraction.
        slack: Maximum number of union-sketch values that may appear in only one of two similar
            sets. A pair exactly at the threshold exceeds this with probability below `miss_rate`.
    """

    def __init__(
        self, threshold: float, sketch_size: int, miss_rate: float = 1e-9
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self.numerator, self.denominator = Fraction(
            f"{threshold:.6f}"
        ).as_integer_ratio()
        self.sketch_size = sketch_size
        tail_probability = 0.0
        for self.slack in range(sketch_size, -1, -1):
            num_shared = sketch_size - self.slack
            probability = threshold**num_shared * (1 - threshold) ** self.slack
            if (
                tail_probability := tail_probability
                + math.comb(sketch_size, num_shared) * probability
            ) > miss_rate:
                break
        if self.slack == sketch_size:
            raise ValueError("sketches of this size would miss links at this threshold")

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return self.denominator * intersection >= self.numerator * union


def find_spanning_edges(
    group_ids: Sequence[int],
    shingle_sets: Sequence[np.ndarray],
    jaccard: JaccardThreshold,
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges connecting the groups that contain similar shingle sets.

    `group_ids` gives the group of each set. The breadth-first search skips visited groups, so a
    block of near-duplicates needs one comparison per set and yields one edge per non-root group.
    """
    group_ids = np.array(group_ids)
    block = _ShingleBlock(shingle_sets, jaccard)
    unvisited = np.ones(len(group_ids), bool)
    for start_index, start_group in enumerate(group_ids.tolist()):
        if not unvisited[start_index]:
            continue
        visited = np.flatnonzero(group_ids == start_group).tolist()
        unvisited[visited] = False
        for set_index in visited:
            candidates = np.flatnonzero(block.overlapping[set_index] & unvisited)
            if len(candidates) and len(
                candidates := block.similar(set_index, candidates)
            ):
                discovered = np.flatnonzero(np.isin(group_ids, group_ids[candidates]))
                unvisited[discovered] = False
                visited.extend(discovered.tolist())
        component = set(group_ids[visited].tolist())
        min_group_id = min(component)
        yield from ((min_group_id, group_id) for group_id in component - {min_group_id})


class _ShingleBlock:
    """A block of shingle sets, dictionary-encoded as 0-based ids that preserve hash order."""

    def __init__(
        self, shingle_sets: Sequence[np.ndarray], jaccard: JaccardThreshold
    ) -> None:
        self.similarity = jaccard
        sketch_size = jaccard.sketch_size
        self.sizes = np.array([len(shingles) for shingles in shingle_sets])
        unique_hashes, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self.sets = np.split(shingle_ids, sizes_to_offsets(self.sizes)[1:-1])
        self.marked = np.zeros(len(unique_hashes), bool)
        self.padding = len(unique_hashes)
        self.sketches = np.full(
            (len(shingle_sets), sketch_size), self.padding, np.int32
        )
        for sketch, shingles in zip(self.sketches, self.sets):
            sketch[: len(shingles)] = shingles[:sketch_size]
        min_overlap = np.maximum(np.minimum(self.sizes, sketch_size) - jaccard.slack, 1)
        has_min_overlap = self._overlaps() >= min_overlap
        self.overlapping = has_min_overlap & has_min_overlap.T

    def _overlaps(self) -> np.ndarray:
        """Count the sketch values shared by each pair of sets, using an inverted index."""
        rows, columns = np.nonzero(self.sketches != self.padding)
        values = self.sketches[rows, columns]
        is_shared = np.bincount(values) > 1
        rows = rows[is_shared[values]]
        posting_list_ids = (np.cumsum(is_shared) - 1)[values[is_shared[values]]]
        overlaps = np.zeros((len(self.sets),) * 2, np.float32)
        num_lists = is_shared.sum()
        for start in range(0, num_lists, _POSTING_LIST_BATCH_SIZE):
            in_batch = (
                posting_list_ids // _POSTING_LIST_BATCH_SIZE
                == start // _POSTING_LIST_BATCH_SIZE
            )
            incidence = np.zeros(
                (len(self.sets), min(_POSTING_LIST_BATCH_SIZE, num_lists - start)),
                np.float32,
            )
            incidence[rows[in_batch], posting_list_ids[in_batch] - start] = 1
            overlaps += incidence @ incidence.T
        return overlaps

    def similar(self, set_index: int, candidates: np.ndarray) -> np.ndarray:
        """Filter `candidates` by the union-sketch estimate, then by exact Jaccard similarity."""
        candidates = candidates[
            self._unshared_in_union(set_index, candidates) <= self.similarity.slack
        ]
        if not len(candidates):
            return candidates
        self.marked[self.sets[set_index]] = True
        is_shared = self.marked[
            np.concatenate([self.sets[candidate] for candidate in candidates.tolist()])
        ]
        self.marked[self.sets[set_index]] = False
        intersection = np.add.reduceat(
            is_shared, sizes_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )
        union = self.sizes[set_index] + self.sizes[candidates] - intersection
        return candidates[self.similarity.reached(intersection, union)]

    def _unshared_in_union(self, set_index: int, candidates: np.ndarray) -> np.ndarray:
        """Count the bottom-k values of each pair's union that appear in only one of the two sets."""
        sketch_size = self.similarity.sketch_size
        merged = np.empty((len(candidates), 2 * sketch_size), np.int32)
        merged[:, :sketch_size], merged[:, sketch_size:] = (
            self.sketches[set_index],
            self.sketches[candidates],
        )
        merged.sort(axis=1)
        is_valid = merged[:, 1:] != self.padding
        is_duplicate = is_valid & (merged[:, 1:] == merged[:, :-1])
        ranks = 1 + np.cumsum(is_valid & ~is_duplicate, axis=1, dtype=np.int16)
        return np.minimum(ranks[:, -1], sketch_size) - np.count_nonzero(
            is_duplicate & (ranks <= sketch_size), axis=1
        )
