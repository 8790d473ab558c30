"""Find candidate segment pairs (links) in a corpus from the fingerprints of all their windows.

Fingerprints are shuffled as packed arrays, one per text chunk and bucket. They are deduplicated
before the shuffle and again as each bucket is read, so even a passage found in a third of all
documents neither skews a bucket nor exhausts a task's memory. A passage's windows hash to many
buckets, which all emit the same link, so links also stay packed until they are deduplicated.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.frames import (
    ColumnBatch,
    split_batch,
    map_batches,
    map_groups,
    get_shuffle_partitions,
    store,
)
from meterline.llm.words import (
    NON_WHITESPACE,
    TokenizedTexts,
    is_run_start,
    compute_window_hashes,
)

_CHUNK_BYTES = 4 * 2**20
_BUCKET_TEXT_BYTES = 8 * 2**20
_FOLD_AFTER = 2**21

# Windows are stored as these parallel arrays. A link is four integers, in `_LINKS_SCHEMA` order.
_PACKED_DTYPES = {"fingerprints": np.uint64, "keys": np.int64, "segments": np.int32}
_LINKS_SCHEMA = "key bigint, segment bigint, witness_key bigint, witness_segment bigint"


def find_matching_segments(
    texts_df: DataFrame, width: int, segment_windows: int
) -> DataFrame:
    """Link each (`key`, `segment`) to its candidate matches (`witness_key`, `witness_segment`).

    For every window of `width` words that occurs more than once, each segment containing it is
    linked to a witness: a segment with another occurrence. A segment can be its own witness.
    """
    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(texts_df), math.ceil(text_bytes / _BUCKET_TEXT_BYTES)
    )

    def partition_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnBatch]:
        for chunk in (
            chunk for batch in batches for chunk in split_batch(batch, _CHUNK_BYTES)
        ):
            windows, links = _deduplicate_fingerprints(
                _fingerprint_windows(chunk, width, segment_windows)
            )
            if len(windows[0]):
                yield _pack_buckets(windows, links, num_buckets)

    schema = (
        "bucket bigint, fingerprints binary, keys binary, segments binary, links binary"
    )
    packed_df = map_batches(
        texts_df.select("key", "text"), partition_fingerprints, schema
    )

    def emit_links(rows: Iterator[dict]) -> Iterator[tuple[int, bytes]]:
        for links in _find_bucket_links(rows):
            bucket_ids, [parts] = _partition_by_hash(
                links[:, 0].view(np.uint64), [links], num_buckets
            )
            yield from zip(bucket_ids.tolist(), parts)

    links_df = map_groups(
        packed_df, ["bucket"], emit_links, "bucket bigint, links binary", num_buckets
    )
    return store(map_groups(links_df, ["bucket"], _merge_distinct_links, _LINKS_SCHEMA))


def _fingerprint_windows(
    chunk: pa.RecordBatch, width: int, segment_windows: int
) -> list[np.ndarray]:
    words = TokenizedTexts(chunk["text"].to_pylist(), NON_WHITESPACE, lower=False)
    fingerprints = compute_window_hashes(words.hashes(), width)
    text_indices = words.text_numbers()
    window_starts = np.flatnonzero(
        text_indices[: len(fingerprints)] == text_indices[width - 1 :]
    )
    text_indices = text_indices[window_starts]
    segments = (window_starts - words.offsets[text_indices]) // segment_windows
    return [
        fingerprints[window_starts],
        chunk["key"].to_numpy()[text_indices],
        segments.astype(np.int32),
    ]


def _deduplicate_fingerprints(
    windows: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Keep the lowest (key, segment) per fingerprint and link the other occurrences to it.

    The retained occurrence is itself linked to the second lowest.
    """
    order = np.argsort(windows[0])
    is_unique = is_run_start(windows[0][order])
    is_unique[:-1] &= is_unique[1:]
    dup_indices = order[~is_unique]
    dup_indices = dup_indices[
        np.lexsort([values[dup_indices] for values in reversed(windows)])
    ]
    is_first = is_run_start(windows[0][dup_indices])
    witness_indices = dup_indices[
        np.flatnonzero(is_first)[np.cumsum(is_first) - 1] + is_first
    ]
    link_columns = [
        values[indices]
        for indices in (dup_indices, witness_indices)
        for values in windows[1:]
    ]
    links = _deduplicate_links(np.column_stack(link_columns))
    keep_mask = np.ones(len(order), bool)
    keep_mask[dup_indices[~is_first]] = False
    return [values[keep_mask] for values in windows], links


def _deduplicate_links(links: np.ndarray) -> np.ndarray:
    return links[~pd.DataFrame(links).duplicated().to_numpy()]


def _partition_by_hash(
    hashes: np.ndarray, arrays: Sequence[np.ndarray], num_buckets: int
) -> tuple[np.ndarray, list[list[bytes]]]:
    """Hash-partition `arrays`; return the non-empty bucket ids and each array's packed parts."""
    bucket_ids = (hashes % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    parts = [
        [part.tobytes() for part in np.split(array[order], bucket_starts)[1:]]
        for array in arrays
    ]
    return bucket_ids[order[bucket_starts]].astype(np.int64), parts


def _pack_buckets(
    windows: Sequence[np.ndarray], links: np.ndarray, num_buckets: int
) -> ColumnBatch:
    """Pack windows into one row per bucket, spreading the chunk's local links across the rows."""
    bucket_ids, parts = _partition_by_hash(windows[0], windows, num_buckets)
    packed_links = [part.tobytes() for part in np.array_split(links, len(bucket_ids))]
    return {
        "bucket": bucket_ids,
        **dict(zip(_PACKED_DTYPES, parts)),
        "links": packed_links,
    }


def _unpack_links(row: dict) -> np.ndarray:
    return np.frombuffer(row["links"], np.int64).reshape(-1, 4)


def _find_bucket_links(rows: Iterator[dict]) -> Iterator[np.ndarray]:
    buffer, map_side_links, num_pending = [], [], 0
    for row in chain(rows, [None]):
        if row:
            buffer.append(
                [
                    np.frombuffer(row[name], dtype)
                    for name, dtype in _PACKED_DTYPES.items()
                ]
            )
            map_side_links.append(_unpack_links(row))
            num_pending += len(buffer[-1][0])
        if not row or num_pending > _FOLD_AFTER:
            buffer = [np.concatenate(parts) for parts in zip(*buffer)]
            windows, links = _deduplicate_fingerprints(buffer)
            yield np.concatenate([links, *map_side_links])
            buffer, map_side_links, num_pending = [windows], [], 0


def _merge_distinct_links(rows: Iterator[dict]) -> list[list[int]]:
    buffer, num_pending = [], 0
    for row in rows:
        buffer.append(_unpack_links(row))
        if (num_pending := num_pending + len(buffer[-1])) > _FOLD_AFTER:
            buffer = [_deduplicate_links(np.concatenate(buffer))]
            num_pending = 0
    return _deduplicate_links(np.concatenate(buffer)).tolist()
