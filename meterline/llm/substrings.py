"""Remove duplicate substrings using suffix automata built over sharded reference segments.

Texts are split into overlapping segments so that each word window falls in exactly one. A segment
is matched against a shard's automaton to get its matching statistics, and every maximal match that
is long enough is removed. Matching every segment against every shard would be quadratic, so:

1. Window fingerprints find candidate matches ("witnesses") for each segment: for every window that
   may be a duplicate, one other segment that contains it. They do not give match boundaries.
2. The witnesses form the reference set, which is partitioned into shards of bounded size.
3. Automata for a fixed number of the most frequently probed witnesses are broadcast and matched
   map-side. Every other automaton is built in the task that its probe segments are shuffled to.
"""

import math
import pickle
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.automaton import SuffixAutomaton
from meterline.llm.frames import (
    SPANS_TYPE,
    ColumnBatch,
    split_batch,
    map_batches,
    map_groups,
    per_text,
    store,
    encode_text,
    get_unused_column_name,
    with_struct_fields,
)
from meterline.llm.witnesses import find_matching_segments
from meterline.llm.words import NON_WHITESPACE, Span, TokenizedTexts, merge_spans
from meterline.sources.folders import scratch_scope

# Consecutive witness segments are sharded in batches of this size, as the same segments probe them.
_SEGMENT_BATCH_SIZE = 16


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. None of them affects the result.

    Attributes:
        segment_windows: Number of windows per segment.
        shard_segments: Reference segments per shard: a maximum if broadcast, otherwise an average.
        broadcast_shards: Maximum number of shards to broadcast.
        visitors: Target number of probe segments per replica when salting a witness across shards.
    """

    segment_windows: int = 256
    shard_segments: int = 192
    broadcast_shards: int = 3
    visitors: int = 32


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 35, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every span of at least `min_words` words that also starts elsewhere in the corpus.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. Matches
    are computed on the input and all occurrences are removed, including those within one document.

    Returns every input row with these columns added or overwritten: `n_words`, `n_removed`,
    `spans` (word index ranges that were removed, end exclusive) and `clean_text`.

    Null and empty texts have no words, and a null text has a null `clean_text`. Each row is a
    document, even if its `doc_id` is null or not unique, so duplicate rows match each other. Empty
    input gives an empty result. Texts are never truncated.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    key_col = get_unused_column_name(docs, "key")
    matches_col = get_unused_column_name(docs, "found")
    keyed_df = docs.withColumn(key_col, F.xxhash64("doc_id", "text"))
    # A second hash of the id disambiguates the spans of rows whose keys collide.
    doc_id_hash = F.hash("doc_id")
    texts_df = keyed_df.select(
        F.col(key_col).alias("key"), doc_id_hash.alias("owner"), encode_text()
    )
    with scratch_scope() as scratch:
        links_df = find_matching_segments(texts_df, min_words, sharding.segment_windows)
        roles_df = scratch.keep(store(_assign_segment_roles(links_df, sharding)))

    def extract_segments(selected_roles_df: DataFrame) -> DataFrame:
        return _explode_segments(
            texts_df.join(selected_roles_df, "key"), min_words, sharding.segment_windows
        )

    # Safe to broadcast: at most `broadcast_shards` * `shard_segments` rows.
    hot_roles_df = _filter_roles(roles_df, lambda role: (role.shard < 0) & role.held)
    automata = _broadcast_automata(extract_segments(F.broadcast(hot_roles_df)))
    spans_df = _match_in_shards(
        extract_segments(_filter_roles(roles_df, lambda role: role.shard >= 0)),
        min_words,
    )
    broadcast_probes_df = _filter_roles(
        roles_df, lambda role: (role.shard < 0) & role.visits
    )
    matches_df = spans_df.join(broadcast_probes_df, "key", "full").select(
        F.col("key").alias(key_col), F.struct("spans", "roles").alias(matches_col)
    )
    doc_spans = F.filter(
        F.col(matches_col)["spans"], lambda span: span.owner == doc_id_hash
    )
    cleaned = _remove_matched_spans(
        automata,
        doc_spans,
        F.col(matches_col)["roles"],
        min_words,
        sharding.segment_windows,
    )
    result_df = with_struct_fields(
        keyed_df.join(matches_df, key_col, "left"), cleaned
    ).drop(key_col, matches_col)
    return result_df.withColumn(
        "clean_text", F.coalesce(F.col("clean_text").cast("string"), "text")
    )


def _assign_segment_roles(links_df: DataFrame, sharding: ShardingConfig) -> DataFrame:
    """Return, per document, the shards each segment probes (`visits`) or is indexed in (`held`).

    Broadcast shards have negative ids.
    """
    witness_cols = ["witness_key", "witness_segment"]
    probe_counts_df = store(
        links_df.groupBy(*witness_cols).agg(F.count("*").alias("visitors"))
    )
    num_replicas = F.ceil(F.col("visitors") / sharding.visitors)
    num_shards = math.ceil(
        (probe_counts_df.agg(F.sum(num_replicas)).first()[0] or 1)
        / sharding.shard_segments
    )
    hot_segments_df = (
        probe_counts_df.orderBy(F.desc("visitors"), *witness_cols)
        .limit(sharding.broadcast_shards * sharding.shard_segments)
        .agg(F.sort_array(F.collect_list(F.struct(*witness_cols))).alias("all"))
        .select(F.posexplode("all").alias("rank", "each"))
        .select(
            "each.*",
            (-1 - F.floor(F.col("rank") / sharding.shard_segments)).alias("shard"),
        )
    )
    segment_batch = F.floor(F.col("witness_segment") / _SEGMENT_BATCH_SIZE)
    salt = F.pmod(
        F.xxhash64("key", F.floor(F.col("segment") / _SEGMENT_BATCH_SIZE)), num_replicas
    )
    shard = F.coalesce(
        "shard",
        F.pmod(F.xxhash64("witness_key", segment_batch, salt), F.lit(num_shards)),
    )
    probe_role = F.struct("key", "segment", F.lit(False).alias("held"))
    reference_role = F.struct(
        F.col("witness_key").alias("key"),
        F.col("witness_segment").alias("segment"),
        F.lit(True).alias("held"),
    )
    return (
        links_df.join(probe_counts_df, witness_cols)
        .join(F.broadcast(hot_segments_df), witness_cols, "left")
        .select(shard.alias("shard"), F.inline(F.array(probe_role, reference_role)))
        .groupBy("key", "segment", "shard")
        .agg(F.bool_or("held").alias("held"), F.bool_or(~F.col("held")).alias("visits"))
        .groupBy("key")
        .agg(
            F.collect_list(F.struct("segment", "shard", "held", "visits")).alias(
                "roles"
            )
        )
    )


def _filter_roles(
    roles_df: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    return roles_df.withColumn("roles", F.filter("roles", predicate)).where(
        F.size("roles") > 0
    )


def _slice_segment(
    word_hashes: np.ndarray, index: int, width: int, segment_windows: int
) -> tuple[int, np.ndarray]:
    """Return a segment's starting word offset and its word hashes."""
    start = index * segment_windows
    return start, word_hashes[start : start + segment_windows + width - 1]


def _explode_segments(
    texts_df: DataFrame, width: int, segment_windows: int
) -> DataFrame:
    """Return one row per role, with the word hashes of its segment."""
    schema = (
        "shard bigint, held boolean, visits boolean, key bigint, owner int, start bigint, "
        "symbols binary"
    )

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
            docs, rows = chunk.to_pylist(), []
            words = TokenizedTexts(
                [doc["text"] for doc in docs], NON_WHITESPACE, lower=False
            )
            for doc, word_hashes in zip(docs, words.per_text(words.hashes())):
                for role in doc["roles"]:
                    start, segment = _slice_segment(
                        word_hashes, role["segment"], width, segment_windows
                    )
                    rows.append(
                        {**doc, **role, "start": start, "symbols": segment.tobytes()}
                    )
            yield {name: [row[name] for row in rows] for name in rows[0]}

    return map_batches(texts_df, explode_batches, schema)


def _unpack_word_hashes(segment: dict) -> list[int]:
    return np.frombuffer(segment["symbols"], np.uint64).tolist()


def _find_repeated_spans(
    automaton: SuffixAutomaton,
    word_hashes: list[int],
    start: int,
    is_indexed: bool,
    width: int,
) -> list[Span]:
    """Return a segment's maximal matches, excluding self-matches if it is in the automaton."""
    spans = []
    for end, match_length, state in automaton.matches(word_hashes, width):
        if is_indexed and not automaton.repeated[state]:
            match_length = automaton.length[automaton.link[state]]
        if match_length >= width:
            spans.append((start + end - match_length, start + end))
    return merge_spans(spans)


def _broadcast_automata(segments_df: DataFrame) -> Broadcast:
    """Build the automata on the executors and broadcast them pickled, keyed by shard."""

    def build_automaton(group: Iterator[dict]) -> Iterator[tuple]:
        rows = _limit_duplicate_segments(group)
        yield rows[0]["shard"], cloudpickle.dumps(
            SuffixAutomaton(map(_unpack_word_hashes, rows))
        )

    automata_df = map_groups(
        segments_df, ["shard"], build_automaton, "shard bigint, automaton binary"
    )
    return segments_df.sparkSession.sparkContext.broadcast(dict(automata_df.collect()))


def _match_in_shards(segments_df: DataFrame, width: int) -> DataFrame:
    """Return each document's matching spans in the non-broadcast shards."""

    def match_shard(group: Iterator[dict]) -> Iterator[tuple]:
        rows = _limit_duplicate_segments(group)
        automaton = SuffixAutomaton(
            _unpack_word_hashes(row) for row in rows if row["held"]
        )
        for row in rows:
            if row["visits"]:
                for span in _find_repeated_spans(
                    automaton,
                    _unpack_word_hashes(row),
                    row["start"],
                    row["held"],
                    width,
                ):
                    yield row["key"], row["owner"], *span

    schema = "key bigint, owner int, start bigint, end bigint"
    spans_df = map_groups(segments_df, ["shard"], match_shard, schema)
    return spans_df.groupBy("key").agg(
        F.collect_set(F.struct("owner", "start", "end")).alias("spans")
    )


def _limit_duplicate_segments(segments: Iterator[dict]) -> list[dict]:
    """Keep at most two copies of each segment in a shard, which is enough to detect duplicates."""
    counts, retained = Counter(), []
    for segment in segments:
        segment_key = segment["key"], segment["owner"], segment["start"]
        counts[segment_key] += 1
        if counts[segment_key] <= 2:
            retained.append(segment)
    return retained


def _remove_matched_spans(
    automata: Broadcast, spans: Column, roles: Column, width: int, segment_windows: int
) -> Column:
    """Match documents against the broadcast automata, then remove those matches and `spans`."""

    def remove_spans(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        automaton_cache: dict[int, SuffixAutomaton] = {}
        for chunk in chunks:
            docs, removed_spans = chunk.to_pylist(), []
            words = TokenizedTexts(
                [doc["text"] for doc in docs], NON_WHITESPACE, lower=False
            )
            for doc, word_hashes in zip(docs, words.per_text(words.hashes())):
                doc_spans = [
                    (span["start"], span["end"]) for span in doc["spans"] or ()
                ]
                for role in doc["roles"] or ():
                    if (shard := role["shard"]) not in automaton_cache:
                        automaton_cache[shard] = pickle.loads(automata.value[shard])
                    start, segment = _slice_segment(
                        word_hashes, role["segment"], width, segment_windows
                    )
                    doc_spans += _find_repeated_spans(
                        automaton_cache[shard],
                        segment.tolist(),
                        start,
                        role["held"],
                        width,
                    )
                removed_spans.append(merge_spans(doc_spans))
            yield {
                "n_words": words.counts,
                "n_removed": [
                    sum(end - start for start, end in doc_spans)
                    for doc_spans in removed_spans
                ],
                "spans": removed_spans,
                "clean_text": [
                    words.without(i, docs[i]["text"], doc_spans) if doc_spans else None
                    for i, doc_spans in enumerate(removed_spans)
                ],
            }

    schema = f"n_words bigint, n_removed bigint, spans {SPANS_TYPE}, clean_text binary"
    return per_text(
        remove_spans, schema, encode_text(), spans.alias("spans"), roles.alias("roles")
    )
