"""Score documents with a context-tree weighting byte model and an add-one smoothed unigram model.

Both models are tables with one row per event (a word, or a byte with its context), counted over the
whole corpus. A score is a sum of lookups. A bounded number of the most frequent events is broadcast
for map-side lookup. The rest are joined; they are rare, so the join has no hot keys.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.context_trees import (
    MAX_DEPTH,
    MIN_DEPTH,
    compute_ngram_probabilities,
)
from meterline.llm.frames import (
    ColumnBatch,
    split_batch,
    map_batches,
    per_text,
    store,
    encode_text,
    with_struct_fields,
)
from meterline.llm.words import (
    NON_WHITESPACE,
    TokenizedTexts,
    sliding_uint64_view,
    sizes_to_offsets,
    is_run_start,
)
from meterline.sources.folders import scratch_scope

# Word keys are negative and n-gram keys are non-negative. The end byte never occurs in valid UTF-8.
_WORD_KEY_FLAG = np.int64(-(2**63))
_END_TOKEN_KEY = -1
_END_BYTE = 0xFF
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

_TALLY_KEYS = 2**20
_SUM_COLUMNS = ("n_known", "base_score", "score")
_SCORE_SCHEMA = (
    "n_tokens bigint, n_bytes bigint, n_known bigint, base_score double, score double, "
    "rare array<bigint>"
)


def score_documents(
    docs: DataFrame, is_training: Column, depth: int = 4, broadcast_keys: int = 2**21
) -> DataFrame:
    """Train on the rows where `is_training` is true, and score every `text`.

    Each text is split on ASCII whitespace, with A to Z lower-cased, and an end token is appended.
    The byte model reads each word followed by one space and then an end byte, with contexts of up
    to `depth` bytes. It isn't updated during scoring. `broadcast_keys` doesn't affect the result.

    Returns one row per input row: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens`, `base_score` and `score` (the text's log10 probability under the word
    and byte models respectively), `n_bytes` and `bits_per_byte`. Other columns are ignored.

    A null or empty text contains only the end token. Rows where `is_training` is null are held out.
    Duplicate rows are each counted and scored, and `doc_id` may be null or non-unique. With no
    training rows, every byte costs eight bits. Empty input gives an empty result. Texts are never
    truncated.
    """
    if not MIN_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {MIN_DEPTH} to {MAX_DEPTH}")
    held_out = ~F.coalesce(is_training, F.lit(False))
    texts = docs.select("doc_id", held_out.alias("held_out"), encode_text())
    is_word = F.col("key") < 0
    with scratch_scope() as scratch:
        counts = store(_count_events(texts, depth))
        word_counts = counts.where(is_word)
        totals = word_counts.agg(
            F.zeroifnull(F.sum("trained")), F.count_if(F.col("trained") > 0)
        )
        train_tokens, vocab_size = totals.first()
        word_log_prob = F.log10(
            (F.col("trained") + 1) / (train_tokens + vocab_size + 1)
        )
        ngrams = compute_ngram_probabilities(counts.where(~is_word), depth)
        model = scratch.keep(
            store(word_counts.withColumn("log10_p", word_log_prob).unionByName(ngrams))
        )
    scored = with_struct_fields(
        texts,
        _score_frequent_events(
            _broadcast_frequent_events(model, broadcast_keys), depth
        ),
    )
    scored = store(
        scored.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    sums = F.struct(
        F.count_if(is_word & (F.col("trained") > 0)).alias("n_known"),
        F.sum(F.when(is_word, F.col("log10_p"))).alias("base_score"),
        F.sum(F.when(~is_word, F.col("log10_p"))).alias("score"),
    )
    rare_events = scored.select("row", F.explode("rare").alias("key")).join(
        model, "key"
    )
    total_scores = scored.join(
        rare_events.groupBy("row").agg(sums.alias("rest")), "row", "left"
    ).withColumns(
        {name: F.col(name) + F.zeroifnull(F.col("rest")[name]) for name in _SUM_COLUMNS}
    )
    return total_scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "n_bytes",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _compute_word_keys(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of every token and the token count per text."""
    keys = words.hashes().view(np.int64) | _WORD_KEY_FLAG
    return np.insert(keys, words.offsets[1:], _END_TOKEN_KEY), words.counts + 1


def _compute_ngram_keys(
    words: TokenizedTexts, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's n-gram key and the count per text. End bytes pad the initial context."""
    data = np.frombuffer(words.data.translate(_WHITESPACE_TO_SPACE), np.uint8)
    in_word = data != ord(" ")
    normalized = data[1:][in_word[1:] | in_word[:-1]].tobytes()
    offsets = sizes_to_offsets(words.ends - words.starts + 1)[words.offsets].tolist()
    left_pad = bytes([_END_BYTE] * depth)
    right_pad = bytes([_END_BYTE] * 8)
    padded = (
        left_pad + normalized[start:end] + right_pad
        for start, end in zip(offsets, offsets[1:])
    )
    keys = np.concatenate([sliding_uint64_view(text)[:-depth] for text in padded]).view(
        np.int64
    )
    keys &= 256 ** (depth + 1) - 1
    return keys, np.diff(offsets) + 1


def _merge_counts(
    partial_counts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(is_run_start(keys[order]))
    return keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def _count_events(texts: DataFrame, depth: int) -> DataFrame:
    """Count occurrences of each `key` in all texts (`seen`) and in training texts (`trained`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        buffers = {False: [], True: []}

        def flush(held_out: bool) -> ColumnBatch:
            (keys, counts), buffers[held_out] = _merge_counts(buffers[held_out]), []
            return {"key": keys, "seen": counts, "trained": counts * (not held_out)}

        for batch in batches:
            for held_out in buffers:
                for chunk in split_batch(
                    batch.filter(pc.equal(batch["held_out"], held_out))
                ):
                    words = TokenizedTexts(
                        chunk["text"].to_pylist(), NON_WHITESPACE, lower=True
                    )
                    for keys, _ in (
                        _compute_word_keys(words),
                        _compute_ngram_keys(words, depth),
                    ):
                        buffers[held_out].append(np.unique(keys, return_counts=True))
                    if (
                        sum(len(keys) for keys, _ in buffers[held_out][1:])
                        > _TALLY_KEYS
                    ):
                        buffers[held_out] = [_merge_counts(buffers[held_out])]
                        if len(buffers[held_out][0][0]) > _TALLY_KEYS:
                            yield flush(held_out)
        yield from (flush(held_out) for held_out in buffers if buffers[held_out])

    schema = "key bigint, seen bigint, trained bigint"
    partial_counts = map_batches(
        texts.select("held_out", "text"), count_partition, schema
    )
    return partial_counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("seen", "trained"))
    )


def _broadcast_frequent_events(model: DataFrame, max_keys: int) -> Broadcast:
    """Broadcast up to `max_keys` of the most frequent events: keys, log probabilities, known flags."""
    frequency_bucket = F.floor(4 * F.log2("seen"))
    min_bucket, total_keys = math.inf, 0
    for bucket, num_keys in sorted(
        model.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (total_keys := total_keys + num_keys) <= max_keys:
            min_bucket = bucket
    frequent = (
        model.where(frequency_bucket >= min_bucket)
        .select("key", "log10_p", F.col("trained") > 0)
        .toArrow()
    )
    arrays = [column.to_numpy() for column in frequent.columns]
    return model.sparkSession.sparkContext.broadcast(arrays)


def _score_frequent_events(frequent_events: Broadcast, depth: int) -> Column:
    """Sum each text's scores over the broadcast events, and list the remaining keys in `rare`."""

    def score_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        index = pd.Index(frequent_events.value[0])
        # Missing keys get index -1, which selects the appended zero.
        log10_p, is_known = (
            np.append(values, False) for values in frequent_events.value[1:]
        )

        def lookup_keys(
            keys: np.ndarray, sizes: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, list]:
            indices = index.get_indexer(keys)
            offsets = sizes_to_offsets(sizes)[:-1]
            missing = np.flatnonzero(indices < 0)
            return (
                indices,
                offsets,
                np.split(keys[missing], np.searchsorted(missing, offsets[1:])),
            )

        for chunk in chunks:
            words = TokenizedTexts(
                chunk["text"].to_pylist(), NON_WHITESPACE, lower=True
            )
            (tokens, n_tokens), (ngrams, n_bytes) = _compute_word_keys(
                words
            ), _compute_ngram_keys(words, depth)
            tokens, token_offsets, rare_tokens = lookup_keys(tokens, n_tokens)
            ngrams, ngram_offsets, rare_ngrams = lookup_keys(ngrams, n_bytes)
            yield {
                "n_tokens": n_tokens,
                "n_bytes": n_bytes,
                "n_known": np.add.reduceat(
                    is_known[tokens], token_offsets, dtype=np.int64
                ),
                "base_score": np.add.reduceat(log10_p[tokens], token_offsets),
                "score": np.add.reduceat(log10_p[ngrams], ngram_offsets),
                "rare": [*map(np.concatenate, zip(rare_tokens, rare_ngrams))],
            }

    return per_text(score_chunks, _SCORE_SCHEMA, F.col("text"))
