"""Find and remove benchmark passages with a generalised suffix automaton of the test items."""

import math
import pickle
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.automaton import SuffixAutomaton
from meterline.llm.frames import (
    SPANS_TYPE,
    ColumnBatch,
    per_text,
    store,
    encode_text,
    get_unused_column_name,
    with_struct_fields,
    unpack_with_text,
)
from meterline.llm.window_filter import WindowBloomFilter
from meterline.llm.words import ALPHANUMERIC, Span, TokenizedTexts, merge_spans
from meterline.sources.folders import scratch_scope

_HITS_TYPE = f"struct<spans: {SPANS_TYPE}, item_ids: array<string>>"
_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, spans {SPANS_TYPE}, item_ids array<string>, clean_text binary"


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    shard_bytes: int = 2**21,
) -> DataFrame:
    """Remove passages that match the benchmark `items` (`item_id`, `text`) from each `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A
    matching word sequence is a hit if it has at least `min_words` words, or covers at least
    `min_coverage` of its item.

    Returns every input row with these columns, which replace any of the same names: `n_words`,
    `n_hit` (words within hits), `spans` (their word index ranges, end exclusive), `item_ids` (the
    matched items, as sorted strings) and `clean_text` (the text with the spans removed).

    The corpus is scanned against a broadcast automaton without a shuffle. Each automaton holds at
    most `shard_bytes` of items plus one item. A larger benchmark is sharded and needs one extra
    scan, which prefilters the corpus to distinct candidate texts. Only those are searched against
    the additional shards, and their hits are joined back to the documents.

    Null and empty texts have no words, and a null text has a null `clean_text`. Duplicate rows each
    get a result, and `doc_id` isn't read. Items that share an id count once; an item with a null id
    produces hits but isn't listed. An empty benchmark produces no hits. Texts are never truncated.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive and min_coverage above 0 and at most 1"
        )

    def search(shard: DataFrame, prior_hits: Column) -> Column:
        columns = shard.toArrow().to_pydict()
        index = _ItemIndex(columns["item_id"], columns["text"], min_words, min_coverage)
        return _search_shard(
            docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(index)),
            prior_hits,
        )

    *extra_shards, last_shard = _shard_items(items, shard_bytes)
    null_hits = F.lit(None).cast(_HITS_TYPE)
    hits_col = get_unused_column_name(docs, "earlier")
    digest = F.sha2(encode_text(), 256)
    digest_col = get_unused_column_name(docs, "digest")
    if extra_shards:
        is_candidate = _may_be_contaminated(
            extra_shards, len(extra_shards) * shard_bytes, min_words, min_coverage
        )
        with scratch_scope() as scratch:
            candidates = store(docs.select("text").where(is_candidate).distinct())
            shard_hits = []
            for shard in extra_shards:
                matched = with_struct_fields(
                    candidates, search(shard, null_hits)
                ).where("n_hit > 0")
                shard_hits.append(
                    store(matched.select(digest.alias(digest_col), "spans", "item_ids"))
                )
            agg_exprs = (
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("spans", "item_ids")
            )
            hits = reduce(DataFrame.union, shard_hits).groupBy(digest_col)
            hits = scratch.keep(store(hits.agg(F.struct(*agg_exprs).alias(hits_col))))
        docs = docs.join(hits, digest == F.col(digest_col), "left").drop(digest_col)
    result = with_struct_fields(
        docs, search(last_shard, F.col(hits_col) if extra_shards else null_hits)
    ).drop(hits_col)
    return result.withColumn(
        "clean_text", F.coalesce(F.col("clean_text").cast("string"), "text")
    )


def remove_contamination(
    docs: DataFrame, items: DataFrame, min_words: int = 10, max_hit_ratio: float = 0.5
) -> DataFrame:
    """Remove benchmark passages from each document's `text`, preserving the input columns.

    Documents with more than `max_hit_ratio` of their words in such passages are dropped. Documents
    without a hit, including null and empty ones, are returned unchanged.
    """
    annotated = decontaminate(
        docs.select(F.struct("*").alias("doc"), "text"), items, min_words
    )
    filtered = annotated.where(F.col("n_hit") <= max_hit_ratio * F.col("n_words"))
    return unpack_with_text(filtered, "doc", F.col("clean_text"))


def _shard_items(items: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Hash-partition the items, adding shards until each fits in `shard_bytes` plus one item."""
    items = store(
        items.select(F.col("item_id").cast("string"), encode_text()).distinct()
    )
    item_size, num_shards = F.octet_length("text"), 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        shard_sizes = items.groupBy(shard_id).agg(
            (F.sum(item_size + 1) - F.max(item_size + 1)).alias("load")
        )
        largest_size = shard_sizes.agg(F.max("load")).first()[0] or 0
        if largest_size <= shard_bytes:
            return [items.where(shard_id == i) for i in range(num_shards)]
        num_shards = math.ceil(num_shards * largest_size / shard_bytes)


def _compute_min_match_lengths(
    items: TokenizedTexts, min_words: int, min_coverage: float
) -> np.ndarray:
    """Return the minimum number of consecutive matching words that counts as a hit for each item."""
    return np.minimum(min_words, np.ceil(min_coverage * items.counts)).astype(np.int64)


def _may_be_contaminated(
    shards: Sequence[DataFrame], max_bytes: int, min_words: int, min_coverage: float
) -> Column:
    """Flag each `text` that may have a hit in any shard, using a Bloom filter of up to `max_bytes`."""
    bloom_filter = WindowBloomFilter(max_bytes)
    for shard in shards:
        items = TokenizedTexts(
            shard.toArrow()["text"].to_pylist(), ALPHANUMERIC, lower=True
        )
        bloom_filter.add(
            items, _compute_min_match_lengths(items, min_words, min_coverage)
        )
    broadcast_filter = shards[0].sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(bloom_filter)
    )

    def flag_candidates(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        local_filter = pickle.loads(broadcast_filter.value)
        for chunk in chunks:
            words = TokenizedTexts(chunk["text"].to_pylist(), ALPHANUMERIC, lower=True)
            yield {"suspect": local_filter.may_share(words)}

    return per_text(flag_candidates, "suspect boolean", encode_text())["suspect"]


class _ItemIndex:
    """A suffix automaton over benchmark items, with the accepting states that mark a hit on each."""

    def __init__(
        self,
        ids: Sequence[str | None],
        texts: Sequence[bytes],
        min_words: int,
        min_coverage: float,
    ) -> None:
        words = TokenizedTexts(texts, ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        sequences = [symbols.tolist() for symbols in words.per_text(hashes)]
        self.vocabulary = pd.Index(np.unique(hashes))
        self.automaton = SuffixAutomaton(sequences)
        self.items: dict[int, dict[int, list[str | None]]] = {}
        widths = _compute_min_match_lengths(words, min_words, min_coverage).tolist()
        for item_id, symbols, width in zip(ids, sequences, widths):
            for state in self.automaton.window_states(symbols, width):
                self.items.setdefault(width, {}).setdefault(state, []).append(item_id)
        self.shortest = min(self.items, default=min_words)
        # For each state, precompute the nearest accepting state along its suffix links.
        accepting_states = set().union(*self.items.values())
        suffix_links = self.automaton.link
        self.nearest = [0] * len(suffix_links)
        for state in sorted(
            range(1, len(suffix_links)), key=self.automaton.length.__getitem__
        ):
            self.nearest[state] = (
                state
                if state in accepting_states
                else self.nearest[suffix_links[state]]
            )

    def search(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, list[Span], set[str | None]]]:
        """Yield the text index, hit spans and item ids for each run of in-vocabulary words.

        Out-of-vocabulary words reset the automaton to its initial state, so they can be skipped.
        """
        hashes = words.hashes()
        text_indices = words.text_numbers()
        # Leave a separator slot before each text so that runs cannot cross text boundaries.
        in_vocab = np.zeros(len(hashes) + len(words.counts) + 1, bool)
        in_vocab[np.arange(len(hashes)) + text_indices + 1] = (
            self.vocabulary.get_indexer(hashes) >= 0
        )
        runs = np.flatnonzero(in_vocab[1:] != in_vocab[:-1]).reshape(-1, 2)
        runs = runs[runs[:, 1] - runs[:, 0] >= self.shortest]
        padded_offsets = words.offsets + np.arange(len(words.offsets))
        run_text_indices = np.searchsorted(padded_offsets, runs[:, 0], side="right") - 1
        for text_index, (start, end) in zip(
            run_text_indices.tolist(), (runs - run_text_indices[:, None]).tolist()
        ):
            word_offset = start - int(words.offsets[text_index])
            yield text_index, *self._hits(hashes[start:end].tolist(), word_offset)

    def _hits(
        self, symbols: list[int], word_offset: int
    ) -> tuple[list[Span], set[str | None]]:
        spans, windows = [], set()
        for end, match_length, state in self.automaton.matches(symbols, self.shortest):
            while state := self.nearest[state]:
                for width, items_by_state in self.items.items():
                    if width <= match_length and state in items_by_state:
                        spans.append((word_offset + end - width, word_offset + end))
                        windows.add((width, state))
                state = self.automaton.link[state]
        return spans, {
            item_id for width, state in windows for item_id in self.items[width][state]
        }


def _search_shard(broadcast_index: Broadcast, prior_hits: Column) -> Column:
    """Merge one shard's hits with `prior_hits`. `clean_text` is null if nothing is removed."""

    def search_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        index = pickle.loads(broadcast_index.value)
        for chunk in chunks:
            texts = chunk["text"].to_pylist()
            words = TokenizedTexts(texts, ALPHANUMERIC, lower=True)
            existing_hits = [
                hits or {"spans": [], "item_ids": []}
                for hits in chunk["earlier"].to_pylist()
            ]
            spans = [
                [(span["start"], span["end"]) for span in hits["spans"]]
                for hits in existing_hits
            ]
            item_ids = [set(hits["item_ids"]) for hits in existing_hits]
            for text_index, new_spans, new_item_ids in index.search(words):
                spans[text_index] += new_spans
                item_ids[text_index] |= new_item_ids
            spans = [merge_spans(text_spans) for text_spans in spans]
            yield {
                "n_words": words.counts,
                "n_hit": [
                    sum(end - start for start, end in text_spans)
                    for text_spans in spans
                ],
                "spans": spans,
                "item_ids": [sorted(ids - {None}) for ids in item_ids],
                "clean_text": [
                    (
                        words.without(text_index, texts[text_index], text_spans)
                        if text_spans
                        else None
                    )
                    for text_index, text_spans in enumerate(spans)
                ],
            }

    return per_text(
        search_chunks, _RESULT_SCHEMA, encode_text(), prior_hits.alias("earlier")
    )
